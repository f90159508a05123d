"""Jobs for spooled archives. Each archive is one batch, and its name determines the load mode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import Catalog
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.validation import with_load_status
from gaugeline.plans.load_plan import (
    ValidatedFiles,
    LoadPlan,
    batch_outcomes,
    validate_files,
)
from gaugeline.schemas import FILE_KEY, SERIES_NAME
from gaugeline.sources.spool import (
    get_load_mode,
    read_spool,
    unpack_archives,
    upload_name,
    parse_upload_name,
)
from gaugeline.sources.store import Revision, Store
from gaugeline.workspace import materialize, run_concurrently

OUTCOME_SCHEMA = (
    "object_key string, load_mode string, code string, failed_file string, "
    "files_found bigint, files_loaded bigint, rows_written bigint, bucket_name string, message string"
)

_UPLOAD = parse_upload_name("batch_dir")


@dataclass(frozen=True)
class ValidatedArchives:
    """Unpacked archives and their files' validation results. `batch_dir` is the archive's `upload_name`."""

    members: DataFrame
    files: ValidatedFiles

    def outcomes(self) -> DataFrame:
        """Return `batch_dir` and the `OUTCOME_SCHEMA` columns for each archive, independent of other archives."""
        archives = self.members.groupBy("batch_dir").agg(
            F.expr("bool_or(status = 'unreadable') AS is_unreadable")
        )
        return batch_outcomes(archives, with_load_status(self.files.verdicts)).select(
            "batch_dir",
            F.expr(_UPLOAD["object_key"]).alias("object_key"),
            get_load_mode(_UPLOAD["object_key"]).alias("load_mode"),
            F.expr("IF(is_unreadable, 'unreadable', code) AS code"),
            "failed_file",
            "files_found",
            "files_loaded",
            "rows_written",
            F.expr(_UPLOAD["bucket_name"]).alias("bucket_name"),
            F.expr(
                "IF(is_unreadable, 'this is not a complete gzip-compressed tar', message) AS message"
            ),
        )

    def plan(self, load_order: DataFrame | None = None) -> LoadPlan:
        """Build a load plan ordered by upload time and object key, or by `load_order`: (batch_dir, sort key)."""
        files = with_load_status(self.files.verdicts)
        if load_order is None:
            files = files.withColumn(
                "due",
                F.expr(f"struct({_UPLOAD['uploaded_at']}, {_UPLOAD['object_key']})"),
            )
        else:
            files = lookup_join(
                files, load_order.toDF("batch_dir", "due"), ["batch_dir"]
            )
        return LoadPlan(self.files, files, ["due", *FILE_KEY])


def validate_archives(archives: DataFrame, catalog: Catalog) -> ValidatedArchives:
    batches = archives.withColumn("batch_dir", upload_name())
    members = materialize(unpack_archives(batches, "batch_dir", open_clutter=False))
    mode = get_load_mode(_UPLOAD["object_key"])
    return ValidatedArchives(
        members, validate_files(members.filter("status = 'ok'"), catalog, mode)
    )


def apply_archives(revision: Revision, archives: DataFrame) -> DataFrame:
    """Load archives in upload order as part of a revision, and return their outcomes."""
    validated = validate_archives(archives, revision.before.catalog)
    report, _ = run_concurrently(
        archives.sparkSession,
        lambda: revision.write(
            "archive_report", validated.outcomes().drop("batch_dir")
        ),
        lambda: validated.plan().apply(revision),
    )
    return report


def load_spool(store: Store, spool: str) -> DataFrame:
    """Load all archives in a spool in one run, and return their outcomes.

    Equivalent to loading them sequentially. A failed archive keeps the files loaded before its first error,
    an unreadable archive changes nothing, and neither blocks other archives.
    """
    with store.revise() as revision:
        report = apply_archives(revision, read_spool(store.spark, spool))
    return report


def preview_archives(archives: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each archive's dry-run outcome, with `rows_surviving`: its row count after all archives are loaded."""
    validated = validate_archives(archives, catalog)
    plan = validated.plan()
    surviving_files = materialize(plan.standing_files())
    per_file = (
        plan.final_rows(surviving_files, SERIES_NAME)
        .groupBy("turn")
        .count()
        .join(surviving_files, "turn")
    )
    per_archive = per_file.groupBy("batch_dir").agg(
        F.sum("count").alias("rows_surviving")
    )
    return (
        validated.outcomes()
        .join(per_archive, "batch_dir", "left")
        .fillna(0, ["rows_surviving"])
        .drop("batch_dir")
    )
