"""Core planning for all file loads: compute the result of a sequential load with set-based operations.

Files are independent for validation, so all are validated at once. Each then gets a sequence number, `turn`.
The latest sync for a site and type replaces all earlier data for it. Rows from the remaining files are
deduplicated by key, keeping the latest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import format_six_decimals
from gaugeline.operators import validation
from gaugeline.operators.catalog import Catalog, with_site_key
from gaugeline.operators.merge import Changes, drop_cleared_writes
from gaugeline.operators.ordering import latest_per_key
from gaugeline.operators.records import RECORDS_PER_BLOCK, parse_records
from gaugeline.operators.sidecars import parse_sidecars
from gaugeline.operators.sites import get_latest_site_details
from gaugeline.operators.sizes import coalesce_if_small, is_small
from gaugeline.schemas import (
    FILE_KEY,
    LOAD_MODES,
    MEASUREMENT_COLUMNS,
    READING_COLUMNS,
    SCOPE_KEY,
    SERIES_KEY,
    SYNC,
    UPSERT,
)
from gaugeline.sources.store import Revision
from gaugeline.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class ValidatedFiles:
    """Validation results and parsed records for a set of observation files. Each file is parsed only once."""

    verdicts: DataFrame
    records: DataFrame
    modes: tuple[str, ...]

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return the data rows of `files` joined to their file-level columns, which must include `data_rows`.

        Each file row is replicated per block of records so that large files do not skew the join.
        """
        blocks = files.withColumn(
            "block_no",
            F.expr(f"explode(sequence(0, data_rows div {RECORDS_PER_BLOCK}))"),
        )
        rows = self.records.filter("row_no > 0").withColumn(
            "block_no", F.expr(f"row_no div {RECORDS_PER_BLOCK}")
        )
        return (
            rows.drop("code")
            .join(blocks.drop("row_no"), [*FILE_KEY, "block_no"])
            .drop("block_no")
        )


def validate_files(
    files: DataFrame, catalog: Catalog | None, mode: str | Column = UPSERT
) -> ValidatedFiles:
    """Validate all CSV/sidecar pairs. `mode` is either a fixed load mode or an expression over `batch_dir`."""
    records, sidecars = run_concurrently(
        files.sparkSession,
        lambda: materialize(
            parse_records(files).select(*validation.SUMMARY_INPUTS, *READING_COLUMNS)
        ),
        lambda: materialize(validation.check_sidecars(parse_sidecars(files), catalog)),
    )
    load_mode, modes = (
        (F.lit(mode), (mode,)) if isinstance(mode, str) else (mode, LOAD_MODES)
    )
    results = validation.with_load_mode_checks(
        validation.build_validation_results(records, sidecars), load_mode
    )
    return ValidatedFiles(coalesce_if_small(materialize(results)), records, modes)


class LoadPlan:
    """A plan for loading `files`, which are validation results with a `status`, in the order of `sort_cols`."""

    def __init__(
        self, validated: ValidatedFiles, files: DataFrame, sort_cols: list[str]
    ):
        self.checked = validated
        ordered = (
            files.coalesce(1).sortWithinPartitions(*sort_cols)
            if is_small(validated.verdicts)
            else files.sort(*sort_cols)
        )
        self.files = coalesce_if_small(
            materialize(ordered.withColumn("turn", F.monotonically_increasing_id()))
        )
        self.loaded = self.files.filter("status = 'loaded'")

    @classmethod
    def by_name(cls, validated: ValidatedFiles) -> "LoadPlan":
        """Build a plan that loads batches and files in name order, stopping each batch at its first error."""
        return cls(validated, validation.with_load_status(validated.verdicts), FILE_KEY)

    def site_details(self) -> DataFrame:
        """Return the sites to upsert. Sites are saved before rows, so files that fail only a sync check count too."""
        site_files = self.files.filter(
            f"status = 'loaded' OR (status = 'failed' AND code IN {validation.SYNC_ERROR_CODES})"
        )
        return get_latest_site_details(site_files, ["turn"])

    def standing_files(self) -> DataFrame:
        """Return the loaded files that are not superseded by a later sync."""
        if SYNC not in self.checked.modes:
            return self.loaded
        return drop_cleared_writes(
            self.loaded,
            self.loaded.filter(f"load_mode = '{SYNC}'"),
            ["site_id", "type_id"],
        )

    def final_rows(
        self, surviving_files: DataFrame, series_cols: list[str]
    ) -> DataFrame:
        """Return the latest row per series and timestamp in `surviving_files`, with the `turn` of its source file."""
        rows = self.checked.rows_of(
            surviving_files.withColumn("is_sync", F.col("load_mode") == SYNC)
        )
        sync_exprs = {
            "obs_time": F.timestamp_seconds("utc_second"),
            **{name: format_six_decimals(name) for name in MEASUREMENT_COLUMNS},
        }
        reading_cols = [
            F.when(F.col("is_sync"), expr).otherwise(F.col(name)).alias(name)
            for name, expr in sync_exprs.items()
        ]
        rows = rows.select(*series_cols, *reading_cols, "turn", "row_no")
        # Sync-only loads need no deduplication: one file remains per scope, and its timestamps are unique.
        return (
            latest_per_key(rows, ["obs_time", *series_cols], ["turn", "row_no"])
            if UPSERT in self.checked.modes
            else rows
        )

    def apply(self, revision: Revision) -> None:
        """Write the site table and the observations."""
        sites = revision.save_sites(self.site_details())
        surviving_files = with_site_key(self.standing_files(), sites)
        surviving_files = materialize(
            surviving_files.select(
                *FILE_KEY, *SERIES_KEY, "turn", "load_mode", "data_rows"
            )
        )
        sync_scopes = (
            surviving_files.filter(f"load_mode = '{SYNC}'").select(*SCOPE_KEY)
            if SYNC in self.checked.modes
            else None
        )
        may_upsert = UPSERT in self.checked.modes
        revision.change_observations(
            Changes(
                self.final_rows(surviving_files, SERIES_KEY), sync_scopes, may_upsert
            )
        )


def batch_outcomes(batches: DataFrame, files: DataFrame) -> DataFrame:
    """Return each batch with its file and row counts, and the `code`, `failed_file` and `message` of its first error.

    `files` holds validation results with a `status` column.
    """
    counts = files.groupBy("batch_dir").agg(
        validation.first_batch_error(
            validation.validation_message().alias("message")
        ).alias("stop"),
        F.expr("count(*) AS files_found"),
        F.expr("count_if(status = 'loaded') AS files_loaded"),
        F.expr("sum(IF(status = 'loaded', data_rows, 0)) AS rows_written"),
    )
    return batches.join(counts, "batch_dir", "left").selectExpr(
        *batches.columns,
        "coalesce(stop.code, 'ok') AS code",
        "stop.file_name AS failed_file",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ["files_found", "files_loaded", "rows_written"]
        ),
        "stop.message",
    )
