"""Queries that parse and validate files in the landing area."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics.landing import (
    coordinate_findings,
    header_findings,
    assign_load_groups,
    find_unknown_ids,
)
from gaugeline.operators import validation
from gaugeline.operators.files import classify_files, pair_files, find_resent_pairs
from gaugeline.operators.records import (
    parse_records,
    split_records,
    parse_record_fields,
)
from gaugeline.operators.sidecars import parse_sidecars
from gaugeline.plans.directories import (
    file_verdicts,
    load_landing,
    stage_landing,
    validate_landing,
)
from gaugeline.queries.data_folder import (
    landing_files,
    landing_path,
    read_snapshot,
    open_scratch_store,
)
from gaugeline.schemas import FILE_KEY, MEASUREMENT_COLUMNS
from gaugeline.workspace import new_folder


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its size and role: observation file, sidecar or ignored."""
    return classify_files(landing_files(spark, data_dir))


def pair_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each observation file with its sidecar, processing order and whether its folder is ready to load."""
    return pair_files(landing_files(spark, data_dir))


def scan_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all observation files into numbered records, extracting the three raw fields of well-formed ones."""
    return split_records(landing_files(spark, data_dir))


def type_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time, value and error of well-formed data records, reporting a code for the first invalid field."""
    parsed = parse_record_fields(
        split_records(landing_files(spark, data_dir)).filter(
            "row_no > 0 AND well_formed"
        )
    )
    return parsed.select(
        *FILE_KEY, "row_no", "obs_time", "offset_minutes", *MEASUREMENT_COLUMNS, "code"
    )


def scan_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON sidecars into a typed table of series and site metadata, with an error for invalid ones."""
    return parse_sidecars(landing_files(spark, data_dir))


def count_duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps per file, both under the validation rules and as collisions in a sync."""
    summary = validation.summarise_records(
        parse_records(landing_files(spark, data_dir))
    )
    return summary.select(*FILE_KEY, "timed_rows", "duplicate_times", "sync_collisions")


def validate_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each observation file and its sidecar, without catalog checks."""
    return validate_landing(spark, landing_path(data_dir))


def validate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the first error for each observation file, including unknown IDs."""
    return load_landing(
        open_scratch_store(spark, data_dir), landing_path(data_dir), dry_run=True
    )


def list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error type per file with its count and first row, so a sender can fix them all at once."""
    files = landing_files(spark, data_dir)
    sidecars = validation.check_sidecars(
        parse_sidecars(files), read_snapshot(spark, data_dir).catalog
    )
    return validation.summarise_errors(parse_records(files), sidecars)


def list_rejected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed records, and rejected timestamps and numbers with their raw text."""
    return validation.rejected_fields(parse_records(landing_files(spark, data_dir)))


def attach_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rows of all valid file pairs with their five series IDs and source location."""
    return stage_landing(spark, landing_path(data_dir), new_folder(spark, "staging"))


def audit_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid files whose header is a data row, has no unit, or has a unit that differs from the catalog."""
    files = landing_files(spark, data_dir)
    catalog = read_snapshot(spark, data_dir).catalog
    return header_findings(files, file_verdicts(files, catalog), catalog)


def audit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sidecars whose coordinates are swapped, out of range, or over 1 km from the stored site."""
    return coordinate_findings(
        landing_files(spark, data_dir), read_snapshot(spark, data_dir).sites
    )


def missing_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (type, method) and (sample, system) pairs referenced by sidecars but missing from the catalog."""
    return find_unknown_ids(
        landing_files(spark, data_dir), read_snapshot(spark, data_dir).catalog
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs whose content exactly duplicates an earlier delivery, regardless of name or folder."""
    return find_resent_pairs(landing_files(spark, data_dir))


def independent_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group folders so that no two groups share a site and each can be loaded or rerun independently."""
    return assign_load_groups(landing_files(spark, data_dir))
