"""Validate and normalise staged rows: typed observations identified by their IDs and numbered per delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import numbers, times
from gaugeline.schemas import DEFAULT_SAMPLE_ID, MEASUREMENT_COLUMNS


def with_sample_defaults(df: DataFrame) -> DataFrame:
    """Replace null or empty sample and system IDs with `none`."""
    id_cols = ["sample_id", "system_id"]
    return df.withColumns(
        {
            name: F.expr(f"IF({name} != '', {name}, '{DEFAULT_SAMPLE_ID}')")
            for name in id_cols
        }
    )


def is_clean() -> Column:
    """Return a predicate for staged rows with a non-null site, type, method and time, and two finite measurements."""
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ["site_id", "type_id", "method_id", "obs_time"]
    )
    return F.expr(has_required_fields) & numbers.all_finite(*MEASUREMENT_COLUMNS)


def clean_rows(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that are valid for storage, with default sample and system IDs applied.

    Retried writes produce exact duplicates. These are kept, since most jobs are unaffected by them. A job
    that counts rows deduplicates with `distinct` after dropping the columns it does not need.
    """
    return with_sample_defaults(staged_df.filter(is_clean()))


def with_sync_precision(df: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds and limit measurements to six decimals, matching the precision a sync stores."""
    return df.withColumns(
        {
            "obs_time": times.truncate_to_second("obs_time"),
            **{name: numbers.format_six_decimals(name) for name in MEASUREMENT_COLUMNS},
        }
    )
