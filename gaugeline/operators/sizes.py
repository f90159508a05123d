"""Estimate DataFrame sizes from plan statistics, without running a job. Parquet estimates are based on file size."""

from pyspark.sql import DataFrame

SMALL_TABLE_BYTES = 8 << 20
SATURATION_BYTES_PER_CORE = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is estimated to be small enough to broadcast."""
    return estimated_bytes(df) <= SMALL_TABLE_BYTES


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to a single partition so it can be grouped without a shuffle."""
    return df.coalesce(1) if is_small(df) else df


def has_sufficient_parallelism(df: DataFrame) -> bool:
    """Return whether a scan yields enough tasks per core that even the largest row cannot cause a straggler.

    Such a DataFrame does not need a shuffle just to distribute per-row work.
    """
    return (
        estimated_bytes(df)
        >= SATURATION_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
