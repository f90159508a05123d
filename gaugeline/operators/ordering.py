"""Skew-tolerant ordered operations within groups: latest row, rank, previous row and median.

A window function sorts each group in a single task, so only regular-sized groups use one directly. Skewed
groups are range-partitioned into slices, and each slice is joined with a summary of the preceding slices.
"""

from itertools import accumulate

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.operators.sizes import is_small
from gaugeline.workspace import materialize

# Groups with at most this many rows are not worth splitting.
SMALL_GROUP_ROWS = 20_000

# A group is also left unsplit if this many groups of its size fit in an average shuffle partition.
GROUPS_PER_PARTITION = 2


def latest_per_key(
    df: DataFrame, keys: list[str], order_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols`, plus any `aggregates` computed over all rows of the key.

    Rows are partially aggregated before the shuffle, so a key with many versions does not cause skew.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest"), *aggregates
    )
    return aggregated_df.select("*", "latest.*").select(
        *df.columns, *aggregated_df.columns[len(keys) + 1 :]
    )


def _get_num_partitions(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def split_hot_groups(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough for a window function and skewed groups (None if there are none).

    Group sizes are only estimated, since both paths must produce the same result anyway. The partition count
    bounds the number of skewed groups, so their keys can be broadcast.
    """
    max_skewed_groups = GROUPS_PER_PARTITION * _get_num_partitions(df.sparkSession)
    rows_per_sample = max(1, SMALL_GROUP_ROWS // 200)
    top_counts = (
        df.select(*keys)
        .sample(fraction=1 / rows_per_sample, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(
            F.expr(f"count(*) * {rows_per_sample} AS group_rows"),
            F.expr("grouping_id() > 0 AS is_total"),
        )
        .orderBy(F.desc("is_total"), F.desc("group_rows"))
        .limit(1 + max_skewed_groups)
        .toArrow()
    )
    total_rows = top_counts["group_rows"][0].as_py() if top_counts.num_rows else 0
    skewed_groups = top_counts.slice(1).filter(
        pc.field("group_rows") > max(SMALL_GROUP_ROWS, total_rows // max_skewed_groups)
    )
    if not skewed_groups.num_rows:
        return df, None
    skewed_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(skewed_groups.select(keys))
    )
    return df.join(skewed_keys_df, keys, "left_anti"), df.join(
        skewed_keys_df, keys, "left_semi"
    )


def _with_range_slices(
    skewed_df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Add a `slice_no` that increases with `order_cols`. There are few enough slices to broadcast one row for each."""
    partitioned_df = skewed_df.repartitionByRange(
        _get_num_partitions(skewed_df.sparkSession), *keys, *order_cols
    )
    # Range boundaries come from sampling, so they are stable only once materialized.
    return materialize(partitioned_df.withColumn("slice_no", F.spark_partition_id()))


def with_running_total(
    df: DataFrame, keys: list[str], order_cols: list[str], weight: Column
) -> DataFrame:
    """Add `running_total`, the group's cumulative sum of `weight` including the current row, and `group_total`.

    `order_cols` must have no ties within a group.
    """

    def build_cumulative_window(partition_cols: list[str], sort_cols: list[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    regular_df, skewed_df = split_hot_groups(df, keys)
    group_window = Window.partitionBy(*keys)
    regular_result_df = regular_df.withColumns(
        {
            "running_total": F.sum(weight).over(
                build_cumulative_window(keys, order_cols)
            ),
            "group_total": F.sum(weight).over(group_window),
        }
    )
    if skewed_df is None:
        return regular_result_df
    sliced_df = _with_range_slices(skewed_df, keys, order_cols)
    slice_key = [*keys, "slice_no"]
    slice_offsets_df = (
        sliced_df.groupBy(*slice_key)
        .agg(F.sum(weight).alias("slice_total"))
        .select(
            *slice_key,
            (
                F.sum("slice_total").over(build_cumulative_window(keys, ["slice_no"]))
                - F.col("slice_total")
            ).alias("total_before"),
            F.sum("slice_total").over(group_window).alias("group_total"),
        )
    )
    skewed_result_df = sliced_df.join(
        F.broadcast(slice_offsets_df), slice_key
    ).withColumn(
        "running_total",
        F.col("total_before")
        + F.sum(weight).over(build_cumulative_window(slice_key, order_cols)),
    )
    return regular_result_df.unionByName(
        skewed_result_df.drop("slice_no", "total_before")
    )


def with_position(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    column_mapping = {"running_total": "position", "group_total": "group_size"}
    return with_running_total(df, keys, order_cols, F.lit(1)).withColumnsRenamed(
        column_mapping
    )


def with_previous(
    df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the preceding row in the group, or null for the first row."""
    regular_df, skewed_df = split_hot_groups(df, keys)
    current_row = F.struct(*value_cols)
    regular_result_df = regular_df.withColumn(
        "previous",
        F.lag(current_row).over(Window.partitionBy(*keys).orderBy(*order_cols)),
    )
    if skewed_df is None:
        return regular_result_df
    sliced_df = _with_range_slices(skewed_df, keys, order_cols)
    slice_key = [*keys, "slice_no"]
    boundary_rows_df = (
        sliced_df.groupBy(*slice_key)
        .agg(F.max_by(current_row, F.struct(*order_cols)).alias("last_row"))
        .select(
            *slice_key,
            F.lag("last_row")
            .over(Window.partitionBy(*keys).orderBy("slice_no"))
            .alias("row_before"),
        )
    )
    previous_in_slice = F.lag(current_row).over(
        Window.partitionBy(*slice_key).orderBy(*order_cols)
    )
    skewed_result_df = sliced_df.withColumn("previous", previous_in_slice).join(
        F.broadcast(boundary_rows_df), slice_key
    )
    return regular_result_df.unionByName(
        skewed_result_df.withColumn(
            "previous", F.coalesce("previous", "row_before")
        ).drop("slice_no", "row_before")
    )


def median_by_position(value_col: str) -> Column:
    """Return an aggregate for the exact median of rows positioned by `value_col` (lower median for even counts)."""
    return F.expr(f"max(IF(position = (group_size + 1) div 2, {value_col}, NULL))")


def median_by_frequency(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Compute the exact lower median per group from value counts, which is efficient for low-cardinality values."""
    frequencies_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )
    totals_df = with_running_total(
        frequencies_df, keys, [value_col], F.col("frequency")
    )
    contains_median = "(group_total + 1) div 2 BETWEEN running_total - frequency + 1 AND running_total"
    return totals_df.filter(contains_median).select(*keys, value_col)


def with_global_row_number(
    df: DataFrame, order_cols: list[str], output_col: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively by `order_cols`, starting at `first`. Only small inputs use a single partition."""
    if is_small(df):
        row_number = F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(*order_cols)
        )
        return df.coalesce(1).withColumn(
            output_col, row_number.cast("bigint") + (first - 1)
        )
    indexed_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            "monotonically_increasing_id() AS place",
        )
    )
    slice_stats = sorted(
        indexed_df.groupBy("slice_no").agg(F.min("place"), F.count("*")).collect()
    )
    slice_starts = accumulate(
        (row_count for _, _, row_count in slice_stats), initial=first
    )
    offset_by_slice = {
        slice_no: start - min_id
        for (slice_no, min_id, _), start in zip(slice_stats, slice_starts)
    }
    offsets_sql = ", ".join(
        f"{offset_by_slice.get(slice_no, 0)}L"
        for slice_no in range(max(offset_by_slice, default=0) + 1)
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"place + array({offsets_sql})[slice_no]")
    ).drop("slice_no", "place")
