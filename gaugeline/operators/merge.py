"""Change sets for the observation table and the operators that apply them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.frames import task_count, union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import latest_per_key, split_hot_groups
from gaugeline.operators.sizes import is_small
from gaugeline.schemas import (
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    SCOPE_KEY,
    SERIES_KEY,
)
from gaugeline.workspace import materialize

# Maximum number of keys or per-series time ranges to broadcast, at about 100 bytes each.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Changes:
    """One job's change set: delete all observations in the `cleared` scopes, then upsert `rows`.

    `rows` is unique by key. `overwrites` may be false if none of its keys can exist in the table after the deletes.
    """

    rows: DataFrame | None = None
    cleared: DataFrame | None = None
    overwrites: bool = True


def delete_scopes(stored_df: DataFrame, scopes_df: DataFrame) -> DataFrame:
    """Return the observations outside the given scopes (site and type)."""
    return stored_df.join(scopes_df, SCOPE_KEY, "left_anti")


def _can_broadcast_keys(rows: DataFrame) -> bool:
    keys_df = rows.select(*OBSERVATION_KEY)
    return is_small(keys_df) and keys_df.count() <= MAX_BROADCAST_ROWS


def _split_by_time_range(
    stored_df: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split observations into those inside and outside the per-series time ranges of `rows`.

    Return `(stored_df, None)` if there are too many ranges to broadcast.
    """
    by_series = rows.groupBy(
        *(F.col(name).alias(f"span_{name}") for name in SERIES_KEY)
    )
    ranges_df = materialize(
        by_series.agg(
            F.min("obs_time").alias("span_start"), F.max("obs_time").alias("span_end")
        )
    )
    if ranges_df.count() > MAX_BROADCAST_ROWS:
        return stored_df, None
    same_series = " AND ".join(f"{name} = span_{name}" for name in SERIES_KEY)
    in_range = F.expr(
        f"{same_series} AND obs_time >= span_start AND obs_time <= span_end"
    )
    return stored_df.join(
        F.broadcast(ranges_df), in_range, "left_semi"
    ), stored_df.join(F.broadcast(ranges_df), in_range, "left_anti")


def _join_on_key(stored_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join the stored observations with the keys of `rows`.

    The table is far larger than any incoming batch, so avoid shuffling it. Small key sets are broadcast. For
    large ones, only the per-series time ranges are broadcast, and stored rows outside them bypass the join. The
    full table is joined only if there are also too many ranges; the join key includes the time, which avoids skew.
    """
    keys_df = rows.select(*OBSERVATION_KEY)
    if _can_broadcast_keys(keys_df):
        return stored_df.join(F.broadcast(keys_df), OBSERVATION_KEY, how)
    in_range_df, out_of_range_df = _split_by_time_range(stored_df, keys_df)
    # Force a sort-merge join: keys compress so well that Spark might still broadcast them based on file size.
    joined_df = in_range_df.join(keys_df.hint("merge"), OBSERVATION_KEY, how)
    return (
        joined_df
        if how == "left_semi" or out_of_range_df is None
        else joined_df.unionByName(out_of_range_df)
    )


def delete_keys(stored_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the observations whose key is not in `rows`."""
    return _join_on_key(stored_df, rows, "left_anti")


def filter_by_keys(stored_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the observations whose key is in `rows`."""
    return _join_on_key(stored_df, rows, "left_semi")


def _left_join_by_sorting(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Left-join the `old` column of `stored_df` onto a large `rows` DataFrame by key, using a union and a window.

    A regular join would spread every series across all tasks. Here only hot series and those with a null site key
    are salted. The rest stay co-located, which greatly reduces shuffle size and makes later aggregation cheap.
    """
    combined_df = union_all([rows, stored_df])
    regular_df, hot_df = split_hot_groups(combined_df, SERIES_KEY)
    salted_dfs = [
        regular_df.withColumn("scatter", F.expr("IF(site_pk IS NULL, obs_time, NULL)"))
    ]
    if hot_df is not None:
        salted_dfs.append(hot_df.withColumn("scatter", F.col("obs_time")))
    matches = F.collect_list("old").over(
        Window.partitionBy(*OBSERVATION_KEY, "scatter")
    )
    repartitioned_df = union_all(salted_dfs).repartition(
        task_count(combined_df), *SERIES_KEY, "scatter"
    )
    matched_df = repartitioned_df.withColumn("matches", matches).filter("old IS NULL")
    return matched_df.select(*rows.columns, F.explode_outer("matches").alias("old"))


def with_store_match(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add `store_match`: `absent` if the key is not stored, else `equal` or `differing` based on value and error."""
    columns = [*OBSERVATION_KEY, F.struct(*MEASUREMENT_COLUMNS).alias("old")]
    rows = rows.select(*OBSERVATION_KEY, *rows.drop(*OBSERVATION_KEY).columns)
    if _can_broadcast_keys(rows):
        joined_df = rows.join(
            filter_by_keys(stored_df, rows).select(*columns), OBSERVATION_KEY, "left"
        )
    else:
        in_range_df, _ = _split_by_time_range(
            stored_df.dropna(subset=OBSERVATION_KEY), rows
        )
        joined_df = _left_join_by_sorting(rows, in_range_df.select(*columns))
    match_status = F.expr("""
        CASE WHEN old.obs_value IS NULL THEN 'absent'
             WHEN old.obs_value = obs_value AND old.obs_error = obs_error THEN 'equal'
             ELSE 'differing' END""")
    return joined_df.withColumn("store_match", match_status).drop("old")


def apply_changes(stored_df: DataFrame, changes: Changes) -> DataFrame:
    """Return the observation table with the deletes and upserts in `changes` applied."""
    if changes.cleared is not None:
        stored_df = delete_scopes(stored_df, changes.cleared)
    if changes.rows is not None:
        retained_df = (
            delete_keys(stored_df, changes.rows) if changes.overwrites else stored_df
        )
        stored_df = retained_df.unionByName(changes.rows.select(*OBSERVATION_COLUMNS))
    return stored_df.select(*OBSERVATION_COLUMNS)


def apply_changes_range_partitioned(
    stored_df: DataFrame, changes: Changes, partition_expr: Column
) -> DataFrame:
    """Apply `changes`, add a `partition` column, and range-partition evenly by it and the key for writing.

    `partition_expr` is an expression over the key columns. Overwritten rows are dropped during the sort that the
    output files already require, so each row is shuffled only once.
    """
    incoming_dfs = (
        []
        if changes.rows is None
        else [changes.rows.select(*OBSERVATION_COLUMNS, F.lit(True).alias("is_sent"))]
    )
    retained_df = apply_changes(stored_df, Changes(cleared=changes.cleared)).withColumn(
        "is_sent", F.lit(False)
    )
    rows = union_all([retained_df, *incoming_dfs]).select(
        "is_sent", partition_expr.alias("partition"), *OBSERVATION_COLUMNS
    )
    sort_columns = ["partition", *OBSERVATION_KEY]
    rows = rows.repartitionByRange(
        task_count(union_all([stored_df, *incoming_dfs])), *sort_columns
    )
    if incoming_dfs and changes.overwrites:
        rank = F.rank().over(
            Window.partitionBy(*sort_columns).orderBy(F.desc("is_sent"))
        )
        rows = rows.withColumn("rank", rank).filter("rank = 1")
    return rows.select(*OBSERVATION_COLUMNS, "partition")


def drop_cleared_writes(
    writes_df: DataFrame, clears_df: DataFrame, scope: list[str]
) -> DataFrame:
    """Drop writes whose scope is cleared later.

    Both inputs have a `turn` sequence number. On a tie, the clear is applied before the write.
    """
    latest_clears_df = clears_df.groupBy(*scope).agg(F.max("turn").alias("last_clear"))
    joined_df = lookup_join(writes_df, latest_clears_df, scope, "left")
    return joined_df.filter("last_clear IS NULL OR turn >= last_clear").drop(
        "last_clear"
    )


def combine_changes(history: list[Changes]) -> Changes:
    """Merge the change sets in `history` into one that is equivalent to applying them in order."""
    if len(history) == 1:
        return history[0]

    def union_with_sequence(dfs: list[DataFrame | None]) -> DataFrame | None:
        sequenced_dfs = [
            df.withColumn("turn", F.lit(seq))
            for seq, df in enumerate(dfs)
            if df is not None
        ]
        return union_all(sequenced_dfs) if sequenced_dfs else None

    rows = union_with_sequence([changes.rows for changes in history])
    cleared_df = union_with_sequence([changes.cleared for changes in history])
    if rows is not None:
        rows = (
            rows
            if cleared_df is None
            else drop_cleared_writes(rows, cleared_df, SCOPE_KEY)
        )
        rows = latest_per_key(rows, OBSERVATION_KEY, ["turn"]).drop("turn")
    return Changes(rows, None if cleared_df is None else cleared_df.drop("turn"))
