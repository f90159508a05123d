"""Many-to-one joins that tolerate skewed join keys."""

from pyspark.sql import DataFrame

from gaugeline.operators.sizes import is_small


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with an aggregate that has one row per join key.

    Spark broadcasts the aggregate if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only when both sides of the join come directly from a shuffle. An aggregate on the join key
    does not, so it is rebalanced first.
    """
    return df.join(
        lookup_df if is_small(lookup_df) else lookup_df.hint("rebalance"),
        join_keys,
        how,
    )


def with_hash_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Mark this DataFrame as the build side of a hash join, to avoid sorting the larger side."""
    return lookup_df.hint("broadcast" if is_small(lookup_df) else "shuffle_hash")
