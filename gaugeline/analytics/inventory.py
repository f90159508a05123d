"""Inventory reports on stored data. All reports aggregate observations before joining."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.functions.times import truncate_to_second
from gaugeline.operators.catalog import SAMPLE_IDS, Catalog
from gaugeline.schemas import SCOPE_KEY, SERIES_KEY
from gaugeline.workspace import materialize

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Maximum rank error of an approximate quantile, as a fraction of the group size.
QUANTILE_RANK_ERROR = 1 / 4000

_PAIR_KEY = ["type_pk", "method_pk"]


def summarise_series(observations: DataFrame) -> DataFrame:
    """Return the row count, time range and latest reading of each series.

    If `scope_series` exceeds 1, syncing the series also deletes the other series in its scope.
    """
    series = observations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        F.max_by("obs_value", "obs_time").alias("last_value"),
        F.max_by("obs_error", "obs_time").alias("last_error"),
        F.count_if(truncate_to_second("obs_time") != F.col("obs_time")).alias(
            "fractional_rows"
        ),
    )
    # The number of series per scope is bounded by the catalog's methods and samples.
    return series.withColumn(
        "scope_series", F.count("*").over(Window.partitionBy(*SCOPE_KEY))
    )


def summarise_type_method_usage(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return usage statistics for each (type, method) pair that is allowed or in use."""
    usage = observations.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("site_pk").alias("stored_sites"),
        F.max("obs_time").alias("last_time"),
    )
    pairs = usage.join(
        catalog.type_methods.distinct().withColumn("allowed", F.lit(True)),
        _PAIR_KEY,
        "full",
    )
    pairs = catalog.join(
        pairs,
        catalog.obs_types.select("type_pk", "type_id", "unit_symbol"),
        ["type_pk"],
        "left",
    )
    pairs = catalog.join(
        pairs,
        catalog.obs_methods.select("method_pk", "method_id"),
        ["method_pk"],
        "left",
    )
    return pairs.fillna({"allowed": False, "stored_rows": 0, "stored_sites": 0}).select(
        *_PAIR_KEY,
        "type_id",
        "method_id",
        "unit_symbol",
        "allowed",
        "stored_rows",
        "stored_sites",
        "last_time",
    )


def summarise_sample_usage(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the key that loads use for each (sample ID, system ID) pair, and count rows under its other keys."""
    counts = observations.groupBy("sample_pk").count()
    samples = (
        catalog.named_samples.dropna()
        .join(counts, "sample_pk", "left")
        .fillna(0, ["count"])
    )
    return samples.groupBy(*SAMPLE_IDS).agg(
        F.min("sample_pk").alias("sample_pk"),
        F.count("*").alias("candidates"),
        F.sum("count").alias("stored_rows"),
        F.expr("sum(count) - min_by(count, sample_pk) AS stranded_rows"),
    )


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite values per type and method using mergeable sketches."""
    quantiles = F.percentile_approx(
        "obs_value", list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    groups = observations.filter(all_finite("obs_value")).groupBy(*_PAIR_KEY)
    return groups.agg(
        F.count("*").alias("row_count"), quantiles.alias("quantiles")
    ).selectExpr(
        *_PAIR_KEY,
        "row_count",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def find_hot_scopes(observations: DataFrame, min_fraction: float = 0.004) -> DataFrame:
    """Return the (site, type) scopes that account for at least `min_fraction` of all rows.

    Partial aggregation on two columns costs no more than a sketch, so `approx_rows` is actually an exact count.
    """
    scope_counts = materialize(
        observations.groupBy(*SCOPE_KEY).agg(F.count("*").alias("approx_rows"))
    )
    total_rows = scope_counts.agg(F.sum("approx_rows")).first()[0] or 0
    return scope_counts.filter(F.col("approx_rows") >= min_fraction * total_rows)


def find_same_second_duplicates(observations: DataFrame) -> DataFrame:
    """Find seconds in which a series has multiple rows.

    These can occur when a sync truncates fractional seconds that an upsert preserves.
    """
    return (
        observations.groupBy(
            *SERIES_KEY, truncate_to_second("obs_time").alias("obs_second")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or(truncate_to_second("obs_time") == F.col("obs_time")).alias(
                "has_whole_second"
            ),
            F.max("obs_time").alias("last_time"),
            F.min_by("obs_value", "obs_time").alias("first_value"),
            F.max_by("obs_value", "obs_time").alias("last_value"),
        )
        .filter("row_count > 1")
    )
