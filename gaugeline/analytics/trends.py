"""Per-series linear trends fitted by weighted least squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.functions.times import MICROS_PER_YEAR
from gaugeline.schemas import MEASUREMENT_COLUMNS, SERIES_KEY
from gaugeline.workspace import materialize


def fit_weighted_trends(observations: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a line to each series and return its slope, the slope's standard error and the last fitted value.

    Readings are weighted by 1/error^2, and only those with finite measurements and a positive error are used.
    The fit needs only aggregate sums, so it scales to series of any length. Times, values and weights are
    computed relative to the most precise reading to avoid overflow and catastrophic cancellation.
    """
    valid_rows = observations.filter(all_finite(*MEASUREMENT_COLUMNS)).filter(
        "obs_error > 0"
    )
    valid_rows = valid_rows.withColumn("micros", F.unix_micros("obs_time"))
    anchors = valid_rows.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("used_rows"),
        F.max("micros").alias("last_micros"),
        F.min_by("micros", "obs_error").alias("anchor_micros"),
        F.min_by("obs_value", "obs_error").alias("anchor_value"),
        F.min("obs_error").alias("anchor_error"),
    )
    normalised = valid_rows.join(
        materialize(anchors.filter(f"used_rows >= {min_rows}")), SERIES_KEY
    ).withColumns(
        {
            "t": F.expr(f"(micros - anchor_micros) / {MICROS_PER_YEAR}"),
            "v": F.expr("obs_value - anchor_value"),
            "w": F.expr("pow(anchor_error / obs_error, 2)"),
        }
    )
    moments = normalised.groupBy(*anchors.columns).agg(
        F.expr("sum(w * t) / sum(w) AS mean_t"),
        F.expr("sum(w * v) / sum(w) AS mean_v"),
        F.expr("sum(w * t * t) - sum(w * t) * sum(w * t) / sum(w) AS spread_tt"),
        F.expr("sum(w * t * v) - sum(w * t) * sum(w * v) / sum(w) AS spread_tv"),
    )
    last_t = f"(last_micros - anchor_micros) / {MICROS_PER_YEAR}"
    return moments.withColumn(
        "rate_per_year", F.try_divide("spread_tv", "spread_tt")
    ).selectExpr(
        *SERIES_KEY,
        "used_rows",
        "rate_per_year",
        "try_divide(anchor_error, sqrt(spread_tt)) AS rate_error",
        f"anchor_value + mean_v + rate_per_year * ({last_t} - mean_t) AS end_value",
    )
