"""Model the expected values of each stored series to flag anomalous readings before they are loaded.

Each series is modelled as a linear trend plus a local level per time segment. The levels capture seasonality and
step changes. Both components are shrunk towards the series mean to the extent that they could be noise, so a flat
series is predicted by its mean. Values are scaled by `unit`, the series' maximum absolute value, to avoid overflow
when squaring.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.functions.times import MICROS_PER_DAY
from gaugeline.schemas import SERIES_KEY
from gaugeline.sources.tables import table_path, write_table
from gaugeline.workspace import materialize

MIN_ROWS = 30
ROWS_PER_SEGMENT = 6

# Half-width of the prediction interval in standard errors, capped at just under ten series standard deviations.
STANDARD_ERROR_THRESHOLD = 4.5
MAX_DEVIATIONS = 9.9

# Lower bound on the standard error, in series standard deviations. Applies even when the model fits perfectly.
MIN_STANDARD_ERROR = 0.02

_SEGMENT_INDEX_SQL = "least(greatest(floor(try_divide(day - first_day, stretch_days)), 0), stretches - 1)"


def _prepare_readings(df: DataFrame) -> DataFrame:
    valid = df.filter(all_finite("obs_value")).filter("obs_time IS NOT NULL")
    return valid.withColumn("day", F.expr(f"unix_micros(obs_time) / {MICROS_PER_DAY}"))


def _normalise_readings(readings: DataFrame) -> DataFrame:
    """Scale readings by their series' `unit`, dropping series that are constant or have fewer than `MIN_ROWS` rows."""
    is_learnable = F.expr(
        f"count(*) >= {MIN_ROWS} AND min(obs_value) < max(obs_value) AS is_learnable"
    )
    scales = readings.groupBy(*SERIES_KEY).agg(
        F.expr("max(abs(obs_value)) AS unit"), is_learnable
    )
    joined = readings.join(
        materialize(scales.filter("is_learnable").drop("is_learnable")), SERIES_KEY
    )
    return joined.withColumn("obs_value", F.col("obs_value") / F.col("unit"))


def _fit_trend_lines(readings: DataFrame) -> DataFrame:
    trends = readings.groupBy(*SERIES_KEY, "unit").agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(obs_value) AS mean_value"),
        F.expr("stddev_pop(obs_value) AS deviation"),
        F.expr("min(day) AS first_day"),
        F.expr("avg(day) AS mean_day"),
        F.expr("max(day) AS last_day"),
        F.expr("coalesce(regr_slope(obs_value, day), 0) AS slope"),
        F.expr("stddev_pop(day) AS day_deviation"),
    )
    correlation = "abs(try_divide(slope * day_deviation, deviation))"
    segment_count = f"(row_count div {ROWS_PER_SEGMENT})"
    return trends.selectExpr(
        *SERIES_KEY,
        "unit",
        "mean_value",
        "deviation",
        "first_day",
        "mean_day",
        "last_day",
        f"slope * {correlation} AS slope",
        f"{segment_count} AS stretches",
        f"(last_day - first_day) / {segment_count} AS stretch_days",
    )


def _compute_segment_stats(readings: DataFrame, trends: DataFrame) -> DataFrame:
    """Compute the count (`n`), mean (`level`) and `variance` of the trend residuals in each segment."""
    # Clamp residuals so that a stored spike cannot skew its segment's level or widen the bounds.
    residual = "least(greatest(obs_value - mean_value - slope * (day - mean_day), -3 * deviation), 3 * deviation)"
    return (
        readings.join(trends, SERIES_KEY)
        .selectExpr(
            *SERIES_KEY, f"{_SEGMENT_INDEX_SQL} AS stretch", f"{residual} AS residual"
        )
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.count("*").alias("n"),
            F.avg("residual").alias("level"),
            F.var_pop("residual").alias("variance"),
        )
    )


@dataclass(frozen=True)
class ScreeningModel:
    """Fitted model with one row per series in `series` and one per segment in `levels`, regardless of series length."""

    series: DataFrame
    levels: DataFrame

    @classmethod
    def train(cls, observations: DataFrame) -> "ScreeningModel":
        """Fit the model to every non-constant series with at least `MIN_ROWS` finite values."""
        readings = _normalise_readings(_prepare_readings(observations))
        trends = materialize(_fit_trend_lines(readings))
        segment_stats = materialize(_compute_segment_stats(readings, trends))
        variance_stats = segment_stats.groupBy(*SERIES_KEY).agg(
            F.expr("sum(n * variance) / sum(n - 1) AS noise"),
            F.expr("sum(n * level * level) / sum(n) AS drift"),
            F.expr("avg(n) AS stretch_rows"),
        )
        return cls(
            trends.join(variance_stats, SERIES_KEY),
            segment_stats.select(*SERIES_KEY, "stretch", "level"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScreeningModel":
        return cls(
            *(
                spark.read.parquet(table_path(path, name))
                for name in ("series", "levels")
            )
        )

    def save(self, path: str) -> "ScreeningModel":
        return ScreeningModel(
            *(
                write_table(table, table_path(path, name))
                for name, table in vars(self).items()
            )
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Score the keyed rows of trained series, adding `expected_value`, `low_value`, `high_value` and `flagged`.

        Predictions depend only on a row's series and timestamp. Outside the training time range, trend
        extrapolation is capped, the local level decays and the bounds widen.
        """
        span = "(last_day - first_day)"
        feature_cols = {
            "days_outside": F.expr("greatest(first_day - day, day - last_day, 0)"),
            "line_day": F.expr(
                f"least(greatest(day, first_day - {span} / 2), last_day + {span} / 2)"
            ),
            "stretch": F.expr(_SEGMENT_INDEX_SQL),
            "trust": F.expr("greatest(1 - try_divide(noise / stretch_rows, drift), 0)"),
        }
        features = (
            _prepare_readings(df)
            .join(self.series, SERIES_KEY)
            .withColumns(feature_cols)
        )
        features = features.join(self.levels, [*SERIES_KEY, "stretch"], "left")
        expected = """mean_value + slope * (line_day - mean_day)
                      + coalesce(level, 0) * trust * exp(-days_outside / (2 * stretch_days))"""
        variance = f"noise + drift + pow(deviation * ({MIN_STANDARD_ERROR} + days_outside / {span}), 2)"
        margin = f"least({STANDARD_ERROR_THRESHOLD} * sqrt({variance}), {MAX_DEVIATIONS} * deviation)"
        outputs = {
            "expected_value": "expected",
            "low_value": "expected - margin",
            "high_value": "expected + margin",
        }
        limit = f"{sys.float_info.max}D"
        clamped = (
            f"least(greatest(unit * ({expr}), -{limit}), {limit}) AS {name}"
            for name, expr in outputs.items()
        )
        return (
            features.withColumns(
                {"expected": F.expr(expected), "margin": F.expr(margin)}
            )
            .selectExpr(*df.columns, *clamped)
            .withColumn(
                "flagged", F.expr("obs_value < low_value OR obs_value > high_value")
            )
        )
