"""Detect outliers in stored series by iterative sigma clipping around each series' linear trend.

Each pass fits a least-squares line to the remaining readings and permanently removes those whose absolute
residual exceeds `SIGMA_THRESHOLD` times the RMS residual. A series has converged when a pass removes nothing
or its residuals are only floating-point noise.

A regular-sized series runs all its passes in a single task. A long series stays distributed, with each pass
running as an aggregation.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.functions.times import MICROS_PER_DAY
from gaugeline.operators.frames import union_all, rebatch_by_group
from gaugeline.schemas import SERIES_KEY
from gaugeline.workspace import materialize

MIN_ROWS = 20
SIGMA_THRESHOLD = 3

# Residuals up to this fraction of the largest remaining absolute value are treated as zero.
NOISE_FLOOR = 1e-9

# Maximum series length to clip in a single task. At this size it needs a few tens of megabytes of memory.
MAX_ROWS_IN_TASK = 250_000


def _compute_removal_passes(
    series_ids: np.ndarray, micros: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the pass that removes each reading, or 0 if it is retained.

    Readings must be grouped by `series_ids`. Each pass is vectorised across all series.
    """
    removal_passes = np.zeros(len(values), np.int32)
    active_idx = np.flatnonzero(np.bincount(series_ids)[series_ids] >= MIN_ROWS)
    for pass_no in count(1):
        if not len(active_idx):
            return removal_passes
        starts = np.flatnonzero(np.diff(series_ids[active_idx], prepend=-1))
        sizes = np.diff(starts, append=len(active_idx))

        def group_mean(array, starts=starts, sizes=sizes):
            return np.repeat(np.add.reduceat(array, starts, dtype=float) / sizes, sizes)

        time = micros[active_idx] - np.repeat(micros[active_idx[starts]], sizes)
        # Squaring raw values could overflow. Scaling by a power of two avoids this without rounding error.
        scaled_max, exponent = np.frexp(
            np.repeat(np.maximum.reduceat(np.abs(values[active_idx]), starts), sizes)
        )
        value = np.ldexp(values[active_idx], -exponent)
        time = time - group_mean(time)
        value = value - group_mean(value)
        residual = value - time * group_mean(time * value) / group_mean(time * time)
        sigma = np.sqrt(group_mean(residual**2))
        is_outlier = (np.abs(residual) > SIGMA_THRESHOLD * sigma) & (
            sigma > NOISE_FLOOR * scaled_max
        )
        removal_passes[active_idx[is_outlier]] = pass_no
        active_idx = active_idx[(group_mean(is_outlier) > 0) & ~is_outlier]


def _clip_batches(batches):
    for readings, offsets in rebatch_by_group(batches, SERIES_KEY):
        series_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        passes = _compute_removal_passes(
            series_ids, readings["micros"].to_numpy(), readings["obs_value"].to_numpy()
        )
        yield readings.append_column("round_no", pa.array(passes)).filter(passes > 0)


def _clip_in_partitions(readings: DataFrame) -> DataFrame:
    sorted_readings = readings.repartition(*SERIES_KEY).sortWithinPartitions(
        *SERIES_KEY, "micros"
    )
    return sorted_readings.mapInArrow(
        _clip_batches, f"{readings.schema.toDDL()}, round_no int"
    )


def _with_removal_pass(readings: DataFrame, trends: DataFrame) -> DataFrame:
    """Add `day` and `round_no`, the 1-based index of the first of `bands` that excludes the reading (0 if none)."""
    is_outside = "transform(bands, band -> abs(obs_value / band.unit - band.level - band.slope * day) > band.width)"
    joined = readings.join(trends, SERIES_KEY).withColumn(
        "day", F.expr(f"(micros - origin) / {MICROS_PER_DAY}")
    )
    return joined.withColumn(
        "round_no", F.expr(f"int(array_position({is_outside}, true))")
    )


def _refit_trend_lines(readings: DataFrame, trends: DataFrame) -> DataFrame:
    """Refit each series' trend to the readings within all existing clipping bands, and append a new band.

    The regression runs on residuals from the previous fit. If that fit was poor, the variance would suffer from
    catastrophic cancellation, so only the trend is updated and the band is deferred to the next pass.

    Values are scaled by a `unit` close to the largest magnitude so that their squares neither overflow nor underflow.
    If the remaining values are far smaller than `unit`, the fit restarts with a new scale.
    """
    inliers = _with_removal_pass(readings, trends).filter("round_no = 0")
    moments = (
        inliers.withColumn("distance", F.expr("obs_value / unit - level - slope * day"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) AS kept_rows"),
            F.expr("regr_intercept(distance, day) AS level_change"),
            F.expr("regr_slope(distance, day) AS slope_change"),
            F.expr("var_pop(distance) AS total_variance"),
            F.expr(
                "var_pop(distance) - regr_slope(distance, day) * covar_pop(distance, day) AS variance"
            ),
            F.expr("max(abs(obs_value)) AS largest"),
        )
    )
    trend_stats = trends.join(moments, SERIES_KEY).withColumn(
        "fits_unit", F.expr("largest / unit > 1e-6")
    )
    refitted = trend_stats.withColumns(
        {
            "unit": F.expr("IF(fits_unit, unit, largest)"),
            "level": F.expr("IF(fits_unit, level + level_change, 0)"),
            "slope": F.expr("IF(fits_unit, slope + slope_change, 0)"),
            "is_precise": F.expr("fits_unit AND variance >= 1e-4 * total_variance"),
        }
    )
    has_converged = F.expr(
        f"""
        CASE WHEN kept_rows = rows_at_last_band OR largest = 0 THEN true
             WHEN NOT fits_unit THEN false
             ELSE IF(is_precise, variance, total_variance) <= pow({NOISE_FLOOR} * (largest / unit), 2) END"""
    )
    band = f"struct(unit, level, slope, {SIGMA_THRESHOLD} * sqrt(variance) AS width)"
    return refitted.withColumn("is_done", has_converged).selectExpr(
        *SERIES_KEY,
        "origin",
        "unit",
        "level",
        "slope",
        f"IF(is_precise AND NOT is_done, array_append(bands, {band}), bands) AS bands",
        "IF(is_precise, kept_rows, rows_at_last_band) AS rows_at_last_band",
        "is_done",
    )


def _clip_by_aggregation(readings: DataFrame, series_stats: DataFrame) -> DataFrame:
    """Clip long series using one aggregation per pass.

    Readings are materialized once and reused. Only a small per-series state changes between passes.
    """
    readings = materialize(readings.hint("rebalance", "micros"))
    trends = series_stats.selectExpr(
        *SERIES_KEY,
        "origin",
        "IF(largest > 0, largest, 1) AS unit",
        "0D AS level",
        "0D AS slope",
        "CAST(array() AS array<struct<unit: double, level: double, slope: double, width: double>>) AS bands",
        "0L AS rows_at_last_band",
    )
    converged = []
    while not trends.isEmpty():
        refitted = materialize(_refit_trend_lines(readings, trends))
        converged.append(refitted.filter("is_done"))
        trends = refitted.filter("NOT is_done")
    outliers = _with_removal_pass(readings, materialize(union_all(converged))).filter(
        "round_no > 0"
    )
    return outliers.select(*SERIES_KEY, "micros", "obs_value", "round_no")


def clip_outliers(observations: DataFrame) -> DataFrame:
    """Return outliers from series with at least `MIN_ROWS` finite values; `round_no` is the pass that removed each."""
    readings = observations.filter(all_finite("obs_value")).selectExpr(
        *SERIES_KEY, "unix_micros(obs_time) AS micros", "obs_value"
    )
    series_stats = readings.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("micros").alias("origin"),
        F.expr("max(abs(obs_value)) AS largest"),
    )
    long_series = materialize(
        series_stats.filter(
            f"row_count > {MAX_ROWS_IN_TASK} AND row_count >= {MIN_ROWS}"
        )
    )
    outliers = [
        _clip_in_partitions(readings.join(long_series, SERIES_KEY, "left_anti"))
    ]
    if not long_series.isEmpty():
        outliers.append(
            _clip_by_aggregation(
                readings.join(long_series, SERIES_KEY, "left_semi"), long_series
            )
        )
    return union_all(outliers).selectExpr(
        *SERIES_KEY, "timestamp_micros(micros) AS obs_time", "obs_value", "round_no"
    )
