"""Detect gaps in stored series and count the staged rows that could backfill them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import (
    median_by_frequency,
    median_by_position,
    split_hot_groups,
    with_previous,
    with_running_total,
)
from gaugeline.schemas import OBSERVATION_KEY, SERIES_KEY
from gaugeline.workspace import materialize

_GAP_COLUMNS = ["gap_start", "gap_end", "usual_step_micros"]


def _compute_intervals(readings: DataFrame) -> DataFrame:
    interval = F.expr("unix_micros(gap_end) - unix_micros(gap_start)")
    return readings.filter("gap_start IS NOT NULL").withColumn("step", interval)


def _compute_regular_series_intervals(readings: DataFrame) -> DataFrame:
    """Compute intervals and their median using per-series windows that share a single shuffle."""
    window = Window.partitionBy(*SERIES_KEY)
    intervals = _compute_intervals(
        readings.withColumn(
            "gap_start", F.lag("gap_end").over(window.orderBy("gap_end"))
        )
    )
    rank_cols = {
        "position": F.row_number().over(window.orderBy("step")),
        "group_size": F.count("*").over(window),
    }
    return intervals.withColumns(rank_cols).withColumn(
        "usual_step_micros", median_by_position("step").over(window)
    )


def _compute_hot_series_intervals(readings: DataFrame) -> DataFrame:
    """Compute intervals and their median without shuffling a whole series into one partition."""
    lagged = with_previous(readings, SERIES_KEY, ["gap_end"], ["gap_end"])
    intervals = materialize(
        _compute_intervals(
            lagged.selectExpr(*readings.columns, "previous.gap_end AS gap_start")
        )
    )
    medians = median_by_frequency(intervals, SERIES_KEY, "step").withColumnRenamed(
        "step", "usual_step_micros"
    )
    return intervals.join(materialize(medians), SERIES_KEY)


def find_gaps(observations: DataFrame, gap_factor: int = 3) -> DataFrame:
    """Return intervals between consecutive rows that exceed `gap_factor` times the series' median interval."""
    regular, hot = split_hot_groups(
        observations.selectExpr(*SERIES_KEY, "obs_time AS gap_end"), SERIES_KEY
    )
    intervals = [_compute_regular_series_intervals(regular)]
    if hot is not None:
        intervals.append(_compute_hot_series_intervals(hot))
    return (
        union_all(intervals)
        .filter(f"step > {gap_factor} * usual_step_micros")
        .select(*SERIES_KEY, *_GAP_COLUMNS)
    )


def with_staged_times(gaps: DataFrame, staged: DataFrame) -> DataFrame:
    """Add `staged_times`, the number of distinct timestamps in the keyed `staged` rows strictly inside each gap.

    A range join would compare every gap with every row in its series. Instead, union gap boundaries and rows
    into one timeline, then subtract the running row count at each gap's start from the count at its end.
    """
    gaps = materialize(gaps)
    relevant = lookup_join(
        staged.select(*OBSERVATION_KEY),
        gaps.select(*SERIES_KEY).distinct(),
        SERIES_KEY,
        "left_semi",
    )
    # Timestamp ties sort as gap end (-1), row (0), gap start (1), which makes both boundaries exclusive.
    timeline = union_all(
        [
            gaps.selectExpr(
                "*", "stack(2, gap_end, -1, gap_start, 1) AS (obs_time, edge)"
            ),
            relevant.distinct().withColumn("edge", F.lit(0)),
        ]
    )
    cumulative = with_running_total(
        materialize(timeline), SERIES_KEY, ["obs_time", "edge"], F.expr("int(edge = 0)")
    )
    staged_count = F.expr("sum(-edge * running_total) AS staged_times")
    return (
        cumulative.filter("edge != 0")
        .groupBy(*SERIES_KEY, *_GAP_COLUMNS)
        .agg(staged_count)
    )
