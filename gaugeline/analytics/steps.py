"""Detect persistent step changes in stored series, such as those caused by new equipment or partial reprocessing.

At each reading, a shared slope and two intercepts are fitted to the readings on either side, using several window
sizes. Short windows detect large steps and those near series boundaries; long windows detect small steps. The fit is
against time, so a trend that continues through an outage is not mistaken for a step. The strongest candidates are
then refitted with a polynomial trend, whose residuals must be consistent with noise. This rules out seasonality.
"""

from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.operators.frames import task_count, rebatch_by_group
from gaugeline.operators.ordering import with_position
from gaugeline.schemas import SERIES_KEY

ROWS_PER_BLOCK = 20_000

# Processing this many readings takes a few seconds.
ROWS_PER_TASK = 150_000

# Number of readings on each side of a candidate. Windows are truncated at series boundaries and known steps.
WINDOW_ROWS = (6, 12, 32, 96, 320, 1024)

# A level must persist for this many readings, otherwise it is treated as a spike.
MIN_PERSISTENCE_ROWS = 3
SPIKE_THRESHOLD_SIGMAS = 5

# Maximum ratio of residual variance to the noise variance between neighbours, before allowing for sampling error.
MAX_MISFIT = 1.3

_BLOCK_KEY = [*SERIES_KEY, "block_no"]
_STEP_COLUMN_TYPES = {"micros": "bigint", "previous_micros": "bigint"} | dict.fromkeys(
    ["level_before", "step_size", "step_to_scatter", "significance"], "double"
)


def _split_into_overlapping_blocks(readings: DataFrame, margin: int) -> DataFrame:
    """Split each series into blocks that extend `margin` readings into the adjacent blocks."""
    bounds = (
        f"least(greatest(position + {offset}, 0), group_size) div {ROWS_PER_BLOCK}"
        for offset in (-margin, margin)
    )
    indexed = with_position(readings, SERIES_KEY, ["micros"])
    return indexed.withColumn("block_no", F.explode(F.sequence(*map(F.expr, bounds))))


def _estimate_noise(time: np.ndarray, values: np.ndarray) -> float:
    """Estimate the noise sigma from residuals of linear interpolation between neighbours. Robust to steps and spikes."""
    weight = (time[1:-1] - time[:-2]) / (time[2:] - time[:-2])
    residuals = values[1:-1] - (1 - weight) * values[:-2] - weight * values[2:]
    # 75% of a normal distribution lies within 1.15 standard deviations of the mean.
    return max(
        np.quantile(
            np.abs(residuals) / np.sqrt(1 + weight**2 + (1 - weight) ** 2), 0.75
        )
        / 1.15,
        1e-9,
    )


def _replace_spikes(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, MIN_PERSISTENCE_ROWS - 1, "edge")
    medians = np.median(
        sliding_window_view(padded, 2 * MIN_PERSISTENCE_ROWS - 1), axis=1
    )
    return np.where(np.abs(values - medians) > SPIKE_THRESHOLD_SIGMAS, medians, values)


def _jump_scores(
    sums: np.ndarray, starts: np.ndarray, places: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the absolute z-score of the jump at each index in `places`, given prefix sums of t, v, t * t and t * v."""
    sizes = np.array([places - starts, stops - places])
    t, v, tt, tv = np.stack(
        [sums[:, places] - sums[:, starts], sums[:, stops] - sums[:, places]], axis=1
    )
    time_sum_sq = np.maximum((tt - t * t / sizes).sum(axis=0), 1)
    (time_delta,), (value_delta,) = np.diff(t / sizes, axis=0), np.diff(
        v / sizes, axis=0
    )
    jump = value_delta - time_delta * (tv - t * v / sizes).sum(axis=0) / time_sum_sq
    return np.abs(
        jump / np.sqrt((1 / sizes).sum(axis=0) + time_delta**2 / time_sum_sq)
    ).astype(float)


def _fit_step(
    time: np.ndarray, values: np.ndarray, index: int, degree: int
) -> tuple[float, float, float]:
    """Fit a polynomial with a step at `index` and return (level before, step size, significance).

    Significance is the absolute step size in standard errors, or 0 if the fit is poor.
    """
    poly_basis = np.vander(
        (time - time[index]) / np.ptp(time), degree + 1, increasing=True
    )
    design = np.column_stack([poly_basis, np.arange(len(time)) >= index])
    design_pinv = np.linalg.pinv(design)
    dof = len(time) - design.shape[1]
    level, *_, jump = coefficients = design_pinv @ (values - values[index])
    variance = np.sum((values - values[index] - design @ coefficients) ** 2) / dof
    good_fit = variance <= MAX_MISFIT * (1 + 3 * np.sqrt(2 / dof)) + 1e-3 * jump**2
    return (
        values[index] + level,
        jump,
        good_fit * abs(jump) / np.sqrt(max(variance, 1) * np.sum(design_pinv[-1] ** 2)),
    )


def _detect_steps_in_block(
    micros: np.ndarray, values: np.ndarray, min_significance: float, min_size: float
) -> list[tuple]:
    """Return (index, level before, size, size-to-noise ratio, significance) for each step in a block."""
    # Scale and clip before squaring so that extreme spikes cannot cause overflow.
    magnitudes = np.sort(np.abs(values))
    scale = magnitudes[len(values) * 3 // 4] or magnitudes[-MIN_PERSISTENCE_ROWS] or 1.0
    with np.errstate(over="ignore"):
        values = np.clip(values / scale, -1e100, 1e100)
    time = (micros - micros[0]).astype(float)
    sigma = _estimate_noise(time, values)
    values, time_ld = _replace_spikes(values / sigma), time.astype(np.longdouble)
    centred = values - np.median(values)
    sums = np.pad(
        np.cumsum([time_ld, centred, time_ld**2, time_ld * centred], axis=1),
        [(0, 0), (1, 0)],
    )

    @cache
    def fit_window(
        start: int, index: int, stop: int, degree: int
    ) -> tuple[float, float, float]:
        return _fit_step(time[start:stop], values[start:stop], index - start, degree)

    def fit_candidate(
        start: int, index: int, stop: int, radius: int, degree: int
    ) -> tuple[float, float, float]:
        return fit_window(
            max(start, index - radius), index, min(stop, index + radius), degree
        )

    scores = np.zeros(len(values))

    def score_segment(
        start: int, stop: int, radius: int, new_split: int | None
    ) -> np.ndarray:
        """Score candidates between two split points. If `new_split` is set, recompute only the windows it affects."""
        low = start + MIN_PERSISTENCE_ROWS
        high = stop - MIN_PERSISTENCE_ROWS + 1
        bounds = (
            (low, high)
            if new_split is None
            else (max(low, new_split - radius), min(high, new_split + radius))
        )
        indices = np.arange(*bounds)
        scores[indices] = _jump_scores(
            sums,
            np.maximum(indices - radius, start),
            indices,
            np.minimum(indices + radius, stop),
        )
        return scores[low:high].copy()

    def find_splits(start: int, stop: int, radius: int) -> list[int]:
        """Find steps between two split points by binary segmentation, trying the highest scores first.

        Each window spans up to `radius` readings on either side of a candidate.
        """
        detected, pending = [], [(start, stop, None)]
        while pending:
            start, stop, new_split = pending.pop()
            candidates = score_segment(start, stop, radius, new_split)
            while (
                len(candidates)
                and candidates[best := int(candidates.argmax())] >= min_significance
            ):
                index = start + MIN_PERSISTENCE_ROWS + best
                _, jump, significance = fit_candidate(
                    start, index, stop, radius, degree=3
                )
                # The polynomial absorbs part of any step, leaving about 75% of its significance.
                if significance >= 0.7 * min_significance and abs(jump) >= min_size:
                    detected.append(index)
                    pending += [(start, index, index), (index, stop, index)]
                    break
                candidates[max(best - radius, 0) : best + radius + 1] = 0
        return detected

    splits = [0, len(values)]
    for radius, prev_radius in zip(WINDOW_ROWS, (0, *WINDOW_ROWS)):
        if prev_radius < len(values):
            splits = sorted(
                splits
                + [
                    i
                    for start, stop in pairwise(splits)
                    for i in find_splits(start, stop, radius)
                ]
            )
    steps = []
    for start, index, stop in zip(splits, splits[1:], splits[2:]):
        fits = (
            fit_candidate(start, index, stop, radius, degree)
            for radius in WINDOW_ROWS
            for degree in (1, 3)
        )
        level, jump, significance = max(fits, key=lambda fit: fit[2])
        if significance >= 0.7 * min_significance:
            steps.append(
                (
                    index,
                    level * sigma * scale,
                    jump * sigma * scale,
                    abs(jump),
                    significance,
                )
            )
    return steps


def _detect_steps_in_batches(min_significance: float, min_size: float, batches):
    for readings, offsets in rebatch_by_group(batches, _BLOCK_KEY):
        micros, values = readings["micros"].to_numpy(), readings["obs_value"].to_numpy()
        steps = [
            (start + index, *metrics)
            for start, stop in pairwise(offsets)
            if stop - start >= 2 * MIN_PERSISTENCE_ROWS
            for index, *metrics in _detect_steps_in_block(
                micros[start:stop], values[start:stop], min_significance, min_size
            )
        ]
        if steps:
            indices, *metrics = map(np.array, zip(*steps))
            keys = readings.select([*_BLOCK_KEY, "position"]).take(indices)
            columns = [*keys.columns, micros[indices], micros[indices - 1], *metrics]
            yield pa.record_batch(
                columns, names=[*keys.column_names, *_STEP_COLUMN_TYPES]
            )


def find_steps(
    observations: DataFrame, min_significance: float = 6.5, min_size: float = 1.5
) -> DataFrame:
    """Find steps of at least `min_size` times the series' noise sigma and `min_significance` standard errors.

    `step_time` is the timestamp of the first reading at the new level. Both levels are evaluated at that time.
    """
    readings = observations.filter(all_finite("obs_value"))
    readings = readings.selectExpr(
        *SERIES_KEY, "unix_micros(obs_time) AS micros", "obs_value"
    )
    blocks = _split_into_overlapping_blocks(readings, margin=max(WINDOW_ROWS))
    schema = dict.fromkeys([*_BLOCK_KEY, "position"], "bigint") | _STEP_COLUMN_TYPES
    return (
        blocks.repartition(task_count(observations, ROWS_PER_TASK), *_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "position")
        .mapInArrow(
            partial(_detect_steps_in_batches, min_significance, min_size),
            ", ".join(map(" ".join, schema.items())),
        )
        .filter(f"block_no = position div {ROWS_PER_BLOCK}")
        .selectExpr(
            *SERIES_KEY,
            "timestamp_micros(micros) AS step_time",
            "timestamp_micros(previous_micros) AS previous_time",
            "level_before",
            "level_before + step_size AS level_after",
            "step_size",
            "step_to_scatter",
            "significance",
        )
    )
