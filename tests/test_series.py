import math
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.analytics import outliers, steps
from gaugeline.analytics.gaps import find_gaps, with_staged_times
from gaugeline.analytics.monthly import refresh_months, summarise_months
from gaugeline.analytics.screening import ScreeningModel
from gaugeline.analytics.steps import find_steps
from gaugeline.analytics.trends import fit_weighted_trends
from gaugeline.analytics.type_model import TypeModel
from gaugeline.operators.deliveries import plan_sync
from gaugeline.operators.merge import apply_changes
from gaugeline.queries import series
from gaugeline.queries.data_folder import staged_rows, read_snapshot
from gaugeline.schemas import SERIES_IDS, SERIES_KEY
from tests.support.deliveries import day
from tests.support.tables import (
    assert_rows,
    create_dataframe,
    rows_of,
    write_data_folder,
)


def group_by_series(rows):
    """Group (time, value, error) tuples by series key in time order, skipping non-finite values."""
    readings = defaultdict(list)
    for *key, time, value, error in sorted(rows, key=lambda row: row[4]):
        if math.isfinite(value):
            readings[tuple(key)].append((time, value, error))
    return readings


def build_hourly_rows(site, values, error=1.0):
    return [
        (site, 1, 1, 1, day(1, hours=n), float(value), error)
        for n, value in enumerate(values)
    ]


def clip_outliers_reference(rows):
    for key, inliers in group_by_series(rows).items():
        for pass_no in count(1) if len(inliers) >= 20 else ():
            days = np.array(
                [
                    (time - inliers[0][0]).total_seconds() / 86_400
                    for time, _, _ in inliers
                ]
            )
            values = np.array([value for _, value, _ in inliers])
            values /= abs(values).max() or 1
            residuals = values - np.polyval(np.polyfit(days, values, 1), days)
            rmse = np.sqrt(np.mean(residuals**2))
            outlier_mask = abs(residuals) > 3 * rmse
            if rmse <= 1e-9 * abs(values).max() or not outlier_mask.any():
                break
            yield from (
                (*key, *reading[:2], pass_no)
                for reading, is_outlier in zip(inliers, outlier_mask)
                if is_outlier
            )
            inliers = [
                reading
                for reading, is_outlier in zip(inliers, outlier_mask)
                if not is_outlier
            ]


@pytest.mark.parametrize(
    "rows_in_task", [0, 100, 10_000], ids=["by aggregation", "both ways", "in tasks"]
)
def test_clip_outliers_matches_reference_on_edge_cases(
    spark, monkeypatch, settings, rows_in_task
):
    monkeypatch.setattr(outliers, "MAX_ROWS_IN_TASK", rows_in_task)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    rng = np.random.default_rng(0)
    ramp = np.arange(300.0)
    signals = [
        54_000 + 0.1 * ramp + rng.standard_t(2, 300),
        1e-9 * rng.standard_t(3, 80),
        np.where(ramp == 40, 1e12, 0.1 * ramp),
        np.where(ramp % 50 == 7, 10 ** (ramp / 50), 0),
        np.where(ramp == 7, 1e160, rng.standard_t(2, 300)),
        np.where(ramp % 100 == 9, -1.7e308, 0),
        1e-200 * rng.standard_t(2, 90),
        [3.3] * 40,
        [0] * 40,
        [1, 2] * 9 + [500],
        [1, 2] * 9 + [500, 1, math.nan, math.inf],
    ]
    rows = [
        row
        for site, values in enumerate(signals)
        for row in build_hourly_rows(site, values)
    ]
    assert_rows(
        outliers.clip_outliers(create_dataframe(spark, rows, "observations")),
        clip_outliers_reference(rows),
    )


def fit_exact_trend(readings):
    """Fit a weighted least-squares line in rational arithmetic, with time relative to the last reading."""
    year = day(366.25) - day(1)
    points = [
        (Fraction((t - readings[-1][0]) / year), Fraction(v), Fraction(1 / e) ** 2)
        for t, v, e in readings
    ]
    total_weight = sum(w for _, _, w in points)
    mean_t = sum(w * t for t, _, w in points) / total_weight
    mean_v = sum(w * v for _, v, w in points) / total_weight
    sum_squares_t = sum(w * t * t for t, _, w in points) - total_weight * mean_t**2
    slope = (
        sum(w * t * v for t, v, w in points) - total_weight * mean_t * mean_v
    ) / sum_squares_t
    return (
        len(points),
        float(slope),
        1 / math.sqrt(sum_squares_t),
        float(mean_v - slope * mean_t),
    )


def assert_trends(result_df, rows):
    valid_series = group_by_series(row for row in rows if 0 < row[6] < math.inf)
    expected = {
        key: fit_exact_trend(readings)
        for key, readings in valid_series.items()
        if len(readings) >= 10
    }
    actual = {row[:4]: row[4:] for row in rows_of(result_df)}
    assert actual.keys() == expected.keys()
    for key, expected_fit in expected.items():
        assert actual[key] == pytest.approx(expected_fit, rel=1e-8, abs=0)


def test_trends_are_numerically_stable_with_large_offsets_and_uneven_weights(spark):
    rng = np.random.default_rng(0)
    rows = (
        build_hourly_rows(1, 1e9 + rng.normal(0, 1e-3, 50))
        + build_hourly_rows(2, rng.normal(0, 1, 30))
        + build_hourly_rows(3, range(9))
    )
    rows += [(2, 1, 1, 1, day(400), 5.0, 1e-9), (3, 1, 1, 1, day(400), 5.0, 0.0)]
    assert_trends(
        fit_weighted_trends(create_dataframe(spark, rows, "observations")), rows
    )


def test_detects_late_and_small_steps_and_ignores_gap_in_trend(spark, tmp_path):
    rng, n = np.random.default_rng(1), np.arange(2000)
    signals = [
        100 * (n >= 1990),
        2.5 * (n >= 1000),
        40 * (n[:15] >= 4),
        0.5 * np.arange(4000),
        1e160 * (n == 50),
    ]
    rows = [
        row
        for site, signal in enumerate(signals)
        for row in build_hourly_rows(site, signal + rng.normal(0, 1, len(signal)))
    ]
    rows = [row for row in rows if row[0] != 3 or not day(30) < row[4] < day(130)]
    steps_df = series.detect_series_steps(
        spark, write_data_folder(tmp_path, {"observations": rows})
    )
    sites, times, sizes = zip(
        *sorted(rows_of(steps_df.select("site_pk", "step_time", "step_size")))
    )
    assert sites == (0, 1, 2)
    assert [(time - day(1)).total_seconds() / 3600 for time in times] == pytest.approx(
        [1990, 1000, 4], abs=2
    )
    assert sizes == pytest.approx([100, 2.5, 40], rel=0.1)


def test_step_detection_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(steps, "ROWS_PER_TASK", 200)
    rows = [
        row
        for site in range(60)
        for row in build_hourly_rows(site, [2] * 20 + [3] * 20)
    ]
    actual = rows_of(
        find_steps(create_dataframe(spark, rows, "observations")).selectExpr(
            "site_pk", "spark_partition_id()"
        )
    )
    sites, partition_ids = zip(*sorted(actual))
    assert sites == tuple(range(60))
    assert max(map(partition_ids.count, partition_ids)) <= 12


def test_detecting_a_step_does_not_rescore_entire_block(monkeypatch):
    scored_counts = []
    original_jump_scores = steps._jump_scores

    def jump_scores_spy(sums, starts, positions, stops):
        scored_counts.append(len(positions))
        return original_jump_scores(sums, starts, positions, stops)

    monkeypatch.setattr(steps, "_jump_scores", jump_scores_spy)
    n = np.arange(5000)
    step_signal = np.cumsum((n % 50 == 0) * (30 + n / 10)) + np.random.default_rng(
        0
    ).normal(0, 1, len(n))
    assert [
        position
        for position, *_ in steps._detect_steps_in_block(
            n * 60_000_000, step_signal, 6.5, 1.5
        )
    ] == list(n[50::50])
    assert sum(scored_counts) < 2 * len(steps.WINDOW_ROWS) * len(n)


def test_counts_only_staged_times_strictly_inside_gap(spark):
    stored_rows = [(1, 1, 1, 1, day(n), 1.0, 1.0) for n in (1, 2, 3, 4, 5, 8, 12, 20)]
    incoming_rows = [
        (1, 1, 1, 1, day(n), 1.0, 1.0) for n in (6, 8, 9, 9, 11, 12, 20, 25)
    ] + [(2, 1, 1, 1, day(15), 1.0, 1.0)]
    gaps_df = find_gaps(create_dataframe(spark, stored_rows, "observations"))
    gaps_df = with_staged_times(
        gaps_df, create_dataframe(spark, incoming_rows, "observations")
    )
    assert_rows(
        gaps_df.select("gap_start", "gap_end", "staged_times"),
        [(day(8), day(12), 2), (day(12), day(20), 0)],
    )


def test_incremental_monthly_refresh_after_sync_matches_full_recompute(
    spark, awkward_dir
):
    snapshot = read_snapshot(spark, awkward_dir)
    changes = plan_sync(
        staged_rows(spark, awkward_dir), snapshot.sites, snapshot.catalog
    ).changes
    refreshed_df = refresh_months(
        summarise_months(snapshot.observations), snapshot.observations, changes
    )
    assert_rows(
        refreshed_df,
        rows_of(summarise_months(apply_changes(snapshot.observations, changes))),
    )


def test_screening_accepts_held_out_readings_and_flags_wrong_units(
    spark, sample_dir, tmp_path
):
    observations_df = read_snapshot(spark, sample_dir).observations
    is_held_out = F.expr("pmod(xxhash64(site_pk, obs_time), 5) = 0")
    ScreeningModel.train(observations_df.filter(~is_held_out)).save(
        str(tmp_path / "model")
    )
    model = ScreeningModel.load(spark, str(tmp_path / "model"))
    held_out_df = observations_df.filter(is_held_out)
    flagged_rate, model_error, baseline_error = (
        model.screen(held_out_df)
        .join(model.series, SERIES_KEY)
        .selectExpr(
            "avg(int(flagged))",
            "median(abs(obs_value - expected_value) / unit / deviation)",
            "median(abs(obs_value / unit - mean_value) / deviation)",
        )
        .first()
    )
    assert flagged_rate < 0.02
    assert model_error < 0.8 * baseline_error
    wrong_unit_df = model.screen(
        held_out_df.withColumn("obs_value", F.col("obs_value") * 1000)
    )
    assert wrong_unit_df.selectExpr("avg(int(flagged))").first()[0] > 0.97


@pytest.mark.parametrize("spike", [1e160, 1.7e308])
def test_screening_bounds_stay_finite_with_extreme_outlier(spark, spike):
    model = ScreeningModel.train(
        create_dataframe(
            spark,
            build_hourly_rows(1, [1, 2] * 30 + [spike] + [1, 2] * 30),
            "observations",
        )
    )
    screened_df = model.screen(
        create_dataframe(spark, build_hourly_rows(1, [1.5]), "observations")
    )
    ((*bounds, flagged),) = rows_of(
        screened_df.select("low_value", "expected_value", "high_value", "flagged")
    )
    assert all(map(math.isfinite, bounds)) and bounds == sorted(bounds) and not flagged


def test_type_model_predicts_types_for_held_out_sites(spark, sample_dir, tmp_path):
    snapshot = read_snapshot(spark, sample_dir)
    types_df = snapshot.table("obs_types")
    is_held_out = F.expr("pmod(xxhash64(site_pk), 4) = 0")
    TypeModel.train(snapshot.observations.filter(~is_held_out), types_df).save(
        str(tmp_path / "model")
    )
    model = TypeModel.load(spark, str(tmp_path / "model"))
    predictions_df = model.predict(
        snapshot.observations.filter(is_held_out), SERIES_KEY
    )
    assert (
        predictions_df.join(types_df, "type_pk")
        .selectExpr("avg(int(predicted_type = type_id))")
        .first()[0]
        > 0.75
    )


def test_delivery_predictions_mostly_match_declared_type_and_ignore_ids(
    spark, sample_dir
):
    snapshot = read_snapshot(spark, sample_dir)
    staged_df = staged_rows(spark, sample_dir)
    model = TypeModel.train(snapshot.observations, snapshot.table("obs_types"))
    check_results = rows_of(model.check_deliveries(staged_df))
    assert statistics.mean(row[3] for row in check_results) < 0.25
    renamed_results_df = model.check_deliveries(
        staged_df.withColumns({name: F.concat(name, F.lit("x")) for name in SERIES_IDS})
    )
    assert_rows(
        renamed_results_df.select("delivery_id", "predicted_type"),
        [(row[0], row[2]) for row in check_results],
    )
