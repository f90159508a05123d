"""Queries that analyse stored time series and compare staged rows against them."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics.gaps import find_gaps, with_staged_times
from gaugeline.analytics.inventory import summarise_series
from gaugeline.analytics.monthly import refresh_months, summarise_months
from gaugeline.analytics.outliers import clip_outliers
from gaugeline.analytics.screening import ScreeningModel
from gaugeline.analytics.steps import find_steps
from gaugeline.analytics.trends import fit_weighted_trends
from gaugeline.analytics.type_model import TypeModel
from gaugeline.operators.deliveries import resolve_staged_keys, plan_upsert
from gaugeline.operators.staging import clean_rows
from gaugeline.queries.data_folder import staged_rows, read_snapshot
from gaugeline.schemas import STAGED_KEY
from gaugeline.sources.tables import write_table
from gaugeline.workspace import new_folder


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored series: row count, time range, latest reading and number of series in its scope."""
    return summarise_series(read_snapshot(spark, data_dir).observations)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three typical sampling intervals and count the staged timestamps in each."""
    snapshot = read_snapshot(spark, data_dir)
    staged = resolve_staged_keys(
        clean_rows(staged_rows(spark, data_dir)), snapshot.sites, snapshot.catalog
    )
    return with_staged_times(find_gaps(snapshot.observations), staged)


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store's monthly summary, then incrementally refresh the months affected by staged rows."""
    snapshot = read_snapshot(spark, data_dir)
    summary = write_table(
        summarise_months(snapshot.observations), new_folder(spark, "monthly")
    )
    changes = plan_upsert(
        staged_rows(spark, data_dir), snapshot.sites, snapshot.catalog
    )
    return write_table(
        refresh_months(summary, snapshot.observations, changes),
        new_folder(spark, "monthly"),
    )


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual rate of change of each series, weighting readings by their reported error."""
    return fit_weighted_trends(read_snapshot(spark, data_dir).observations)


def clip_series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers that passed validation but are rejected by iterative 3-sigma clipping."""
    return clip_outliers(read_snapshot(spark, data_dir).observations)


def detect_series_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect step changes in stored series, with the levels before and after. These require a full sync."""
    return find_steps(read_snapshot(spark, data_dir).observations)


def screen_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a screening model on the stored series, then flag anomalous staged values."""
    snapshot = read_snapshot(spark, data_dir)
    model = ScreeningModel.train(snapshot.observations).save(
        new_folder(spark, "screening-model")
    )
    screened = model.screen(
        resolve_staged_keys(
            staged_rows(spark, data_dir), snapshot.sites, snapshot.catalog
        ).distinct()
    )
    return screened.select(
        *STAGED_KEY, "obs_value", "expected_value", "low_value", "high_value", "flagged"
    )


def predict_delivery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a type classifier, then flag deliveries whose predicted type differs from the declared one."""
    snapshot = read_snapshot(spark, data_dir)
    model = TypeModel.train(snapshot.observations, snapshot.table("obs_types")).save(
        new_folder(spark, "type-model")
    )
    return model.check_deliveries(staged_rows(spark, data_dir))
