"""Compute and incrementally refresh monthly summaries of each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite
from gaugeline.functions.times import utc_date
from gaugeline.operators.frames import union_all
from gaugeline.operators.merge import Changes, delete_scopes
from gaugeline.operators.ordering import median_by_position, with_position
from gaugeline.schemas import OBSERVATION_KEY, SERIES_KEY
from gaugeline.workspace import materialize

MONTH_KEY = [*SERIES_KEY, "obs_month"]


def _with_month(observations: DataFrame) -> DataFrame:
    return observations.withColumn("obs_month", F.trunc(utc_date("obs_time"), "month"))


def summarise_months(observations: DataFrame) -> DataFrame:
    """Return the count, minimum, exact median and maximum of the finite values per series and UTC month."""
    values = _with_month(observations.filter(all_finite("obs_value"))).drop("obs_error")
    return (
        with_position(values, MONTH_KEY, ["obs_value", "obs_time"])
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("obs_value").alias("min_value"),
            median_by_position("obs_value").alias("median_value"),
            F.max("obs_value").alias("max_value"),
        )
    )


def refresh_months(
    summary: DataFrame, stored: DataFrame, changes: Changes
) -> DataFrame:
    """Incrementally update `summary` to reflect `changes` to the underlying `stored` rows.

    A correction can lower a maximum or shift a median, so affected months are recomputed from their rows.
    All other months are carried over unchanged.
    """
    if changes.cleared is not None:
        summary = delete_scopes(summary, changes.cleared)
        stored = delete_scopes(stored, changes.cleared)
    if changes.rows is None:
        return summary
    upserts = materialize(changes.rows)
    affected = materialize(_with_month(upserts).select(*MONTH_KEY).distinct())
    unchanged = (
        _with_month(stored)
        .join(affected, MONTH_KEY, "left_semi")
        .join(upserts, OBSERVATION_KEY, "left_anti")
    )
    merged = materialize(
        union_all(
            df.select(*OBSERVATION_KEY, "obs_value") for df in (unchanged, upserts)
        )
    )
    return summary.join(affected, MONTH_KEY, "left_anti").unionByName(
        summarise_months(merged)
    )
