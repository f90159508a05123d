"""Delivery metrics: arrival lag, cardinality estimates and reconciliation with queue notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import seconds_between, utc_date
from gaugeline.operators.ordering import median_by_position, with_position
from gaugeline.operators.staging import clean_rows
from gaugeline.schemas import SERIES_IDS, STAGED_KEY
from gaugeline.sources.spool import OBJECT_KEY
from gaugeline.workspace import materialize

LATE_AFTER_SECONDS = 30 * 86_400

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def summarise_arrival_lag(staged: DataFrame) -> DataFrame:
    """Summarise the arrival lag of clean rows per type and arrival date. Negative lag indicates a fast source clock."""
    group_cols = ["type_id", "received_day"]
    lags = clean_rows(staged).select(
        *STAGED_KEY,
        "type_id",
        utc_date("received_at").alias("received_day"),
        seconds_between("obs_time", "received_at").alias("lag"),
    )
    return (
        with_position(materialize(lags.distinct()), group_cols, ["lag", *STAGED_KEY])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(lag < 0) AS future_rows"),
            F.expr(f"count_if(lag > {LATE_AFTER_SECONDS}) AS late_rows"),
            median_by_position("lag").alias("median_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def estimate_cardinalities(staged: DataFrame) -> DataFrame:
    """Count clean rows and estimate distinct series and keys per type, for each arrival date and overall (`all`).

    Daily HyperLogLog sketches are built in a single pass, then merged for the `all` period.
    """
    hashed = clean_rows(staged).select(
        *STAGED_KEY,
        "type_id",
        utc_date("received_at").alias("day"),
        F.xxhash64(*SERIES_IDS).alias("series"),
        F.xxhash64(*SERIES_IDS, "obs_time").alias("keys"),
    )
    sketch_cols = ["series", "keys"]
    daily = (
        hashed.distinct()
        .groupBy("type_id", "day")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(name, SKETCH_LOG_SIZE).alias(name)
                for name in sketch_cols
            ),
        )
    )
    return (
        daily.withColumn("period", F.expr("explode(array(string(day), 'all'))"))
        .groupBy("type_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in sketch_cols
            ),
        )
    )


def reconcile_spool_with_queue(
    archives: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return a reconciliation `status` for every object in the spool or in a queue notification.

    The status is `no_archive` (missing from the spool), `unannounced` (no notification), `overlooked` (only
    referenced in messages or records that the worker does not read) or `announced`.
    """
    notification_stats = notifications.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("notifications"),
        F.min("received_at").alias("first_received_at"),
        F.expr("bool_or(message_no = 1 AND record_no = 1) AS is_seen"),
    )
    return (
        archives.select(*OBJECT_KEY, "uploaded_at")
        .join(notification_stats, OBJECT_KEY, "full")
        .selectExpr(
            *OBJECT_KEY,
            """CASE WHEN uploaded_at IS NULL THEN 'no_archive'
                WHEN notifications IS NULL THEN 'unannounced'
                WHEN NOT is_seen THEN 'overlooked'
                ELSE 'announced' END AS status""",
            "coalesce(notifications, 0) AS notifications",
            "first_received_at",
            "uploaded_at",
        )
    )
