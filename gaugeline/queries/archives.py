"""Queries over the archive spool and its notification queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.analytics.inventory import find_same_second_duplicates
from gaugeline.analytics.traffic import reconcile_spool_with_queue
from gaugeline.operators.catalog import with_series_name
from gaugeline.plans.archives import load_spool, preview_archives
from gaugeline.plans.packing import archive_landing
from gaugeline.plans.worker import plan_poll_batch
from gaugeline.queries.data_folder import (
    landing_path,
    spool_path,
    read_snapshot,
    open_scratch_store,
)
from gaugeline.schemas import SERIES_KEY, SERIES_NAME, SYNC
from gaugeline.sources.queue import notifications
from gaugeline.sources.spool import read_spool, unpack_archives
from gaugeline.sources.store import Snapshot
from gaugeline.sources.tables import read_table
from gaugeline.workspace import new_folder


def _snapshot_after_load(spark: SparkSession, data_dir: str) -> Snapshot:
    store = open_scratch_store(spark, data_dir)
    load_spool(store, spool_path(data_dir))
    return store.snapshot()


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all archives, plus one row for each unreadable or empty archive."""
    return unpack_archives(read_spool(spark, spool_path(data_dir)))


def pack_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each landing folder into a sync-mode archive, then read the archives back and list their members."""
    spool = new_folder(spark, "spool")
    keys = archive_landing(spark, landing_path(data_dir), spool, SYNC)
    members = unpack_archives(read_spool(spark, spool)).withColumn(
        "sha256", F.sha2("file_text", 256)
    )
    return members.join(keys, "object_key").select(
        "batch_dir", "file_name", "object_key", "size_bytes", "sha256"
    )


def load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations after loading all archives in upload order, each upserted or synced based on its name."""
    return _snapshot_after_load(spark, data_dir).named_observations


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's load mode, outcome, first error and number of rows not superseded by later archives."""
    report = preview_archives(
        read_spool(spark, spool_path(data_dir)), read_snapshot(spark, data_dir).catalog
    )
    return report.drop("bucket_name", "message")


def find_same_second_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives and find readings stored twice in the same second, once by a sync and once by an upsert."""
    snapshot = _snapshot_after_load(spark, data_dir)
    duplicates = find_same_second_duplicates(snapshot.observations)
    return with_series_name(duplicates, snapshot.sites, snapshot.catalog).select(
        *SERIES_NAME, *duplicates.drop(*SERIES_KEY).columns
    )


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives referenced in queue responses, each with its path and load mode."""
    return notifications(read_table(spark, data_dir, "queue_polls")).drop("received_at")


def queue_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker's outcome for each poll and whether its message is acknowledged."""
    polls = read_table(spark, data_dir, "queue_polls")
    poll_batch = plan_poll_batch(
        polls, spool_path(data_dir), read_snapshot(spark, data_dir).catalog
    )
    return poll_batch.outcomes().select(
        "poll_id", "outcome", "object_key", "acknowledged"
    )


def reconcile_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives with no queue notification, and notifications that reference missing objects."""
    queue_notifications = notifications(read_table(spark, data_dir, "queue_polls"))
    return reconcile_spool_with_queue(
        read_spool(spark, spool_path(data_dir)), queue_notifications
    )
