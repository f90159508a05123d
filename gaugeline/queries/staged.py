"""Queries that validate staged rows and merge them into the store."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics.traffic import estimate_cardinalities, summarise_arrival_lag
from gaugeline.operators import constraints, deliveries
from gaugeline.operators.sites import allocate_site_keys
from gaugeline.plans.catalog_load import extend_catalog
from gaugeline.plans.maintenance import delete_scopes
from gaugeline.plans.staged import append_staged, sync_staged, upsert_staged
from gaugeline.queries.data_folder import staged_rows, read_snapshot, open_scratch_store
from gaugeline.sources.tables import write_table
from gaugeline.workspace import new_folder


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column for nulls, empty IDs and non-finite numbers."""
    return constraints.profile_columns(staged_rows(spark, data_dir))


def resolve_keys_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery's four surrogate keys as a sync would, and report the first failed lookup."""
    snapshot = read_snapshot(spark, data_dir)
    return deliveries.resolve_delivery_keys(
        staged_rows(spark, data_dir), snapshot.sites, snapshot.catalog
    )


def resolve_keys_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct staged rows with their surrogate keys, dropping rows with an unknown ID."""
    snapshot = read_snapshot(spark, data_dir)
    return deliveries.resolve_staged_keys(
        staged_rows(spark, data_dir), snapshot.sites, snapshot.catalog
    ).distinct()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged observation keys that are duplicated or already exist in the store."""
    snapshot = read_snapshot(spark, data_dir)
    resolved = deliveries.resolve_staged_keys(
        staged_rows(spark, data_dir), snapshot.sites, snapshot.catalog
    )
    return constraints.find_insert_conflicts(resolved, snapshot.observations)


def assign_site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site's surrogate key, allocating new keys for sites that appear only in staged rows."""
    return allocate_site_keys(
        read_snapshot(spark, data_dir).sites, staged_rows(spark, data_dir)
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after adding every staged type, method, type-method pair, system and sample."""
    return extend_catalog(
        open_scratch_store(spark, data_dir), staged_rows(spark, data_dir)
    )


def last_writer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each staged observation with its version count."""
    return deliveries.get_latest_versions(staged_rows(spark, data_dir))


def apply_sync_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce staged rows to whole seconds and six decimal places, flagging those that lose precision."""
    return deliveries.detect_precision_loss(staged_rows(spark, data_dir))


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows and return the resulting observations."""
    store = open_scratch_store(spark, data_dir)
    upsert_staged(store, staged_rows(spark, data_dir))
    return store.snapshot().observations


def sync_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations after overwriting each delivered (site, type) with its latest valid delivery."""
    store = open_scratch_store(spark, data_dir)
    sync_staged(store, staged_rows(spark, data_dir))
    return store.snapshot().observations


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged rows without overwriting, and report the outcome for each delivery and series."""
    return append_staged(
        open_scratch_store(spark, data_dir), staged_rows(spark, data_dir)
    )


def delete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the observations for every (site, type) in the staged rows and return those that remain."""
    store = open_scratch_store(spark, data_dir)
    delete_scopes(store, staged_rows(spark, data_dir))
    return store.snapshot().observations


def observation_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed for an upsert: each insert and update with its old and new values."""
    snapshot = read_snapshot(spark, data_dir)
    feed = deliveries.build_change_feed(
        staged_rows(spark, data_dir),
        snapshot.observations,
        snapshot.sites,
        snapshot.catalog,
    )
    return write_table(feed, new_folder(spark, "change-feed"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival lag and count future-dated measurements per type and day."""
    return summarise_arrival_lag(staged_rows(spark, data_dir))


def approx_delivery_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of staged series and observations, per type and day and across all days."""
    return estimate_cardinalities(staged_rows(spark, data_dir))
