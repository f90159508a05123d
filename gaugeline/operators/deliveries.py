"""Plan changes to the observation table from staged deliveries. Recency is ordered by `delivery_id`, then `row_no`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import (
    Catalog,
    resolve_keys_for_upsert,
    resolve_keys_for_sync,
    with_site_key,
)
from gaugeline.operators.frames import union_all
from gaugeline.operators.merge import Changes, filter_by_keys
from gaugeline.operators.ordering import latest_per_key, with_previous
from gaugeline.operators.staging import (
    clean_rows,
    is_clean,
    with_sample_defaults,
    with_sync_precision,
)
from gaugeline.schemas import (
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    READING_COLUMNS,
    SCOPE_KEY,
    SERIES_IDS,
    SERIES_KEY,
    STAGED_KEY,
)
from gaugeline.workspace import materialize


def resolve_staged_keys(
    staged: DataFrame, sites: DataFrame, catalog: Catalog, *extra_columns: str
) -> DataFrame:
    """Resolve staged IDs to surrogate keys, keeping `extra_columns`. Drops unknown IDs but does not deduplicate."""
    resolved = resolve_keys_for_upsert(with_sample_defaults(staged), sites, catalog)
    return resolved.select(*STAGED_KEY, *OBSERVATION_COLUMNS, *extra_columns)


def resolve_delivery_keys(
    staged: DataFrame, sites: DataFrame, catalog: Catalog
) -> DataFrame:
    """Resolve the keys of each delivery's first row using sync rules, reporting the first failed lookup in `code`."""
    first_per_series = staged.groupBy("delivery_id", *SERIES_IDS).agg(
        F.min("row_no").alias("row_no")
    )
    first_per_delivery = first_per_series.groupBy("delivery_id").agg(
        F.min_by(F.struct(*SERIES_IDS), "row_no").alias("ids")
    )
    resolved = resolve_keys_for_sync(
        with_sample_defaults(first_per_delivery.select("delivery_id", "ids.*")),
        sites,
        catalog,
    )
    return resolved.select("delivery_id", *SERIES_KEY, "code")


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest clean version of each observation by natural key, with its `versions` count."""
    deduplicated = (
        clean_rows(staged).select(*SERIES_IDS, *READING_COLUMNS, *STAGED_KEY).distinct()
    )
    return latest_per_key(
        deduplicated,
        ["obs_time", *SERIES_IDS],
        STAGED_KEY,
        F.count("*").alias("versions"),
    )


def detect_precision_loss(staged: DataFrame) -> DataFrame:
    """Return clean rows at sync precision, flagging any resulting change to the timestamp or measurements."""
    with_originals = (
        clean_rows(staged)
        .select(*STAGED_KEY, *READING_COLUMNS)
        .distinct()
        .withColumn("sent", F.struct(*READING_COLUMNS))
    )
    return with_sync_precision(with_originals).selectExpr(
        *STAGED_KEY,
        *READING_COLUMNS,
        "obs_time != sent.obs_time AS time_changed",
        "obs_value != sent.obs_value OR obs_error != sent.obs_error AS number_changed",
    )


def plan_upsert(staged: DataFrame, sites: DataFrame, catalog: Catalog) -> Changes:
    """Plan an upsert of the latest clean row for each key. Rows with unknown IDs are ignored."""
    resolved = resolve_staged_keys(clean_rows(staged), sites, catalog)
    return Changes(
        rows=latest_per_key(resolved, OBSERVATION_KEY, STAGED_KEY).drop(*STAGED_KEY)
    )


@dataclass(frozen=True)
class SyncResult:
    """The `changes` of a sync, and the `rejected` deliveries as (delivery_id, row_no, reason)."""

    changes: Changes
    rejected: DataFrame


def plan_sync(staged: DataFrame, sites: DataFrame, catalog: Catalog) -> SyncResult:
    """Plan a sync in which the latest valid delivery for each site and type replaces all their stored rows.

    A delivery is rejected entirely, and deletes nothing, if any row is not clean, fails a lookup, or has the same
    series and timestamp (to the second) as another of its rows.
    """
    resolved = resolve_keys_for_sync(with_sample_defaults(staged), sites, catalog)
    validated = resolved.withColumn(
        "code", F.when(is_clean(), F.col("code")).otherwise("incomplete_row")
    )
    # Exact duplicates share a row number, so grouping by second deduplicates and detects key collisions in one step.
    deduplicated = materialize(
        with_sync_precision(validated)
        .groupBy("delivery_id", *OBSERVATION_KEY, "code")
        .agg(
            *(F.max(name).alias(name) for name in ["row_no", *MEASUREMENT_COLUMNS]),
            F.min("row_no").alias("first_row_no"),
        )
        .selectExpr(
            *STAGED_KEY,
            *OBSERVATION_COLUMNS,
            "CASE WHEN code != 'ok' THEN code WHEN row_no != first_row_no THEN 'duplicate_key' END AS reason",
        )
    )
    invalid_rows = deduplicated.filter("reason IS NOT NULL")
    rejected = invalid_rows.groupBy("delivery_id").agg(
        F.min(F.struct("row_no", "reason")).alias("first")
    )
    latest_deliveries = materialize(
        deduplicated.select(*SCOPE_KEY, "delivery_id")
        .distinct()
        .join(rejected, "delivery_id", "left_anti")
        .groupBy(*SCOPE_KEY)
        .agg(F.max("delivery_id").alias("delivery_id"))
    )
    replacement_rows = deduplicated.join(
        latest_deliveries, [*SCOPE_KEY, "delivery_id"], "left_semi"
    )
    changes = Changes(
        replacement_rows.select(*OBSERVATION_COLUMNS),
        latest_deliveries.select(*SCOPE_KEY),
        overwrites=False,
    )
    return SyncResult(changes, rejected.select("delivery_id", "first.*"))


def resolve_scope_keys(df: DataFrame, sites: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve the distinct (site_id, type_id) pairs in `df` to surrogate keys, dropping unknown IDs."""
    pairs = df.select("site_id", "type_id").distinct()
    return with_site_key(
        catalog.join(pairs, catalog.type_keys, ["type_id"]), sites
    ).select(*SCOPE_KEY)


def build_change_feed(
    staged: DataFrame, stored: DataFrame, sites: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return every `insert` and `update` that a row-by-row upsert of `staged` would make, with the previous values."""
    incoming = materialize(
        resolve_staged_keys(clean_rows(staged), sites, catalog).distinct()
    )
    # A stored row has a null `delivery_id`, so it sorts as the first version of its key.
    versions = union_all([incoming, materialize(filter_by_keys(stored, incoming))])
    return (
        with_previous(versions, OBSERVATION_KEY, STAGED_KEY, MEASUREMENT_COLUMNS)
        .filter(
            "delivery_id IS NOT NULL AND NOT previous <=> struct(obs_value, obs_error)"
        )
        .selectExpr(
            *STAGED_KEY,
            *OBSERVATION_COLUMNS,
            "IF(previous IS NULL, 'insert', 'update') AS change",
            "previous.obs_value AS old_value",
            "previous.obs_error AS old_error",
        )
    )
