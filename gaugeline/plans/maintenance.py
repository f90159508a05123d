"""Store maintenance: delete series and sites, merge sites, repartition, and audit constraints."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators import constraints
from gaugeline.operators.deliveries import resolve_scope_keys
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.merge import Changes
from gaugeline.operators.proximity import group_nearby_sites
from gaugeline.schemas import NATURAL_KEYS, PRIMARY_KEYS, SCOPE_KEY, STORE_SCHEMAS
from gaugeline.sources.store import Snapshot, Store
from gaugeline.sources.tables import write_table
from gaugeline.workspace import materialize, run_concurrently

TABLES_BY_SITE = ("sites", "observations", "visual_observations")


def delete_scopes(store: Store, scopes: DataFrame) -> None:
    """Delete all observations for each (`site_id`, `type_id`) in `scopes`, regardless of method and sample."""
    with store.revise() as revision:
        before = revision.before
        revision.change_observations(
            Changes(cleared=resolve_scope_keys(scopes, before.sites, before.catalog))
        )


def find_inactive_sites(snapshot: Snapshot, since: datetime) -> DataFrame:
    """Return the sites with no observations at or after `since`."""
    active = (
        snapshot.observations.filter(F.col("obs_time") >= since)
        .select("site_pk")
        .distinct()
    )
    return snapshot.sites.join(active, "site_pk", "left_anti")


def delete_sites(store: Store, sites: DataFrame) -> None:
    """Delete sites with their observations and images. `sites` needs a `site_pk` or `site_id` column."""
    with store.revise() as revision:
        before = revision.before
        keyed = (
            sites
            if "site_pk" in sites.columns
            else before.sites.join(sites, "site_id", "left_semi")
        )
        keys_to_delete = materialize(keyed.select("site_pk").distinct())

        def delete_from(table_name: str) -> None:
            revision.write(
                table_name,
                before.table(table_name).join(keys_to_delete, "site_pk", "left_anti"),
            )

        scopes = (
            before.observations.select(*SCOPE_KEY)
            .distinct()
            .join(keys_to_delete, "site_pk", "left_semi")
        )
        delete_observations = partial(
            revision.change_observations, Changes(cleared=scopes)
        )
        run_concurrently(
            store.spark,
            delete_observations,
            partial(delete_from, "sites"),
            partial(delete_from, "visual_observations"),
        )


def find_duplicate_sites(sites: DataFrame, radius_metres: float = 100.0) -> DataFrame:
    """Return (site_pk, site_id, survivor_pk, survivor_id) for each site that duplicates one with a lower key.

    Two sites are duplicates if they belong to the same proximity group and their IDs match, ignoring ASCII case
    and leading or trailing spaces.
    """
    normalised_id = F.translate(
        F.trim("site_id"), ascii_uppercase, ascii_lowercase
    ).alias("spelling")
    groups = group_nearby_sites(sites, radius_metres).drop("group_size")
    grouped = materialize(
        sites.select("site_pk", "site_id", normalised_id).join(groups, "site_pk")
    )
    dedup_key = ["group_pk", "spelling"]
    survivors = grouped.groupBy(*dedup_key).agg(
        F.min("site_pk").alias("survivor_pk"),
        F.min_by("site_id", "site_pk").alias("survivor_id"),
    )
    return (
        lookup_join(grouped, survivors, dedup_key)
        .filter("site_pk != survivor_pk")
        .drop(*dedup_key)
    )


def _remap_to_survivors(
    rows: DataFrame, merges: DataFrame, key: list[str]
) -> DataFrame:
    """Remap the rows of merged and surviving sites to the survivor's key, adding `former_site_pk` and `is_kept`."""
    key_map = merges.selectExpr(
        "explode(array(site_pk, survivor_pk)) AS former_site_pk",
        "survivor_pk AS site_pk",
    )
    remapped = lookup_join(
        rows.withColumnRenamed("site_pk", "former_site_pk"),
        key_map.distinct(),
        ["former_site_pk"],
    )
    min_site_keys = remapped.groupBy(*key).agg(F.min("former_site_pk").alias("lowest"))
    joined = lookup_join(remapped, min_site_keys, key)
    return materialize(
        joined.selectExpr(
            *rows.columns, "former_site_pk", "former_site_pk = lowest AS is_kept"
        )
    )


def merge_sites(store: Store, merges: DataFrame) -> DataFrame:
    """Merge each `site_pk` in `merges` into its `survivor_pk`, including observations and images. Returns `merges`.

    On a key conflict, the row with the lowest original site key is kept. The others are written to the
    `observations_set_aside` and `pictures_set_aside` reports.
    """
    with store.revise() as revision:
        before = revision.before
        merges, all_images = revision.write("merged_sites", merges), before.table(
            "visual_observations"
        )
        readings, images = run_concurrently(
            store.spark,
            partial(
                _remap_to_survivors,
                before.observations,
                merges,
                PRIMARY_KEYS["observations"],
            ),
            partial(
                _remap_to_survivors,
                all_images,
                merges,
                PRIMARY_KEYS["visual_observations"],
            ),
        )
        is_remapped = F.col("site_pk") != F.col("former_site_pk")
        old_scopes = (
            readings.filter(is_remapped)
            .selectExpr("former_site_pk AS site_pk", "type_pk")
            .distinct()
        )
        unaffected = all_images.join(
            images.selectExpr("former_site_pk AS site_pk").distinct(),
            "site_pk",
            "left_anti",
        )
        tables = {
            "sites": before.sites.join(merges, "site_pk", "left_anti"),
            "visual_observations": unaffected.unionByName(
                images.filter("is_kept").select(*unaffected.columns)
            ),
            "observations_set_aside": readings.filter("NOT is_kept").drop("is_kept"),
            "pictures_set_aside": images.filter("NOT is_kept").drop("is_kept"),
        }
        move_readings = partial(
            revision.change_observations,
            Changes(readings.filter(is_remapped & F.col("is_kept")), old_scopes),
        )
        run_concurrently(
            store.spark,
            move_readings,
            *(partial(revision.write, *table) for table in tables.items())
        )
    return merges


def count_rows_per_site(snapshot: Snapshot) -> DataFrame:
    """Return (table_name, site_pk, row_count) for the tables keyed by site."""
    return union_all(
        snapshot.table(name)
        .groupBy(F.lit(name).alias("table_name"), "site_pk")
        .agg(F.count("*").alias("row_count"))
        for name in TABLES_BY_SITE
    )


def repartition(store: Store) -> None:
    """Rewrite all observations with partitioning suited to their current size. Useful after substantial growth."""
    with store.revise() as revision:
        revision.write("observations", revision.before.observations)


def audit_nulls(snapshot: Snapshot) -> DataFrame:
    """Count nulls, empty strings and non-finite numbers in every store column. Only nulls violate a constraint."""
    return constraints.profile_tables(
        {name: snapshot.table(name) for name in STORE_SCHEMAS}
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame], orphans_path: str) -> DataFrame:
    """Write orphaned rows to `orphans_path`, and return counts for each foreign key."""
    values = materialize(constraints.foreign_key_values(tables))
    write_table(constraints.orphan_rows(tables, values), orphans_path)
    return constraints.summarise_foreign_keys(values)


def audit_unique_keys(snapshot: Snapshot) -> DataFrame:
    """Count duplicates for every primary and unique key in the store."""
    return union_all(
        constraints.count_duplicate_keys(snapshot.table(name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in [*PRIMARY_KEYS.items(), *NATURAL_KEYS.items()]
    )
