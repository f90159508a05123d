"""Extend the catalog with the types, methods, type/method pairs, systems and samples referenced by deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import PAIR_IDS, SAMPLE_IDS, Catalog, get_min_keys
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import with_global_row_number
from gaugeline.operators.sites import get_max_key
from gaugeline.operators.staging import with_sample_defaults
from gaugeline.sources.store import Revision, Store
from gaugeline.workspace import materialize, run_concurrently

ENTRY_KEY = ["kind", "entry_id", "parent_id"]


def _add_entries(
    revision: Revision,
    name: str,
    key_col: str,
    new_rows: DataFrame,
    *children: DataFrame,
) -> DataFrame:
    """Append new entries to a catalog table, with empty strings in their descriptive columns.

    New surrogate keys start above the highest key in the table or `children`, so orphaned rows never match them.
    """
    existing = revision.before.table(name)
    used_keys = union_all(table.select(key_col) for table in (existing, *children))
    keyed = with_global_row_number(
        new_rows, new_rows.columns, key_col, get_max_key(used_keys, key_col) + 1
    )
    defaults = {
        column: F.lit("") for column in existing.columns if column not in keyed.columns
    }
    return revision.write(name, existing.unionByName(keyed.withColumns(defaults)))


def _add_ids(
    revision: Revision, name: str, kind: str, source_ids: DataFrame, children: DataFrame
) -> DataFrame:
    """Append any missing IDs of the given kind to a catalog table."""
    id_col = f"{kind}_id"
    new_ids = (
        source_ids.select(id_col)
        .dropna()
        .distinct()
        .join(revision.before.table(name), id_col, "left_anti")
    )
    return _add_entries(revision, name, f"{kind}_pk", new_ids, children)


def _with_parent_key(df: DataFrame, parents: DataFrame, kind: str) -> DataFrame:
    return lookup_join(
        df, get_min_keys(parents, [f"{kind}_id"], f"{kind}_pk"), [f"{kind}_id"]
    ).drop(f"{kind}_id")


def extend_catalog(store: Store, df: DataFrame) -> DataFrame:
    """Insert missing catalog entries referenced by `type_id`, `method_id`, `sample_id` and `system_id` in `df`.

    Existing entries are never updated. Returns all entries in the resulting catalog, with an `is_new` flag.
    """
    with store.revise() as revision:
        before = revision.before.catalog
        source_ids = materialize(
            with_sample_defaults(df).select(*PAIR_IDS, *SAMPLE_IDS).distinct()
        )
        types, methods, systems = run_concurrently(
            store.spark,
            lambda: _add_ids(
                revision, "obs_types", "type", source_ids, before.type_methods
            ),
            lambda: _add_ids(
                revision, "obs_methods", "method", source_ids, before.type_methods
            ),
            lambda: _add_ids(
                revision, "sample_systems", "system", source_ids, before.obs_samples
            ),
        )
        new_pairs = (
            source_ids.select(*PAIR_IDS)
            .distinct()
            .join(before.allowed_pairs, PAIR_IDS, "left_anti")
        )
        new_pairs = _with_parent_key(
            _with_parent_key(new_pairs, types, "type"), methods, "method"
        )
        new_samples = (
            source_ids.select(*SAMPLE_IDS)
            .distinct()
            .join(before.sample_keys, SAMPLE_IDS, "left_anti")
        )
        new_samples = _with_parent_key(new_samples, systems, "system")
        pairs, samples = run_concurrently(
            store.spark,
            lambda: revision.write(
                "type_methods", before.type_methods.unionByName(new_pairs)
            ),
            lambda: _add_entries(revision, "obs_samples", "sample_pk", new_samples),
        )
        existing = catalog_entries(before).selectExpr(*ENTRY_KEY, "true AS was_known")
        entries = catalog_entries(
            Catalog(types, methods, pairs, systems, samples)
        ).join(existing, ENTRY_KEY, "left")
        entries = entries.selectExpr(
            *ENTRY_KEY, "was_known IS NULL AS is_new", "entry_pk"
        )
        report = revision.write("catalog_entries", entries)
    return report


def catalog_entries(catalog: Catalog) -> DataFrame:
    """Flatten the catalog into one DataFrame of (kind, entry_id, parent_id, entry_pk)."""
    entries_by_kind = [
        catalog.type_keys.selectExpr("'type'", "type_id", "''", "type_pk"),
        catalog.method_keys.selectExpr("'method'", "method_id", "''", "method_pk"),
        catalog.system_keys.selectExpr("'system'", "system_id", "''", "system_pk"),
        catalog.allowed_pairs.selectExpr(
            "'type_method'", "method_id", "type_id", "bigint(NULL)"
        ),
        catalog.sample_keys.selectExpr(
            "'sample'", "sample_id", "system_id", "sample_pk"
        ),
    ]
    return union_all(
        entries.toDF(*ENTRY_KEY, "entry_pk") for entries in entries_by_kind
    )
