"""The catalog of types, methods and samples, and lookups between senders' natural IDs and the store's surrogate keys.

IDs are matched exactly. If an ID matches multiple entries, the lowest key is used, so lookups never fan out.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import lookup_join
from gaugeline.operators.sizes import coalesce_if_small, is_small
from gaugeline.schemas import READING_COLUMNS, SERIES_NAME

PAIR_IDS = ["type_id", "method_id"]
SAMPLE_IDS = ["sample_id", "system_id"]


def get_min_keys(df: DataFrame, id_columns: list[str], key_column: str) -> DataFrame:
    """Return the lowest key for each distinct combination of IDs."""
    return df.groupBy(*id_columns).agg(F.min(key_column).alias(key_column))


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables, named as in the store."""

    obs_types: DataFrame
    obs_methods: DataFrame
    type_methods: DataFrame
    sample_systems: DataFrame
    obs_samples: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "Catalog":
        return cls(
            *(coalesce_if_small(read_table(field.name)) for field in fields(cls))
        )

    @cached_property
    def _is_small(self) -> bool:
        return all(is_small(getattr(self, field.name)) for field in fields(self))

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a lookup table derived from this catalog, broadcasting the lookup if the catalog is small."""
        return (
            df.join(F.broadcast(lookup), keys, how)
            if self._is_small
            else lookup_join(df, lookup, keys, how)
        )

    @cached_property
    def named_samples(self) -> DataFrame:
        """(sample_pk, sample_id, system_id) for every sample; `system_id` is null if the system is missing."""
        return self.obs_samples.join(self.sample_systems, "system_pk", "left").select(
            "sample_pk", *SAMPLE_IDS
        )

    @cached_property
    def sample_keys(self) -> DataFrame:
        return get_min_keys(
            self.named_samples.filter("system_id IS NOT NULL"), SAMPLE_IDS, "sample_pk"
        )

    @cached_property
    def type_keys(self) -> DataFrame:
        return get_min_keys(self.obs_types, ["type_id"], "type_pk")

    @cached_property
    def method_keys(self) -> DataFrame:
        return get_min_keys(self.obs_methods, ["method_id"], "method_pk")

    @cached_property
    def system_keys(self) -> DataFrame:
        return get_min_keys(self.sample_systems, ["system_id"], "system_pk")

    @cached_property
    def allowed_pairs(self) -> DataFrame:
        """The distinct (type_id, method_id) pairs where the method is allowed for the type."""
        joined = self.type_methods.join(self.obs_types, "type_pk").join(
            self.obs_methods, "method_pk"
        )
        return joined.select(*PAIR_IDS).distinct()


def with_catalog_keys(df: DataFrame, catalog: Catalog, how: str = "inner") -> DataFrame:
    """Add `type_pk`, `method_pk` and `sample_pk` by looking up each row's IDs."""
    df = catalog.join(df, catalog.type_keys, ["type_id"], how)
    df = catalog.join(df, catalog.method_keys, ["method_id"], how)
    return catalog.join(df, catalog.sample_keys, SAMPLE_IDS, how)


def with_site_key(df: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    return lookup_join(
        df,
        get_min_keys(coalesce_if_small(sites), ["site_id"], "site_pk"),
        ["site_id"],
        how,
    )


def with_pair_check(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `pair_allowed`: whether the catalog allows the row's method for its type."""
    joined = catalog.join(
        df,
        catalog.allowed_pairs.withColumn("pair_allowed", F.lit(True)),
        PAIR_IDS,
        "left",
    )
    return joined.withColumn("pair_allowed", F.expr("pair_allowed IS NOT NULL"))


def resolve_keys_for_upsert(
    df: DataFrame, sites: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add the four surrogate keys, dropping rows with an unknown ID. Type/method pairs are not validated."""
    return with_site_key(with_catalog_keys(df, catalog), sites)


def resolve_keys_for_sync(
    df: DataFrame, sites: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add the four surrogate keys and a `code` column holding the first failed lookup, or `ok`.

    A type resolves only if the row's method is allowed for it.
    """
    resolved = with_site_key(
        with_pair_check(with_catalog_keys(df, catalog, "left"), catalog), sites, "left"
    )
    status_code = F.expr("""
        CASE WHEN site_pk IS NULL THEN 'unknown_site'
             WHEN sample_pk IS NULL THEN 'unknown_sample'
             WHEN method_pk IS NULL THEN 'unknown_method'
             WHEN NOT pair_allowed THEN 'unknown_type_method'
             ELSE 'ok' END""")
    return resolved.withColumns(
        {"type_pk": F.expr("IF(pair_allowed, type_pk, NULL)"), "code": status_code}
    ).drop("pair_allowed")


def with_series_name(df: DataFrame, sites: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `site_id`, `type_id`, `method_id` and `unit_symbol`, dropping rows with an unmatched key."""
    df = catalog.join(
        df, catalog.obs_types.select("type_pk", "type_id", "unit_symbol"), ["type_pk"]
    )
    df = catalog.join(
        df, catalog.obs_methods.select("method_pk", "method_id"), ["method_pk"]
    )
    return df.join(sites.select("site_pk", "site_id"), "site_pk")


def with_natural_ids(df: DataFrame, sites: DataFrame, catalog: Catalog) -> DataFrame:
    """Apply `with_series_name` and also add `sample_id` and `system_id`, each null if unmatched."""
    return catalog.join(
        with_series_name(df, sites, catalog),
        catalog.named_samples,
        ["sample_pk"],
        "left",
    )


def named_observations(
    observations: DataFrame, sites: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return observations with human-readable site, type and method IDs instead of surrogate keys."""
    return with_series_name(observations, sites, catalog).select(
        *SERIES_NAME, *READING_COLUMNS
    )
