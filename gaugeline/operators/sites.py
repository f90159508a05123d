"""Site table operations: upserts from sidecars, surrogate key allocation and change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import get_min_keys
from gaugeline.operators.frames import union_all
from gaugeline.operators.ordering import (
    latest_per_key,
    with_position,
    with_previous,
    with_global_row_number,
)
from gaugeline.operators.sizes import coalesce_if_small
from gaugeline.schemas import FILE_KEY, SITE_DETAILS, STAGED_KEY, WGS84_SRID
from gaugeline.workspace import materialize


def flatten_sites(sites_df: DataFrame) -> DataFrame:
    """Flatten the site table's `site_point` struct into top-level columns."""
    return sites_df.select("*", "site_point.*").select(
        "site_id", "site_pk", *SITE_DETAILS, "srid"
    )


def project_sites(details_df: DataFrame) -> DataFrame:
    """Project keyed site details to the site table schema, with the coordinates as a WGS 84 point."""
    return details_df.selectExpr(
        "site_pk",
        "site_id",
        "site_name",
        f"struct(longitude, latitude, {WGS84_SRID} AS srid) AS site_point",
        "height",
        "ground_relationship",
    )


def get_latest_site_details(sidecars_df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Return each site's details from its latest sidecar."""
    return latest_per_key(
        sidecars_df.select("site_id", *order_cols, *SITE_DETAILS),
        ["site_id"],
        order_cols,
    ).drop(*order_cols)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of a key column, or 0 if the table is empty."""
    return coalesce_if_small(df.select(key_col)).agg(F.max(key_col)).first()[0] or 0


def upsert_site_details(
    sites_df: DataFrame, details_df: DataFrame, next_key: int
) -> DataFrame:
    """Upsert one row of details per site and return the updated site table. Existing sites keep their key."""
    inserts_df = with_global_row_number(
        details_df.join(sites_df, "site_id", "left_anti"),
        ["site_id"],
        "site_pk",
        next_key,
    )
    updates_df = details_df.join(sites_df.select("site_id", "site_pk"), "site_id")
    return project_sites(inserts_df.unionByName(updates_df)).unionByName(
        sites_df.join(details_df, "site_id", "left_anti")
    )


def compare_sites(
    before_df: DataFrame, after_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Label each site in `after_df` with the `change` caused by upserting `details_df`.

    The value is `inserted`, `updated`, `unchanged` (upserted with identical details) or `untouched` (not upserted).
    """
    old_df = flatten_sites(before_df).select(
        "site_pk", F.struct(*SITE_DETAILS).alias("old")
    )
    upserted_df = details_df.selectExpr("site_id", "true AS is_saved")
    change_type = F.expr(f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN is_saved IS NULL THEN 'untouched'
             WHEN old <=> struct({", ".join(SITE_DETAILS)}) THEN 'unchanged'
             ELSE 'updated' END""")
    joined_df = (
        flatten_sites(after_df)
        .join(old_df, "site_pk", "left")
        .join(upserted_df, "site_id", "left")
    )
    return joined_df.withColumn("change", change_type).drop("old", "is_saved")


def allocate_site_keys(sites_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return (site_id, site_pk, is_new) for existing sites and for new sites found in the staged rows.

    New sites get consecutive keys after the highest existing key, in order of first appearance.
    """
    first_per_delivery_df = (
        staged_df.filter("site_id IS NOT NULL")
        .groupBy("site_id", "delivery_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    first_seen_df = first_per_delivery_df.groupBy("site_id").agg(
        F.min(F.struct(*STAGED_KEY)).alias("first")
    )
    unmatched_df = first_seen_df.join(sites_df, "site_id", "left_anti")
    new_df = with_global_row_number(
        unmatched_df,
        ["first", "site_id"],
        "site_pk",
        get_max_key(sites_df, "site_pk") + 1,
    )
    existing_df = get_min_keys(sites_df, ["site_id"], "site_pk").withColumn(
        "is_new", F.lit(False)
    )
    return existing_df.unionByName(
        new_df.selectExpr("site_id", "site_pk", "true AS is_new")
    )


def build_site_history(sites_df: DataFrame, sidecars_df: DataFrame) -> DataFrame:
    """Build each site's version history: its stored row, followed by every sidecar that changes its details.

    The stored row has a null `batch_dir` and `file_name`, so it sorts first.
    """
    snapshots_df = materialize(
        union_all([sidecars_df, flatten_sites(sites_df)]).select(
            "site_id", *FILE_KEY, "site_pk", *SITE_DETAILS
        )
    )
    order_cols = [*FILE_KEY, "site_pk"]
    changed_df = with_previous(
        snapshots_df, ["site_id"], order_cols, SITE_DETAILS
    ).filter(f"NOT previous <=> struct({', '.join(SITE_DETAILS)})")
    return with_position(
        materialize(changed_df.drop("previous")), ["site_id"], order_cols
    ).selectExpr(
        "site_id",
        "int(position) AS version_no",
        *FILE_KEY,
        *SITE_DETAILS,
        "position = group_size AS is_current",
    )
