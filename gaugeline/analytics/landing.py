"""Landing area diagnostics for senders and operators that supplement per-file validation results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.csv_text import extract_header_unit
from gaugeline.functions.geo import is_valid_coordinate, great_circle_metres
from gaugeline.operators.catalog import PAIR_IDS, SAMPLE_IDS, Catalog
from gaugeline.operators.components import connected_components, build_star_edges
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import with_position
from gaugeline.operators.records import header_records, parse_timestamps
from gaugeline.operators.sidecars import join_valid_sidecars, valid_sidecars
from gaugeline.schemas import FILE_KEY, SERIES_IDS
from gaugeline.workspace import materialize


def header_findings(
    files: DataFrame, validation_results: DataFrame, catalog: Catalog
) -> DataFrame:
    """Check the header row of each valid file, which is skipped during loading.

    `no_header` means that the first record is a measurement and will be lost. `no_unit` means that the second
    field has no unit, and `unit_differs` that its unit does not match the catalog.
    """
    headers = parse_timestamps(header_records(files)).select(
        *FILE_KEY, "obs_time", extract_header_unit("value_raw").alias("header_unit")
    )
    units = catalog.obs_types.selectExpr("type_pk", "unit_symbol AS catalog_unit")
    valid_files = catalog.join(
        validation_results.filter("code = 'ok'").select(*FILE_KEY, "type_pk"),
        units,
        ["type_pk"],
    )
    return valid_files.join(headers, FILE_KEY).selectExpr(
        *FILE_KEY,
        "header_unit",
        "catalog_unit",
        """CASE WHEN obs_time IS NOT NULL THEN 'no_header'
                WHEN header_unit IS NULL THEN 'no_unit'
                WHEN header_unit != catalog_unit THEN 'unit_differs'
                ELSE 'ok' END AS finding""",
    )


def coordinate_findings(
    files: DataFrame, sites: DataFrame, tolerance_metres: float = 1000.0
) -> DataFrame:
    """Find valid sidecars with suspect coordinates, which a load would store unchanged.

    In order of precedence, `finding` is `swapped` if they match the stored site only with longitude and latitude
    reversed, `out_of_range` if they are invalid, or `moved` if their distance from the site exceeds the tolerance.
    """
    site_points = sites.groupBy("site_id").agg(
        F.min_by("site_point", "site_pk").alias("stored")
    )
    sidecar_coords = ("longitude", "latitude")
    stored_coords = ("stored.longitude", "stored.latitude")
    check_cols = {
        "is_in_range": is_valid_coordinate(*sidecar_coords),
        "metres": great_circle_metres(stored_coords, sidecar_coords),
        "metres_if_swapped": great_circle_metres(stored_coords, sidecar_coords[::-1]),
    }
    finding_sql = f"""
        CASE WHEN metres <= {tolerance_metres} THEN NULL
             WHEN metres_if_swapped <= {tolerance_metres} THEN 'swapped'
             WHEN NOT is_in_range THEN 'out_of_range'
             WHEN metres IS NOT NULL THEN 'moved' END AS finding"""
    return (
        lookup_join(valid_sidecars(files), site_points, ["site_id"], "left")
        .withColumns(check_cols)
        .selectExpr(
            *FILE_KEY,
            "site_id",
            *sidecar_coords,
            "bigint(rint(metres)) AS moved_metres",
            finding_sql,
        )
        .filter("finding IS NOT NULL")
    )


def find_unknown_ids(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Report sidecar ID pairs missing from the catalog, whether each individual ID exists, and where they are used."""
    file_counts = materialize(
        join_valid_sidecars(files).groupBy("batch_dir", *SERIES_IDS).count()
    )

    def find_unmatched(
        kind: str, id_cols: list[str], known_pairs: DataFrame, lookups: list[DataFrame]
    ) -> DataFrame:
        usage = (
            catalog.join(file_counts, known_pairs, id_cols, "left_anti")
            .groupBy(*id_cols)
            .agg(
                F.sum("count").alias("file_count"),
                F.count_distinct("site_id").alias("site_count"),
                F.min("batch_dir").alias("first_batch"),
            )
        )
        for name, lookup in zip(id_cols, lookups):
            usage = catalog.join(
                usage,
                lookup.selectExpr(name, f"true AS has_{name}").distinct(),
                [name],
                "left",
            )
        first_col, second_col = id_cols
        return usage.selectExpr(
            f"'{kind}' AS kind",
            f"{first_col} AS first_id",
            f"{second_col} AS second_id",
            f"has_{first_col} IS NOT NULL AS first_known",
            f"has_{second_col} IS NOT NULL AS second_known",
            "file_count",
            "site_count",
            "first_batch",
        )

    methods = find_unmatched(
        "type_method",
        PAIR_IDS,
        catalog.allowed_pairs,
        [catalog.obs_types, catalog.obs_methods],
    )
    samples = find_unmatched(
        "sample_system",
        SAMPLE_IDS,
        catalog.sample_keys,
        [catalog.obs_samples, catalog.sample_systems],
    )
    return methods.unionByName(samples)


def assign_load_groups(files: DataFrame) -> DataFrame:
    """Group batch directories so that groups share no sites and can be loaded or reprocessed independently.

    Each group is identified by its first directory, and `load_position` is the required load order within it.
    """
    batch_sites = materialize(
        join_valid_sidecars(files).select("batch_dir", "site_id").distinct()
    )
    components = connected_components(
        build_star_edges(batch_sites, ["site_id"], "batch_dir")
    )
    batch_dirs = (
        files.select("batch_dir")
        .distinct()
        .join(components, F.expr("node = batch_dir"), "left")
    )
    grouped = materialize(
        batch_dirs.selectExpr(
            "batch_dir", "coalesce(component, batch_dir) AS group_dir"
        )
    )
    return with_position(grouped, ["group_dir"], ["batch_dir"]).selectExpr(
        "batch_dir", "group_dir", "group_size", "position AS load_position"
    )
