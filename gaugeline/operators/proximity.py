"""Cluster sites by distance.

Sites are converted to 3D Cartesian points, which avoids special cases at the poles and the antimeridian, and
assigned to cubic grid cells small enough that all sites in a cell are connected. Neighbouring cells are connected
if they have at least one pair of sites within range. This is tested with bounding boxes, subdivided only for
unresolved pairs. The result is exact and needs no pairwise comparison of sites, however dense they are.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.geo import EARTH_RADIUS_METRES, is_valid_coordinate
from gaugeline.operators.components import connected_components
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.workspace import materialize

# Precision limit of coordinates in degrees. Smaller bounding boxes are treated as points.
RESOLUTION_METRES = 1e-9

_AXES = ("x", "y", "z")


def _to_cartesian(sites_df: DataFrame) -> DataFrame:
    valid_df = sites_df.select("site_pk", "site_point.*").filter(
        is_valid_coordinate("longitude", "latitude")
    )
    return valid_df.selectExpr(
        "site_pk",
        f"{EARTH_RADIUS_METRES}D * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_METRES}D * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_METRES}D * sin(radians(latitude)) AS z",
    )


def _axis_struct_expr(template: str) -> str:
    return (
        "struct("
        + ", ".join(f"{template.format(axis=axis)} AS {axis}" for axis in _AXES)
        + ")"
    )


def _cube_index_expr(cell_size: float, level: int) -> str:
    """Build the SQL for a point's cube index, where each `level` divides the side length of a cell by four."""
    return _axis_struct_expr(f"floor({{axis}} / {cell_size!r}D * {4.0**level!r}D)")


def _build_bounding_boxes(
    points_df: DataFrame, cell_size: float, level: int
) -> DataFrame:
    """Return each non-empty cube's `parent` cube and a `box` holding its cell, bounds and a representative point."""
    by_cube = points_df.groupBy(
        "cell", F.expr(f"{_cube_index_expr(cell_size, level)} AS cube")
    )
    bounding_box = F.expr(f"""
        struct(cell, cube, {_axis_struct_expr("min({axis})")} AS low, {_axis_struct_expr("max({axis})")} AS high,
               {_axis_struct_expr("min_by({axis}, site_pk)")} AS point) AS box""")
    return by_cube.agg(bounding_box).selectExpr(
        f"{_axis_struct_expr('shiftright(cube.{axis}, 2)')} AS parent", "box"
    )


def _find_neighbour_pairs(boxes_df: DataFrame) -> DataFrame:
    """Return candidate pairs (a, b) covering all cells up to two apart, by joining on blocks of 4 x 4 x 4 cells."""
    own_blocks_df = boxes_df.selectExpr(
        "box AS b", *(f"shiftright(box.cube.{axis}, 2) AS {axis}" for axis in _AXES)
    )
    nearby_blocks_df = boxes_df.selectExpr("box AS a")
    for axis in _AXES:
        blocks_sql = (
            f"array(shiftright(a.cube.{axis} - 2, 2), shiftright(a.cube.{axis} + 2, 2))"
        )
        nearby_blocks_df = nearby_blocks_df.withColumn(
            axis, F.explode(F.expr(blocks_sql))
        )
    return (
        nearby_blocks_df.join(own_blocks_df, list(_AXES))
        .filter("a.cell < b.cell")
        .select("a", "b")
    )


def _filter_pairs_by_distance(pairs_df: DataFrame, max_distance: float) -> DataFrame:
    """Keep box pairs within `max_distance`, setting `is_proven` if their representative points are within it too."""
    squared_gap = " + ".join(
        f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D), 2)"
        for axis in _AXES
    )
    squared_distance = " + ".join(
        f"pow(a.point.{axis} - b.point.{axis}, 2)" for axis in _AXES
    )
    return pairs_df.filter(f"{squared_gap} <= {max_distance**2!r}D").withColumn(
        "is_proven", F.expr(f"{squared_distance} <= {max_distance**2!r}D")
    )


def _find_cell_edges(
    points_df: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    edge_dfs = []
    pairs_df = _find_neighbour_pairs(_build_bounding_boxes(points_df, cell_size, 0))
    for level in count(1):
        pairs_df = materialize(
            _filter_pairs_by_distance(pairs_df, max_distance).selectExpr(
                "*", "a.cell AS cell_a", "b.cell AS cell_b"
            )
        )
        at_resolution_limit = cell_size / 4 ** (level - 1) < RESOLUTION_METRES
        connected_df = (
            (pairs_df if at_resolution_limit else pairs_df.filter("is_proven"))
            .select("cell_a", "cell_b")
            .distinct()
        )
        edge_dfs.append(connected_df)
        unresolved_df = pairs_df.join(connected_df, ["cell_a", "cell_b"], "left_anti")
        if unresolved_df.isEmpty():
            return union_all(edge_dfs).toDF("a", "b")
        unresolved_cells_df = unresolved_df.selectExpr(
            "explode(array(cell_a, cell_b)) AS cell"
        ).distinct()
        child_boxes_df = materialize(
            _build_bounding_boxes(
                lookup_join(points_df, unresolved_cells_df, ["cell"], "left_semi"),
                cell_size,
                level,
            )
        )
        pairs_df = (
            unresolved_df.selectExpr("a.cube AS parent_a", "b.cube AS parent_b")
            .join(child_boxes_df.toDF("parent_a", "a"), "parent_a")
            .join(child_boxes_df.toDF("parent_b", "b"), "parent_b")
            .select("a", "b")
        )


def group_nearby_sites(sites_df: DataFrame, radius_metres: float = 100.0) -> DataFrame:
    """Group sites that are transitively connected by great-circle distances of at most `radius_metres`.

    Return (site_pk, group_pk, group_size), where `group_pk` is the lowest site key in the group. A site with
    missing or out-of-range coordinates forms its own group.
    """
    if not 0 < radius_metres <= math.pi * EARTH_RADIUS_METRES:
        raise ValueError(
            "The distance must be above 0 and at most half the Earth's circumference."
        )
    chord_length = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    cell_size = 0.999 * chord_length / math.sqrt(3)
    indexed_df = _to_cartesian(sites_df).withColumn(
        "cube", F.expr(_cube_index_expr(cell_size, 0))
    )
    cells_df = indexed_df.groupBy("cube").agg(F.min("site_pk").alias("cell"))
    points_df = materialize(lookup_join(indexed_df, cells_df, ["cube"]).drop("cube"))
    edges_df = points_df.selectExpr("site_pk AS a", "cell AS b").unionByName(
        _find_cell_edges(points_df, cell_size, chord_length)
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "site_pk")
    return sites_df.join(components_df, "site_pk", "left").selectExpr(
        "site_pk",
        "coalesce(component, site_pk) AS group_pk",
        "coalesce(component_size, 1) AS group_size",
    )
