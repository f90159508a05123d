import math
import random
from collections import Counter
from itertools import combinations

import pytest

from gaugeline.functions.geo import EARTH_RADIUS_METRES
from gaugeline.operators.components import connected_components
from gaugeline.operators.proximity import group_nearby_sites
from tests.support.deliveries import build_site_row
from tests.support.tables import assert_rows, create_dataframe

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_METRES)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())
    return [(node, component, sizes[component]) for node, component in labels.items()]


def haversine_distance_metres(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    lon_term = (
        math.sin(math.radians(a["longitude"] - b["longitude"]) / 2) ** 2
        * math.cos(lat_a)
        * math.cos(lat_b)
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * math.asin(math.sqrt(min(1, math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def group_sites_brute_force(sites):
    points = {site[0]: site[3] for site in sites if None not in site[3].values()}
    points = {
        site_pk: p
        for site_pk, p in points.items()
        if abs(p["latitude"]) <= 90 and abs(p["longitude"]) <= 180
    }
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if haversine_distance_metres(points[a], points[b]) <= 100
    ]
    return find_connected_components([site[0] for site in sites], edges)


def test_self_loop_yields_no_components(spark):
    assert connected_components(
        create_dataframe(spark, [("a", "a")], "a string, b string")
    ).isEmpty()


def test_site_groups_match_brute_force_worldwide(spark):
    rng, locations = random.Random(0), []
    for longitude, latitude in [(0, 0), (180, -17), (45, 35.26), (-90, 60)]:
        for _ in range(120):
            east, north = (rng.uniform(-500, 500) * DEGREES_PER_METRE for _ in range(2))
            locations.append(
                (
                    (longitude + east / math.cos(math.radians(latitude)) + 180) % 360
                    - 180,
                    latitude + north,
                )
            )
    for pole in (1, -1):
        locations += [
            (rng.uniform(-180, 180), pole * (90 - rng.uniform(0, 0.005)))
            for _ in range(60)
        ]
    locations += [(0, 0)] * 30 + [
        (0, 90),
        (77, 90),
        (0, 90.0001),
        (0, 90.0001),
        (180.0001, -17),
        (None, 0),
        (math.nan, 0),
    ]
    rng.shuffle(locations)
    sites = [
        build_site_row(site_pk, f"S{site_pk}", *location)
        for site_pk, location in enumerate(locations)
    ]
    assert_rows(
        group_nearby_sites(create_dataframe(spark, sites, "sites")),
        group_sites_brute_force(sites),
    )


@pytest.mark.parametrize(
    ("gap", "groups"), [(99.999, [(0, 4000)]), (100.001, [(0, 2000), (2000, 2000)])]
)
def test_dense_clusters_merge_only_when_closest_pair_is_within_threshold(
    spark, gap, groups
):
    metres_north = [n / 100 for n in range(-1999, 1)] + [
        gap + n / 100 for n in range(1999, -1, -1)
    ]
    sites = [
        build_site_row(site_pk, f"S{site_pk}", 12, 47 + north * DEGREES_PER_METRE)
        for site_pk, north in enumerate(metres_north)
    ]
    assert_rows(
        group_nearby_sites(create_dataframe(spark, sites, "sites"))
        .drop("site_pk")
        .distinct(),
        groups,
    )
