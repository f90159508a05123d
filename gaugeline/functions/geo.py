"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(longitude: str, latitude: str) -> Column:
    """Check that both coordinates are non-null, finite and in range."""
    return F.expr(f"(abs({longitude}) <= 180 AND abs({latitude}) <= 90) IS TRUE")


def great_circle_metres(
    origin: tuple[str, str], destination: tuple[str, str]
) -> Column:
    """Return the great-circle distance between two (longitude, latitude) points, or null if either is invalid."""
    delta_lon, delta_lat = (
        f"radians({end} - {start})" for start, end in zip(origin, destination)
    )
    cos_lat_product = f"cos(radians({origin[1]})) * cos(radians({destination[1]}))"
    haversine = f"pow(sin({delta_lat} / 2), 2) + {cos_lat_product} * pow(sin({delta_lon} / 2), 2)"
    distance = F.expr(f"{2 * EARTH_RADIUS_METRES}D * asin(sqrt(least({haversine}, 1)))")
    return F.when(
        is_valid_coordinate(*origin) & is_valid_coordinate(*destination), distance
    )
