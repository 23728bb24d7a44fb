"""Geospatial helpers for ``lon`` and ``lat`` columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000

# Feeds use (0, 0) as a sentinel for an unknown location.
HAS_VALID_COORDINATES = "abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0)"


def great_circle_distance_m(other_lon: str, other_lat: str) -> Column:
    """Return the haversine distance in meters from a row's ``lon`` and ``lat`` to another point."""
    return expr(
        f"""2D * {EARTH_RADIUS_M} * asin(least(1D, sqrt(
        pow(sin(radians({other_lat} - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - lon) / 2), 2))))"""
    )
