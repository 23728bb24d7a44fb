"""Naive Python reference implementations for validating the distributed geometry operations."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import pairwise

import numpy as np


def parse_polygons(wkt: str) -> list[list[list[tuple[float, float]]]]:
    """Parse well-formed POLYGON or MULTIPOLYGON WKT into a list of rings per polygon."""
    return [
        [
            [tuple(map(float, point.split())) for point in ring.split(",")]
            for ring in re.findall(r"\(([^()]+)\)", part)
        ]
        for part in re.findall(r"\((?:\s*\([^()]+\)\s*,?)+\)", wkt)
    ]


def parse_rings(wkt: str) -> list[list[tuple[float, float]]]:
    return [ring for polygon in parse_polygons(wkt) for ring in polygon]


def signed_area(ring) -> float:
    return (
        sum(
            (x1 + x2 - 2 * ring[0][0]) * (y2 - y1)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )
        / 2
    )


def area(wkt: str) -> float:
    ring_areas = [
        [abs(signed_area(ring)) for ring in polygon] for polygon in parse_polygons(wkt)
    ]
    return sum(outer - sum(holes) for outer, *holes in ring_areas)


def points_in_polygon(rings, points: np.ndarray) -> np.ndarray:
    """Return a mask of the points inside the rings, using ray casting with the even-odd rule."""
    x, y = points.T
    inside = np.zeros(len(points), bool)
    for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return inside


def segments_cross(first, second) -> bool:
    """Return whether two segments intersect at a point interior to both, using exact decimal arithmetic."""
    (a, b), (c, d) = (
        [[Fraction(str(coord)) for coord in point] for point in segment]
        for segment in (first, second)
    )

    def orientation(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )
