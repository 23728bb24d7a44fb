"""Compare boundary simplification with a recursive, in-memory Douglas-Peucker reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

from citytide.plans.maps.simplify import TOLERANCE, boundary_simplify
from tests import plane
from tests.support import assert_same_rows, polygon, query_duckdb, collect_sorted


def distance(point, start, end) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    dot_product = (point[0] - start[0]) * dx + (point[1] - start[1]) * dy
    if not 0 < dot_product < dx * dx + dy * dy:
        return min(math.dist(point, start), math.dist(point, end))
    return abs((point[0] - start[0]) * dy - (point[1] - start[1]) * dx) / math.hypot(
        dx, dy
    )


def reference_douglas_peucker(ring, low: int, high: int) -> list[int]:
    candidates = [
        (-distance(ring[index], ring[low], ring[high]), ring[index], index)
        for index in range(low + 1, high)
    ]
    if not candidates or -min(candidates)[0] <= TOLERANCE:
        return []
    split_index = min(candidates)[2]
    return [
        *reference_douglas_peucker(ring, low, split_index),
        split_index,
        *reference_douglas_peucker(ring, split_index, high),
    ]


def reference_simplify(wkt_by_code: dict[str, str]):
    rings = {
        (code, polygon_no, ring_no): [
            point for point, next_point in pairwise(ring) if point != next_point
        ]
        or ring[:1]
        for code, wkt in wkt_by_code.items()
        for polygon_no, part in enumerate(plane.parse_polygons(wkt), 1)
        for ring_no, ring in enumerate(part, 1)
    }
    adjacency = defaultdict(set)
    for a, b in (
        edge
        for ring in rings.values()
        for edge in pairwise(ring + ring[:1])
        if edge[0] != edge[1]
    ):
        adjacency[a].add(b)
        adjacency[b].add(a)
    for key, ring in rings.items():
        anchors = [
            index for index, point in enumerate(ring) if len(adjacency[point]) != 2
        ] or [ring.index(min(ring))]
        arcs = pairwise([*anchors, anchors[0] + len(ring)])
        retained_indices = anchors + [
            index % len(ring)
            for arc in arcs
            for index in reference_douglas_peucker(ring * 2, *arc)
        ]
        points = [ring[index] for index in sorted(retained_indices)]
        yield *key, len(set(ring)), len(set(points)), points + points[:1]


def test_matches_reference_on_city_dataset(spark, city):
    boundaries_sql = """
        SELECT admin_dong_code, max(boundary_wkt) FROM zone_boundaries
        WHERE admin_dong_code IS NOT NULL AND boundary_wkt ILIKE '%polygon%(%' GROUP BY 1
    """
    assert_same_rows(
        boundary_simplify(spark, city),
        reference_simplify(dict(query_duckdb(city, boundaries_sql).fetchall())),
    )


def test_matches_reference_on_ring_edge_cases(spark, tables):
    island = [(1, 1), (1.5, 1.0001), (2, 1), (2, 2), (1, 2)]
    wkt_by_code = {
        "lake": polygon([(0, 0), (0, 0), (3, 0), (3, 3), (0, 3), (0, 0)], island),
        "island": polygon(island[2::-1] + island[:2:-1]),
        "speck": polygon([(9, 9), (9.0001, 9), (9, 9.0001)]),
        "dot": "POLYGON ((7 7, 7 7, 7 7))",
        "pinched": polygon([(20, 0), (21, 1), (22, 0), (22, 2), (21, 1), (20, 2)]),
    }
    rows = [(code, None, None, wkt) for code, wkt in wkt_by_code.items()]
    invalid_rows = [
        ("lake", None, None, "ZZZ"),
        (None, None, None, polygon(island[:3])),
    ]
    data_dir = tables(zone_boundaries=rows + rows + invalid_rows)
    assert_same_rows(
        boundary_simplify(spark, data_dir), reference_simplify(wkt_by_code)
    )


def test_shared_border_is_simplified_identically_in_adjacent_zones(spark, tables):
    border = [
        (round(0.001 * math.sin(step / 9), 7), step / 1000) for step in range(200)
    ]
    west = polygon([(-1, 0.1), *border])
    east = polygon([*border[50::-1], (1, 0.1), *border[:50:-1]])
    data_dir = tables(
        zone_boundaries=[("west", None, None, west), ("east", None, None, east)]
    )
    border_a, border_b = (
        set(points) & set(border)
        for (points,) in collect_sorted(boundary_simplify(spark, data_dir), "points")
    )
    assert border_a == border_b and 8 < len(border_a) < 40
