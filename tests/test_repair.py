"""Boundary repair produces valid geometries with no overlaps or gaps, using minimal changes."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from citytide.operators.rings import trace_polygons
from citytide.plans.maps.repair import boundary_repair
from citytide.plans.quality.boundaries import boundary_validation, zone_border_crossings
from tests import plane
from tests.support import polygon, query_duckdb, collect_sorted, make_square


def assert_valid(spark, data_dir: str) -> None:
    assert {
        status
        for (status,) in collect_sorted(boundary_validation(spark, data_dir), "status")
    } <= {"ok", "no_code"}
    assert zone_border_crossings(spark, data_dir).isEmpty()


def read_dropped_boundaries(spark, out_dir) -> list[tuple]:
    return collect_sorted(
        spark.read.parquet(f"{out_dir}/repaired/dropped_boundaries.parquet"),
        "admin_dong_code",
        "reason",
    )


def test_repairs_each_defect_type(spark, tables, tmp_path):
    wkt_by_code = {
        f"{x},{y}": polygon(make_square(x, y)) for x in range(9) for y in range(3)
    }
    wkt_by_code["0,0"] = "POLYGON ((0 0, 1 0, 1 1, 0 1))"
    wkt_by_code["1,1"] = polygon([(1, 1), (2, 1), (2.2, 1.5), (2, 2), (1, 2)])
    wkt_by_code["3,1"] = polygon([(3, 1), (4, 1), (3.9, 1.5), (4, 2), (3, 2)])
    del wkt_by_code["5,1"]
    wkt_by_code["7,1"] = polygon(make_square(7, 1), make_square(7.4, 1.4, 0.2))
    wkt_by_code["bow tie"] = polygon([(20, 0), (22, 2), (22, 0), (20, 2)])
    wkt_by_code["island"] = polygon(make_square(5.4, 1.4, 0.2))
    rows = [(code, "동", "구", wkt) for code, wkt in wkt_by_code.items()]
    stale = ("8,2", "동", "구", polygon(make_square(7.7, 1.6)))
    malformed = ("junk", "동", "구", "POLYGON ((1 1, 2")
    data_dir = tables(
        zone_boundaries=[
            *rows,
            *rows[:4],
            stale,
            malformed,
            ("point", None, None, "POINT (1 1)"),
        ]
    )

    repaired = collect_sorted(
        boundary_repair(spark, data_dir, str(tmp_path)),
        "admin_dong_code",
        "boundary_wkt",
        "is_gap",
    )
    expected_areas = {
        **dict.fromkeys(wkt_by_code, 1),
        "7,1": 0.96,
        "bow tie": 2,
        "island": 0.04,
        None: 0.96,
    }
    assert {code: plane.area(wkt) for code, wkt, _ in repaired} == pytest.approx(
        expected_areas
    )
    assert len(repaired) == len(expected_areas) and [
        code for code, _, is_gap in repaired if is_gap
    ] == [None]
    assert_valid(spark, f"{tmp_path}/repaired")
    assert read_dropped_boundaries(spark, tmp_path) == [
        ("8,2", "stale"),
        ("junk", "unreadable"),
        ("point", "not_an_area"),
    ]


def test_unions_polygons_per_code_and_records_drop_reasons(spark, tables, tmp_path):
    zone_rings = [
        ("a", make_square(0, 0, 4)),
        ("a", make_square(9, 9)),
        ("a", make_square(4, 0)),
        ("b", make_square(1, 1)),
        ("c", make_square(0, 95)),
    ]
    rows = [(code, None, None, polygon(ring)) for code, ring in zone_rings]
    rows += [("d", None, None, None), ("d", None, None, "POLYGON EMPTY"), rows[3]]
    ((code, wkt),) = collect_sorted(
        boundary_repair(spark, tables(zone_boundaries=rows), str(tmp_path)),
        "admin_dong_code",
        "boundary_wkt",
    )
    assert code == "a" and wkt.startswith("MULTIPOLYGON")
    assert len(plane.parse_polygons(wkt)) == 2 and plane.area(wkt) == 18
    assert read_dropped_boundaries(spark, tmp_path) == [
        ("b", "no_ground"),
        ("b", "no_ground"),
        ("c", "off_the_globe"),
        ("d", "no_ground"),
        ("d", "no_text"),
    ]


def test_traced_rings_are_simple_and_match_random_grid_cells():
    grids = (
        np.random.default_rng(4).random((40, 9, 9))
        < np.linspace(0, 1, 40)[:, None, None]
    )
    edge_coords = [
        [
            coord
            for cell in np.argwhere(grid)
            for a, b in pairwise([*make_square(*cell), tuple(cell)])
            for coord in (*a, *b)
        ]
        for grid in grids
    ]
    centres = np.argwhere(np.ones((9, 9))) + 0.5
    for grid, polygons in zip(
        grids, trace_polygons(pa.array(edge_coords, pa.list_(pa.float64()))).to_pylist()
    ):
        assert (
            sum(plane.points_in_polygon(rings, centres) for rings in polygons)
            == grid.ravel()
        ).all()
        for shell, *holes in polygons:
            assert plane.signed_area(shell) > 0 and all(
                plane.signed_area(hole) < 0 for hole in holes
            )
            assert all(
                len(set(map(tuple, ring))) == len(ring) - 1 for ring in [shell, *holes]
            )


def test_tracing_working_memory_does_not_grow_with_zone_count():
    ring = [
        (np.cos(angle), np.sin(angle))
        for angle in np.linspace(0, 2 * np.pi, 100, endpoint=False)
    ]
    edge_coords = pa.array(
        [[coord for a, b in pairwise([*ring, ring[0]]) for coord in (*a, *b)]]
    )
    peak_bytes = []
    for num_zones in (400, 2000):
        indices = np.zeros(num_zones, np.int64)
        tracemalloc.start()
        traced = trace_polygons(edge_coords.take(indices))
        peak_bytes.append(tracemalloc.get_traced_memory()[1] - traced.nbytes)
        tracemalloc.stop()
        assert traced.equals(trace_polygons(edge_coords).take(indices))
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_preserves_coverage_and_removes_overlaps_for_self_intersecting_polygons(
    spark, tables, tmp_path
):
    rng = random.Random(8)
    rings = [
        [
            (158 + rng.randrange(12) / 1000, 30 + rng.randrange(12) / 1000)
            for _ in range(7)
        ]
        for _ in range(9)
    ]
    wkt_by_code = {str(index): polygon(ring) for index, ring in enumerate(rings)}
    data_dir = tables(
        zone_boundaries=[(code, None, None, wkt) for code, wkt in wkt_by_code.items()]
    )
    repaired = collect_sorted(
        boundary_repair(spark, data_dir, str(tmp_path)),
        "admin_dong_code",
        "boundary_wkt",
    )

    points = np.random.default_rng(8).uniform((158, 30), (158.011, 30.011), (20_000, 2))
    input_masks = {
        code: plane.points_in_polygon(plane.parse_rings(wkt), points)
        for code, wkt in wkt_by_code.items()
    }
    repaired_masks = [
        (code, plane.points_in_polygon(plane.parse_rings(wkt), points))
        for code, wkt in repaired
    ]
    was_covered = sum(input_masks.values()) > 0
    zones_per_point = sum(mask for _, mask in repaired_masks)
    assert zones_per_point.max() == 1 and zones_per_point[was_covered].min() == 1
    assert all(
        input_masks[code][mask & was_covered].all()
        for code, mask in repaired_masks
        if code
    )
    assert_valid(spark, f"{tmp_path}/repaired")


def test_repairs_city_dataset(spark, city, tmp_path):
    repaired = collect_sorted(
        boundary_repair(spark, city, str(tmp_path)), "admin_dong_code", "boundary_wkt"
    )
    codes_sql = "SELECT DISTINCT admin_dong_code FROM zone_boundaries WHERE boundary_wkt ILIKE '%polygon%(%'"
    expected_counts = {
        code: 1 for (code,) in query_duckdb(city, codes_sql).fetchall() if code
    }
    assert Counter(code for code, _ in repaired if code) == expected_counts
    assert_valid(spark, f"{tmp_path}/repaired")

    vertices = np.array(
        [
            point
            for _, wkt in repaired
            for ring in plane.parse_rings(wkt)
            for point in ring
        ]
    )
    points = np.random.default_rng(9).uniform(
        *np.quantile(vertices, [0.2, 0.8], axis=0), (5000, 2)
    )
    zones_per_point = sum(
        plane.points_in_polygon(plane.parse_rings(wkt), points) for _, wkt in repaired
    )
    assert zones_per_point.max() == 1 and zones_per_point.mean() > 0.99
