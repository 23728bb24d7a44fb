"""Compare grid-based spatial joins with brute-force results."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from citytide.operators.crossings import find_crossing_pairs
from citytide.plans.maps.measures import zone_shape_measures
from citytide.plans.street.buses import bus_position_zones
from citytide.plans.street.parking import station_nearby_parking
from tests import plane
from tests.support import polygon, collect_sorted, settings, make_square


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_points_match_lowest_code_among_overlapping_complex_polygons(
    spark, tables, either_join
):
    rng = random.Random(6)

    def sample_point_near(centre, size):
        return tuple(round(coord + rng.uniform(-size, size), 7) for coord in centre)

    boundaries, points = [], []
    for index, size in enumerate([0.001] * 8 + [0.05] * 8 + [1.0] * 4 + [40.0] * 2):
        centre = sample_point_near((0, 0), 1)
        boundaries.append(
            (
                f"{index // 2:02}",
                polygon(
                    *[
                        [sample_point_near(centre, size) for _ in range(n)]
                        for n in (25, 4)
                    ]
                ),
            )
        )
        points += [sample_point_near(centre, size) for _ in range(60)]
    # The edges of this square lie exactly on grid cell boundaries.
    boundaries.append(("0", polygon(make_square(0.25, -0.5, 0.25))))

    expected = [None] * len(points)
    for code, wkt in sorted(boundaries, reverse=True):
        mask = plane.points_in_polygon(plane.parse_rings(wkt), np.array(points))
        expected = [
            code if is_inside else previous_code
            for is_inside, previous_code in zip(mask, expected)
        ]
    data_dir = tables(
        zone_boundaries=[(code, None, None, wkt) for code, wkt in boundaries],
        bus_positions=[
            (vehicle_id, None, None, *point, None)
            for vehicle_id, point in enumerate(points)
        ],
    )
    assert len(set(expected)) == 13
    assert collect_sorted(
        bus_position_zones(spark, data_dir), "vehicle_id", "code"
    ) == list(enumerate(expected))


def test_invalid_points_and_polygons_are_unmatched_without_errors(
    spark, tables, either_join
):
    points = [
        (float("nan"), 0.5),
        (0.5, float("nan")),
        (float("inf"), 0.5),
        (-1e300, 0.5),
        (None, 0.5),
        (0.5, 0.5),
    ]
    boundaries = [
        polygon(make_square(0, 0)),
        "POLYGON ((5 5))",
        "POLYGON ((5 5, 1e999 5, 6 6, 5 5))",
    ]
    data_dir = tables(
        zone_boundaries=[("zone", None, None, wkt) for wkt in boundaries],
        bus_positions=[
            (vehicle_id, None, None, *point, None)
            for vehicle_id, point in enumerate(points)
        ],
    )
    assert collect_sorted(
        bus_position_zones(spark, data_dir), "vehicle_id", "code"
    ) == list(enumerate([None] * 5 + ["zone"]))


@pytest.mark.parametrize(
    "cell_segments", [256, 4], ids=["whole cells", "divided cells"]
)
def test_finds_each_crossing_once_and_ignores_touching_segments(spark, cell_segments):
    rng = random.Random(7)
    segments = set()
    # Points on a coarse decimal lattice often lie exactly on another segment, which floating-point rounding obscures.
    for max_offset in [1] * 120 + [4] * 60 + [300] * 10:
        x, y = rng.randrange(10), rng.randrange(10)
        endpoints = [
            (
                x + sign * rng.randint(0, max_offset),
                y + rng.randint(-max_offset, max_offset),
            )
            for sign in (-1, 1)
        ]
        segments.add(
            tuple(
                sorted(
                    (round(158 + x / 1e4, 4), round(30 + y / 1e4, 4))
                    for x, y in endpoints
                )
            )
        )
    segments = sorted(segment for segment in segments if segment[0] != segment[1])

    segments_df = spark.createDataFrame(
        [(*a, *b) for a, b in segments], "x1 double, y1 double, x2 double, y2 double"
    )
    pairs = find_crossing_pairs(segments_df, cell_segments=cell_segments).collect()
    actual = [
        tuple(sorted([(row[0:2], row[2:4]), (row[4:6], row[6:8])])) for row in pairs
    ]
    assert len(actual) > 200
    assert sorted(actual) == [
        pair for pair in combinations(segments, 2) if plane.segments_cross(*pair)
    ]


def test_hole_reduces_area_and_shifts_centroid(spark, tables):
    data_dir = tables(
        zone_boundaries=[
            (
                "zone",
                None,
                None,
                polygon(make_square(10, -2, 4), make_square(10.5, -0.5)),
            )
        ]
    )
    (measures,) = zone_shape_measures(spark, data_dir).collect()
    assert measures[1:] == pytest.approx(
        (1, 1, 10, -2, 14, 2, 15 * 111.32**2, 20 * 111.32, (16 * 12 - 11) / 15, 0)
    )


def test_distance_join_matches_across_antimeridian_and_pole(spark, tables):
    data_dir = tables(
        subway_stations=[
            (1, "날짜선", 179.999, 0.0),
            (2, "극", 0.0, 89.999),
            (3, "모름", 0.0, 0.0),
        ],
        parking_lots=[
            (1, None, -179.999, 0),
            (2, None, 180, 89.999),
            (3, None, 0.001, 0),
            (4, None, 179.99, 0),
        ],
    )
    expected_distance_m = pytest.approx(222.39, abs=0.01)
    pairs = collect_sorted(
        station_nearby_parking(spark, data_dir), "station_id", "lot_id", "distance_m"
    )
    assert pairs == [(1, 1, expected_distance_m), (2, 2, expected_distance_m)]
