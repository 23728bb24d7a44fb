"""Tests for the feed-to-dashboard pipeline, document re-import and derived map outputs."""

from __future__ import annotations

import json
import random
from datetime import date

import numpy as np
import pytest

from citytide.operators.shapes import deduplicate_zone_shapes
from citytide.plans.exports.dashboard import feeds_to_dashboard
from citytide.plans.exports.reimport import import_documents, published_documents_import
from citytide.plans.exports.tracks import bus_track_geojson_export
from citytide.plans.maps import apportion
from citytide.plans.maps.apportion import zone_grid_apportionment
from citytide.plans.steps.boundary import wkt_to_geojson
from citytide.plans.street.bunching import bus_bunching
from citytide.plans.upkeep.hourly_table import zone_hourly_build
from citytide.sources.scripts import read_script_parts
from citytide.sources.tables import InputError, read_table
from citytide.sources.workspace import scratch_table
from tests import plane
from tests.support import (
    arrival,
    assert_same_rows,
    at,
    make_fact,
    physical_plan,
    polygon,
    read_script,
    collect_sorted,
    settings,
    make_square,
)


def test_feed_row_counts_reconcile_and_rerun_is_idempotent(spark, tables, tmp_path):
    positions = [
        (1, 1, at("08:00"), lon, 0.5, level)
        for lon, level in [(0.5, 3), (0.5, 3), (0.6, 5), (0.5, 0), (7, 4)]
    ]
    boundaries = [("a", None, None, polygon(make_square(0, 0)))]
    for _ in range(2):
        reconciliation_df = feeds_to_dashboard(
            spark,
            tables(bus_positions=positions, zone_boundaries=boundaries),
            str(tmp_path),
        )
    assert collect_sorted(reconciliation_df) == [
        ("bus", date(2026, 7, 13), 5, 1, 1, 1, 2, 1)
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "zone_hourly.parquet")), "bus_obs"
    ) == [(1,), (2,)]

    # The second boundary's WKT is deliberately truncated.
    invalid_folder = tables(
        bus_positions=positions[:1],
        zone_boundaries=[*boundaries, ("b", None, None, "POLYGON ((1")],
    )
    with pytest.raises(Exception, match="zone b"):
        feeds_to_dashboard(spark, invalid_folder, str(tmp_path))
    zone = read_script(tmp_path / "profile.js", "PROFILE")["dongs"]["a"]
    assert (zone["m"]["bus"][8], zone["obs"]["bus"][8]) == (4, 1)


def test_reconciliation_does_not_rescan_feeds(spark, tables):
    folder = tables(bus_positions=[(1, 1, at("08:00"), 0.5, 0.5, 3)])
    reconciliation_df = feeds_to_dashboard(spark, folder)
    assert [path for path in reconciliation_df.inputFiles() if folder in path] == []
    assert collect_sorted(reconciliation_df) == [
        ("bus", date(2026, 7, 13), 1, 0, 0, 1, 0, 0)
    ]


def test_rows_missing_time_value_or_site_are_counted_but_add_no_zone_hour(
    spark, tables, tmp_path
):
    readings = [
        (1, at("23:59:59"), 1, 2),
        (1, at("09:00"), 1, 0),
        (1, at("00:00", 14), None, 2),
        (1, None, 1, 2),
    ]
    folder = tables(
        parking_readings=readings * 2,
        parking_lots=[(1, None, 0.5, 0.5)],
        subway_arrivals=[
            arrival(None, at("23:00"), station, eta=eta)
            for station, eta in [(None, 60), ("가람", 0)]
        ],
        subway_stations=[(1, "가람", 0.5, 0.5), (2, None, 0.5, 0.5)],
        zone_boundaries=[("a", None, None, polygon(make_square(0, 0)))],
    )
    assert collect_sorted(feeds_to_dashboard(spark, folder, str(tmp_path))) == [
        ("parking", None, 2, 1, 1, 0, 0, 0),
        ("parking", date(2026, 7, 13), 4, 2, 1, 0, 1, 1),
        ("parking", date(2026, 7, 14), 2, 1, 1, 0, 0, 0),
        ("subway", date(2026, 7, 13), 2, 0, 1, 1, 0, 0),
    ]
    hourly_df = spark.read.parquet(str(tmp_path / "zone_hourly.parquet")).drop(
        "day", "hour"
    )
    expected = [
        (None, at("23:00"), None, 60, None, 0, 1, 0),
        ("a", at("23:00"), None, None, 0.5, 0, 0, 1),
    ]
    assert (
        collect_sorted(hourly_df)
        == collect_sorted(zone_hourly_build(spark, folder))
        == expected
    )


def test_documents_round_trip_regardless_of_json_formatting(spark, tables, tmp_path):
    folder = tables(
        zone_hourly=[make_fact("a", at("08:00"), bus=3)],
        zone_boundaries=[
            ("b", "동", None, polygon(make_square(0, 0))),
            ("b", "리", "구", "POINT (1 2)"),
            ("c", None, None, "POINT EMPTY"),
        ],
        subway_arrivals=[
            arrival("r", at("18:00"), eta=eta, msg='"\n😀') for eta in (5, 5, None)
        ],
    )
    joined_df = published_documents_import(spark, folder, str(tmp_path))
    assert joined_df.count() == 72
    assert collect_sorted(joined_df.filter("hour_of_day = 8")) == [
        ("a", 8, True, "a", "", None, 3, None, 0, 1, 0, 0, 0),
        ("b", 8, False, "동", None, None, None, None, 0, 0, 0, 2, 6),
        ("c", 8, False, None, None, None, None, None, 0, 0, 0, 1, 0),
    ]

    def read_imported_tables() -> dict:
        return {
            path.name: collect_sorted(spark.read.parquet(str(path)))
            for path in (tmp_path / "imported").iterdir()
        }

    before = read_imported_tables()
    assert [row[3:4] + row[7:9] for row in before["arrivals"]] == [
        (1, 5, '"\n😀'),
        (2, 5, '"\n😀'),
        (3, None, '"\n😀'),
    ]
    for path in tmp_path.glob("*.js"):
        value = json.loads(
            json.dumps(read_script(path, path.stem.upper())), parse_int=float
        )
        path.write_text(
            f"window.{path.stem.upper()} = {json.dumps(value, indent=2, sort_keys=True)};"
        )
    import_documents(spark, str(tmp_path), str(tmp_path / "imported"))

    (tmp_path / "arrivals.js").write_text(
        'window.ARRIVALS = {"stations": [{"name": "a"}, {"name"};'
    )
    with pytest.raises(InputError, match="arrivals.js cannot be read"):
        import_documents(spark, str(tmp_path), str(tmp_path / "imported"))
    with pytest.raises(InputError, match="profile.js is missing"):
        import_documents(spark, folder, str(tmp_path / "imported"))
    assert read_imported_tables() == before


def test_chunked_import_matches_whole_file_import(spark, tmp_path):
    # The synthetic names mimic the surrounding JSON brackets, quotes and escapes.
    names = [
        f"{n}{suffix}"
        for n in range(4)
        for suffix in ('"},{"', "\\", '\\"}]', "}}}", '"features":[{', "가😀")
    ]
    geometry = {"type": "Point", "coordinates": [1, 2]}
    documents = {
        "profile": {
            "range": ["a", "}"],
            "dongs": {name: {"name": name} for name in ["", *names]},
            "days": 2,
        },
        "boundary": {
            "other": [{"features": [{}, {}]}] * 9,
            "features": [
                {"properties": {"code": name}, "geometry": geometry}
                for name in names * 2
            ],
            "type": "FeatureCollection",
            "more}": {name: {} for name in names},
        },
        "arrivals": {
            "stations": [
                None,
                *({"name": name, "arrivals": [{"msg": name}, {}]} for name in names),
                {},
            ]
        },
    }
    for name, value in documents.items():
        text = json.dumps(value, indent=1, ensure_ascii=name == "profile").replace(
            '"stations"', '"st\\u0061tions"'
        )
        (tmp_path / f"{name}.js").write_text(
            f"window.{name.upper()} = {text};\n", encoding="utf-8"
        )

    def import_and_collect(out_dir: str, **options) -> dict:
        imported_tables = import_documents(
            spark, str(tmp_path), str(tmp_path / out_dir), **options
        )
        return {
            name: (df.dtypes, collect_sorted(df))
            for name, df in imported_tables.items()
        }

    expected = import_and_collect("whole")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert import_and_collect("parts", part_bytes=50) == expected
        chunks = read_script_parts(
            spark, str(tmp_path / "arrivals.js"), "ARRIVALS", "stations", 50
        ).collect()
    assert len(chunks) > 20 and max(len(chunk.value) for chunk in chunks) < 400


@pytest.mark.parametrize(
    "ending",
    [",]};", ",,{}]};", "{}]};", "]};}", ',{"name":"}]};', '],"stations":null};'],
)
def test_import_rejects_malformed_json_at_chunk_boundary(spark, tmp_path, ending):
    (tmp_path / "profile.js").write_text('window.PROFILE = {"dongs":{}};')
    (tmp_path / "boundary.js").write_text('window.BOUNDARY = {"features":[]};')
    # The endings are synthetic and deliberately corrupted.
    boards = ",".join([json.dumps({"name": "a" * 60})] * 3)
    (tmp_path / "arrivals.js").write_text(
        'window.ARRIVALS = {"stations":[' + boards + ending
    )
    with pytest.raises(InputError, match="arrivals.js cannot be read"):
        import_documents(
            spark, str(tmp_path), str(tmp_path / "imported"), part_bytes=50
        )


def test_tracks_preserve_times_and_nest_coordinates_by_geometry_type(
    spark, tables, tmp_path
):
    positions = [
        (vehicle_id, 1, at(time_of_day), 1.000004, 2, 3)
        for vehicle_id in (1, 2)
        for time_of_day in ("08:20:00.900", "08:30:00.900", "08:45")
    ]
    tracks_df = bus_track_geojson_export(
        spark, tables(bus_positions=positions), str(tmp_path)
    )
    line = ((1, 2, 8.33333), (1, 2, 8.5))
    point = ((1, 2, 8.75),)
    assert (
        collect_sorted(tracks_df, "geometry_type", "coordinates")
        == [("LineString", line)] * 2 + [("Point", point)] * 2
    )
    features = [
        json.loads(text)
        for path in tmp_path.glob("*_features/part-*")
        for text in path.read_text().splitlines()
    ]
    properties = {"vehicle_id": 2, "started_at": "2026-07-13T08:45:00.000000"}
    assert {
        "type": "Feature",
        "properties": properties,
        "geometry": {"type": "Point", "coordinates": [1, 2, 8.75]},
    } in features


@pytest.mark.parametrize(
    "text",
    ["POLYGON ((1 2, 3", "GEOMETRYCOLLECTION (POINT (1 2))"],
    ids=["cut off", "collection"],
)
def test_unparseable_wkt_fails_conversion_with_zone_code(spark, tables, text):
    valid_row = ("good", None, None, "POINT (1 2 3)")
    assert collect_sorted(
        wkt_to_geojson(spark, tables(zone_boundaries=[valid_row]))
    ) == [("good", "Point", ((((1, 2, 3),),),))]
    with pytest.raises(Exception, match="zone bad"):
        wkt_to_geojson(
            spark, tables(zone_boundaries=[valid_row, ("bad", None, None, text)])
        ).collect()


def test_grid_apportionment_weights_zones_by_area(spark, tables):
    wkt_by_code = {
        "holed": polygon(make_square(-0.5, 0), make_square(0, 0.25, 0.25)),
        "bow tie": polygon([(0, 0), (1, 1), (1, 0), (0, 1)]),
    }
    wkt_by_code["speck"] = polygon(make_square(0.5, 0.5, 0.03))
    folder = tables(
        zone_boundaries=[(code, None, None, wkt) for code, wkt in wkt_by_code.items()],
        zone_hourly=[
            make_fact(code, at("08:00"), bus=level)
            for code, level in zip(wkt_by_code, [3, 5, 4])
        ],
    )
    weighted_mean = (0.4375 * 3 + 0.5 * 5) / 0.9375
    expected = [
        (-1, 0, "bus", 8, 1, 0.5, 3.0),
        (0, 0, "bus", 8, 2, 0.9375, weighted_mean),
    ]
    assert_same_rows(
        zone_grid_apportionment(spark, folder, cells_per_degree=1), expected
    )


def test_self_intersecting_zone_shares_match_point_sampling(spark, tables):
    rng = random.Random(13)
    wkt = polygon(
        *[
            [(rng.uniform(0, 3), rng.uniform(0, 3)) for _ in range(size)]
            for size in (14, 5)
        ]
    )
    folder = tables(
        zone_boundaries=[("a", None, None, wkt)],
        zone_hourly=[make_fact("a", at("08:00"), bus=3)],
    )
    shares = {
        row[:2]: row[5]
        for row in collect_sorted(
            zone_grid_apportionment(spark, folder, cells_per_degree=1)
        )
    }
    points = (np.argwhere(np.ones((200, 200))) + 0.5) / 200
    for cell in np.ndindex(3, 3):
        assert shares.get(cell, 0) == pytest.approx(
            plane.points_in_polygon(plane.parse_rings(wkt), points + cell).mean(),
            abs=0.002,
        )


def test_detailed_zone_is_partitioned_into_bands_without_extra_shuffle(
    spark, tables, monkeypatch
):
    sawtooth = [(1 - n / 4096, 0.25 + n % 2 / 2) for n in range(8193)]
    folder = tables(
        zone_boundaries=[("a", None, None, polygon([(-1, 0), (1, 0), *sawtooth]))]
    )
    zones_df = deduplicate_zone_shapes(read_table(spark, folder, "zone_boundaries"))
    plans = []
    band_counts_df = (
        apportion._partition_segments_by_band(zones_df, 1).groupBy("band").count()
    )
    assert max(band["count"] for band in band_counts_df.collect()) < 600

    def scratch_table_spy(df, purpose):
        plans.append(physical_plan(df))
        return scratch_table(df, purpose)

    monkeypatch.setattr(apportion, "scratch_table", scratch_table_spy)
    assert_same_rows(
        apportion.cell_shares(zones_df, 1), [("a", x, 0, 0.5) for x in (-1, 0)]
    )
    assert plans[0].count("Exchange (") == 1


def test_duplicate_and_invalid_boundaries_resolve_to_one_shape_per_code(spark, tables):
    # The bow tie self-intersects on a grid line. The last WKT string is deliberately truncated.
    bow_tie = polygon([(-1, 0), (1, 1), (1, 0), (-1, 1)])
    wkts = [
        bow_tie,
        bow_tie,
        polygon(make_square(-0.5, 0)),
        None,
        "POLYGON EMPTY",
        "POLYGON ((9",
    ]
    shapes = [("a", wkt) for wkt in wkts] + [
        (None, bow_tie),
        ("upright", polygon([(0, 0), (0, 1)])),
    ]
    folder = tables(
        zone_boundaries=[(code, None, None, wkt) for code, wkt in shapes],
        zone_hourly=[
            make_fact(code, at("08:00"), bus=3) for code in ("a", None, "upright")
        ]
        + [make_fact("a", None, bus=5)],
    )
    expected = [(x, 0, "bus", 8, 1, 0.5, 3.0) for x in (-1, 0)]
    assert_same_rows(
        zone_grid_apportionment(spark, folder, cells_per_degree=1), expected
    )


def test_zone_with_many_self_intersections_preserves_area(spark, tables):
    # Under the even-odd rule, a ring repeated an odd number of times encloses the same area as a single copy.
    wkt = polygon(*[[(0.5, 0), (1.5, 1), (1.5, 0), (0.5, 1)]] * 131)
    folder = tables(
        zone_boundaries=[("a", None, None, wkt)],
        zone_hourly=[make_fact("a", at("08:00"), 3)],
    )
    expected = [(x, 0, "bus", 8, 1, 0.25, 3.0) for x in (0, 1)]
    assert_same_rows(
        zone_grid_apportionment(spark, folder, cells_per_degree=1), expected
    )


def test_bus_bunching_requires_close_timestamps_and_same_heading(spark, tables):
    def make_trip(
        vehicle_id: int,
        end_time: str,
        start_lat: float,
        end_lat: float,
        lon: float = 179.9995,
        route: int = 1,
    ) -> list[tuple]:
        return [
            (vehicle_id, route, at("07:55"), lon, start_lat, 3),
            (vehicle_id, route, at(end_time), lon, end_lat, 3),
        ]

    positions = [
        *make_trip(1, "08:00", 0.9, 1),
        *make_trip(2, "08:01", 0.8, 1.002, lon=-179.9995),
        *make_trip(3, "08:00", 1.1, 1),
    ]
    positions += [
        *make_trip(4, "08:02:01", 0.9, 1),
        *make_trip(5, "08:00", 1, 1),
        *make_trip(6, "08:00", 0.9, 1, route=2),
    ]
    assert collect_sorted(bus_bunching(spark, tables(bus_positions=positions * 2))) == [
        (1, 8, 5, 2, 2),
        (2, 8, 1, 0, 0),
    ]
