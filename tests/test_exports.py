"""Tests for exported files: exact contents, ordering across tasks and state after a failure."""

from __future__ import annotations

import gzip
import hashlib
import json
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from citytide.plans.exports.arrivals import (
    ATTRIBUTION,
    BoardOptions,
    arrival_board_archive,
    arrival_board_export,
    arrival_records_json_export,
    read_archived_run,
)
from citytide.plans.exports.boundary import boundary_geojson_export
from citytide.plans.exports.profile import (
    district_profile_documents,
    read_district_document,
    zone_profile_export,
)
from citytide.plans.exports.refresh import arrivals_only_refresh, full_refresh
from citytide.plans.exports.tiles import read_tile, zone_tile_export
from citytide.plans.steps.profile import stamp_generated
from citytide.plans.steps.transfer import agg_export_summary
from tests.support import (
    arrival,
    at,
    make_fact,
    parse_script,
    plain,
    polygon,
    read_script,
    collect_sorted,
    settings,
    make_square,
)

DOCUMENTS = {
    "profile.js": "PROFILE",
    "boundary.js": "BOUNDARY",
    "arrivals.js": "ARRIVALS",
}
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


@pytest.fixture
def site(tmp_path) -> Path:
    """Return an output folder containing a previous version of every document."""
    for name in DOCUMENTS:
        (tmp_path / name).write_text(f"earlier {name}")
    return tmp_path


def test_profile_document(spark, tables, site):
    folder = tables(
        zone_hourly=[
            make_fact("listed", at("08:00", 1), bus=3),
            make_fact("listed", at("08:00", 2), parking=0.0625),
            make_fact("listed", at("08:30", 2), bus=4),
            make_fact('un"listed', at("23:00", 2)),
            make_fact("timeless", None, bus=3),
            make_fact(None, at("00:00", 5), bus=5),
        ],
        zone_dim=[
            ("listed", "가람동", "나루구"),
            ("listed", "다솜동", None),
            ("listed", None, "하구"),
            ("idle", "동", "구"),
        ],
    )
    zone_profile_export(spark, folder, str(site), now="2026-07-13T09:25:59+00:00")

    def make_hourly_series(fill_value, **hour_8_values):
        return {
            metric: [fill_value] * 8
            + [hour_8_values.get(metric, fill_value)]
            + [fill_value] * 15
            for metric in ("parking", "bus", "subway")
        }

    zones = {
        "listed": {
            "name": "다솜동",
            "gu": None,
            "m": make_hourly_series(None, parking=0.062, bus=3.5),
            "obs": make_hourly_series(0, parking=1, bus=2),
        },
        'un"listed': {
            "name": 'un"listed',
            "gu": "",
            "m": make_hourly_series(None),
            "obs": make_hourly_series(0),
        },
    }
    document = {
        "generated": "2026-07-13 18:25",
        "range": ["2026-07-01", "2026-07-05"],
        "days": 3,
        "dongs": zones,
    }
    expected_json = json.dumps(document, ensure_ascii=False, separators=(",", ":"))
    assert (
        read_folder_contents(site)["profile.js"].decode()
        == f"window.PROFILE = {expected_json};\n"
    )
    expected_header = ("2026-07-13 18:25", date(2026, 7, 1), date(2026, 7, 5), 3)
    assert collect_sorted(stamp_generated(spark, folder, at("18:25:59"))) == [
        expected_header
    ]


def test_arrivals_document(spark, tables, site):
    rows = [
        arrival(
            "r",
            at("18:21:59"),
            "가람",
            "1002",
            "끝행",
            "상선",
            0,
            '"곧"\n😀',
            "끝",
            True,
        ),
        arrival("r", None, None),
        arrival("r", at("18:30"), "솔미르", "9999", eta=5),
        arrival("r", at("16:00"), "솔미르", "1093", eta=9),
    ]
    arrival_board_export(spark, tables(subway_arrivals=rows), str(site))
    assert read_folder_contents(site)["arrivals.js"].decode() == (
        f'window.ARRIVALS = {{"source":"{ATTRIBUTION}","snapshot_kst":"2026-07-13 18:30","stations":['
        '{"name":"솔미르","received":"2026-07-13 18:30","arrivals":['
        '{"line":"서해선","service":"","updn":"","eta_s":9,"msg":"","dest":"","last":false},'
        '{"line":"","service":"","updn":"","eta_s":5,"msg":"","dest":"","last":false}]},'
        '{"name":"가람","received":"2026-07-13 18:21","arrivals":['
        '{"line":"2호선","service":"끝행","updn":"상선","eta_s":0,"msg":"\\"곧\\"\\n😀","dest":"끝","last":true}]},'
        '{"name":null,"received":null,"arrivals":['
        '{"line":"","service":"","updn":"","eta_s":null,"msg":"","dest":"","last":false}]}]};\n'
    )


@pytest.mark.parametrize(
    "events, shown",
    [
        ([("a", "16:55:00"), ("b", "18:25:00.000001")], ["a"]),
        ([("a", "18:25:00"), ("b", "18:24:59")], ["a"]),
        ([("a", "18:20"), ("b", "18:20"), (None, "18:20")], ["b"]),
        ([("a", "18:20"), (None, "18:21")], []),
        ([("a", "16:54:59.999999"), ("b", None)], []),
    ],
    ids=[
        "start counts",
        "end counts",
        "greatest id wins a tie",
        "newest has no run",
        "nothing in reach",
    ],
)
def test_board_shows_latest_run_in_lookback_window(spark, tables, site, events, shown):
    folder = tables(
        subway_arrivals=[
            arrival(run_id, at(time_of_day), station=run_id)
            for run_id, time_of_day in events
        ]
    )
    assert [
        row.station for row in arrival_board_export(spark, folder, str(site)).collect()
    ] == shown
    document = read_script(site / "arrivals.js", "ARRIVALS")
    assert [station["name"] for station in document["stations"]] == shown
    assert shown or document["snapshot_kst"] == "2026-07-13 18:25"


def test_board_target_time_and_labels_are_configurable(spark, tables, site):
    rows = [
        arrival("early", at("05:00"), name, "7") for name in ("하늬벌", "가람", "나루")
    ] + [arrival("r", at("18:00"))]
    options = BoardOptions(["없음", "나루"], {"7": "칠"}, "시험", timedelta(hours=3))
    board_df = arrival_board_export(
        spark, tables(subway_arrivals=rows), str(site), at("07:30"), options
    )
    assert collect_sorted(board_df, "station_pos", "station", "line") == [
        (1, "나루", "칠"),
        (2, "가람", "칠"),
        (3, "하늬벌", "칠"),
    ]
    assert read_script(site / "arrivals.js", "ARRIVALS")["source"] == "시험"


def test_boundary_document(spark, tables, site):
    point_row = ("b", None, "나루구", "point(127.000015 37)")
    polygon_row = ("a", "가람동", None, "POLYGON ((1 2, 3.1234549 4, 1 2))")
    folder = tables(
        zone_boundaries=[
            point_row,
            polygon_row,
            point_row,
            (None, "동", "구", "POLYGON (("),
            ("c", "동", "구", None),
        ]
    )
    boundary_geojson_export(spark, folder, str(site))
    point_json = (
        '{"type":"Feature","properties":{"code":"b","name":null,"gu":"나루구"},'
        f'"geometry":{{"type":"Point","coordinates":[{round(127.000015, 5)},37.0]}}}}'
    )
    assert read_folder_contents(site)["boundary.js"].decode() == (
        'window.BOUNDARY = {"type":"FeatureCollection","features":['
        '{"type":"Feature","properties":{"code":"a","name":"가람동","gu":null},'
        '"geometry":{"type":"Polygon","coordinates":[[[1.0,2.0],[3.12345,4.0],[1.0,2.0]]]}},'
        f"{point_json},{point_json}]}};\n"
    )


@pytest.mark.parametrize("job", [boundary_geojson_export, full_refresh])
@pytest.mark.parametrize(
    "text", ["POLYGON ((1 2, x))", "GEOMETRYCOLLECTION (POINT (1 2))"]
)
def test_invalid_geometry_reports_zone_and_leaves_files_unchanged(
    spark, tables, site, job, text
):
    before = read_folder_contents(site)
    folder = tables(
        zone_boundaries=[("1234567890", None, None, text)],
        subway_arrivals=[arrival("r", at("18:00"))],
    )
    with pytest.raises(Exception, match="zone 1234567890"):
        job(spark, folder, str(site))
    assert read_folder_contents(site) == before


def test_documents_are_replaced_on_non_local_file_system(spark, rough, site):
    with settings(
        spark, {"fs.viewfs.mounttable.shared.link./web": site.parent.as_uri()}
    ):
        full_refresh(spark, rough, f"viewfs://shared/web/{site.name}")
    assert all(
        read_script(site / name, variable) for name, variable in DOCUMENTS.items()
    )
    assert not list(site.glob("_staging*"))


def test_arrivals_refresh_reads_and_writes_only_arrivals(
    spark, tables, site, tmp_path_factory
):
    all_tables_folder = tables(
        subway_arrivals=[arrival("r", at("18:00"))] * 2
        + [arrival("r", at("19:01"), None)]
    )
    arrivals_folder = tmp_path_factory.mktemp("alone")
    (arrivals_folder / "subway_arrivals.parquet").write_bytes(
        Path(all_tables_folder, "subway_arrivals.parquet").read_bytes()
    )
    before = read_folder_contents(site)
    report = collect_sorted(
        arrivals_only_refresh(spark, str(arrivals_folder), str(site))
    )
    after = read_folder_contents(site)
    assert report == [
        (2, 3, "2026-07-13 19:01", round(len(after["arrivals.js"]) / 1024, 1))
    ]
    assert [name for name in after if after[name] != before[name]] == ["arrivals.js"]


def test_empty_tables_produce_complete_documents(spark, tables, site):
    summary = {
        row[:2]: row[2]
        for row in collect_sorted(agg_export_summary(spark, tables(), str(site)))
    }
    profile, boundary, arrivals = (
        read_script(site / name, variable) for name, variable in DOCUMENTS.items()
    )
    assert (profile["range"], profile["days"], profile["dongs"]) == (
        [None, None],
        0,
        {},
    )
    assert boundary["features"] == arrivals["stations"] == []
    assert (summary["arrivals", "trains"], summary["arrivals", "snapshot_kst"]) == (
        "0",
        "2026-07-13 18:25",
    )


def test_district_documents_partition_full_profile(spark, city, site):
    zone_profile_export(spark, city, str(site), now=at("12:00"))
    full_profile = read_script(site / "profile.js", "PROFILE")
    seen_codes = []
    for row in district_profile_documents(
        spark, city, str(site), now=at("12:00")
    ).collect():
        district_zones = {
            code: zone
            for code, zone in full_profile["dongs"].items()
            if (zone["gu"] or "") == row.district
        }
        document = parse_script(row.document, "PROFILE")
        assert document == {**full_profile, "dongs": district_zones} and list(
            document["dongs"]
        ) == sorted(district_zones)
        counts = [
            count
            for zone in district_zones.values()
            for hourly_counts in zone["obs"].values()
            for count in hourly_counts
        ]
        assert (row.zones, row.filled_slots, row.observations) == (
            len(district_zones),
            sum(map(bool, counts)),
            sum(counts),
        )
        folder = (
            site
            / "district_profiles"
            / f"district_sha256={hashlib.sha256(row.district.encode()).hexdigest()}"
        )
        assert [part_file.read_text() for part_file in folder.glob("part-*")] == [
            row.document + "\n"
        ]
        assert collect_sorted(
            read_district_document(spark, str(site), row.district)
        ) == [(row.document,)]
        seen_codes += district_zones
    assert sorted(seen_codes) == list(full_profile["dongs"])


def test_archived_run_spans_at_most_two_files(spark, city, tmp_path):
    with settings(spark, MULTI_PARTITION_SETTINGS):
        boards = collect_sorted(arrival_board_archive(spark, city, str(tmp_path)))
    run_id = boards[len(boards) // 2][0]
    archived_df = read_archived_run(spark, str(tmp_path), run_id)
    assert collect_sorted(archived_df) == [
        board for board in boards if board[0] == run_id
    ]
    assert (
        len(set(collect_sorted(archived_df, "_metadata.file_name"))) <= 2
        and len(archived_df.inputFiles()) == 12
    )


def test_json_records_are_compact_complete_and_overwrite_previous_export(
    spark, tables, tmp_path
):
    arrival_records_json_export(
        spark, tables(subway_arrivals=[arrival("earlier", None)] * 3), str(tmp_path)
    )
    folder = tables(subway_arrivals=[arrival(None, at("18:00:00.000007"), "가람\n😀")])
    arrival_records_json_export(spark, folder, str(tmp_path))
    files = (tmp_path / "arrival_records").glob("part-*")
    assert "".join(gzip.decompress(path.read_bytes()).decode() for path in files) == (
        '{"dag_run_id":null,"event_at":"2026-07-13T18:00:00.000007","station":"가람\\n😀",'
        '"line":"","service":"","updn":"","eta_s":null,"msg":"","dest":"","is_last":false}\n'
    )


def test_gzip_json_records_match_uncompressed_and_are_smaller(spark, tables, tmp_path):
    folder = tables(
        subway_arrivals=[
            arrival(f"run {n // 50}", at("18:00"), eta=n) for n in range(500)
        ]
    )
    compressed_df = arrival_records_json_export(spark, folder, str(tmp_path / "packed"))
    uncompressed_df = arrival_records_json_export(
        spark, folder, str(tmp_path / "plain"), compression="none"
    )
    (compressed_file,), (uncompressed_file,) = tmp_path.glob(
        "packed/*/*.json.gz"
    ), tmp_path.glob("plain/*/*.json")
    assert (
        gzip.decompress(compressed_file.read_bytes()) == uncompressed_file.read_bytes()
    )
    assert compressed_file.stat().st_size < uncompressed_file.stat().st_size / 10
    assert (
        collect_sorted(compressed_df) == collect_sorted(uncompressed_df)
        and compressed_df.count() == 500
    )


def test_tiles_contain_their_zones_sorted_by_code(spark, city, tmp_path):
    zones_by_tile = defaultdict(list)
    parts_by_tile = defaultdict(list)
    for *tile, code, _ in collect_sorted(zone_tile_export(spark, city, str(tmp_path))):
        zones_by_tile[tuple(tile)].append(code)
    tiles_df = spark.read.parquet(str(tmp_path / "zone_tiles"))
    for *tile, _, text in collect_sorted(
        tiles_df, "zoom", "tile_x", "tile_y", "piece", "text"
    ):
        parts_by_tile[tuple(tile)].append(text)

    assert parts_by_tile.keys() == zones_by_tile.keys()
    for tile, parts in parts_by_tile.items():
        codes = [
            feature["properties"]["code"]
            for feature in json.loads("".join(parts))["features"]
        ]
        assert (
            codes == sorted(codes)
            and sorted(set(codes)) == zones_by_tile[tile]
            and len(parts) == len(codes) + 2
        )


def test_read_tile_by_coordinates_returns_unclipped_features(spark, tables, tmp_path):
    folder = tables(
        zone_boundaries=[("a", "동", None, polygon(make_square(-10.000004, 10, 20)))]
        * 2
    )
    assert collect_sorted(
        zone_tile_export(spark, folder, str(tmp_path), zooms=[1])
    ) == [(1, 0, 0, "a", 1), (1, 1, 0, "a", 1)]
    text = "".join(read_tile(spark, str(tmp_path), 1, 1, 0))
    feature = (
        "Feature",
        ("a", "동", None),
        ("Polygon", ((*make_square(-10, 10, 20), (-10, 10)),)),
    )
    assert plain(json.loads(text)) == ("FeatureCollection", (feature,))
