"""Job tests with hand-computed results on small inputs, covering ties, nulls and interval boundaries."""

from __future__ import annotations

import math
import unicodedata
from datetime import date

import pytest

from citytide.jobs import discover_jobs
from tests.support import (
    arrival,
    assert_same_rows,
    at,
    make_fact,
    polygon,
    collect_sorted,
    make_square,
)

JOBS = discover_jobs()


@pytest.fixture
def run(spark, tables):
    return lambda job_name, **table_rows: JOBS[job_name](spark, tables(**table_rows))


def make_zone_strip(codes: str) -> list[tuple]:
    """Build boundary rows for adjacent unit squares running east from the origin; a space in `codes` leaves a gap."""
    return [
        (code, None, None, polygon(make_square(x, 0)))
        for x, code in enumerate(codes)
        if code != " "
    ]


def test_arrival_board_replay(run):
    rows = [
        arrival("a", at("08:00")),
        arrival("b", at("08:00"), None),
        arrival("b", None),
        arrival("b", at("20:01")),
    ]
    replay = collect_sorted(
        run("arrival_board_replay", subway_arrivals=[*rows, arrival(None, at("20:10"))])
    )
    by_time = {row[0].strftime("%H:%M"): row[1:] for row in replay}
    assert len(replay) == 288
    assert (
        by_time["08:00"]
        == by_time["09:30"]
        == by_time["20:05"]
        == ("b", 2, 3, "2026-07-13 20:01")
    )
    assert all(
        by_time[time] == (None, 0, 0, f"2026-07-13 {time}")
        for time in ("07:55", "09:35", "20:00", "20:10")
    )


def test_arrival_message_parse(run):
    messages = [
        (" 1분 5초 뒤", 0),
        (" 1분 5초 뒤", 65),
        ("2정거장 앞 (가(나))", None),
        ("앞역 정차", 0),
        ("12345초 뒤", 1),
        (None, 0),
    ]
    assert collect_sorted(
        run(
            "arrival_message_parse",
            subway_arrivals=[
                arrival(None, None, msg=msg, eta=eta) for msg, eta in messages
            ],
        )
    ) == [
        (" 1분 5초 뒤", "countdown", 65, None, None, 2, 1),
        ("12345초 뒤", "other", None, None, None, 1, 0),
        ("2정거장 앞 (가(나))", "stops_away", None, 2, "가(나)", 1, 0),
        ("앞역 정차", "previous_stop", None, 1, None, 1, 1),
    ]


def test_boundary_code_recovery(run):
    nfd_name = unicodedata.normalize("NFD", "가　람")
    boundaries = [(None, nfd_name, "구", "x")] * 2 + [
        (None, "나루", "구", "x"),
        (None, None, "구", "x"),
        (None, "다솜", "구", None),
    ]
    dim_rows = [
        ("1", "가람", "구"),
        ("1", "가 람", "구"),
        ("2", "나루", "구"),
        ("3", "나루", "구"),
        ("4", None, "구"),
    ]
    result_df = run(
        "boundary_code_recovery", zone_boundaries=boundaries, zone_dim=dim_rows
    )
    assert_same_rows(
        result_df,
        [
            (nfd_name, "구", 2, 1, "1"),
            ("나루", "구", 1, 2, None),
            (None, "구", 1, 0, None),
        ],
    )


def test_bus_parking_lag_correlation(run):
    facts = [make_fact("a", at(f"0{hour}:00"), bus=3 + hour) for hour in range(3)]
    facts += [
        make_fact("a", at(f"0{hour + 3}:30"), parking=1 - hour / 4) for hour in range(3)
    ]
    result_df = run("bus_parking_lag_correlation", zone_hourly=facts)
    assert_same_rows(
        result_df, [("a", 1, 1, None), ("a", 2, 2, None), ("a", 3, 3, -1.0)]
    )


def test_bus_zone_flows(run):
    track = [
        ("07:50", 0.5, 3),
        ("07:55", 9, 3),
        ("08:00", 1.5, 5),
        ("08:00", 1.5, None),
        ("08:10:01", 0.5, 3),
    ]
    positions = [(1, 1, at(time), lon, 0.5, level) for time, lon, level in track]
    positions += [(2, 1, at("08:00"), 0.5, 0.5, 4), (2, 1, at("08:01"), 1.5, 0.5, 0)]
    assert collect_sorted(
        run(
            "bus_zone_flows",
            bus_positions=positions,
            zone_boundaries=make_zone_strip("ab"),
        )
    ) == [("a", "b", 8, 2, 2, 5)]


def test_choropleth_map_layer(run):
    facts = [
        make_fact("a", at(f"0{hour}:00"), bus=level)
        for hour, level in enumerate([3, 4, 4.0004, 5])
    ]
    facts += [make_fact("unmapped", at("00:00"), bus=1), make_fact("a", None, bus=1)]
    layer = collect_sorted(
        run(
            "choropleth_map_layer",
            zone_hourly=facts,
            zone_boundaries=[("a", None, None, "x")] * 2,
        )
    )
    assert len(layer) == 72 and {row[3:] for row in layer[4:]} == {(None, 0)}
    assert [row[3:] for row in layer[:4]] == [(3, 1), (4, 2), (4, 2), (5, 4)]


def test_collection_run_audit(run):
    rows = [arrival("a", at("08:00"), "가람")] * 2 + [
        arrival("a", None, "나루"),
        arrival("timeless", None),
    ]
    rows += [
        arrival("b", at("07:00"), "나루"),
        arrival("b", at("08:00"), None),
        arrival("b", at("08:00"), "다솜"),
    ]
    assert collect_sorted(run("collection_run_audit", subway_arrivals=rows)) == [
        ("a", 3, 2, 2, at("08:00"), at("08:00"), None, None, None),
        ("b", 3, 3, 2, at("07:00"), at("08:00"), "a", 1, 1),
    ]


def test_crowded_zone_clusters(run):
    facts = [
        make_fact(code, at("08:00"), bus=level)
        for code, level in zip("abbcdx", [5, 3, 4, 3.49, 4, 5])
    ]
    assert collect_sorted(
        run(
            "crowded_zone_clusters",
            zone_hourly=facts,
            zone_boundaries=make_zone_strip("bacd"),
        )
    ) == [
        (8, "a", "a", 2),
        (8, "b", "a", 2),
        (8, "d", "d", 1),
    ]


def test_district_hour_rollup(run):
    facts = [
        make_fact("a", at("08:00"), bus=3),
        make_fact("a", at("09:00"), bus=4),
        make_fact("b", at("08:59"), bus=5),
    ]
    expected = [
        ("all", None, None, 4, 3, 2),
        ("all_hour", None, 8, 4, 2, 2),
        ("all_hour", None, 9, 4, 1, 1),
        ("district", "", None, 5, 1, 1),
        ("district", "구", None, 3.5, 2, 1),
        ("district_hour", "", 8, 5, 1, 1),
        ("district_hour", "구", 8, 3, 1, 1),
        ("district_hour", "구", 9, 4, 1, 1),
    ]
    dim_rows = [("a", "동", "구"), ("a", None, "하")]
    assert (
        collect_sorted(
            run("district_hour_rollup", zone_hourly=facts, zone_dim=dim_rows).drop(
                "metric"
            )
        )
        == expected
    )


def test_frequent_arrival_messages(run):
    messages = ["usual"] * 1997 + ["", "", "rare", None]
    result_df = run(
        "frequent_arrival_messages",
        subway_arrivals=[arrival(None, None, msg=msg) for msg in messages],
    )
    assert collect_sorted(result_df) == [("", 2, 2000), ("usual", 1997, 2000)]


def test_frozen_board_streaks(run):
    boards = {
        "e": [60],
        "d": [60, None],
        "c": [None, 60, 60],
        "b": [60, None],
        "a": [60],
        "f": [60],
    }
    rows = [
        arrival(run_id, at(f"0{hour}:00"), eta=eta)
        for hour, (run_id, etas) in enumerate(boards.items())
        for eta in etas
    ]
    result_df = run(
        "frozen_board_streaks",
        subway_arrivals=[*rows, arrival("elsewhere", at("02:30"), "나루")],
    )
    assert collect_sorted(result_df) == [
        ("가람", "d", "b", at("01:00"), at("03:00"), 3, 2)
    ]


@pytest.mark.parametrize("spike", [2.0, 1e15])
def test_hourly_anomalies(run, spike):
    occupancies = [0.5005, 0.5105] * 4 + [spike]
    facts = [
        make_fact("a", at("08:00", day), parking=occupancy)
        for day, occupancy in enumerate(occupancies, 1)
    ]
    facts += [("six peers", *row[1:]) for row in facts[2:]]
    stddev = 0.005 * math.sqrt(8 / 7)
    expected = (
        "a",
        "parking",
        at("08:00", 9),
        spike,
        8,
        0.5055,
        stddev,
        (spike - 0.5055) / stddev,
    )
    assert_same_rows(run("hourly_anomalies", zone_hourly=facts), [expected])


def test_hourly_gap_fill(run):
    facts = [
        make_fact("a", at(time), bus=level)
        for time, level in [("00:00", 0), ("00:59", 2), ("04:00", 5), ("09:00", 3)]
    ]
    filled = collect_sorted(
        run("hourly_gap_fill", zone_hourly=[*facts, make_fact("a", at("02:00"))])
    )
    assert [(row[2].hour, *row[3:]) for row in filled] == [
        (0, 1, False),
        (1, 2, True),
        (2, 3, True),
        (3, 4, True),
        (4, 5, False),
        (9, 3, False),
    ]


def test_last_train_times(run):
    readings = [
        ("23:50", 12, 60, "가"),
        ("03:59:59", 13, None, "나"),
        ("03:59:59", 13, 61, None),
        ("04:00", 13, 0, "다"),
    ]
    rows = [
        arrival(None, at(time, day), eta=eta, dest=dest, last=True)
        for time, day, eta, dest in readings
    ]
    assert collect_sorted(
        run("last_train_times", subway_arrivals=[*rows, arrival(None, at("05:00"))])
    ) == [
        (date(2026, 7, 12), "가람", None, None, 3, at("03:59:59"), at("04:01"), ""),
        (date(2026, 7, 13), "가람", None, None, 1, at("04:00"), None, "다"),
    ]


def test_nearest_covered_zone(run):
    facts = [
        make_fact("z", at("08:00"), bus=3),
        make_fact("y", at("08:00"), bus=3),
        make_fact("a", None, bus=3),
    ]
    result_df = run(
        "nearest_covered_zone",
        zone_hourly=facts,
        zone_boundaries=make_zone_strip("zayb c"),
    )
    assert collect_sorted(
        result_df.filter("metric = 'bus'"), "code", "hops", "source_code"
    ) == [("a", 1, "y"), ("b", 1, "y"), ("c", None, None), ("y", 0, "y"), ("z", 0, "z")]


def test_parking_full_episodes(run):
    readings = [
        ("23:00", 12, 0.9),
        ("00:10", 13, 1.5),
        ("00:20", 13, 0.5),
        ("01:00", 13, None),
        ("02:00", 13, 0.95),
    ]
    facts = [
        make_fact("a", at(time, day), parking=occupancy)
        for time, day, occupancy in [*readings, ("03:00", 13, 0.899)]
    ]
    assert collect_sorted(run("parking_full_episodes", zone_hourly=facts)) == [
        ("a", at("23:00", 12), at("00:00"), 2, 1),
        ("a", at("02:00"), at("02:00"), 1, 0.95),
    ]


def test_parking_time_weighted_occupancy(run):
    readings = [("08:15", 1), ("08:15", 4), ("08:20", -1), ("08:30", 10), ("11:00", 0)]
    result_df = run(
        "parking_time_weighted_occupancy",
        parking_readings=[(1, at(time), cars, 10) for time, cars in readings],
    )
    expected = [
        ("08:00", 2700, 0.8),
        ("09:00", 3600, 1.0),
        ("11:00", 3600, 0.0),
        ("12:00", 1800, 0.0),
    ]
    assert_same_rows(
        result_df,
        [(1, at(time), seconds, occupancy) for time, seconds, occupancy in expected],
    )


def test_profile_by_day_type(run):
    readings = [("23:59", 10, 3), ("00:00", 11, 4), ("23:00", 12, 5), ("23:00", 13, 4)]
    result_df = run(
        "profile_by_day_type",
        zone_hourly=[
            make_fact("a", at(time, day), bus=level) for time, day, level in readings
        ],
    )
    assert collect_sorted(result_df) == [
        ("a", "bus", 0, None, 4, 0, 1),
        ("a", "bus", 23, 3.5, 5, 2, 1),
    ]


def test_profile_change_report(run):
    facts = [
        make_fact("a", at("08:00", 12), 3, 100),
        make_fact("a", at("08:00"), 4, 100.0008, 0.5),
        make_fact("b", at("00:00"), 5),
    ]
    assert collect_sorted(
        run(
            "profile_change_report",
            zone_hourly=[*facts, make_fact(None, at("08:00", 14), 3)],
        )
    ) == [
        ("a", "bus", 8, 3, 3.5, 1, 2, "changed"),
        ("a", "parking", 8, None, 0.5, 0, 1, "new_slot"),
        ("b", "bus", 0, None, 5, 0, 1, "new_zone"),
    ]


def test_profile_percentile_bands(run):
    facts = [
        make_fact("a", at("08:00"), subway=wait) for wait in (10, 20, 20, None, 60)
    ] + [make_fact("a", at("09:00"), subway=7)]
    result_df = run("profile_percentile_bands", zone_hourly=facts)
    assert_same_rows(
        result_df,
        [("a", "subway", 8, 4, 13.0, 20.0, 48.0), ("a", "subway", 9, 1, 7.0, 7.0, 7.0)],
    )


def test_station_asof_boards(run):
    rows = [
        arrival("a", at("07:30"), eta=5),
        arrival("b", at("07:30"), eta=0),
        arrival("b", None, eta=90),
    ]
    result_df = run(
        "station_asof_boards",
        subway_arrivals=[*rows, arrival("c", at("12:00")), arrival(None, at("08:00"))],
    )
    assert collect_sorted(result_df) == [
        *[("가람", at(time), at("07:30"), "b", 2, 90) for time in ("08:00", "09:00")],
        *[("가람", at(time), at("12:00"), "c", 1, None) for time in ("12:00", "13:00")],
    ]


def test_station_feed_gaps(run):
    rows = [
        arrival(run_id, at(time))
        for run_id, time in [("a", "06:00"), ("b", "07:30"), (None, "09:00:00.500")]
    ]
    rows += [
        arrival(run_id, at(time), "나루")
        for run_id, time in [("c", "08:00"), ("d", "08:00"), ("d", "09:00:00.500")]
    ]
    assert collect_sorted(run("station_feed_gaps", subway_arrivals=rows)) == [
        ("가람", at("07:30"), at("09:00:00.500"), 5400, 1)
    ]


def test_station_network_hops(run):
    edges = [
        ("하늬벌", "b"),
        ("하늬벌", "a [급행]"),
        ("a", "c"),
        ("b", "c"),
        ("d", "하늬벌"),
        ("c", ""),
    ]
    rows = [
        arrival(None, None, station, service=f"끝 방향 / 다음 {next_station}")
        for station, next_station in edges
    ]
    assert collect_sorted(
        run("station_network_hops", subway_arrivals=rows), "station", "hops", "via"
    ) == [
        ("a", 1, "하늬벌"),
        ("b", 1, "하늬벌"),
        ("c", 2, "a"),
        ("d", None, None),
        ("하늬벌", 0, None),
    ]


def test_station_wait_profile(run):
    readings = [
        ("08:00", 12, 100),
        ("08:00", 12, 400),
        ("08:00", 12, 0),
        ("08:30", 12, 200),
        ("08:59", 13, 9000),
    ]
    result_df = run(
        "station_wait_profile",
        subway_arrivals=[
            arrival(None, at(time, day), eta=eta) for time, day, eta in readings * 2
        ],
    )
    assert collect_sorted(result_df) == [("가람", None, None, 8, 3, 2, 3100, 9000)]


def test_train_headways(run):
    readings = [
        ("08:00", 0),
        ("08:00", 100),
        ("08:00", 100),
        ("08:00", 200),
        ("08:00", 500),
        ("08:01", 7),
        ("09:00", 1),
    ]
    result_df = run(
        "train_headways",
        subway_arrivals=[
            arrival(None, at(time), eta=eta) for time, eta in [*readings, ("09:00", 61)]
        ],
    )
    assert_same_rows(
        result_df,
        [
            (None, None, 8, 2, 200, 200, 100 * math.sqrt(2)),
            (None, None, 9, 1, 60, 60, None),
        ],
    )


def test_uncovered_zone_interpolation(run):
    facts = [
        make_fact("A", at("08:00"), parking=0.25),
        make_fact("C", at("08:00"), parking=0.75),
    ]
    result_df = run(
        "uncovered_zone_interpolation",
        zone_hourly=facts,
        zone_boundaries=make_zone_strip("ABCabcdefghijk"),
    )
    assert collect_sorted(
        result_df.filter("hour_of_day = 8"), "code", "is_observed", "occupancy"
    ) == [
        *[("A", True, 0.25), ("B", False, 0.5), ("C", True, 0.75)],
        *[(code, False, 0.75) for code in "abcdefghij"],
        ("k", False, None),
    ]


def test_zone_code_reconciliation(run):
    result_df = run(
        "zone_code_reconciliation",
        zone_hourly=[make_fact(code, None) for code in ("a", "e", "e", None)],
        zone_dim=[("c", "동", "구"), ("d", None, None), ("e", "동", "구")],
        zone_boundaries=[
            ("a", "동", "구", None),
            ("b", "동", "구", ""),
            ("c", "동 ", "구", "x"),
            ("d", None, None, "x"),
            ("e", "동", "구", "x"),
        ],
    )
    assert collect_sorted(result_df) == [
        ("a", 1, 0, 1, 0, 1, "no_shape"),
        ("b", 0, 0, 1, 1, 1, "no_name"),
        ("c", 0, 1, 1, 1, 2, "name_conflict"),
        ("d", 0, 1, 1, 1, 1, "no_data"),
        ("e", 2, 1, 1, 1, 1, "ok"),
    ]


def test_zone_observation_coverage(run):
    facts = [
        make_fact("a", at("23:00", 12), 3, 60),
        make_fact("a", at("23:30", 12), 3),
        make_fact("a", at("02:00"), 4),
    ]
    assert_same_rows(
        run(
            "zone_observation_coverage",
            zone_hourly=[*facts, make_fact(None, at("00:00", 1))],
        ),
        [
            ("a", "bus", 3, 2, 2, date(2026, 7, 12), date(2026, 7, 13), 2 / 72, 2),
            ("a", "parking", 0, 0, 0, None, None, 0.0, None),
            (
                "a",
                "subway",
                1,
                1,
                1,
                date(2026, 7, 12),
                date(2026, 7, 12),
                1 / 72,
                None,
            ),
        ],
    )


def test_zone_peak_window(run):
    occupancy_by_hour = {23: 0.3, 0: 0.2, 1: 0.1, 5: 0.1, 6: 0.1, 7: 0.3}
    facts = [
        make_fact("a", at(f"{hour:02}:00"), parking=occupancy)
        for hour, occupancy in occupancy_by_hour.items()
    ]
    result_df = run(
        "zone_peak_window", zone_hourly=[*facts, make_fact("a", at("09:00"), bus=4)]
    )
    assert_same_rows(
        result_df,
        [
            ("a", "bus", 1, 9, 4.0, 9, 4.0, None, None),
            ("a", "parking", 6, 7, 0.3, 1, 0.1, 23, 0.2),
        ],
    )


def test_zone_bus_speeds(spark, tables):
    track = [("08:00", 0.5), ("08:10", 0.51), ("08:11", 0.9), ("08:21:01", 0.91)]
    data_dir = tables(
        bus_positions=[(1, 1, at(time), 0.5, lat, 3) for time, lat in track],
        zone_boundaries=make_zone_strip("a"),
    )
    distance_km = 6371 * math.radians(0.01)
    assert_same_rows(
        JOBS["zone_bus_speeds"](spark, data_dir),
        [("a", 8, 1, distance_km, 6 * distance_km, 1)],
    )
    assert collect_sorted(
        JOBS["zone_bus_speeds"](spark, data_dir, top_speed_kmh=3000),
        "steps",
        "rejected_steps",
    ) == [(2, 0)]


def test_zone_feed_sources_match_hourly_observations(spark, tables):
    data_dir = tables(
        zone_boundaries=make_zone_strip("ab"),
        subway_stations=[
            (1, "가람", 0.5, 0.5),
            (2, "가람", 1.5, 0.5),
            (3, "나루", 1.5, 0.5),
        ],
        subway_arrivals=[
            arrival("r", at("08:00"), station, eta=eta)
            for station, eta in [("가람", 9), ("나루", 0), ("다솜", 9)]
        ],
        parking_lots=[(1, None, 0.5, 0.5), (2, None, 0.5, 0.5)],
        parking_readings=[
            (1, at("08:00"), 1, 2),
            (2, at("08:00"), -1, 2),
            (3, at("08:00"), 1, 2),
        ],
        bus_positions=[
            (1, 7, at("08:00"), 0.5, 0.5, 0),
            (1, None, at("08:00"), 1.5, 0.5, 3),
        ],
    )
    sources = collect_sorted(JOBS["zone_feed_sources"](spark, data_dir))
    assert sources == [
        *[(None, "parking", 1, 1), (None, "subway", 1, 1)],
        *[("a", "bus", 1, 0), ("a", "parking", 2, 1), ("a", "subway", 1, 1)],
        *[("b", "bus", 1, 1), ("b", "subway", 2, 0)],
    ]
    hourly_by_zone = {
        row.admin_dong_code: row
        for row in JOBS["zone_hourly_build"](spark, data_dir).collect()
    }
    assert all(
        bool(reporting_count) == bool(hourly_by_zone[code][f"{feed}_obs"])
        for code, feed, _, reporting_count in sources
    )
