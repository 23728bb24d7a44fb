"""Tests for reconstructing journeys from arrival boards generated from a known synthetic timetable."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from citytide.operators.ordering import HOT_GROUP_SETTING
from citytide.plans.subway.journeys import dense_feed_journeys, train_journey_linking
from citytide.sources.tables import read_table
from tests.support import arrival, at, physical_plan, collect_sorted, settings

STATIONS = ["가람", "나루", "다솜", "라온", "마루", "바다"]
HOPS_S = [100, 150, 130, 180]
START = at("23:20:00")
LATE_TRAIN = 3


def make_timetable(
    train: int, as_of_s: int, delay_s: int, hops_s: list[int] = HOPS_S
) -> list[int]:
    """Return arrival times in seconds. ``LATE_TRAIN``'s delay is only known once it has left its second stop."""
    times = [1200 + 400 * train]
    for stop, hop in enumerate(hops_s, 1):
        times.append(
            times[-1]
            + hop
            + (
                delay_s
                if (train, stop) == (LATE_TRAIN, 2) and as_of_s > times[1]
                else 0
            )
        )
    return times


def make_prediction(
    now: int, stations: list[str], stop: int, updn: str = "상선", **countdown
) -> tuple:
    service = f"{stations[-1]} 방향 / 다음 {stations[stop + 1]}"
    return arrival(
        f"run {now}",
        START + timedelta(seconds=now),
        stations[stop],
        "1002",
        service,
        updn,
        **countdown,
    )


def generate_boards(
    stations: list[str],
    updn: str,
    delay_s: int,
    every_s: int = 60,
    ahead_s: int = 600,
    hops_s=HOPS_S,
):
    for now in range(0, 8400, every_s):
        for train in range(6):
            for stop, arrival_s in enumerate(
                make_timetable(train, now, delay_s, hops_s)
            ):
                if 0 < arrival_s - now <= ahead_s:
                    countdown = (
                        {"eta": arrival_s - now}
                        if updn == "상선"
                        else {"eta": 0, "msg": f"{arrival_s - now}초 뒤"}
                    )
                    yield make_prediction(now, stations, stop, updn, **countdown)


def collect_journeys(rows) -> list[list]:
    stops_by_journey = defaultdict(list)
    for stop in sorted(
        (row for row in rows if not row.unplaced),
        key=lambda row: (row.journey_id, row.stop_no),
    ):
        stops_by_journey[stop.journey_id].append(stop)
    return list(stops_by_journey.values())


@pytest.mark.parametrize("lost_s", [50, 90, 300, 600])
def test_links_journeys_in_both_directions_across_midnight(spark, tables, lost_s):
    rows = [
        *generate_boards(STATIONS, "상선", lost_s),
        *generate_boards(STATIONS[::-1], "하선", lost_s),
    ]
    invalid_rows = [
        arrival(None, None),
        arrival("run 0", START, None, eta=60),
        (*rows[0][:6], 86_000, *rows[0][7:]),
    ]
    rows = random.Random(10).sample(
        rows + rows[::3] + invalid_rows, len(rows + rows[::3] + invalid_rows)
    )
    result = train_journey_linking(spark, tables(subway_arrivals=rows)).collect()

    assert sum(row.reports for row in result) == len(rows)
    assert {row.unplaced: row.reports for row in result if row.unplaced} == dict(
        no_time=1, no_station=1, no_position=1
    )
    assert len(collect_journeys(result)) == 12
    for index, stops in enumerate(collect_journeys(result)):
        train = index % 6
        stations = STATIONS if index < 6 else STATIONS[::-1]
        assert [stop.station for stop in stops] == stations[:-1]
        assert [
            (stop.arrival_at - START).total_seconds() for stop in stops
        ] == make_timetable(train, 9999, lost_s)
        expected_delays = (
            [0, 0, lost_s, lost_s, lost_s] if train == LATE_TRAIN else [0] * 5
        )
        assert (
            [stop.delay_s for stop in stops]
            == [stop.countdown_error_s for stop in stops]
            == expected_delays
        )


def test_links_journeys_with_twenty_minute_poll_interval(spark, tables):
    stations = [f"역 {index}" for index in range(18)]
    rows = generate_boards(
        stations, "상선", 240, every_s=1200, ahead_s=1500, hops_s=HOPS_S * 4
    )
    journeys = collect_journeys(
        train_journey_linking(spark, tables(subway_arrivals=list(rows))).collect()
    )
    assert [[stop.station for stop in stops] for stops in journeys] == [
        stations[:-1]
    ] * 6
    assert [stops[-1].delay_s for stops in journeys] == [0, 0, 0, 240, 0, 0]


def test_links_journeys_from_position_only_messages(spark, tables):
    rows = []
    for train in range(5):
        # The third train dwells at its second station for an extra five minutes.
        arrival_times = [
            600 * train + 120 * stop + 300 * (train == 2 and stop > 1)
            for stop in range(5)
        ]
        for now in range(arrival_times[0], arrival_times[-1] + 1, 60):
            last_stop = sum(time <= now for time in arrival_times) - 1
            is_dwelling = now + 60 not in arrival_times
            messages = [
                f"{STATIONS[last_stop]} 정차",
                "앞역 정차" if is_dwelling else "앞역 떠남",
            ]
            messages += [
                f"{stops_away}정거장 앞 ({STATIONS[last_stop]})"
                for stops_away in range(2, 5)
            ]
            rows += [
                make_prediction(now, STATIONS, n, eta=0, msg=messages[n - last_stop])
                for n in range(last_stop + (not is_dwelling), 5)
            ]
    journeys = collect_journeys(
        train_journey_linking(spark, tables(subway_arrivals=rows)).collect()
    )
    assert [[stop.delay_s for stop in stops] for stops in journeys] == [
        [0, 0, *[300 * (n == 2)] * 3] for n in range(5)
    ]


def test_city_journeys_are_consistent_and_account_for_every_row(spark, city):
    result = train_journey_linking(spark, city).collect()
    assert (
        sum(row.reports for row in result)
        == read_table(spark, city, "subway_arrivals").count()
    )
    assert max(map(len, collect_journeys(result))) >= 5
    for stops in collect_journeys(result):
        assert [stop.stop_no for stop in stops] == list(
            range(1, len(stops) + 1)
        ) and stops[0].hop_s is None
        assert (
            len({(stop.subway_id, stop.updn_line, stop.heading) for stop in stops}) == 1
        )
        assert len({stop.station for stop in stops}) == len(stops)
        for prev_stop, stop in pairwise(stops):
            assert stop.arrival_at - prev_stop.arrival_at == timedelta(
                seconds=stop.hop_s
            )


def test_dense_feed_journeys_match_held_out_train_ids(spark, city):
    labelled = dense_feed_journeys(spark, city).filter("train_id IS NOT NULL").collect()

    def count_pairs_sharing(*columns: str) -> int:
        return sum(
            n * (n - 1)
            for n in Counter(
                tuple(row[name] for name in columns) for row in labelled
            ).values()
        )

    correct_pairs = count_pairs_sharing("journey_id", "train_id")
    assert correct_pairs > 0.95 * count_pairs_sharing(
        "journey_id"
    ) and correct_pairs > 0.95 * count_pairs_sharing("train_id")


def test_stops_are_shuffled_once_with_partition_count_scaled_to_input(spark, tables):
    rows = [
        *generate_boards(STATIONS, "상선", 200),
        *generate_boards(STATIONS[::-1], "하선", 0),
    ]
    rows += rows[:1] * 400
    data_dir = tables(subway_arrivals=rows)
    expected = collect_sorted(train_journey_linking(spark, data_dir))
    with settings(
        spark, {HOT_GROUP_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        linked_df = train_journey_linking(spark, data_dir)
        shuffles = re.findall(
            r"Exchange\nInput .*arrival#.*\nArguments: \w+\(.*, (\d+)\)",
            physical_plan(linked_df),
        )
        assert shuffles == [str(-(-len(rows) // 100))]
        assert collect_sorted(linked_df) == expected
