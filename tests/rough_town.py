"""Generate a small synthetic dataset full of nulls, duplicates, ties and boundary values.

Values are drawn from short lists so that they collide often. One date is New York's daylight saving transition,
when 02:00 skips to 03:00.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime, timedelta

from tests.support import polygon

SIDE, STEP, WEST, SOUTH = 5, 0.01, 158.0, 30.0
CODES = [f"90000{row}{column}000" for row in range(SIDE) for column in range(SIDE)]
STATIONS = [
    "하늬벌",
    "도담내",
    "가람",
    "가람 ",
    "",
    "나루(터)",
    "😀",
    "ｚ",
    unicodedata.normalize("NFD", "가람"),
]
DAYS = [
    datetime(2026, 3, 8),
    *(datetime(2026, 7, day) for day in (1, 2, 3, 4, 5, 7, 8, 9, 11, 12, 13, 14)),
]
MESSAGES = [
    "3분 15초 뒤",
    " 6분 뒤 ",
    "45초 뒤",
    "12345초 뒤",
    "뒤",
    "6분 뒤\n",
    "2정거장 앞 (나루(터))",
    "2정거장 앞 ()",
    "앞역 떠남",
    "앞역 정차",
    "곧 들어옴",
    "가\n람 정차",
    " 정차",
    "",
    '[알림] "따옴표"\r\n\\  😀',
]


def _corner(column: float, row: float) -> tuple[float, float]:
    return round(WEST + column * STEP + 0.0003 * (row % 2), 7), round(
        SOUTH + row * STEP + 0.0004 * (column % 3), 7
    )


def _cell(column: float, row: float, side: float = 1) -> list[tuple[float, float]]:
    return [
        _corner(column + dx * side, row + dy * side)
        for dx, dy in [(0, 0), (1, 0), (1, 1), (0, 1)]
    ]


def _generate_boundaries(rng: random.Random) -> list[tuple]:
    rows = []
    for index, code in enumerate(CODES):
        ring = _cell(index % SIDE, index // SIDE)[:: rng.choice([1, -1])]
        boundary_wkt = rng.choice(
            [str, str.lower, lambda wkt: wkt.replace(", ", " ,\n")]
        )(polygon(ring))
        rows.append(
            (
                code,
                f"동{index % 7}",
                rng.choice([f"구{index // 10}"] * 5 + [None]),
                boundary_wkt,
            )
        )
    a, b, c, d = _cell(7, 0)
    hole = _cell(7.25, 2.25, 0.5)
    island = polygon(_cell(9, 9)).removeprefix("POLYGON ")
    return rows + [
        ("bow tie", None, "구0", polygon([a, c, b, d])),
        ("with hole", "동1", "구0", polygon(_cell(7, 2), hole)),
        ("in hole", "동1", "구1", polygon([hole[0], *hole])),
        (
            "two parts",
            "동2",
            "",
            f"MULTIPOLYGON({polygon(_cell(5, 0)).removeprefix('POLYGON ')},{island})",
        ),
        ("zz large", "동3", "구2", polygon(_cell(2.5, 3.5, 30))),
        (CODES[6], "동6", "구0", polygon(_cell(1.3, 1.4))),
        ("open", "동4", "구2", "POLYGON ((158 30, 158.1 30, 158.1 30.1, 158 30.1))"),
        ("flat", "동4", "구2", "POLYGON ((158 30, 158.1 30, 158 30))"),
        ("far", "동4", "구2", "POLYGON ((181 89, 181.01 89, 181 91, 181 89))"),
        ("point", "동5", None, "POINT (158.000005 +.5e1)"),
        ("points", "동5", None, "MULTIPOINT ((1 2), (3 4))"),
        ("lines", "동5", None, "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))"),
        ("empty", "동5", "구1", "POLYGON EMPTY"),
        ("no text", "동5", "구1", None),
        (None, "동 1", "구0", polygon(_cell(0, 5))),
        (None, unicodedata.normalize("NFD", "동2"), "　구1", "POLYGON ((158 30, 158.1"),
        (None, None, "구1", "GEOMETRYCOLLECTION (POINT (1 2))"),
    ]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_hour():
        offset = rng.choice(
            [timedelta()] * 12 + [timedelta(minutes=30), timedelta(microseconds=1)]
        )
        return choice_or_null(
            rng.choice(DAYS)
            + timedelta(hours=rng.choice([22, 23, 0, 1, 2, 3, 5, 9, 14]))
            + offset
        )

    def random_timestamp():
        start = rng.choice(
            [
                datetime(2026, 3, 8, 1),
                datetime(2026, 7, 12, 23),
                datetime(2026, 7, 13, 16, 30),
            ]
        )
        return choice_or_null(
            start
            + timedelta(
                minutes=5 * rng.randrange(26), microseconds=rng.choice([0, 0, 0, 1])
            )
        )

    def random_metrics():
        parking = choice_or_null(0.875, 0.90625, 1.0, 1.5, rng.randrange(17) / 16)
        return (
            choice_or_null(3.0, 3.5, 3.5625, 5.0, 4.0, 3.0, 0.0),
            choice_or_null(None, None, -1.0, 0.0, 300.5),
            parking,
        )

    def random_location():
        return choice_or_null(0.0, *[WEST + rng.uniform(0, 0.09)] * 9), choice_or_null(
            0.0, *[SOUTH + rng.uniform(0, 0.05)] * 9
        )

    def random_zone():
        return choice_or_null(
            *[CODES[0]] * 8,
            *[CODES[1]] * 3,
            CODES[2],
            CODES[6],
            CODES[18],
            f"{CODES[0]} ",
            "in hole",
            "",
        )

    def random_arrival():
        event_at = random_timestamp()
        run_id = event_at and choice_or_null(
            f"run {event_at:%d} {event_at.hour * 2 + event_at.minute // 30}",
            f"manual {event_at:%d %H}",
        )
        service = choice_or_null(
            f"끝 방향 / 다음 {rng.choice([*STATIONS[1:], '종점'])}{rng.choice(['', ' [급행]'])}",
            "순환",
            "",
        )
        train = (
            choice_or_null("1002", "1075", "1093", "1041"),
            service,
            choice_or_null("상선", "하선", ""),
            choice_or_null(0, -5, 60, 90, 400, 86000),
        )
        station = choice_or_null(*STATIONS, *STATIONS[:1] * 4)
        return (
            run_id or choice_or_null("run 13 36"),
            event_at,
            station,
            *train,
            choice_or_null(*MESSAGES),
            choice_or_null("끝", ""),
            choice_or_null(True, False),
        )

    stale_arrivals = [
        (
            f"stuck {poll}",
            datetime(2026, 7, 13, 6, poll // 2),
            "멈춤",
            None,
            None,
            "상선",
            eta,
            None,
            None,
            None,
        )
        for poll in range(9)
        for eta in ([0, 60] if poll == 4 else [0, 60, None])
    ]
    revisions = [
        (
            n,
            choice_or_null(DAYS[-1], DAYS[-2]),
            random_zone(),
            random_hour(),
            *random_metrics(),
            choice_or_null(True, False),
        )
        for n in range(400)
    ]
    car_counts = [
        choice_or_null(-1, 0, 8, 9, 17, 18, 25, 2**31 - 1) for _ in range(400)
    ]
    zone_dim_rows = [
        (
            choice_or_null(*CODES[:12]),
            choice_or_null("동1", "동2", "ｚ", "😀"),
            choice_or_null("구0", "구1", "a/b=%"),
        )
        for _ in range(20)
    ]
    positions = [
        (
            rng.choice([1, 1, 2, 3, 4]),
            choice_or_null(7, 8),
            random_timestamp(),
            *random_location(),
            choice_or_null(0, 3, 4, 5),
        )
        for _ in range(400)
    ]
    return {
        "zone_hourly": with_duplicates(
            [(random_zone(), random_hour(), *random_metrics()) for _ in range(1200)]
            + [("new", DAYS[-1], 4, 1, 1)]
        ),
        "zone_dim": with_duplicates(zone_dim_rows),
        "zone_boundaries": with_duplicates(_generate_boundaries(rng)),
        "subway_arrivals": with_duplicates(
            [random_arrival() for _ in range(1500)] + stale_arrivals
        ),
        "zone_hourly_revisions": with_duplicates(revisions),
        "subway_stations": [
            (station_id, choice_or_null(*STATIONS), *random_location())
            for station_id in range(40)
        ],
        "parking_lots": [
            (lot_id, choice_or_null("주차터"), *random_location())
            for lot_id in range(1, 60)
        ],
        "parking_readings": with_duplicates(
            [
                (rng.randrange(6), random_timestamp(), cars, choice_or_null(0, 10, 20))
                for cars in car_counts
            ]
        ),
        "bus_positions": with_duplicates(positions),
    }
