"""Tests for column functions: rounding, wall-clock arithmetic, WKT parsing and arrival message parsing."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql.functions import col, get, lit, struct

from citytide.functions import times, wkt
from citytide.functions.arrivals import (
    heading,
    line_label,
    parse_message_fields,
    next_station,
)
from citytide.functions.jsontext import JsonEnvelope
from citytide.functions.numbers import round_half_even
from tests.support import plain


def evaluate(spark, values, *columns) -> list:
    """Evaluate column expressions against ``values``, exposed as column ``v``."""
    rows = spark.createDataFrame(pa.table({"v": values})).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@pytest.mark.parametrize("places", [0, 1, 3, 5, 11])
def test_rounding_matches_python_at_and_near_decimal_ties(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 10**places
        for digits in range(17)
        for _ in range(150)
    ]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    assert evaluate(spark, values, round_half_even("v", places)) == [
        round(value, places) for value in values
    ]


@trials(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=40))
def test_rounding_matches_python_for_any_double(spark, values):
    assert evaluate(spark, values, round_half_even("v")) == [
        round(value, 3) for value in values
    ]


def test_rounding_preserves_null_and_nan(spark):
    *numbers, nan = evaluate(
        spark,
        [0.0625, 0.1875, 3.0035, 0.0055, 0.0005, None, math.nan],
        round_half_even("v"),
    )
    assert numbers == [0.062, 0.188, 3.003, 0.005, 0.001, None] and math.isnan(nan)


def test_wall_clock_arithmetic_ignores_session_dst(spark):
    timestamps = [
        "2026-03-08 02:30:59.999999",
        "2026-11-01 01:00:00",
        "1969-12-31 23:59:59.5",
        None,
    ]
    time_col = col("v").cast("timestamp_ntz")
    floor = times.period_start(times.period_number(time_col, times.HOUR), times.HOUR)
    ceiling = times.period_start(
        times.next_period_number(time_col, times.HOUR), times.HOUR
    )
    assert evaluate(spark, timestamps, floor, ceiling, times.minute_text(time_col)) == [
        (datetime(2026, 3, 8, 2), datetime(2026, 3, 8, 3), "2026-03-08 02:30"),
        (datetime(2026, 11, 1, 1), datetime(2026, 11, 1, 1), "2026-11-01 01:00"),
        (datetime(1969, 12, 31, 23), datetime(1970, 1, 1), "1969-12-31 23:59"),
        (None, None, None),
    ]


def test_format_local_minute_uses_city_time_zone():
    assert times.format_local_minute("2026-07-13T15:30:59+00:00") == "2026-07-14 00:30"
    utc_offset = datetime.fromisoformat(times.format_local_minute()) - datetime.now(
        timezone.utc
    ).replace(tzinfo=None)
    assert timedelta(hours=8, minutes=58) < utc_offset <= timedelta(hours=9)


TRIANGLE = [[0, 0], [1, 0], [0, 1], [0, 0]]
VALID_WKT = {
    "POINT (1 2)": ("Point", [1, 2]),
    "point(-.5 +1.e1)": ("Point", [-0.5, 10]),
    "POINT Z (1 2 3)": ("Point", [1, 2, 3]),
    "POINT M (1 2 3)": ("Point", [1, 2]),
    "multipoint (1 2 .5, 3 4 -6)": ("MultiPoint", [[1, 2, 0.5], [3, 4, -6]]),
    "MULTIPOLYGON Z(EMPTY, ((1 2 3)))": ("MultiPolygon", [[], [[[1, 2, 3]]]]),
    "POINT EMPTY": ("Point", []),
    "MULTIPOINT (1 2, 3 4)": ("MultiPoint", [[1, 2], [3, 4]]),
    "MULTIPOINT ((1 2), (3 4))": ("MultiPoint", [[1, 2], [3, 4]]),
    "LINESTRING ZM (1 2 3 0,007 4E-1 5 0)": ("LineString", [[1, 2, 3], [7, 0.4, 5]]),
    "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))": (
        "MultiLineString",
        [[[1, 2], [3, 4]], [[5, 6], [7, 8]]],
    ),
    " \n Polygon ( ( 0\t0 ,\r\n1  0,0 1 , 0 0 ) ) \n": ("Polygon", [TRIANGLE]),
    "polygon empty": ("Polygon", []),
    "MULTIPOLYGON(((0 0,1 0,0 1,0 0),(0 0)), empty)": (
        "MultiPolygon",
        [[TRIANGLE, [[0, 0]]], []],
    ),
}
COLLECTION_WKT = [
    "GEOMETRYCOLLECTION EMPTY",
    "geometrycollection(point(1 2),POLYGON EMPTY)",
    "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (1 2)), LINESTRING (1 2, 3 4))",
]
# Synthetic, deliberately malformed WKT strings.
INVALID_WKT = [
    "",
    "#",
    "POLYGON",
    "POLYGONEMPTY",
    "POLYGON ()",
    "POLYGON (())",
    "POLYGON (0 0, 1 1)",
    "POLYGON ((1 2, x))",
    "POLYGON ((1 2,))",
    "POLYGON ((1 2 3 4))",
    "LINESTRING (1 2, 3 4 5)",
    "POLYGON ((1 2) (3 4))",
    "POLYGON ((1.2.3 4))",
    "POLYGON ((1 2, 3",
    "POLYGON ((1 2)))",
    "POINT (1 2, 3 4)",
    "POINT (NaN 1)",
    "POINT (1 2), POINT (3 4)",
    "CIRCLE (1 2)",
    "GEOMETRYCOLLECTION ()",
    "GEOMETRYCOLLECTION (#)",
    "GEOMETRYCOLLECTION (POINT (1 2)",
    "GEOMETRYCOLLECTION (POINT (1))",
    "GEOMETRYCOLLECTION (POINT (1 2)), POINT (3 4)",
    "GEOMETRYCOLLECTION (POINT (1 2)), GEOMETRYCOLLECTION (POINT (3 4))",
]


def test_wkt_converts_to_geojson_with_correct_nesting(spark):
    wkt_col = col("v")
    feature = wkt.feature_json(
        struct(lit(None).alias("name")),
        wkt.geometry_type(wkt_col),
        wkt.coordinates(wkt_col),
    )
    assert list(map(json.loads, evaluate(spark, list(VALID_WKT), feature))) == [
        {
            "type": "Feature",
            "properties": {"name": None},
            "geometry": {"type": geom_type, "coordinates": coords},
        }
        for geom_type, coords in VALID_WKT.values()
    ]


def test_wkt_syntax_is_validated_without_raising(spark):
    texts = COLLECTION_WKT + INVALID_WKT
    parsed = evaluate(
        spark, texts, wkt.geometry_type(col("v")), wkt.coordinates(col("v"))
    )
    expected = {
        text: "GeometryCollection" if text in COLLECTION_WKT else None for text in texts
    }
    assert {text: geom_type for text, (geom_type, _) in zip(texts, parsed)} == expected


def test_large_ring_is_parsed_completely(spark):
    text = f"POLYGON (({', '.join(f'{n}.5 {n}' for n in range(200_000))}))"
    ring = get(get(wkt.coordinates(col("v")), 0), 0)
    complete, truncated = evaluate(
        spark, [text, text[:-1]], wkt.geometry_type(col("v")), get(ring, 199_999)
    )
    assert complete == ("Polygon", [199_999.5, 199_999]) and truncated[0] is None


def test_parses_arrival_message_fields(spark):
    expected = {
        " 3분 15초 뒤 ": ("countdown", 195, None, None),
        "0006분 뒤": ("countdown", 360, None, None),
        "45초 뒤": ("countdown", 45, None, None),
        "3정거장 앞 (나루(터))": ("stops_away", None, 3, "나루(터)"),
        "앞역 정차": ("previous_stop", None, 1, None),
        "곧 들어옴": ("entering", None, 0, None),
        "가 람 정차": ("standing", None, 0, "가 람"),
        **dict.fromkeys(
            ["", "뒤", "12345초 뒤", "３분 뒤", "6분 뒤\n", "\t6분 뒤", " 정차"],
            ("other", None, None, None),
        ),
    }
    assert evaluate(
        spark, list(expected), *parse_message_fields(col("v")).values()
    ) == list(expected.values())


def test_extracts_heading_and_next_station_from_service(spark):
    services = [
        "끝 방향 / 다음 가람 [급행] [급행]",
        "끝 방향 / 다음 가 방향 / 다음 나",
        "끝 방향 / 다음  [급행]",
        "순환",
        None,
    ]
    assert plain(
        evaluate(spark, services, heading(col("v")), next_station(col("v")))
    ) == (
        ("끝 [급행]", "가람 [급행]"),
        ("끝", "가 방향 / 다음 나"),
        ("끝 [급행]", None),
        ("순환", None),
        (None, None),
    )


def test_unknown_lines_have_an_empty_label(spark):
    codes = ["1002", "1093", "1002 ", "9999", None]
    assert evaluate(spark, codes, line_label(col("v"))) == [
        "2호선",
        "서해선",
        "",
        "",
        "",
    ]


def test_json_envelope_requires_trailing_list_and_valid_identifier():
    assert JsonEnvelope.around(n=None, 역=[]).assigned_to("A") == JsonEnvelope(
        'window.A = {"n":null,"역":[', "]};"
    )
    with pytest.raises(ValueError):
        JsonEnvelope.around(items=[], n=1)
    with pytest.raises(ValueError):
        JsonEnvelope.around(items=[]).assigned_to("a; b")
