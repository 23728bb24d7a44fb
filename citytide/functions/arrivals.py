"""Constants and expressions for the subway feed: line codes, display records, board messages and service names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from citytide.functions.text import lookup

# Maps each line code in the arrival feed to its display label.
LINE_LABELS = {
    "1001": "1호선",
    "1002": "2호선",
    "1003": "3호선",
    "1004": "4호선",
    "1005": "5호선",
    "1006": "6호선",
    "1007": "7호선",
    "1008": "8호선",
    "1009": "9호선",
    "1063": "경의중앙선",
    "1065": "공항철도",
    "1067": "경춘선",
    "1075": "수인분당선",
    "1077": "신분당선",
    "1092": "우이신설선",
    "1093": "서해선",
}

# The stations that boards list first, in this order.
FEATURED_STATIONS = ("하늬벌", "도담내", "솔미르")

# Service names have the format "DESTINATION 방향 / 다음 NEXT_STATION", plus a suffix for express trains.
NEXT_STATION_MARKER = " 방향 / 다음 "
EXPRESS_MARKER = " [급행]"

# Suffixes of countdown messages and stopped-train messages.
COUNTDOWN_MARKER = "뒤"
STOPPED_MARKER = "정차"

# Zero means no countdown. Negative values and values over an hour are feed errors.
IS_VALID_COUNTDOWN = "barvl_dt_sec BETWEEN 1 AND 3600"

# Regex for each kind of board message, in order of precedence.
MESSAGE_PATTERNS = {
    "countdown": r"(?=\d)(?:(\d{1,4})분 )?(?:(\d{1,4})초 )?뒤",
    "stops_away": r"(\d{1,4})정거장 앞 \((.+)\)",
    "previous_stop": r"앞역 (?:떠남|정차)",
    "entering": r"곧 들어옴",
    "standing": r"(.+) 정차",
}

RECORD_FIELDS = ("line", "service", "updn", "eta_s", "msg", "dest", "is_last")


def line_label(code: Column, labels: Mapping[str, str] = LINE_LABELS) -> Column:
    """Return the label for a line code, or an empty string if the code is null or unknown."""
    return coalesce(lookup(code, labels), lit(""))


def record_columns(labels: Mapping[str, str] = LINE_LABELS) -> dict[str, Column]:
    """Return the display columns for a feed row. Null strings default to empty and a null flag to false. A null
    countdown stays null, because zero is a value that some routes always send."""
    return {
        "line": line_label(col("subway_id"), labels),
        "service": expr("coalesce(train_line_nm, '')"),
        "updn": expr("coalesce(updn_line, '')"),
        "eta_s": expr("int(barvl_dt_sec)"),
        "msg": expr("coalesce(arvl_msg2, '')"),
        "dest": expr("coalesce(terminal_statn_nm, '')"),
        "is_last": expr("coalesce(is_last_train, false)"),
    }


def board_sort_keys() -> list[Column]:
    """Return ascending sort keys for a board's trains: raw line code, raw direction, countdown, then other fields.

    Each nullable key is preceded by an is-null flag, so nulls also sort last inside an array of structs.
    """
    nulls_last_keys = [
        key
        for name in ("subway_id", "updn_line", "eta_s")
        for key in (isnull(name), col(name))
    ]
    return [*nulls_last_keys, *map(col, ("service", "msg", "dest", "is_last"))]


def station_sort_keys(
    station: Column, featured: Sequence[str] = FEATURED_STATIONS
) -> list[Column]:
    """Return station sort keys: featured stations in the given order, then the rest by name, nulls last."""
    featured_rank = nullif(
        array_position(lit(list(featured)).cast("array<string>"), station), lit(0)
    )
    return [featured_rank.asc_nulls_last(), station.asc_nulls_last()]


def parse_message_fields(message: Column) -> dict[str, Column]:
    """Parse a board message into its ``kind`` and, where applicable, ``eta_s``, ``stops`` and ``place``."""
    text = trim(message)
    patterns = {
        name: rf"(?s)\A{pattern}\z" for name, pattern in MESSAGE_PATTERNS.items()
    }
    kind = coalesce(
        *[when(text.rlike(pattern), name) for name, pattern in patterns.items()],
        lit("other"),
    )

    def extract(name: str, group: int) -> Column:
        return regexp_extract(text, patterns[name], group)

    def extract_int(name: str, group: int) -> Column:
        return coalesce(extract(name, group).try_cast("int"), lit(0))

    implied_stops = lookup(kind, {"previous_stop": 1, "entering": 0, "standing": 0})
    return {
        "kind": kind,
        "eta_s": when(
            kind == "countdown",
            extract_int("countdown", 1) * 60 + extract_int("countdown", 2),
        ),
        "stops": when(kind == "stops_away", extract_int("stops_away", 1)).otherwise(
            implied_stops
        ),
        "place": when(kind == "stops_away", extract("stops_away", 2)).when(
            kind == "standing", extract("standing", 1)
        ),
    }


def next_station(service: Column) -> Column:
    """Extract the next station from a service name, or null if there is none."""
    station = regexp_extract(
        service, rf"(?s)\Q{NEXT_STATION_MARKER}\E(.*?)(?:\Q{EXPRESS_MARKER}\E)?\z", 1
    )
    return nullif(station, lit(""))


def heading(service: Column) -> Column:
    """Extract the destination and express suffix, the parts of a service name that are constant across stations."""
    express_suffix = when(service.endswith(EXPRESS_MARKER), EXPRESS_MARKER).otherwise(
        ""
    )
    return concat(substring_index(service, NEXT_STATION_MARKER, 1), express_suffix)
