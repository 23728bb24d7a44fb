"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert to a timezone-aware timestamp first, which shifts any
value that falls in a daylight-saving gap of the session time zone. Interval arithmetic and casts do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, substring

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed timestamps are in the city's local time, which is UTC+9 all year.
CITY_TIMEZONE = timezone(timedelta(hours=9))

# A Monday midnight before any data, so period numbers are non-negative and align with clock and week boundaries.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_wall_clock(moment: datetime | str) -> datetime:
    """Return ``moment`` as a naive datetime in city local time, parsing ISO strings and converting aware values."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(CITY_TIMEZONE).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_ntz_lit(moment: datetime | str) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in city local time."""
    return expr(f"TIMESTAMP_NTZ '{as_wall_clock(moment).isoformat(sep=' ')}'")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", _column(end) - _column(start), lit(unit))


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the sequential index of the period of size ``length`` that contains ``timestamp``."""
    return elapsed(expr(_ORIGIN), timestamp, length)


def next_period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``timestamp``."""
    return period_number(_column(timestamp) - lit(MICROSECOND), length) + 1


def period_start(period_index: Column | str, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return expr(_ORIGIN) + lit(length) * _column(period_index)


def minute_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM``, dropping seconds. String values are truncated to 16 characters."""
    return substring(_column(timestamp).cast("string"), 1, 16)


def format_local_minute(moment: datetime | str | None = None) -> str:
    """Format ``moment`` (default: now) as ``YYYY-MM-DD HH:MM`` in city local time."""
    return as_wall_clock(moment or datetime.now(CITY_TIMEZONE)).isoformat(
        sep=" ", timespec="minutes"
    )
