"""Point-in-time snapshots of station arrival boards, built from the arrival log.

The log is ingested in runs. The snapshot as of a target time is the entire run that contains the latest event in the
lookback window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from citytide.functions.arrivals import (
    FEATURED_STATIONS,
    LINE_LABELS,
    RECORD_FIELDS,
    board_sort_keys,
    record_columns,
    station_sort_keys,
)
from citytide.functions.times import (
    as_wall_clock,
    minute_text,
    next_period_number,
    period_number,
    timestamp_ntz_lit,
)
from citytide.operators.ordering import number_rows, running_total

# The maximum age of a snapshot relative to its target time, and the target time used when none is given.
LOOKBACK = timedelta(minutes=90)
DEFAULT_TARGET = "2026-07-13 18:25:00"

TargetTime = datetime | str


def filter_to_lookback(
    events: DataFrame,
    target: TargetTime,
    lookback: timedelta = LOOKBACK,
    date_column: str | None = None,
) -> DataFrame:
    """Filter events to the ``lookback`` window ending at ``target``, inclusive at both ends.

    Parquet statistics do not prune on wall-clock timestamps, so pass ``date_column`` to enable partition pruning if the
    table is partitioned by date.
    """
    end = as_wall_clock(target)
    start = end - lookback
    if date_column:
        events = events.filter(col(date_column).between(start.date(), end.date()))
    return events.filter(
        col("event_at").between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )


def covering_target_periods(
    time_column: str, interval: timedelta, lookback: timedelta = LOOKBACK
) -> Column:
    """Return the period numbers of the targets, spaced ``interval`` apart, whose lookback contains ``time_column``."""
    if lookback < interval:
        raise ValueError(
            "the lookback must be at least as long as the time between targets"
        )
    return sequence(
        next_period_number(time_column, interval),
        period_number(col(time_column) + lit(lookback), interval),
    )


def get_latest_event(
    arrivals: DataFrame,
    target: TargetTime,
    lookback: timedelta = LOOKBACK,
    date_column: str | None = None,
) -> DataFrame:
    """Return the time and run id of the latest event in the lookback window, if any. Ties go to the highest run id."""
    recent = filter_to_lookback(arrivals, target, lookback, date_column).select(
        "dag_run_id", "event_at"
    )
    return recent.orderBy(desc("event_at"), desc_nulls_last("dag_run_id")).limit(1)


def get_run_as_of(
    arrivals: DataFrame,
    target: TargetTime,
    lookback: timedelta = LOOKBACK,
    date_column: str | None = None,
) -> DataFrame:
    """Return all rows of the latest event's run, regardless of their own timestamps. A null run id matches no rows.

    The run id is collected first, so that it is pushed down to the second scan as a literal to skip files and row
    groups.
    """
    latest_event = get_latest_event(arrivals, target, lookback, date_column).first()
    return arrivals.filter(
        col("dag_run_id") == lit(latest_event.dag_run_id if latest_event else None)
    )


def build_display_rows(
    arrivals: DataFrame, line_labels: Mapping[str, str] = LINE_LABELS
) -> DataFrame:
    """Derive ``station`` and the display fields from feed rows, keeping the raw columns used to sort boards."""
    display_df = arrivals.withColumns(
        {"station": col("statn_nm"), **record_columns(line_labels)}
    )
    return display_df.select(
        "dag_run_id", "event_at", "station", "subway_id", "updn_line", *RECORD_FIELDS
    )


def compute_station_totals(display_df: DataFrame) -> DataFrame:
    """Aggregate one run by station into the number of ``trains`` and the minute the latest one was ``received``."""
    return display_df.groupBy("station").agg(
        count("*").alias("trains"), minute_text(F.max("event_at")).alias("received")
    )


def compute_run_totals(display_df: DataFrame, target: TargetTime) -> DataFrame:
    """Summarize a run as one row of ``stations``, ``trains`` and ``snapshot_kst``.

    For an empty run, ``snapshot_kst`` falls back to the minute of ``target``.
    """
    return compute_station_totals(display_df).agg(
        count("*").alias("stations"),
        expr("coalesce(sum(trains), 0) AS trains"),
        coalesce(F.max("received"), minute_text(timestamp_ntz_lit(target))).alias(
            "snapshot_kst"
        ),
    )


def number_stations(
    stations: DataFrame, featured: Sequence[str] = FEATURED_STATIONS
) -> DataFrame:
    """Add ``station_pos``, the position of each station in the published list."""
    numbered = number_rows(
        stations, station_sort_keys(col("station"), featured), "station_pos"
    )
    return numbered.withColumn("station_pos", col("station_pos").cast("int"))


def number_arrivals(display_df: DataFrame) -> DataFrame:
    """Add ``arrival_pos``, the position of each train on its station's board."""
    ranked = running_total(display_df, ["station"], board_sort_keys(), lit(1))
    return ranked.withColumn("arrival_pos", expr("int(before + 1)")).drop(
        "before", "total"
    )


def build_nested_boards(display_df: DataFrame) -> DataFrame:
    """Return one row per run and station, with its trains as a sorted array that keeps duplicates.

    Each board is a single value, so it must fit in one task's memory. :func:`number_arrivals` has no such limit.
    """
    # Build the struct before aggregating, so that it is copied as one packed value instead of field by field.
    packed = display_df.withColumn("train", struct(*board_sort_keys(), "line", "updn"))
    boards = packed.groupBy("station", "dag_run_id").agg(
        minute_text(F.max("event_at")).alias("received"),
        count("*").alias("trains"),
        sort_array(collect_list("train")).alias("sorted"),
    )
    trains = arrays_zip(*[col("sorted")[name].alias(name) for name in RECORD_FIELDS])
    return boards.select(
        "dag_run_id", "station", "received", "trains", trains.alias("arrivals")
    )
