"""Health checks for subway data collection: incomplete runs, station feed gaps and frozen arrival boards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit

from citytide.functions.text import fingerprint
from citytide.functions.times import SECOND, elapsed, period_number
from citytide.operators.boards import LOOKBACK
from citytide.operators.ordering import cumulative_sum, number_rows
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

# Columns that identify a distinct arrival board entry.
BOARD_ENTRY_COLUMNS = ("subway_id", "updn_line", "barvl_dt_sec", "arvl_msg2")


def collection_run_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report each run's total and distinct row counts, time range, and stations gained or lost since the previous run."""
    arrivals = read_table(spark, location, "subway_arrivals").filter(
        "dag_run_id IS NOT NULL"
    )
    key_cols = ["dag_run_id", "statn_nm", "event_at"]
    row_counts = arrivals.groupBy(
        *key_cols, *fingerprint(*arrivals.drop(*key_cols).columns)
    ).count()
    station_runs = checkpoint(
        row_counts.groupBy("dag_run_id", "statn_nm").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("event_at").alias("first_event"),
            F.max("event_at").alias("last_event"),
        )
    )
    runs = station_runs.groupBy("dag_run_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("statn_nm").alias("stations"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    ordered_runs = number_rows(
        runs.filter("last_event IS NOT NULL"), ["last_event", "dag_run_id"], "turn"
    )
    previous_runs = ordered_runs.selectExpr(
        "turn + 1 AS turn",
        "dag_run_id AS previous_run",
        "stations AS previous_stations",
    )

    # Emit each station under its own run and the next, so a station present in both has a count of 2.
    retained_counts = (
        station_runs.filter("statn_nm IS NOT NULL")
        .join(ordered_runs.select("dag_run_id", "turn"), "dag_run_id")
        .selectExpr("statn_nm", "explode(array(turn, turn + 1)) AS turn")
        .groupBy("turn", "statn_nm")
        .count()
        .groupBy("turn")
        .agg(expr("count_if(count = 2) AS stayed"))
    )
    audit = ordered_runs.join(previous_runs, "turn", "left").join(
        retained_counts, "turn", "left"
    )
    return audit.selectExpr(
        *runs.columns,
        "previous_run",
        "IF(previous_run IS NULL, NULL, stations - coalesce(stayed, 0)) AS stations_gained",
        "previous_stations - coalesce(stayed, 0) AS stations_lost",
    )


def station_feed_gaps(
    spark: SparkSession, location: Location, longer_than: timedelta = LOOKBACK
) -> DataFrame:
    """Find station feed gaps exceeding ``longer_than`` and count the runs that ended during each gap."""
    arrivals = read_table(spark, location, "subway_arrivals").filter(
        "event_at IS NOT NULL"
    )
    # A qualifying gap cannot fit inside one period, so only each period's first and last events matter.
    periods = (
        arrivals.filter("statn_nm IS NOT NULL")
        .groupBy(
            col("statn_nm").alias("station"),
            period_number("event_at", longer_than).alias("period"),
        )
        .agg(
            F.min("event_at").alias("silent_until"),
            F.max("event_at").alias("last_event"),
        )
    )
    gaps = periods.withColumn(
        "silent_from",
        lag("last_event").over(Window.partitionBy("station").orderBy("period")),
    )
    gaps = gaps.filter(expr("silent_until - silent_from") > lit(longer_than))

    # Union gap endpoints and run ends into one timeline, so missed runs are the difference of two cumulative counts.
    # Ties sort as gap end (-1), run end (0), gap start (1), which makes both gap endpoints exclusive.
    gap_keys = ["station", "silent_from", "silent_until"]
    endpoints = gaps.selectExpr(
        *gap_keys, "stack(2, silent_until, -1, silent_from, 1) AS (moment, side)"
    )
    run_ends = (
        arrivals.filter("dag_run_id IS NOT NULL")
        .groupBy("dag_run_id")
        .agg(F.max("event_at").alias("moment"))
    )
    timeline = endpoints.unionByName(
        run_ends.selectExpr("moment", "0 AS side"), allowMissingColumns=True
    )
    cumulative_runs = cumulative_sum(
        timeline, ["moment", "side"], expr("int(side = 0)"), "runs_so_far"
    ).filter("side != 0")
    missed_runs = cumulative_runs.groupBy(*gap_keys).agg(
        expr("sum(-side * runs_so_far) AS runs_missed")
    )
    return missed_runs.select(
        *gap_keys,
        elapsed("silent_from", "silent_until", SECOND).alias("gap_s"),
        "runs_missed",
    )


def frozen_board_streaks(
    spark: SparkSession, location: Location, min_runs: int = 3
) -> DataFrame:
    """Detect stale feeds: consecutive runs in which a station reported an identical set of board entries.

    Boards are compared by entry count and an order-independent 128-bit fingerprint, which avoids collecting entries
    into an array. Each window partition then holds one row per run of a station.
    """
    arrivals = read_table(spark, location, "subway_arrivals").dropna(
        subset=["statn_nm", "dag_run_id", "event_at"]
    )
    entries = arrivals.groupBy(
        col("statn_nm").alias("station"),
        "dag_run_id",
        *fingerprint(*BOARD_ENTRY_COLUMNS),
    ).agg(F.max("event_at").alias("shown_at"))
    boards = entries.groupBy("station", "dag_run_id").agg(
        F.max("shown_at").alias("shown_at"),
        expr(
            "struct(count(*) AS entries, bit_xor(print_1), bit_xor(print_2)) AS board"
        ),
    )

    station_window = Window.partitionBy("station").orderBy("shown_at", "dag_run_id")
    changes = boards.withColumn(
        "is_new", ~col("board").eqNullSafe(lag("board").over(station_window))
    )
    streaks = (
        changes.withColumn(
            "streak",
            count_if("is_new").over(
                station_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("station", "streak")
        .agg(
            expr("min((shown_at, dag_run_id)) AS first"),
            expr("max((shown_at, dag_run_id)) AS last"),
            count("*").alias("runs"),
            F.max("board.entries").alias("entries"),
        )
    )
    return streaks.filter(col("runs") >= min_runs).selectExpr(
        "station",
        "first.dag_run_id AS first_run",
        "last.dag_run_id AS last_run",
        "first.shown_at AS first_at",
        "last.shown_at AS last_at",
        "runs",
        "entries",
    )
