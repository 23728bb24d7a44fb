"""Historical arrival board snapshots at regular intervals.

Both jobs are as-of lookups for many target times at once. To avoid a range join, events are first pre-aggregated to
the latest one before each target, then exploded to the few targets whose lookback window contains them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, sequence, to_date

from citytide.functions.times import (
    DAY,
    HOUR,
    minute_text,
    next_period_number,
    period_number,
    period_start,
)
from citytide.operators.boards import covering_target_periods
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint


def arrival_board_replay(
    spark: SparkSession, location: Location, every: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return the run the export would select, with counts and snapshot time, at regular targets on each logged date."""
    if DAY % every:
        raise ValueError("the time between targets must divide a day")
    arrivals = read_table(spark, location, "subway_arrivals")
    latest_events = checkpoint(
        arrivals.filter("event_at IS NOT NULL")
        .groupBy(
            "dag_run_id",
            next_period_number("event_at", every).alias("slot"),
            to_date("event_at").alias("day"),
        )
        .agg(F.max("event_at").alias("event_at"))
    )
    selected_runs = (
        latest_events.withColumn(
            "target", explode(covering_target_periods("event_at", every))
        )
        .groupBy("target")
        .agg(expr("max((event_at, dag_run_id)).dag_run_id AS dag_run_id"))
    )
    first_period = period_number(col("day").cast("timestamp_ntz"), every)
    day_periods = explode(sequence(first_period, first_period + (DAY // every - 1)))
    targets = latest_events.select("day").distinct().select(day_periods.alias("target"))

    station_totals = arrivals.groupBy("dag_run_id", "statn_nm").agg(
        count("*").alias("n"), F.max("event_at").alias("at")
    )
    run_totals = station_totals.groupBy("dag_run_id").agg(
        count("*").alias("stations"),
        F.sum("n").alias("trains"),
        F.max("at").alias("snapshot_at"),
    )
    snapshots = targets.join(
        selected_runs.join(run_totals, "dag_run_id"), "target", "left"
    )
    return snapshots.withColumn("target_at", period_start("target", every)).select(
        "target_at",
        "dag_run_id",
        expr("coalesce(stations, 0) AS stations"),
        expr("coalesce(trains, 0) AS trains"),
        minute_text(coalesce("snapshot_at", "target_at")).alias("snapshot_kst"),
    )


def station_asof_boards(
    spark: SparkSession, location: Location, every: timedelta = HOUR
) -> DataFrame:
    """Return each station's latest board as of each target, so stations missing from the latest run still have one."""
    arrivals = read_table(spark, location, "subway_arrivals").dropna(
        subset=["statn_nm", "dag_run_id"]
    )
    time_bucket = next_period_number("event_at", every).alias("slot")
    partial_aggs = arrivals.groupBy(
        col("statn_nm").alias("station"), "dag_run_id", time_bucket
    ).agg(
        F.max("event_at").alias("newest_at"),
        count("*").alias("trains"),
        expr("min(barvl_dt_sec) FILTER (WHERE barvl_dt_sec > 0) AS next_eta_s"),
    )
    board_window = Window.partitionBy("station", "dag_run_id")
    latest_boards = (
        partial_aggs.withColumns(
            {
                "trains": F.sum("trains").over(board_window),
                "next_eta_s": F.min("next_eta_s").over(board_window),
            }
        )
        .withColumn("target", explode(covering_target_periods("newest_at", every)))
        .groupBy("station", "target")
        .agg(expr("max((newest_at, dag_run_id, trains, next_eta_s)) AS board"))
    )
    return latest_boards.select(
        "station", period_start("target", every).alias("target_at"), "board.*"
    )
