"""Streaming jobs for the bus feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, window

from citytide.functions.times import period_number
from citytide.operators.readings import CONGESTION_LEVEL, HAS_VALID_CONGESTION, TRIP_GAP
from citytide.sources.stored import StoredTable, hash_bucket, composite_partition_key
from citytide.sources.tables import Location, stream_table
from citytide.sources.workspace import resolve_output_folder
from citytide.streaming.runner import AVAILABLE_NOW, TriggerOptions, run_stream

_WINDOW_SCHEMA = """
    route_id bigint, window_start timestamp_ntz, reports bigint, crowded_reports bigint, congestion_sum bigint
"""

_TRIP_SCHEMA = """
    vehicle_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, reports bigint,
    congestion_sum bigint, congestion_reports bigint, max_congestion int
"""


def stream_route_crowding(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    length: str = "90 minutes",
    slide: str = "30 minutes",
) -> DataFrame:
    """Maintain crowding metrics per route over sliding windows of local event time."""
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/route_crowding"
    crowding_table = StoredTable(
        spark, f"{job_dir}/table", _WINDOW_SCHEMA, to_date("window_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.withColumn(
            "window_start", window("event_at", length, slide)["start"]
        )
        totals = windowed_df.groupBy("route_id", "window_start").agg(
            count("*").alias("reports"),
            expr("count_if(congestion = 5) AS crowded_reports"),
            F.sum("congestion").alias("congestion_sum"),
        )
        crowding_table.add_up(batch_id, totals, ["route_id", "window_start"])

    stream_df = stream_table(spark, location, "bus_positions", pace.files_per_batch)
    run_stream(
        stream_df.dropna(subset=["route_id", "event_at"]).filter(HAS_VALID_CONGESTION),
        process_batch,
        job_dir,
        pace,
    )
    return (
        crowding_table.read()
        .withColumn("mean_congestion", expr("congestion_sum / reports"))
        .drop("congestion_sum")
    )


def _aggregate_partial_trips(reports: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate each vehicle's reports into tumbling windows of ``max_gap``, which cannot span two trips."""
    by_period = reports.groupBy(
        "vehicle_id", period_number("event_at", max_gap).alias("period")
    )
    return by_period.agg(
        F.min("event_at").alias("started_at"),
        F.max("event_at").alias("ended_at"),
        count("*").alias("reports"),
        expr(f"sum({CONGESTION_LEVEL}) AS congestion_sum"),
        expr(f"count({CONGESTION_LEVEL}) AS congestion_reports"),
        expr(f"max({CONGESTION_LEVEL}) AS max_congestion"),
    ).drop("period")


def _merge_partial_trips(partial_trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge trip intervals that overlap or are within ``max_gap``. A vehicle has at most two intervals per period."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("started_at", "ended_at")
    gap = col("started_at") - F.max("ended_at").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_trip = (
        partial_trips.withColumn("is_new", gap > lit(max_gap))
        .withColumn("trip", count_if("is_new").over(vehicle_window))
        .groupBy("vehicle_id", "trip")
    )
    return by_trip.agg(
        F.min("started_at").alias("started_at"),
        *[F.max(name).alias(name) for name in ("ended_at", "max_congestion")],
        *[
            F.sum(name).alias(name)
            for name in ("reports", "congestion_sum", "congestion_reports")
        ],
    ).drop("trip")


def stream_bus_trips(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    pause: timedelta = TRIP_GAP,
    buckets: int = 4,
) -> DataFrame:
    """Sessionize each bus's reports into trips with crowding metrics. A late report may extend a trip or merge two.

    Trips are partitioned by start date, end date and vehicle hash bucket, so a batch can prune by partition name and
    rewrite only the partitions it could affect. ``buckets`` must not change across restarts.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/bus_trips"
    partition_key = composite_partition_key(
        to_date("started_at"), to_date("ended_at"), hash_bucket("vehicle_id", buckets)
    )
    trips_table = StoredTable(spark, f"{job_dir}/table", _TRIP_SCHEMA, partition_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = {
            "started_at": col("event_at") - lit(pause),
            "ended_at": col("event_at") + lit(pause),
        }
        ranges = [
            partition.split("_")
            for partition in trips_table.partitions_of(batch_df.withColumns(bounds))
        ]

        def overlaps_batch(partition: str) -> bool:
            first, last, bucket = partition.split("_")
            return any(
                bucket == batch_bucket and first <= end and start <= last
                for start, end, batch_bucket in ranges
            )

        affected_partitions = list(filter(overlaps_batch, trips_table.partitions()))
        partial_trips = trips_table.read(affected_partitions).unionByName(
            _aggregate_partial_trips(batch_df, pause)
        )
        trips_table.replace(
            batch_id, _merge_partial_trips(partial_trips, pause), affected_partitions
        )

    stream_df = stream_table(spark, location, "bus_positions", pace.files_per_batch)
    run_stream(
        stream_df.filter("event_at IS NOT NULL"),
        process_batch,
        job_dir,
        pace,
        keep_batch=True,
    )
    mean_expr = "try_divide(congestion_sum, congestion_reports) AS mean_congestion"
    return trips_table.read().selectExpr(
        "vehicle_id", "started_at", "ended_at", "reports", mean_expr, "max_congestion"
    )
