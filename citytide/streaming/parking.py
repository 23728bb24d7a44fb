"""Streaming occupancy alerts for the parking feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    to_date,
)

from citytide.operators.ordering import with_previous
from citytide.operators.readings import deduplicate_readings, filter_valid_readings
from citytide.sources.schemas import get_schema_ddl
from citytide.sources.stored import StoredTable, hash_bucket, composite_partition_key
from citytide.sources.tables import Location, stream_table
from citytide.sources.workspace import resolve_output_folder, scratch_table
from citytide.streaming.runner import AVAILABLE_NOW, TriggerOptions, run_stream

# Occupancy thresholds at which a lot becomes full and open again. The gap between them (hysteresis) prevents flapping.
FULL_PERCENT, OPEN_PERCENT = 90, 80

_ALERT_SCHEMA = "lot_id bigint, event_at timestamp_ntz, new_state string, parked_cars int, total_spaces int"

_STATE_SQL = f"""CASE
    WHEN 100L * parked_cars >= {FULL_PERCENT}L * total_spaces THEN 'full'
    WHEN 100L * parked_cars <= {OPEN_PERCENT}L * total_spaces THEN 'open'
END"""

_LOT_DAY_KEYS = ["lot_id", "day"]


def filter_threshold_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings at or beyond a threshold, which set ``new_state`` regardless of the prior state."""
    return (
        deduplicate_readings(readings)
        .withColumn("new_state", expr(_STATE_SQL))
        .filter("new_state IS NOT NULL")
    )


def detect_state_changes(threshold_readings: DataFrame) -> DataFrame:
    """Return the threshold readings whose state differs from the previous one. This needs no running state."""
    lagged_df = with_previous(threshold_readings, ["lot_id"], "event_at", ["new_state"])
    return lagged_df.filter("new_state != coalesce(previous.new_state, 'open')").drop(
        "previous"
    )


def _filter_by_lot_days(df: DataFrame, lot_days: DataFrame, how: str) -> DataFrame:
    return (
        df.withColumn("day", to_date("event_at"))
        .join(lot_days, _LOT_DAY_KEYS, how)
        .select(*df.columns)
    )


def _get_daily_first_and_last(df: DataFrame) -> DataFrame:
    """Return the first and last threshold reading for each lot and date."""
    reading = struct(*df.drop("lot_id").columns)
    boundaries = array_distinct(array(F.min(reading), F.max(reading)))
    return (
        df.groupBy("lot_id", to_date("event_at"))
        .agg(boundaries.alias("ends"))
        .select("lot_id", inline("ends"))
    )


def stream_parking_alerts(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    buckets: int = 4,
) -> DataFrame:
    """Maintain a table of alerts for parking lot transitions between full and open.

    A late reading can add, move or remove alerts on its own date, and change whether the lot's first threshold reading
    after that date is an alert. Each batch recomputes only these. For all other dates it needs just the first and last
    threshold reading, stored in a small boundary table. All tables are partitioned by date and lot hash bucket;
    ``buckets`` must not change across restarts.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/parking_alerts"
    partition_key = composite_partition_key(
        to_date("event_at"), hash_bucket("lot_id", buckets)
    )
    history_table = StoredTable(
        spark, f"{job_dir}/readings", get_schema_ddl("parking_readings"), partition_key
    )
    boundary_table, alerts_table = (
        StoredTable(spark, f"{job_dir}/{name}", _ALERT_SCHEMA, partition_key)
        for name in ("day_ends", "table")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_id, batch_df)
        if alerts_table.has(batch_id):
            return
        lot_days = scratch_table(
            batch_df.select("lot_id", to_date("event_at").alias("day")).distinct(),
            "lot-days",
        )
        batch_partitions = history_table.partitions_of(batch_df)
        threshold_readings = scratch_table(
            filter_threshold_readings(
                _filter_by_lot_days(
                    history_table.read(batch_partitions), lot_days, "left_semi"
                )
            ),
            "settling",
        )
        boundary_table.replace(
            batch_id,
            _filter_by_lot_days(
                boundary_table.read(batch_partitions), lot_days, "left_anti"
            ).unionByName(_get_daily_first_and_last(threshold_readings)),
            batch_partitions,
        )

        batch_buckets = {partition.split("_")[-1] for partition in batch_partitions}
        boundaries = boundary_table.read(
            partition
            for partition in boundary_table.partitions()
            if partition.split("_")[-1] in batch_buckets
        )
        boundaries = _filter_by_lot_days(
            boundaries.join(lot_days, "lot_id", "left_semi"), lot_days, "left_anti"
        )
        # At most two rows per lot and date. A null-state marker for each batch date flags the next row to recompute.
        timeline = boundaries.unionByName(
            lot_days.selectExpr("lot_id", "CAST(day AS timestamp_ntz) AS event_at"),
            True,
        )
        follows_marker = lag(isnull("new_state"), default=False).over(
            Window.partitionBy("lot_id").orderBy("event_at")
        )
        boundaries = scratch_table(
            timeline.withColumn("is_open", follows_marker).filter(
                "new_state IS NOT NULL"
            ),
            "day-ends",
        )

        invalidated_df = boundaries.filter("is_open")
        affected_partitions = {
            *batch_partitions,
            *alerts_table.partitions_of(invalidated_df),
        }
        unchanged_alerts = _filter_by_lot_days(
            alerts_table.read(affected_partitions), lot_days, "left_anti"
        ).join(invalidated_df, ["lot_id", "event_at"], "left_anti")
        recomputed_alerts = detect_state_changes(
            boundaries.unionByName(threshold_readings.withColumn("is_open", lit(True)))
        )
        alerts_table.replace(
            batch_id,
            unchanged_alerts.unionByName(
                recomputed_alerts.filter("is_open").drop("is_open")
            ),
            affected_partitions,
        )

    stream_df = stream_table(spark, location, "parking_readings", pace.files_per_batch)
    run_stream(
        filter_valid_readings(stream_df), process_batch, job_dir, pace, keep_batch=True
    )
    return alerts_table.read()
