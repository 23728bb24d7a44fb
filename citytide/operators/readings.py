"""Validation and deduplication for the bus and car park feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Bus congestion is 3 (light), 4 (normal) or 5 (crowded); any other value means unknown.
HAS_VALID_CONGESTION = "congestion BETWEEN 3 AND 5"
CONGESTION_LEVEL = f"IF({HAS_VALID_CONGESTION}, congestion, NULL)"

# parked_cars can legitimately exceed total_spaces.
HAS_VALID_COUNTS = "parked_cars >= 0 AND total_spaces > 0"

# Session timeout: a longer gap between a bus's readings ends its trip.
TRIP_GAP = timedelta(minutes=10)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep car park readings with a non-null timestamp and valid counts."""
    return readings.filter(f"event_at IS NOT NULL AND {HAS_VALID_COUNTS}")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one valid reading per car park and timestamp, preferring the most cars, then the most spaces."""
    # Pack both counts into one bigint so Spark can take the max with a hash aggregate and avoid a sort.
    max_packed_counts = expr(
        "max(shiftleft(bigint(parked_cars), 32) + total_spaces) AS counts"
    )
    deduplicated = (
        filter_valid_readings(readings)
        .groupBy("lot_id", "event_at")
        .agg(max_packed_counts)
    )
    return deduplicated.selectExpr(
        "lot_id",
        "event_at",
        "int(shiftright(counts, 32)) AS parked_cars",
        f"int(counts & {2**32 - 1}) AS total_spaces",
    )
