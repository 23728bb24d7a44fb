"""Assign bus position reports to zones and compute zone-level flows and speeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, hour, lit

from citytide.functions.places import HAS_VALID_COORDINATES, great_circle_distance_m
from citytide.functions.times import MICROSECOND, SECOND, elapsed
from citytide.operators.containment import ShapeIndex
from citytide.operators.ordering import with_previous
from citytide.operators.readings import CONGESTION_LEVEL, TRIP_GAP
from citytide.sources.tables import Location, read_table

# Maximum plausible speed for a city bus. Anything faster indicates a positioning error.
MAX_SPEED_KMH = 120


def bus_position_zones(spark: SparkSession, location: Location) -> DataFrame:
    """Return every bus report, including duplicates, with the ``code`` of its containing zone."""
    zones = ShapeIndex.of_zones(read_table(spark, location, "zone_boundaries"))
    return zones.locate(read_table(spark, location, "bus_positions"))


def bus_zone_flows(
    spark: SparkSession, location: Location, within: timedelta = TRIP_GAP
) -> DataFrame:
    """Count zone-to-zone bus movements by hour of day, with the mean onboard congestion on arrival."""
    reports = (
        read_table(spark, location, "bus_positions")
        .drop("route_id")
        .dropna(subset=["event_at", "lon", "lat"])
    )
    located = ShapeIndex.of_zones(
        read_table(spark, location, "zone_boundaries")
    ).locate(reports)
    deduplicated = (
        located.filter("code IS NOT NULL")
        .groupBy("vehicle_id", "event_at")
        .agg(expr("max((lon, lat, congestion, code)) AS report"))
        .select("vehicle_id", "event_at", "report.congestion", "report.code")
    )
    steps = with_previous(
        deduplicated, ["vehicle_id"], "event_at", ["code"], sized_by=reports
    )
    transitions = steps.filter("previous.code != code").filter(
        expr("event_at - previous.event_at") <= lit(within)
    )
    group_exprs = [
        "previous.code AS from_code",
        "code AS to_code",
        "hour(event_at) AS hour_of_day",
    ]
    return transitions.groupBy(*map(expr, group_exprs)).agg(
        count("*").alias("moves"),
        count_distinct("vehicle_id").alias("vehicles"),
        expr(f"avg({CONGESTION_LEVEL}) AS mean_congestion"),
    )


def zone_bus_speeds(
    spark: SparkSession,
    location: Location,
    within: timedelta = TRIP_GAP,
    top_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Compute average bus speed per zone and hour of day, including stops, to show where and when roads are slow.

    A step is the straight-line segment between consecutive reports of a bus, attributed to the zone where it ends.
    Speed is total distance over total time, so steps are weighted by duration. A step faster than ``top_speed_kmh``
    is treated as a positioning error and counted only in ``rejected_steps``.
    """
    reports = read_table(spark, location, "bus_positions").filter(
        f"event_at IS NOT NULL AND {HAS_VALID_COORDINATES}"
    )
    positions = reports.groupBy("vehicle_id", "event_at").agg(
        expr("max((lon, lat)) AS place")
    )
    seconds = elapsed("previous.event_at", "event_at", MICROSECOND) / (
        SECOND // MICROSECOND
    )
    steps = (
        with_previous(
            positions, ["vehicle_id"], "event_at", ["place"], sized_by=reports
        )
        .select("vehicle_id", "event_at", "place.*", "previous")
        .withColumns(
            {
                "metres": great_circle_distance_m(
                    "previous.place.lon", "previous.place.lat"
                ),
                "seconds": seconds,
            }
        )
        .filter(f"seconds <= {within.total_seconds()}")
        .withColumn("is_sound", col("metres") * 3.6 <= col("seconds") * top_speed_kmh)
        .drop("previous")
    )
    located = (
        ShapeIndex.of_zones(read_table(spark, location, "zone_boundaries"))
        .locate(steps)
        .dropna(subset="code")
    )
    return located.groupBy("code", hour("event_at").alias("hour_of_day")).agg(
        expr("count_if(is_sound) AS steps"),
        expr("sum(IF(is_sound, metres, 0)) / 1000 AS distance_km"),
        expr(
            "3.6D * sum(metres) FILTER (WHERE is_sound) / sum(seconds) FILTER (WHERE is_sound) AS speed_kmh"
        ),
        expr("count_if(NOT is_sound) AS rejected_steps"),
    )
