"""Car park occupancy over time, and free spaces near stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from citytide.functions.places import (
    EARTH_RADIUS_M,
    HAS_VALID_COORDINATES,
    great_circle_distance_m,
)
from citytide.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    period_number,
    period_start,
)
from citytide.operators.boards import (
    DEFAULT_TARGET,
    LOOKBACK,
    TargetTime,
    filter_to_lookback,
)
from citytide.operators.ordering import with_previous
from citytide.operators.readings import deduplicate_readings, filter_valid_readings
from citytide.sources.tables import Location, read_table

# Earth-centred Cartesian coordinates in metres. A 3D grid avoids special cases at the poles and the antimeridian.
_CARTESIAN_EXPRS = {
    "cube_x": f"{EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon))",
    "cube_y": f"{EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon))",
    "cube_z": f"{EARTH_RADIUS_M} * sin(radians(lat))",
}


def parking_time_weighted_occupancy(
    spark: SparkSession, location: Location, holds_for: timedelta = LOOKBACK
) -> DataFrame:
    """Compute time-weighted hourly occupancy per car park. A reading is valid until the next, up to ``holds_for``."""
    readings = read_table(spark, location, "parking_readings")
    occupancy = deduplicate_readings(readings).select(
        "lot_id",
        period_number("event_at", MICROSECOND).alias("start"),
        expr("parked_cars / total_spaces AS level"),
    )
    hour_us = HOUR // MICROSECOND
    intervals = (
        with_previous(
            occupancy,
            ["lot_id"],
            "start",
            name="next",
            backwards=True,
            sized_by=readings,
        )
        .withColumn(
            "stop", expr(f"least(next.start, start + {holds_for // MICROSECOND})")
        )
        .withColumn(
            "clock_hour",
            expr(f"explode(sequence(start DIV {hour_us}, (stop - 1) DIV {hour_us}))"),
        )
        .withColumn(
            "held",
            expr(
                f"least(stop, (clock_hour + 1) * {hour_us}) - greatest(start, clock_hour * {hour_us})"
            ),
        )
    )
    hourly = intervals.groupBy("lot_id", "clock_hour").agg(
        expr(f"sum(held) / {SECOND // MICROSECOND} AS covered_s"),
        expr("sum(level * held) / sum(held) AS occupancy"),
    )
    return hourly.select(
        "lot_id",
        period_start("clock_hour", HOUR).alias("hour_at"),
        "covered_s",
        "occupancy",
    )


def station_nearby_parking(
    spark: SparkSession,
    location: Location,
    target: TargetTime = DEFAULT_TARGET,
    walk_m: float = 500.0,
) -> DataFrame:
    """Return the car parks within walking distance of each station, with their free spaces as of ``target``.

    The spatial join uses a 3D grid with cells twice as wide as the search radius. Each car park is assigned to one
    cell, and each station is replicated to the eight cells around it.
    """
    radius_sql = f"{walk_m + 1.0}D"
    stations = read_table(spark, location, "subway_stations").filter(
        HAS_VALID_COORDINATES
    )
    for cell_key, axis in _CARTESIAN_EXPRS.items():
        cell_range = f"sequence(floor(({axis} - {radius_sql}) / (2 * {radius_sql})), floor(({axis} + {radius_sql}) / (2 * {radius_sql})))"
        stations = stations.withColumn(cell_key, explode(expr(cell_range)))
    cell_exprs = [
        f"floor({axis} / (2 * {radius_sql})) AS {cell_key}"
        for cell_key, axis in _CARTESIAN_EXPRS.items()
    ]
    lots = read_table(spark, location, "parking_lots").filter(HAS_VALID_COORDINATES)
    pairs = stations.join(
        lots.selectExpr("lot_id", "lon AS lot_lon", "lat AS lot_lat", *cell_exprs),
        list(_CARTESIAN_EXPRS),
    )
    pairs = pairs.withColumn(
        "distance_m", great_circle_distance_m("lot_lon", "lot_lat")
    ).filter(col("distance_m") <= walk_m)

    recent_readings = filter_valid_readings(
        filter_to_lookback(read_table(spark, location, "parking_readings"), target)
    )
    latest_readings = recent_readings.groupBy("lot_id").agg(
        expr("max((event_at, parked_cars, total_spaces)) AS reading")
    )
    return pairs.join(latest_readings, "lot_id", "left").selectExpr(
        "station_id",
        "lot_id",
        "statn_nm AS station",
        "distance_m",
        "reading.event_at AS reading_at",
        "reading.total_spaces - least(reading.parked_cars, reading.total_spaces) AS free_spaces",
    )
