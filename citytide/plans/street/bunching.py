"""Detect bus bunching: buses on the same route running close together in the same direction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from citytide.functions.places import (
    EARTH_RADIUS_M,
    HAS_VALID_COORDINATES,
    great_circle_distance_m,
)
from citytide.functions.times import period_number
from citytide.operators.ordering import with_previous
from citytide.operators.readings import TRIP_GAP
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

# 3D Cartesian coordinates avoid special cases at the poles and the antimeridian.
_CARTESIAN_EXPRS = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}

# Grid cell width as a multiple of the search radius, so each report is replicated to about five space-time cells.
_CELL_SIZE_FACTOR = 4


def _compute_displacements(reports: DataFrame) -> DataFrame:
    """Deduplicate by vehicle and time, and add the displacement in degrees since a recent report on the same route."""
    positions = reports.groupBy("vehicle_id", "event_at").agg(
        expr("max((lon, lat, route_id)) AS fix")
    )
    return (
        with_previous(positions, ["vehicle_id"], "event_at", ["fix"], sized_by=reports)
        .filter("fix.route_id = previous.fix.route_id")
        .filter(expr("event_at - previous.event_at") <= lit(TRIP_GAP))
        .selectExpr(
            "vehicle_id",
            "event_at",
            "fix.*",
            *[
                f"fix.{axis} - previous.fix.{axis} AS {axis}_moved"
                for axis in ("lon", "lat")
            ],
        )
    )


def bus_bunching(
    spark: SparkSession,
    location: Location,
    within_m: float = 300,
    within: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Count the reports of moving buses that have another bus of the same route nearby, per route and hour of day.

    The other bus must be moving in the same direction and report within the time tolerance ``within`` and ``within_m``
    metres. The self-join is keyed on route and space-time grid cell, and is a semi join that stops at the first match.
    """
    reports = (
        read_table(spark, location, "bus_positions")
        .dropna(subset=["route_id", "event_at"])
        .filter(HAS_VALID_COORDINATES)
    )
    displacements = checkpoint(_compute_displacements(reports))
    cell_size_m = _CELL_SIZE_FACTOR * within_m
    cell_duration = _CELL_SIZE_FACTOR * within

    def build_cell_keys(shift: int) -> dict:
        # Pad the search radius by one metre to absorb rounding error.
        spatial_keys = {
            axis: floor(
                (expr(sql) * EARTH_RADIUS_M + shift * (within_m + 1)) / cell_size_m
            )
            for axis, sql in _CARTESIAN_EXPRS.items()
        }
        return {
            **spatial_keys,
            "period": period_number(
                col("event_at") + lit(shift * within), cell_duration
            ),
        }

    candidates = displacements
    for (axis, low), high in zip(
        build_cell_keys(-1).items(), build_cell_keys(1).values()
    ):
        candidates = candidates.withColumn(axis, explode(sequence(low, high)))
    candidates = candidates.toDF(*(f"other_{name}" for name in candidates.columns))
    join_condition = (
        expr(
            " AND ".join(
                f"{key} = other_{key}" for key in ["route_id", *build_cell_keys(0)]
            )
        )
        & expr(
            "vehicle_id != other_vehicle_id AND lon_moved * other_lon_moved + lat_moved * other_lat_moved > 0"
        )
        & (expr("abs(event_at - other_event_at)") <= lit(within))
        & (great_circle_distance_m("other_lon", "other_lat") <= within_m)
    )
    bunched = displacements.withColumns(build_cell_keys(0)).join(
        candidates, join_condition, "left_semi"
    )
    group_exprs = ["route_id", "hour(event_at) AS hour_of_day"]
    combined = displacements.selectExpr(*group_exprs, "NULL AS bunched").union(
        bunched.selectExpr(*group_exprs, "vehicle_id")
    )
    return combined.groupBy("route_id", "hour_of_day").agg(
        expr("count_if(bunched IS NULL) AS reports"),
        count("bunched").alias("bunched_reports"),
        count_distinct("bunched").alias("bunched_vehicles"),
    )
