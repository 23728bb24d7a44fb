"""Export bus tracks as GeoJSON, with the time of day as the Z coordinate so that a map can replay them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
)

from citytide.functions.numbers import round_coordinates
from citytide.functions.places import HAS_VALID_COORDINATES
from citytide.functions.times import period_number
from citytide.functions.wkt import feature_json
from citytide.operators.readings import TRIP_GAP
from citytide.operators.shapes import with_validated_geometry
from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder, scratch_table

_HOUR_OF_DAY_SQL = (
    "(hour(event_at) * 3600 + minute(event_at) * 60 + second(event_at)) / 3600"
)


def _build_track_wkt(reports: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize position reports into tracks and serialize each track as lossless WKT.

    The ``Z`` tag is optional in WKT and is written only for even vehicle IDs. Reports in the same period of length
    ``max_gap`` always share a track, so the window runs over periods rather than individual reports.
    """
    reports = reports.withColumn("period", period_number("event_at", max_gap))
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("period")
    periods = reports.groupBy("vehicle_id", "period").agg(
        F.min("event_at").alias("first"), F.max("event_at").alias("last")
    )
    periods = periods.withColumn(
        "goes_on", col("first") - lag("last").over(vehicle_window) <= lit(max_gap)
    )
    started_at = (
        F.max(expr("IF(goes_on, NULL, first)")).over(vehicle_window).alias("started_at")
    )
    track_starts = scratch_table(
        periods.select("vehicle_id", "period", started_at), "track-starts"
    )

    gps_fixes = reports.groupBy("vehicle_id", "period", "event_at").agg(
        expr("max((lon, lat)) AS place")
    )
    position = expr(
        f"struct(event_at, concat_ws(' ', place.lon, place.lat, {_HOUR_OF_DAY_SQL}) AS text)"
    )
    tracks = gps_fixes.join(track_starts, ["vehicle_id", "period"]).groupBy(
        "vehicle_id", "started_at"
    )
    return tracks.agg(sort_array(collect_list(position)).alias("positions")).selectExpr(
        "vehicle_id",
        "started_at",
        """concat(IF(size(positions) = 1, 'POINT', 'LINESTRING'), IF(vehicle_id % 2 = 0, ' Z (', ' ('),
            array_join(positions.text, ', '), ')') AS wkt""",
    )


def write_geojson_features(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with a ``wkt`` column as newline-delimited GeoJSON Features, overwriting ``path``.

    The other columns become feature properties. Returns those columns with the geometry type and rounded coordinates.
    """
    properties = df.drop("wkt").columns
    parsed = with_validated_geometry(df, to_json(struct(*properties))).drop("wkt")
    features = checkpoint(
        parsed.withColumn("coordinates", round_coordinates("coordinates"))
    )
    lines = features.select(
        feature_json(struct(*properties), col("geometry_type"), col("coordinates"))
    )
    lines.write.mode("overwrite").text(path)
    return features


def bus_track_geojson_export(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    max_gap: timedelta = TRIP_GAP,
) -> DataFrame:
    """Write each bus's tracks as WKT to ``bus_tracks`` and as newline-delimited GeoJSON to ``bus_track_features``.

    A track ends when the gap between reports exceeds ``max_gap``. It has one position per distinct timestamp with a
    valid location, consisting of longitude, latitude and hours since midnight.
    """
    output_folder = resolve_output_folder(spark, out_dir, "tracks")
    reports = read_table(spark, location, "bus_positions").filter(
        f"event_at IS NOT NULL AND {HAS_VALID_COORDINATES}"
    )
    features = write_geojson_features(
        write_table(_build_track_wkt(reports, max_gap), f"{output_folder}/bus_tracks"),
        f"{output_folder}/bus_track_features",
    )
    return features.withColumn("coordinates", expr("coordinates[0][0]"))
