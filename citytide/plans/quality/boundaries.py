"""Validate zone geometries and detect border crossings between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, greatest, least, lit

from citytide.functions.wkt import AREA_TYPES
from citytide.operators import shapes
from citytide.operators.crossings import OTHER_SEGMENT_COLUMNS, find_crossing_pairs
from citytide.operators.joins import with_group_totals
from citytide.operators.shapes import SEGMENT_COLUMNS
from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder, scratch_table

# The first validation error in a WKT string. Self-intersections are checked separately.
_WKT_ERROR_SQL = f"""CASE
    WHEN geometry_type IS NULL THEN 'unreadable'
    WHEN geometry_type NOT IN {AREA_TYPES} THEN 'not_polygon'
    WHEN NOT {shapes.HAS_POINTS} THEN 'empty'
    WHEN exists(flatten(coordinates), ring -> size(ring) < 4) OR NOT {shapes.RINGS_ARE_CLOSED} THEN 'bad_ring'
    WHEN exists(flatten(flatten(coordinates)), p -> abs(p[0]) > 180 OR abs(p[1]) > 90) THEN 'out_of_range'
END"""

_STATUS_SQL = """CASE
    WHEN wkt IS NULL THEN 'no_shape'
    WHEN fault IS NOT NULL THEN fault
    WHEN code IS NULL THEN 'no_code'
    WHEN rows_with_code > 1 THEN 'repeated_code'
    ELSE 'ok'
END"""


def _find_invalid_wkt(boundaries: DataFrame) -> DataFrame:
    """Return the ``text_id`` and ``fault`` of each invalid WKT string, validating each distinct string once."""
    geometries = shapes.with_geometry(
        boundaries.filter("wkt IS NOT NULL").select("text_id", "wkt").distinct()
    )
    geometries = checkpoint(
        geometries.select("text_id", "coordinates", expr(_WKT_ERROR_SQL).alias("fault"))
    )
    ring_keys = ["text_id", "polygon_no", "ring_no"]
    edges = shapes.explode_ring_edges(
        shapes.explode_rings(geometries.filter("fault IS NULL"), "text_id"), *ring_keys
    )
    self_intersecting = (
        find_crossing_pairs(checkpoint(shapes.normalize_edges(edges)), ring_keys)
        .select("text_id")
        .distinct()
    )
    other_errors = geometries.filter("fault IS NOT NULL").select("text_id", "fault")
    return other_errors.unionByName(
        self_intersecting.withColumn("fault", lit("self_crossing"))
    )


def boundary_validation(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Assign a validation ``status`` to every boundary row; invalid rows never fail the job.

    Rows are written with their WKT to ``boundaries_accepted`` or, along with their status, to ``boundaries_quarantine``.
    """
    boundaries = read_table(spark, location, "zone_boundaries").selectExpr(
        "admin_dong_code AS code",
        "dong",
        "sigungu",
        "boundary_wkt AS wkt",
        "unhex(md5(boundary_wkt)) AS text_id",
    )
    with_counts = with_group_totals(
        boundaries, ["code"], count("*").alias("rows_with_code")
    )
    validated = with_counts.join(_find_invalid_wkt(boundaries), "text_id", "left")
    validated = checkpoint(
        validated.selectExpr(
            "code", "dong", "sigungu", "wkt AS boundary_wkt", f"{_STATUS_SQL} AS status"
        )
    )

    folder = resolve_output_folder(spark, out_dir, "validation")
    output = validated.withColumnRenamed("code", "admin_dong_code")
    write_table(
        output.filter("status = 'ok'").drop("status"), f"{folder}/boundaries_accepted"
    )
    write_table(output.filter("status != 'ok'"), f"{folder}/boundaries_quarantine")
    return validated.drop("boundary_wkt")


def zone_border_crossings(spark: SparkSession, location: Location) -> DataFrame:
    """Count border crossings per pair of zones, a sign of stale or shifted outlines.

    Crossings are computed on distinct segments, however many zones share each, and then joined back to the zone codes.
    """
    valid_shapes = shapes.parse_valid_shapes(
        read_table(spark, location, "zone_boundaries")
    )
    zone_segments = scratch_table(
        shapes.segments(valid_shapes, "code").distinct(), "segments"
    )
    pairs = (
        find_crossing_pairs(
            checkpoint(zone_segments.select(*SEGMENT_COLUMNS).distinct())
        )
        .join(zone_segments, list(SEGMENT_COLUMNS))
        .join(
            zone_segments.toDF("other_code", *OTHER_SEGMENT_COLUMNS),
            list(OTHER_SEGMENT_COLUMNS),
        )
        .filter("code != other_code")
    )
    pair_keys = [
        least("code", "other_code").alias("code_a"),
        greatest("code", "other_code").alias("code_b"),
    ]
    return pairs.groupBy(*pair_keys).agg(count("*").alias("crossings"))
