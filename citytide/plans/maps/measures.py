"""Geometric measures of zones and their shared borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, flatten

from citytide.functions.barriers import evaluate_once
from citytide.operators import shapes
from citytide.operators.shapes import SEGMENT_COLUMNS
from citytide.sources.tables import Location, read_table

KM_PER_DEGREE = 111.32

_BBOX_SQL = """struct(
    array_min(transform(points, p -> p[0])) AS min_lon, array_min(transform(points, p -> p[1])) AS min_lat,
    array_max(transform(points, p -> p[0])) AS max_lon, array_max(transform(points, p -> p[1])) AS max_lat)"""


def zone_shape_measures(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each zone's bounding box, area, perimeter and centroid.

    Uses an equirectangular projection that is true to scale at the zone's middle latitude.
    """
    zones = (
        shapes.deduplicate_zone_shapes(read_table(spark, location, "zone_boundaries"))
        .withColumn("points", flatten(flatten("coordinates")))
        .withColumn("box", evaluate_once(_BBOX_SQL))
        .selectExpr(
            "code",
            "coordinates",
            "box.*",
            "cos(radians((box.min_lat + box.max_lat) / 2)) AS lon_scale",
        )
    )
    bbox_columns = ["min_lon", "min_lat", "max_lon", "max_lat"]
    zone_keys = ["code", *bbox_columns, "lon_scale"]
    ring_keys = [*zone_keys, "polygon_no", "ring_no"]

    # Apply the shoelace formula relative to the bounding box corner to keep the products small and preserve precision.
    # Repeating the first point leaves the sums unchanged, but gives a single-point ring an edge so that it is counted.
    rings = shapes.explode_rings(zones, *zone_keys).withColumn(
        "ring", expr("array_append(ring, ring[0])")
    )
    edges = shapes.explode_ring_edges(rings, *ring_keys).withColumns(
        {
            name: col(name) - col("min_lon" if name.startswith("x") else "min_lat")
            for name in SEGMENT_COLUMNS
        }
    )
    cross_product_sql = "(x1 * y2 - x2 * y1)"
    ring_measures = edges.groupBy(*ring_keys).agg(
        expr(f"sum({cross_product_sql}) / 2 AS signed_area"),
        expr(f"sum({cross_product_sql} * (x1 + x2)) / 6 AS lon_moment"),
        expr(f"sum({cross_product_sql} * (y1 + y2)) / 6 AS lat_moment"),
        expr("sum(sqrt(pow((x2 - x1) * lon_scale, 2) + pow(y2 - y1, 2))) AS length"),
    )
    # Add exterior rings and subtract holes, regardless of winding order.
    ring_measures = ring_measures.withColumn(
        "sense", expr("signum(signed_area) * IF(ring_no = 1, 1, -1)")
    )
    area_sql = "sum(sense * signed_area)"
    zone_measures = ring_measures.groupBy(*zone_keys).agg(
        expr("int(count_if(ring_no = 1)) AS polygons"),
        expr("int(count_if(ring_no > 1)) AS holes"),
        expr(f"{area_sql} * lon_scale * {KM_PER_DEGREE**2}D AS area_km2"),
        expr(f"sum(length) * {KM_PER_DEGREE}D AS perimeter_km"),
        expr(
            f"IF({area_sql} * lon_scale > 0, min_lon + sum(sense * lon_moment) / {area_sql}, NULL) AS centre_lon"
        ),
        expr(
            f"IF({area_sql} * lon_scale > 0, min_lat + sum(sense * lat_moment) / {area_sql}, NULL) AS centre_lat"
        ),
    )
    return zone_measures.select(
        "code",
        "polygons",
        "holes",
        *bbox_columns,
        "area_km2",
        "perimeter_km",
        "centre_lon",
        "centre_lat",
    )


def zone_adjacency(spark: SparkSession, location: Location) -> DataFrame:
    """Return pairs of adjacent zones with their shared border. Zones that touch only at a point are not adjacent."""
    return shapes.shared_borders(
        shapes.parse_valid_shapes(read_table(spark, location, "zone_boundaries"))
    )


def district_outlines(spark: SparkSession, location: Location) -> DataFrame:
    """Return each district's outline: the segments in exactly one of its zones, since shared segments are interior."""
    boundaries = read_table(spark, location, "zone_boundaries").filter(
        "sigungu IS NOT NULL"
    )
    zone_segments = shapes.segments(
        shapes.parse_valid_shapes(boundaries, "gu"), "gu", "code"
    )
    segment_codes = zone_segments.groupBy(*SEGMENT_COLUMNS, "gu").agg(
        F.min("code").alias("code"), F.max("code").alias("last_code")
    )
    return segment_codes.filter("code = last_code").selectExpr(
        "gu AS district", "x1 AS lon1", "y1 AS lat1", "x2 AS lon2", "y2 AS lat2", "code"
    )
