"""Model zone boundaries as shape, ring and segment tables so geometry operations can run as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from citytide.functions import wkt
from citytide.functions.barriers import evaluate_once
from citytide.functions.numbers import round_coordinates

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")

HAS_POINTS = "exists(flatten(coordinates), ring -> size(ring) > 0)"
RINGS_ARE_CLOSED = "forall(flatten(coordinates), ring -> size(ring) = 0 OR ring[0] = ring[size(ring) - 1])"


def select_mappable_boundaries(boundaries: DataFrame) -> DataFrame:
    """Select ``code, name, gu, wkt`` from the boundaries with a non-null zone code and WKT."""
    mappable = boundaries.filter(
        "admin_dong_code IS NOT NULL AND boundary_wkt IS NOT NULL"
    )
    return mappable.selectExpr(
        "admin_dong_code AS code",
        "dong AS name",
        "sigungu AS gu",
        "boundary_wkt AS wkt",
    )


def with_geometry(df: DataFrame, heights: bool = False) -> DataFrame:
    """Parse ``wkt`` into ``geometry_type`` (null if unparseable) and ``coordinates`` (2D unless ``heights`` is set)."""
    wkt_col = col("wkt")
    geometry_type = wkt.geometry_type(wkt_col)
    coordinates = wkt.coordinates(wkt_col, heights)
    parsed = struct(
        geometry_type.alias("geometry_type"), coordinates.alias("coordinates")
    )
    return df.withColumn("geometry", evaluate_once(parsed)).select(
        *df.columns, "geometry.*"
    )


def with_validated_geometry(df: DataFrame, label: Column | None = None) -> DataFrame:
    """Add the geometry, including Z values, and fail the job on WKT that has no GeoJSON coordinates.

    The error message identifies the row by ``label``, which defaults to its zone code.
    """
    label = expr("concat('zone ', code)") if label is None else label
    is_supported = col("geometry_type").isin(*wkt.NESTING_DEPTHS)
    error = raise_error(
        concat(label, lit(" has a boundary that is not a single WKT geometry"))
    )
    validated_cols = {
        column: when(is_supported, col(column)).otherwise(error)
        for column in ("geometry_type", "coordinates")
    }
    return with_geometry(df, heights=True).withColumns(validated_cols)


def with_rounded_geometry(df: DataFrame) -> DataFrame:
    """Add the validated geometry with rounded coordinates."""
    return with_validated_geometry(df).withColumn(
        "coordinates", round_coordinates("coordinates")
    )


def zone_feature() -> Column:
    """Build a GeoJSON Feature from a row's code, names and geometry."""
    return wkt.feature_json(
        struct("code", "name", "gu"), col("geometry_type"), col("coordinates")
    )


def filter_closed_polygons(df: DataFrame) -> DataFrame:
    """Parse ``wkt`` and keep the non-empty polygons and multipolygons whose rings are all closed."""
    is_closed_polygon = col("geometry_type").isin(*wkt.AREA_TYPES) & expr(
        f"{HAS_POINTS} AND {RINGS_ARE_CLOSED}"
    )
    return with_geometry(df).filter(is_closed_polygon)


def parse_valid_shapes(boundaries: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each code's distinct shapes that pass :func:`filter_closed_polygons`, deduplicating before parsing.

    ``keep_cols`` may include ``name`` and ``gu``.
    """
    return filter_closed_polygons(
        select_mappable_boundaries(boundaries)
        .select("code", *keep_cols, "wkt")
        .distinct()
    )


def deduplicate_zone_shapes(boundaries: DataFrame) -> DataFrame:
    """Keep the ``coordinates`` of the maximum valid WKT string per code, so the result is independent of row order."""
    return (
        parse_valid_shapes(boundaries)
        .groupBy("code")
        .agg(max_by("coordinates", "wkt").alias("coordinates"))
    )


def explode_rings(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-empty ``ring``, with 1-based ``polygon_no`` and ``ring_no``. Ring 1 is the exterior."""
    polygons = shapes.selectExpr(
        *keep_cols, "posexplode(coordinates) AS (polygon_index, polygon)"
    )
    rings = polygons.selectExpr(
        *keep_cols, "polygon_index", "posexplode(polygon) AS (ring_index, ring)"
    )
    rings = rings.filter("size(ring) > 0")
    return rings.selectExpr(
        *keep_cols,
        "polygon_index + 1 AS polygon_no",
        "ring_index + 1 AS ring_no",
        "ring",
    )


def explode_ring_edges(rings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge between consecutive points, from ``(x1, y1)`` to ``(x2, y2)``."""
    point_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    edges = rings.selectExpr(*keep_cols, f"inline({point_pairs}) AS (a, b)")
    return edges.selectExpr(
        *keep_cols, "a[0] AS x1", "a[1] AS y1", "b[0] AS x2", "b[1] AS y2"
    )


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop zero-length edges and order each edge's endpoints by longitude, then latitude."""
    is_ordered = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    swaps = zip(SEGMENT_COLUMNS, ("x2", "y2", "x1", "y1"))
    normalized_cols = {
        column: expr(f"IF({is_ordered}, {column}, {swapped})")
        for column, swapped in swaps
    }
    return edges.filter("x1 != x2 OR y1 != y2").withColumns(normalized_cols)


def segments(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the segments of all rings in canonical form, independent of ring orientation and starting point."""
    return normalize_edges(
        explode_ring_edges(explode_rings(shapes, *keep_cols), *keep_cols)
    )


def shared_borders(shapes: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent zones, with the count and total length (degrees) of their shared segments.

    Uses a self equi-join with the segment as the join key, so non-adjacent pairs are never generated.
    """
    zone_segments = segments(shapes, "code").distinct()
    zone_pairs = zone_segments.withColumnRenamed("code", "code_a").join(
        zone_segments.withColumnRenamed("code", "code_b").hint("merge"),
        list(SEGMENT_COLUMNS),
    )
    return (
        zone_pairs.filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(
            count("*").alias("shared_segments"),
            expr("sum(hypot(x2 - x1, y2 - y1)) AS shared_length"),
        )
    )
