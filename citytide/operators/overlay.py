"""Planar overlay on edge tables: split boundaries at intersections, assign an owner to each side, and rebuild rings.

A half-edge is a directed edge from ``(x1, y1)`` to ``(x2, y2)`` with its ``owner`` on the left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    expr,
    flatten,
    lag,
    last,
)

from citytide.functions.wkt import polygons_to_wkt
from citytide.operators.components import with_component
from citytide.operators.containment import ShapeIndex
from citytide.operators.crossings import (
    SEGMENTS_CROSS,
    OTHER_SEGMENT_COLUMNS,
    find_nearby_pairs,
    touch_margin_sql,
    turn,
)
from citytide.operators.ordering import number_rows
from citytide.operators.rings import trace_polygons
from citytide.operators.shapes import (
    SEGMENT_COLUMNS,
    explode_ring_edges,
    normalize_edges,
)
from citytide.sources.workspace import checkpoint

# Intersections are snapped to this many steps per degree, so lines through the same point get identical coordinates.
_SNAP_SCALE = 1e11

# A half-edge's owner is looked up this many degrees from the edge: a few micrometres, well above the snapping error.
_PROBE_OFFSET = 5e-11

# Signed area enclosed by half-edges, in square degrees: positive if they run counter-clockwise.
ENCLOSED_AREA_SQL = "sum((x1 + x2) * (y2 - y1)) / 2"
LENGTH_SQL = "hypot(x2 - x1, y2 - y1)"


def split_at_intersections(segments: DataFrame) -> DataFrame:
    """Split distinct undirected segments at crossings and T-junctions, so they meet only at endpoints."""
    fraction = f"({turn(3, 4, 1)} / ({turn(3, 4, 1)} - {turn(3, 4, 2)}))"
    x, y = (
        f"rint(({axis}1 + ({axis}2 - {axis}1) * {fraction}) * {_SNAP_SCALE}D) / {_SNAP_SCALE}D"
        for axis in "xy"
    )
    pairs = find_nearby_pairs(segments).withColumn(
        "crossing", expr(f"IF({SEGMENTS_CROSS}, array({x}, {y}), NULL)")
    )
    cols = ", ".join(SEGMENT_COLUMNS)
    other_cols = ", ".join(OTHER_SEGMENT_COLUMNS)
    pairs = pairs.selectExpr(
        "crossing",
        f"stack(2, {cols}, {other_cols}, {other_cols}, {cols}) AS ({cols}, {other_cols})",
    )

    def collinear_endpoint_sql(endpoint: int) -> str:
        return f"IF(abs({turn(1, 2, endpoint)}) <= {touch_margin_sql(1, 2)}, array(x{endpoint}, y{endpoint}), NULL)"

    split_points = (
        pairs.selectExpr(
            *SEGMENT_COLUMNS,
            f"explode(array(crossing, {collinear_endpoint_sql(3)}, {collinear_endpoint_sql(4)})) AS point",
        )
        .withColumn(
            "along", expr("(point[0] - x1) * (x2 - x1) + (point[1] - y1) * (y2 - y1)")
        )
        .filter("along > 0 AND along < (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(expr("sort_array(collect_set((along, point))).point AS cuts"))
    )
    path_sql = "concat(array(array(x1, y1)), coalesce(cuts, array()), array(array(x2, y2))) AS ring"
    return normalize_edges(
        explode_ring_edges(
            segments.join(split_points, list(SEGMENT_COLUMNS), "left").selectExpr(
                path_sql
            )
        )
    ).distinct()


def with_probe_point(half_edges: DataFrame) -> DataFrame:
    """Add the ``lon`` and ``lat`` of a point just left of each half-edge's midpoint."""
    scale = f"{_PROBE_OFFSET}D / {LENGTH_SQL}"
    return half_edges.withColumns(
        {
            "lon": expr(f"(x1 + x2) / 2 - (y2 - y1) * {scale}"),
            "lat": expr(f"(y1 + y2) / 2 + (x2 - x1) * {scale}"),
        }
    )


def _half_edges_sql(*extra_cols: tuple[str, str, str]) -> str:
    """Return SQL that emits one row per edge direction. ``extra_cols`` are (name, forward value, backward value)."""
    names, forward, backward = zip(
        *zip(SEGMENT_COLUMNS, SEGMENT_COLUMNS, ("x2", "y2", "x1", "y1")), *extra_cols
    )
    return f"stack(2, {', '.join(forward + backward)}) AS ({', '.join(names)})"


def find_covering_labels(
    edges: DataFrame, shape_index: ShapeIndex, *passthrough_cols: str
) -> DataFrame:
    """Return the ``labels`` of the shapes that cover each side of every ``edge``, one row per side."""
    half_edges = edges.selectExpr(
        *passthrough_cols,
        f"({', '.join(SEGMENT_COLUMNS)}) AS edge",
        _half_edges_sql(("is_left", "true", "false")),
    )
    return shape_index.covering(
        with_probe_point(half_edges).select(
            *passthrough_cols, "edge", "is_left", "lon", "lat"
        ),
        "labels",
    )


def assign_edge_owners(
    edges: DataFrame, shape_index: ShapeIndex, owners: DataFrame
) -> DataFrame:
    """Return edges with the ``label`` and ``owner`` of the shapes ``on_left`` and ``on_right``, null for an unowned side.

    Only shapes whose ``label`` is in ``owners`` are considered. Where they overlap, the smallest label takes precedence.
    """
    candidates = (
        find_covering_labels(edges, shape_index)
        .withColumn("label", explode("labels"))
        .join(owners, "label")
    )
    edge_owners = candidates.groupBy("edge").agg(
        expr("min((label, owner)) FILTER (WHERE is_left) AS on_left"),
        expr("min((label, owner)) FILTER (WHERE NOT is_left) AS on_right"),
    )
    return edge_owners.select("edge.*", "on_left", "on_right")


def extract_border_half_edges(edge_owners: DataFrame) -> DataFrame:
    """Return both half-edges of each edge between different owners, with their ``owner`` and opposite ``neighbour``."""
    left, right = "on_left.owner", "on_right.owner"
    borders = edge_owners.filter(f"NOT {left} <=> {right}")
    return borders.selectExpr(
        _half_edges_sql(("owner", left, right), ("neighbour", right, left))
    )


def with_loop_id(half_edges: DataFrame) -> DataFrame:
    """Add the ID of the closed ``loop`` that each of a single owner's half-edges belongs to.

    A half-edge's successor is the first one leaving its end vertex, going clockwise from the incoming edge.
    """
    numbered = number_rows(half_edges, SEGMENT_COLUMNS, "node")
    endpoints = numbered.selectExpr(
        "node", _half_edges_sql(("is_leaving", "true", "false"))
    )
    by_angle = Window.partitionBy("x1", "y1").orderBy(expr("atan2(y2 - y1, x2 - x1)"))
    full_window = by_angle.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_successor = endpoints.withColumn(
        "next", coalesce(lag("node").over(by_angle), last("node").over(full_window))
    )
    successor_links = checkpoint(
        with_successor.filter("NOT is_leaving").selectExpr("node AS a", "next AS b")
    )
    return (
        with_component(numbered, successor_links)
        .withColumnRenamed("component", "loop")
        .drop("node")
    )


def outlines(half_edges: DataFrame) -> DataFrame:
    """Return the ``boundary_wkt`` of each ``owner``'s area. Opposite half-edges with the same owner cancel out."""
    trace_udf = arrow_udf(trace_polygons, "array<array<array<array<double>>>>")
    traced = half_edges.groupBy("owner").agg(
        trace_udf(flatten(collect_list(array(*SEGMENT_COLUMNS)))).alias("polygons")
    )
    return traced.select("owner", polygons_to_wkt("polygons").alias("boundary_wkt"))
