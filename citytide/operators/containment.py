"""Point-in-polygon lookup: a grid join followed by an exact even-odd (ray casting) test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, concat, expr

from citytide.functions.barriers import evaluate_once
from citytide.operators.grid import (
    CELL_KEYS,
    explode_cell_range,
    size_class,
    compute_size_classes,
)
from citytide.operators.shapes import filter_closed_polygons, select_mappable_boundaries
from citytide.sources.workspace import checkpoint, scratch_table

# The largest shapes in a grid are this many cells wide, which bounds the index rows per shape.
_CELLS_PER_SIDE = 8

OUTLINE_EDGES = """
    flatten(transform(filter(flatten(coordinates), ring -> size(ring) > 0), ring -> zip_with(
        slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1),
        (a, b) -> struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2))))
"""

# Store a cell's edges in short runs with their latitude range, so a lookup can skip most of a detailed boundary.
_EDGES_PER_RUN = 16
_EDGE_RUNS_SQL = f"""
    transform(
        transform(sequence(1, greatest(size(edges), 1), {_EDGES_PER_RUN}), start -> slice(edges, start, {_EDGES_PER_RUN})),
        run -> struct(
            least(array_min(run.y1), array_min(run.y2)) AS south,
            greatest(array_max(run.y1), array_max(run.y2)) AS north,
            run AS edges))
"""

# A point is inside if an eastward ray crosses the outline an odd number of times. East of the cell, the outline
# consists of paths that leave and re-enter the cell's grid column. The ray crosses such a path an odd number of times
# iff exactly one endpoint is above the point, so the endpoint latitudes (``exits``) replace all edges further east.
_IS_INSIDE = """
    aggregate(
        filter(shape.runs, run -> run.south <= lat AND lat < run.north),
        size(filter(shape.exits, y -> y > lat)),
        (crossed, run) -> crossed + size(filter(run.edges, e -> (e.y1 > lat) != (e.y2 > lat)
            AND ((lon - e.x1) * (e.y2 - e.y1) < (lat - e.y1) * (e.x2 - e.x1)) = (e.y2 > e.y1)))
    ) % 2 = 1
"""


class ShapeIndex:
    """A grid-based spatial index of polygon outlines, built once and reused across point DataFrames.

    ``outlines`` must have an orderable ``label`` and the ``edges`` of closed rings. The index has one row per cell,
    holding the parts of all outlines that overlap it, so each point needs one lookup per grid. It is materialized as a
    table in the shared folder so that Spark knows its size. A small index is broadcast, which avoids shuffling the
    points. A larger one uses a shuffle join, where adaptive query execution splits skewed cells.
    """

    def __init__(self, outlines: DataFrame):
        extent_sql = "greatest(array_max(edges.x1) - array_min(edges.x1), array_max(edges.y1) - array_min(edges.y1))"
        with_extent = (
            checkpoint(outlines)
            .withColumn("extent", expr(extent_sql))
            .filter("extent < 1e300")
        )
        size_classes = compute_size_classes(with_extent, "extent")
        self._cell_sizes = [
            upper_bound / _CELLS_PER_SIDE for upper_bound in size_classes
        ]

        def overlapping_edges_sql(axis: str) -> str:
            min_cell, max_cell = (
                f"floor({func}(e.{axis}1, e.{axis}2) / cell_size)"
                for func in ("least", "greatest")
            )
            return f"filter(edges, e -> {min_cell} <= cell_{axis} AND {max_cell} >= cell_{axis})"

        exit_edges_sql = (
            "filter(edges, e -> floor(greatest(e.x1, e.x2) / cell_size) > cell_x)"
        )
        cells = (
            with_extent.withColumn(
                "cell_size", size_class("extent", size_classes) / _CELLS_PER_SIDE
            )
            .withColumn(
                "cell_x",
                explode_cell_range("array_min(edges.x1)", "array_max(edges.x1)"),
            )
            .withColumn("edges", expr(overlapping_edges_sql("x")))
            .withColumn(
                "exits",
                expr(f"transform({exit_edges_sql}, e -> IF(e.x1 > e.x2, e.y1, e.y2))"),
            )
            .withColumn("latitudes", expr("concat(edges.y1, edges.y2)"))
            .withColumn(
                "cell_y",
                explode_cell_range("array_min(latitudes)", "array_max(latitudes)"),
            )
            .withColumn("edges", expr(overlapping_edges_sql("y")))
            .groupBy(*CELL_KEYS)
            .agg(
                expr(
                    f"collect_list(struct(label, {_EDGE_RUNS_SQL} AS runs, exits)) AS shapes"
                )
            )
        )
        self._cells = scratch_table(cells, "shape-index")

    @classmethod
    def of_zones(cls, boundaries: DataFrame) -> ShapeIndex:
        """Index all usable zone shapes. A shape shared by several codes is indexed once, under the smallest code."""
        unique_wkts = (
            select_mappable_boundaries(boundaries)
            .groupBy("wkt")
            .agg(F.min("code").alias("label"))
        )
        return cls(
            filter_closed_polygons(unique_wkts).selectExpr(
                "label", f"{OUTLINE_EDGES} AS edges"
            )
        )

    def covering(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the labels of all shapes that contain each row's ``lon``, ``lat``."""
        joined, label_cols = points, []
        for level, cell_size in enumerate(self._cell_sizes):
            cells = self._cells.filter(col("cell_size") == cell_size).selectExpr(
                "cell_x AS _x", "cell_y AS _y", "shapes"
            )
            label_cols.append(f"_labels_{level}")
            joined = (
                joined.join(
                    cells,
                    expr(
                        f"_x = floor(lon / {cell_size}D) AND _y = floor(lat / {cell_size}D)"
                    ),
                    "left",
                )
                .withColumn(
                    label_cols[-1],
                    evaluate_once(
                        f"coalesce(filter(shapes, shape -> {_IS_INSIDE}).label, array())"
                    ),
                )
                .drop("_x", "_y", "shapes")
            )
        return joined.select(*points.columns, concat(*label_cols).alias(output_col))

    def locate(self, points: DataFrame, output_col: str = "code") -> DataFrame:
        """Add the smallest label among the shapes that contain each row's ``lon``, ``lat``, or null if none do."""
        return self.covering(points, output_col).withColumn(
            output_col, array_min(output_col)
        )
