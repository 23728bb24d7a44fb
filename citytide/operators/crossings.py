"""Find crossing line segments with a grid join instead of an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from citytide.operators.grid import (
    CELL_KEYS,
    explode_cell_range,
    size_class,
    compute_size_classes,
)
from citytide.operators.shapes import SEGMENT_COLUMNS
from citytide.sources.workspace import scratch_table

OTHER_SEGMENT_COLUMNS = ("x3", "y3", "x4", "y4")

# A point within this many degrees of a line counts as on it. This is a few times the spacing of doubles near 180, so
# rounding error cannot turn a touch in decimal coordinates into a crossing.
TOUCH_TOLERANCE = 2e-13

# A cell with more segments than this is subdivided by halving its sides, up to the maximum depth.
SEGMENTS_PER_CELL = 256
_MAX_SUBDIVISION_DEPTH = 10


def turn(start: int, end: int, point: int) -> str:
    """Return SQL for twice the signed area of three numbered points: positive if ``point`` is left of the line."""
    return f"((x{end} - x{start}) * (y{point} - y{start}) - (y{end} - y{start}) * (x{point} - x{start}))"


def touch_margin_sql(start: int, end: int) -> str:
    """Return SQL for the largest absolute :func:`turn` at which a point still counts as on the line."""
    return f"({TOUCH_TOLERANCE}D * (abs(x{end} - x{start}) + abs(y{end} - y{start})))"


def _straddles_sql(start: int, end: int, point_a: int, point_b: int) -> str:
    orientations = f"{turn(start, end, point_a)}, {turn(start, end, point_b)}"
    margin = touch_margin_sql(start, end)
    return f"least({orientations}) < -{margin} AND greatest({orientations}) > {margin}"


# Proper intersection: the segments meet at a single point that is not an endpoint of either.
SEGMENTS_CROSS = f"{_straddles_sql(1, 2, 3, 4)} AND {_straddles_sql(3, 4, 1, 2)}"


def _explode_subcells(segments: DataFrame, start: int, end: int) -> DataFrame:
    """Emit a row for each of the cell's ``parts`` by ``parts`` subcells that a segment intersects or nearly touches."""
    subcell_size = "(cell_size / parts)"
    padding = f"greatest(cell_size / parts / 1000, {100 * TOUCH_TOLERANCE}D)"
    x1 = f"x{start}"
    y1 = f"y{start}"
    x2 = f"x{end}"
    y2 = f"y{end}"

    def explode_subcell_range(axis: str, low: str, high: str) -> Column:
        first = f"greatest(floor(({low} - {padding}) / {subcell_size}), cell_{axis} * parts)"
        last = f"least(floor(({high} + {padding}) / {subcell_size}), (cell_{axis} + 1) * parts - 1)"
        return expr(
            f"explode(IF({first} <= {last}, sequence({first}, {last}), array()))"
        )

    def interpolate_y_sql(x: str, fraction_if_vertical: int) -> str:
        fraction = (
            f"coalesce(try_divide({x} - {x1}, {x2} - {x1}), {fraction_if_vertical})"
        )
        return f"{y1} + ({y2} - {y1}) * least(greatest({fraction}, 0), 1)"

    y_bounds = f"{interpolate_y_sql(f'part_x * {subcell_size} - {padding}', 0)}, {interpolate_y_sql(f'(part_x + 1) * {subcell_size} + {padding}', 1)}"
    exploded_x = segments.withColumn("part_x", explode_subcell_range("x", x1, x2))
    return exploded_x.withColumn(
        "part_y",
        explode_subcell_range("y", f"least({y_bounds})", f"greatest({y_bounds})"),
    ).drop("parts")


def find_nearby_pairs(
    segments: DataFrame,
    keys: Sequence[str] = (),
    cell_segments: int = SEGMENTS_PER_CELL,
) -> DataFrame:
    """Return candidate pairs of distinct segments with equal ``keys``, including every pair that intersects.

    Each pair appears once, as points 1-2 and 3-4. ``segments`` must be undirected and should be cheap to recompute.
    Each segment is indexed in the grid for its size class, where it touches at most four cells, and also probes the
    coarser grids. A pair is matched in the grid of its longer segment if their bounding boxes overlap. Cells that index
    more than ``cell_segments`` segments are subdivided, and there a pair matches only if both pass through one subcell.
    """
    extent_sql = "greatest(x2 - x1, abs(y2 - y1))"
    finite_segments = segments.select(*keys, *SEGMENT_COLUMNS).filter(
        f"{extent_sql} < 1e300"
    )
    size_classes = compute_size_classes(finite_segments, extent_sql)
    classified = finite_segments.withColumn(
        "home_size", size_class(extent_sql, size_classes)
    )

    def explode_cells(df: DataFrame) -> DataFrame:
        exploded_x = df.withColumn("cell_x", explode_cell_range("x1", "x2"))
        return exploded_x.withColumn(
            "cell_y", explode_cell_range("least(y1, y2)", "greatest(y1, y2)")
        )

    indexed = explode_cells(classified.withColumnRenamed("home_size", "cell_size"))
    probes = explode_cells(
        classified.withColumn("cell_size", explode(lit(size_classes))).filter(
            "cell_size >= home_size"
        )
    )
    probes = probes.withColumnsRenamed(
        dict(zip(SEGMENT_COLUMNS, OTHER_SEGMENT_COLUMNS))
    )
    left = "greatest(x1, x3)"
    bottom = "greatest(least(y1, y2), least(y3, y4))"
    join_keys = [*keys, *CELL_KEYS]
    pair_cols = [*keys, *SEGMENT_COLUMNS, *OTHER_SEGMENT_COLUMNS]

    def filter_overlapping(pairs: DataFrame) -> DataFrame:
        bbox_matches = pairs.filter(
            f"{left} <= least(x2, x4) AND {bottom} <= least(greatest(y1, y2), greatest(y3, y4))"
        )
        return bbox_matches.filter(
            "home_size < cell_size OR array(x1, y1, x2, y2) < array(x3, y3, x4, y4)"
        )

    dense_cells = (
        indexed.groupBy(*join_keys).count().filter(col("count") > cell_segments)
    )
    parts_sql = f"shiftleft(1L, int(least(ceil(log2(4 * count / {cell_segments})), {_MAX_SUBDIVISION_DEPTH}))) AS parts"
    dense_cells = scratch_table(
        dense_cells.selectExpr(*join_keys, parts_sql), "crowded-cells"
    )
    if dense_cells.isEmpty():
        # Avoid deduplication by keeping each pair only in the cell with the lower-left corner of its bounding box overlap.
        is_reference_cell = f"floor({left} / cell_size) = cell_x AND floor({bottom} / cell_size) = cell_y"
        return (
            filter_overlapping(probes.join(indexed.hint("merge"), join_keys))
            .filter(is_reference_cell)
            .select(*pair_cols)
        )
    cell_pairs = probes.join(
        indexed.join(dense_cells, join_keys, "left_anti").hint("merge"), join_keys
    )
    subcell_pairs = _explode_subcells(probes.join(dense_cells, join_keys), 3, 4).join(
        _explode_subcells(indexed.join(dense_cells, join_keys), 1, 2).hint("merge"),
        [*join_keys, "part_x", "part_y"],
    )
    return (
        filter_overlapping(cell_pairs)
        .select(*pair_cols)
        .union(filter_overlapping(subcell_pairs).select(*pair_cols))
        .distinct()
    )


def find_crossing_pairs(
    segments: DataFrame,
    keys: Sequence[str] = (),
    cell_segments: int = SEGMENTS_PER_CELL,
) -> DataFrame:
    """Filter :func:`find_nearby_pairs` to crossings, excluding touches, collinear overlaps and shared endpoints."""
    return find_nearby_pairs(segments, keys, cell_segments).filter(SEGMENTS_CROSS)
