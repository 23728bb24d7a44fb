"""Boundary simplification that preserves shared borders between adjacent zones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, expr, flatten, sort_array

from citytide.functions.barriers import evaluate_once
from citytide.operators import shapes
from citytide.operators.workers import ranges, find_run_starts, register_module_by_value
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

RING_KEYS = ("code", "polygon_no", "ring_no")

# Maximum deviation of a simplified border from the original, in degrees (about 20 metres).
TOLERANCE = 0.0002


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> None:
    """Run vectorised Douglas-Peucker on all spans between the points set in ``keep_mask``, updating it in place.

    Each iteration splits every span that still exceeds the tolerance at its farthest point.
    """
    interior = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint = np.searchsorted(endpoints, interior)
    low = endpoints[next_endpoint - 1]
    high = endpoints[next_endpoint]
    while len(interior):
        # Measure from the smaller endpoint so that both zones sharing a border get bit-identical distances.
        start = np.minimum(points[low], points[high])
        end = np.maximum(points[low], points[high])
        offset = points[interior] - start
        chord = end - start
        length_sq = chord.real**2 + chord.imag**2
        projection = (offset.real * chord.real + offset.imag * chord.imag) / np.where(
            length_sq == 0, 1, length_sq
        )
        distance = np.abs(offset - projection.clip(0, 1) * chord)

        span_starts = find_run_starts(low)
        max_distance = np.maximum.reduceat(distance, span_starts).repeat(
            np.diff(span_starts, append=len(low))
        )
        exceeds_tolerance = max_distance > tolerance
        candidates = np.flatnonzero(exceeds_tolerance & (distance == max_distance))
        candidates = candidates[
            np.lexsort(
                [
                    points[interior[candidates]].imag,
                    points[interior[candidates]].real,
                    low[candidates],
                ]
            )
        ]
        selected = candidates[find_run_starts(low[candidates])]
        keep_mask[interior[selected]] = True

        is_pending = exceeds_tolerance & ~keep_mask[interior]
        split = interior[selected][np.searchsorted(low[selected], low[is_pending])]
        interior = interior[is_pending]
        low = low[is_pending]
        high = high[is_pending]
        low = np.where(interior > split, split, low)
        high = np.where(interior < split, split, high)


def _distinct_point_indices(points: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    """Return one index per distinct point in each ring, sorted by ring and then by coordinates."""
    order = np.lexsort([points.imag, points.real, ring_ids])
    return order[find_run_starts(ring_ids[order], points[order])]


def _simplify_rings(
    ordinates: pa.Array, anchors: pa.Array, tolerance: float
) -> pa.Array:
    """Return the sorted positions to keep in each open ring, given as interleaved longitudes and latitudes."""
    # As complex numbers, points are ordered by longitude and then latitude, and their distance is an absolute value.
    points = ordinates.flatten().to_numpy().view(np.complex128)
    sizes = ordinates.value_lengths().to_numpy() // 2
    ring_numbers = np.arange(len(sizes))
    starts = np.cumsum(sizes) - sizes
    ring_ids = ring_numbers.repeat(sizes)
    anchor_counts = anchors.value_lengths().fill_null(0).to_numpy()
    distinct_indices = _distinct_point_indices(points, ring_ids)
    is_anchor = np.zeros(len(points), bool)
    is_anchor[starts.repeat(anchor_counts) + anchors.flatten().to_numpy()] = True
    is_anchor[
        distinct_indices[find_run_starts(ring_ids[distinct_indices])][
            anchor_counts == 0
        ]
    ] = True

    # Rotate each ring so that it starts and ends at its first anchor.
    anchor_indices = np.flatnonzero(is_anchor)
    rotated_positions = ranges(
        anchor_indices[find_run_starts(ring_ids[anchor_indices])] - starts, sizes + 1
    )
    path = starts.repeat(sizes + 1) + rotated_positions % sizes.repeat(sizes + 1)
    keep_mask = is_anchor[path]
    _douglas_peucker(points[path], keep_mask, tolerance)

    kept_indices = np.unique(path[keep_mask])
    offsets = np.append(np.searchsorted(kept_indices, starts), len(kept_indices))
    columns = {
        "kept": pa.ListArray.from_arrays(
            offsets, (kept_indices - starts[ring_ids[kept_indices]]).astype(np.int32)
        ),
        "points_before": np.bincount(ring_ids[distinct_indices]).astype(np.int32),
        "points_after": np.bincount(
            ring_ids[kept_indices][
                _distinct_point_indices(points[kept_indices], ring_ids[kept_indices])
            ]
        ).astype(np.int32),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_anchor_positions(rings: DataFrame) -> DataFrame:
    """Return, per ring, the positions of the vertices whose degree across the whole map is not 2."""
    rings_with_next = rings.withColumn(
        "next", expr("array_append(slice(ring, 2, size(ring)), ring[0])")
    )
    vertices = rings_with_next.selectExpr(
        *RING_KEYS, "posexplode(arrays_zip(ring, next)) AS (position, edge)"
    ).selectExpr(
        *RING_KEYS,
        "position",
        "edge.ring[0] AS x1",
        "edge.ring[1] AS y1",
        "edge.next[0] AS x2",
        "edge.next[1] AS y2",
    )
    segments = shapes.normalize_edges(
        vertices.select(*shapes.SEGMENT_COLUMNS)
    ).distinct()
    degrees = (
        segments.selectExpr("stack(2, x1, y1, x2, y2) AS (x1, y1)")
        .groupBy("x1", "y1")
        .count()
    )
    anchors = vertices.join(degrees.filter("count != 2"), ["x1", "y1"], "left_semi")
    return anchors.groupBy(*RING_KEYS).agg(
        sort_array(collect_list("position")).alias("anchors")
    )


def boundary_simplify(
    spark: SparkSession, location: Location, tolerance: float = TOLERANCE
) -> DataFrame:
    """Simplify every ring without introducing gaps or overlaps between adjacent zones.

    Junctions are identified by vertex degree and always kept. Between junctions, a border is the same sequence of
    points for the zones on both sides, so the rings can be simplified independently of each other.
    """

    @arrow_udf("kept array<int>, points_before int, points_after int")
    def simplify(ordinates: pa.Array, anchors: pa.Array) -> pa.Array:
        return _simplify_rings(ordinates, anchors, tolerance)

    zones = shapes.deduplicate_zone_shapes(
        read_table(spark, location, "zone_boundaries")
    )
    # Open each ring by dropping consecutive duplicates and the closing point. A ring of identical points keeps one.
    rings = shapes.explode_rings(zones, "code").withColumn(
        "open", evaluate_once("filter(ring, (p, i) -> p != get(ring, i + 1))")
    )
    rings = checkpoint(
        rings.selectExpr(
            *RING_KEYS, "IF(size(open) > 0, open, slice(ring, 1, 1)) AS ring"
        )
    )

    return (
        rings.join(_find_anchor_positions(rings), list(RING_KEYS), "left")
        .withColumn("result", simplify(flatten("ring"), "anchors"))
        .selectExpr(
            *RING_KEYS,
            "result.points_before",
            "result.points_after",
            "transform(array_append(result.kept, result.kept[0]), position -> ring[position]) AS points",
        )
    )


register_module_by_value(__name__)
