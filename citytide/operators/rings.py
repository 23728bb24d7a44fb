"""Assemble polygons from the unordered half-edges of many areas, using vectorised operations instead of ring traversal.

Points are represented as complex numbers. A half-edge is directed from start to end, with its area on the left.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from citytide.operators.workers import ranges, find_run_starts, register_module_by_value

# Tracing needs roughly 10x the memory of its input, so areas are processed in batches of about this many half-edges.
HALF_EDGES_PER_BATCH = 2**14


def _drop_opposite_half_edges(
    area_ids: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort half-edges by area and endpoints, dropping those an area has in both directions."""
    points = edges.ravel()
    point_area_ids = area_ids.repeat(2)
    order = np.lexsort([points.imag, points.real, point_area_ids])
    run_starts = find_run_starts(point_area_ids[order], points[order])
    vertex_ids = np.empty(len(points), np.int64)
    vertex_ids[order] = np.repeat(run_starts, np.diff(run_starts, append=len(points)))
    start, end = vertex_ids.reshape(-1, 2).T
    edge_keys, unique_indices = np.unique(start * len(points) + end, return_index=True)
    boundary_indices = unique_indices[~np.isin(edge_keys, end * len(points) + start)]
    return area_ids[boundary_indices], edges[boundary_indices]


def _find_successors(
    group_ids: np.ndarray, edges: np.ndarray, direction: int
) -> np.ndarray:
    """For each half-edge, find the first outgoing edge in its group, sweeping around its end vertex from itself.

    ``direction`` is 1 for counter-clockwise and -1 for clockwise. Dangling edges, which only rounding can cause, are
    paired with each other.
    """
    num_edges = len(edges)
    points = edges.T.ravel()
    group_ids = np.tile(group_ids, 2)
    # Indices below num_edges represent outgoing edges; the rest represent incoming edges.
    order = np.lexsort(
        [
            direction * np.angle(edges.T[::-1].ravel() - points),
            points.imag,
            points.real,
            group_ids,
        ]
    )
    run_starts = find_run_starts(group_ids[order], points[order])
    next_indices = np.roll(order, -1)
    next_indices[np.roll(run_starts, -1) - 1] = order[run_starts]
    is_incoming = order >= num_edges
    is_paired = is_incoming & (next_indices < num_edges)
    successors = np.empty(num_edges, np.int64)
    successors[order[is_paired] - num_edges] = next_indices[is_paired]
    successors[order[is_incoming & ~is_paired] - num_edges] = order[
        ~is_incoming & ~np.isin(order, next_indices[is_paired])
    ]
    return successors


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each index, find the smallest index in its cycle and the distance to it, using pointer jumping."""
    min_index = np.arange(len(successors))
    distances = np.zeros(len(successors), np.int64)
    stride = 1
    while (is_less := min_index[successors] < min_index).any():
        distances = np.where(is_less, distances[successors] + stride, distances)
        min_index = np.minimum(min_index, min_index[successors])
        successors = successors[successors]
        stride = 2 * stride
    return min_index, distances


def _assign_shells(
    area_ids: np.ndarray,
    signed_areas: np.ndarray,
    ring_starts: np.ndarray,
    lengths: np.ndarray,
    edges: np.ndarray,
):
    """Return each ring's shell: itself if counter-clockwise, else the smallest enclosing shell in its area, or -1."""
    outer_rings = np.flatnonzero(signed_areas > 0)
    low, high = (
        np.searchsorted(area_ids[outer_rings], area_ids, side)
        for side in ("left", "right")
    )
    shells = np.where(
        (signed_areas < 0) & (high - low == 1), np.append(outer_rings, -1)[low], -1
    )
    shells[outer_rings] = outer_rings
    for hole in np.flatnonzero((signed_areas < 0) & (high - low > 1)):
        candidates = outer_rings[low[hole] : high[hole]]
        relative_edges = (
            edges[ranges(ring_starts[candidates], lengths[candidates])]
            - edges[ring_starts[hole]].mean()
        )
        winding_angles = np.bincount(
            np.arange(len(candidates)).repeat(lengths[candidates]),
            np.angle(relative_edges[:, 1] * relative_edges[:, 0].conj()),
        )
        shells[hole] = min(
            candidates[winding_angles > np.pi], key=signed_areas.__getitem__, default=-1
        )
    return shells


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _trace_polygons(outlines: pa.Array) -> pa.Array:
    edges = outlines.flatten().to_numpy().view(np.complex128).reshape(-1, 2)
    area_ids, edges = _drop_opposite_half_edges(
        np.arange(len(outlines)).repeat(outlines.value_lengths().to_numpy() // 4), edges
    )
    # Taking the leftmost turn separates parts that touch at a vertex. The rightmost turn then separates touching holes.
    face_ids, _ = _find_cycles(_find_successors(area_ids, edges, -1))
    ring_ids, distances = _find_cycles(_find_successors(face_ids, edges, 1))
    order = np.lexsort([-distances, distances > 0, ring_ids])
    edges = edges[order]
    ring_starts = find_run_starts(ring_ids[order])
    area_ids = area_ids[order][ring_starts]
    lengths = np.diff(ring_starts, append=len(edges))
    relative_edges = edges - edges[ring_starts, :1].repeat(lengths, axis=0)
    signed_areas = np.add.reduceat(
        (relative_edges[:, 0].conj() * relative_edges[:, 1]).imag, ring_starts
    )

    shells = _assign_shells(area_ids, signed_areas, ring_starts, lengths, edges)
    order = np.lexsort([-signed_areas, shells, -signed_areas[shells], area_ids])
    order = order[shells[order] >= 0]
    closed_lengths = lengths[order] + 1
    edge_indices = ring_starts[order].repeat(closed_lengths) + ranges(
        np.zeros_like(closed_lengths), closed_lengths
    ) % lengths[order].repeat(closed_lengths)
    polygon_starts = find_run_starts(shells[order])
    points = _to_list_array(
        edges[edge_indices, 0].view(np.float64), np.full(len(edge_indices), 2)
    )
    polygons = _to_list_array(
        _to_list_array(points, closed_lengths),
        np.diff(polygon_starts, append=len(order)),
    )
    return _to_list_array(
        polygons, np.bincount(area_ids[order][polygon_starts], minlength=len(outlines))
    )


def trace_polygons(outlines: pa.Array) -> pa.Array:
    """Convert each flat list of ``x1, y1, x2, y2`` half-edges to polygon coordinates, largest polygon first."""
    edge_counts = outlines.value_lengths().to_numpy() // 4
    batch_starts = find_run_starts(
        (np.cumsum(edge_counts) - edge_counts) // HALF_EDGES_PER_BATCH
    ).tolist()
    return pa.concat_arrays(
        [
            _trace_polygons(outlines[start:stop])
            for start, stop in pairwise([0, *batch_starts[1:], len(outlines)])
        ]
    )


register_module_by_value(__name__)
