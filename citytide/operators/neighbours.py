"""k-nearest-neighbour search using Voronoi partitioning instead of an all-pairs comparison.

A sample of the vectors (the pivots) partitions the space into cells. Dense regions get more pivots, so cells are
roughly balanced. Each vector first searches its own cell, then probes only the cells whose boundary is closer than
the neighbours it found (after Lu, Shen, Chen and Ooi, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number, xxhash64

from citytide.operators.workers import as_matrix, register_module_by_value
from citytide.sources.workspace import checkpoint

VECTORS_PER_CELL = 128

# The pivots are broadcast; this many 24-dimensional vectors take 50 MB.
MAX_PIVOTS = 2**18

# Approximate number of distances computed per block, which bounds memory use per task.
_DISTANCES_PER_BLOCK = 2**22

# Relative tolerance, so a cell is still probed when rounding puts its boundary just outside the search radius.
_ROUNDING_TOLERANCE = 1e-6


def _squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each block of ``queries`` and its squared distances to all ``candidates``."""
    queries = queries - candidates[0]
    candidates = candidates - candidates[0]
    squared_norms = (candidates**2).sum(axis=1)
    block_size = max(1, _DISTANCES_PER_BLOCK // len(candidates))
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        yield slice(start, start + block_size), (
            (block**2).sum(axis=1)[:, None] - 2 * block @ candidates.T + squared_norms
        ).clip(0)


def _kth_neighbour_distance(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's distance to its ``k``-th nearest candidate, or infinity if there are fewer than ``k``."""
    if len(candidates) < k:
        return np.full(len(queries), np.inf)
    blocks = _squared_distances(queries, candidates)
    return np.sqrt(
        np.concatenate(
            [np.partition(sq_dists, k - 1)[:, k - 1] for _, sq_dists in blocks]
        )
    )


def _assign_probe_cells(
    members: pa.Table, pivots: np.ndarray, k: int, reach: float
) -> pa.Table:
    """Replicate each distinct vector in a cell once per cell that it must probe, including its own."""
    own_cell = members["cell"][0].as_py()
    queries = members.filter(members["copy"].to_numpy() == 1).select(["id", "vector"])
    if not len(queries):
        return queries.append_column("cell", pa.array([], pa.int64()))
    vectors = as_matrix(queries["vector"])
    radius = np.minimum(
        _kth_neighbour_distance(vectors, as_matrix(members["vector"]), k),
        _kth_neighbour_distance(vectors, pivots, k),
    )
    pivot_distances = np.linalg.norm(pivots - pivots[own_cell], axis=1).clip(
        np.finfo(float).tiny
    )
    pairs = []
    for block, sq_dists in _squared_distances(vectors, pivots):
        boundary_distances = (sq_dists - sq_dists[:, [own_cell]]) / (
            2 * pivot_distances
        )
        pairs.append(
            np.argwhere(
                boundary_distances
                <= reach * radius[block, None] * (1 + _ROUNDING_TOLERANCE)
            )
            + [block.start, 0]
        )
    query_idx, cell_idx = np.concatenate(pairs).T
    return queries.take(query_idx).append_column("cell", pa.array(cell_idx))


def _find_nearest_in_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest members of a cell for each query that probes it."""
    query_idx = member_idx = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(members):
        members = members.sort_by("other_id")
        query_vectors = as_matrix(queries["vector"])
        member_vectors = as_matrix(members["other_vector"])
        blocks = _squared_distances(query_vectors, member_vectors)
        nearest = np.concatenate(
            [np.argsort(sq_dists, kind="stable")[:, :k] for _, sq_dists in blocks]
        )
        query_idx = np.arange(len(query_vectors)).repeat(nearest.shape[1])
        member_idx = nearest.ravel()
        distances = np.linalg.norm(
            query_vectors[query_idx] - member_vectors[member_idx], axis=1
        )
    columns = {
        "first_id": queries["id"].take(query_idx),
        "other_id": members["other_id"].take(member_idx),
        "distance": distances,
    }
    return pa.table(columns)


def find_nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, cell_vectors: int = VECTORS_PER_CELL
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point as ``id, place, other_id, distance``.

    ``reach`` scales the search radius, and 1 gives exact results. Below that, a cell is probed only if its boundary is
    within that fraction of the distance to the neighbours in the query's own cell. In high dimensions a neighbour
    rarely lies directly across a boundary, so 0.5 misses very few.
    ``points`` must have a string ``id`` and a finite ``vector``, and should be cheap to recompute.
    """
    # Among duplicate vectors, only the first k + 1 can be neighbours and only the first needs to be queried.
    num_candidates = k + 1
    numbered = points.withColumn(
        "copy", row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    corpus = checkpoint(numbered.filter(col("copy") <= num_candidates))
    distinct_vectors = corpus.filter("copy = 1")
    num_distinct = distinct_vectors.count()
    if not num_distinct:
        return points.selectExpr("id", "1 AS place", "id AS other_id", "0D AS distance")
    num_cells = math.ceil(
        min(num_distinct / cell_vectors, 4 * math.sqrt(num_distinct), MAX_PIVOTS)
    )
    pivot_sample = (
        distinct_vectors.orderBy(xxhash64("vector")).limit(num_cells).toArrow()
    )
    pivots = points.sparkSession.sparkContext.broadcast(
        as_matrix(pivot_sample["vector"])
    )

    @arrow_udf("bigint")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        blocks = _squared_distances(as_matrix(vectors), pivots.value)
        return pa.array(
            np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in blocks])
        )

    indexed = checkpoint(corpus.withColumn("cell", assign_cell("vector")))
    probes = indexed.groupBy("cell").applyInArrow(
        lambda members: _assign_probe_cells(
            members, pivots.value, num_candidates, reach
        ),
        "id string, vector array<double>, cell bigint",
    )
    members_by_cell = indexed.selectExpr(
        "id AS other_id", "vector AS other_vector", "cell AS home"
    ).groupBy("home")
    candidates = (
        probes.groupBy("cell")
        .cogroup(members_by_cell)
        .applyInArrow(
            lambda queries, members: _find_nearest_in_cell(
                queries, members, num_candidates
            ),
            "first_id string, other_id string, distance double",
        )
    )

    def keep_nearest(df: DataFrame, query_col: str, limit: int) -> DataFrame:
        by_distance = Window.partitionBy(query_col).orderBy("distance", "other_id")
        return df.withColumn("place", row_number().over(by_distance)).filter(
            col("place") <= limit
        )

    with_query_id = points.join(
        distinct_vectors.selectExpr("vector", "id AS first_id"), "vector"
    )
    pairs = with_query_id.join(
        keep_nearest(candidates, "first_id", num_candidates), "first_id"
    ).filter("id != other_id")
    return keep_nearest(pairs, "id", k).select("id", "place", "other_id", "distance")


register_module_by_value(__name__)
