"""Near-duplicate embedding detection: cluster vectors into cells with spherical k-means and compare within each cell."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, size, struct

from citytide.functions.barriers import evaluate_once
from citytide.llm.arrays import chunk_by_weight
from citytide.llm.tables import write_staging_table
from citytide.llm.tiles import compare_in_tiles, crowded_keys, split_probe_and_build
from citytide.operators.components import union_sets, with_component
from citytide.operators.joins import with_group_totals
from citytide.operators.workers import ranges, find_run_starts, register_module_by_value

# Centroids are broadcast, so cap their number and their total element count. Larger inputs get more vectors per cell.
MAX_CELLS = 2**12
MAX_CENTRE_VALUES = 2**22

_DOT_PRODUCTS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-9
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

# Exact duplicates are keyed by a 128-bit fingerprint, so finding and counting them does not shuffle the embeddings.
_VECTOR_DEDUP_KEYS = ["label", "print_1", "print_2"]


def _normalise_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad them to ``width``, which never increases pairwise distances."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Divide by the largest absolute value first so that the squares do not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        ranges(starts, np.minimum(lengths, width))
    ]
    return matrix


def _fit_centroids(vectors: DataFrame, cells: int | None) -> np.ndarray:
    """Fit unit-length centroids on all vectors with the same width as the largest (label, width) group."""
    group_counts = vectors.groupBy("label", "width").count()
    largest_group = group_counts.orderBy(desc("count"), "width").first() or {
        "count": 1,
        "width": 1,
    }
    width = largest_group["width"]
    cells = min(
        cells or math.ceil(math.sqrt(largest_group["count"]) / 4),
        MAX_CELLS,
        MAX_CENTRE_VALUES // width,
    )
    if cells < 2:
        return np.zeros((1, width))
    scaled = (
        vectors.filter(col("width") == width)
        .withColumn(
            "scale",
            evaluate_once(
                "double(greatest(array_max(embedding), -array_min(embedding)))"
            ),
        )
        .select(
            array_to_vector(expr("transform(embedding, x -> x / scale)")).alias(
                "features"
            )
        )
    )
    model = KMeans(
        k=cells, distanceMeasure="cosine", initMode="random", maxIter=5, seed=0
    ).fit(scaled)
    return np.array(model.clusterCenters())


def _assign_cells(
    batches: Iterable[pa.RecordBatch], centres: Broadcast, margin: float
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column: the nearest cell, plus any whose boundary with it is within ``margin`` of the vector."""
    centroids = centres.value
    for batch in batches:
        for start, stop in chunk_by_weight(
            np.full(len(batch), max(centroids.shape)), _DOT_PRODUCTS_PER_BATCH
        ):
            rows = batch.slice(start, stop - start)
            cosines = (
                _normalise_vectors(rows["embedding"], centroids.shape[1]) @ centroids.T
            )
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T, 0)
            )
            within_margin = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= margin * centroid_distances + _ROUNDING_TOLERANCE
            )
            cells = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(within_margin.sum(axis=1))),
                np.nonzero(within_margin)[1],
            )
            yield rows.append_column("cells", cells.cast(pa.list_(pa.int16())))


def _lower_cell_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a 0/1 matrix of each vector's membership in cells with a lower id than this tile's cell."""
    cells = tile["cells"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["cells"].value_lengths().to_numpy()
    )
    is_lower = cells < tile["cell"][0].as_py()
    lower_cells, column_indices = np.unique(cells[is_lower], return_inverse=True)
    mask = np.zeros((len(tile), len(lower_cells)), np.float32)
    mask[row_indices[is_lower], column_indices] = 1
    return mask


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the neighbour count (``links``) and spanning forest ``root`` of each vector matched in this tile."""
    unit_vectors = _normalise_vectors(tile["embedding"], tile["width"][0].as_py())
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    lower_mask = _lower_cell_mask(tile)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    probe_indices, build_indices = split_probe_and_build(tile)
    build_vectors = unit_vectors[build_indices].T
    for start, stop in chunk_by_weight(
        np.full(len(probe_indices), len(build_indices)), _DOT_PRODUCTS_PER_BATCH
    ):
        probe_chunk = probe_indices[start:stop]
        is_similar = (unit_vectors[probe_chunk] @ build_vectors >= threshold) & (
            probe_chunk[:, None] != build_indices
        )
        probe_hits = np.flatnonzero(is_similar.any(axis=1))
        build_hits = np.flatnonzero(is_similar.any(axis=0))
        # A pair that shares several cells is counted only in the one with the lowest id.
        is_first_shared_cell = (
            lower_mask[probe_chunk[probe_hits]]
            @ lower_mask[build_indices[build_hits]].T
            == 0
        )
        rows, columns = np.nonzero(
            is_similar[np.ix_(probe_hits, build_hits)] & is_first_shared_cell
        )
        src = probe_chunk[probe_hits[rows]]
        dst = build_indices[build_hits[columns]]
        np.add.at(link_counts, src, copies[dst])
        roots = union_sets(roots, src, dst)
    matched = np.flatnonzero((link_counts > 0) | (nodes[roots] != nodes))
    return pa.record_batch(
        {
            "node": nodes[matched],
            "links": link_counts[matched],
            "root": nodes[roots[matched]],
        }
    )


def _compare_tiles(
    rows: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise([*find_run_starts(tiles), len(rows)]):
        yield _compare_tile(rows.slice(start, stop - start), threshold)


def _find_similarity_edges(
    distinct_vectors: DataFrame,
    threshold: float,
    reach: float,
    cells: int | None,
    tile_rows: int,
) -> DataFrame:
    centres = distinct_vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_vectors, cells)
    )
    # Two matching unit vectors are each half their distance from their midpoint, so both are assigned to its cell.
    assign = partial(
        _assign_cells, centres=centres, margin=reach * math.sqrt(2 - 2 * threshold) / 2
    )
    assigned = distinct_vectors.mapInArrow(
        assign, f"{distinct_vectors.schema.toDDL()}, cells array<smallint>"
    )
    cell_members = write_staging_table(assigned, "vector-cells").selectExpr(
        "*", "explode(cells) AS cell", "true AS asks", "true AS listed"
    )
    skewed_keys = crowded_keys(cell_members, ["label", "width", "cell"], tile_rows)
    compare = partial(_compare_tiles, threshold=threshold)
    return write_staging_table(
        compare_in_tiles(
            cell_members,
            skewed_keys,
            "node",
            compare,
            "node bigint, links bigint, root bigint",
        ),
        "links",
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    reach: float = 1.0,
    cells: int | None = None,
    tile_rows: int = 2**12,
) -> DataFrame:
    """Link vectors that share a ``label`` and have cosine similarity >= ``threshold``, keeping one per component.

    Returns one row per ``vec_id`` with its neighbour count ``n_links``, the minimum id in its connected component
    ``component_id``, and a ``kept`` flag. Identical vectors are deduplicated before comparison. A vector near a cell
    boundary is also assigned to the adjacent cell: ``reach`` 1 finds every link, and smaller values trade recall across
    boundaries for speed. ``cells`` (by default derived from the size of the largest label) and ``tile_rows`` only
    control how the work is partitioned.

    An ``embedding`` that is null, empty, all zeros or contains a null or non-finite value is never linked, nor is one
    with a null label or id. Vectors of different dimensions are not linked. Rows that share an id are deduplicated to
    one vector, preferring valid ones and breaking ties by label and fingerprint. Other columns are ignored, and empty
    input returns an empty result.
    """
    fingerprinted = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        f"if({_IS_VALID_VECTOR}, label, NULL) AS label",
        "xxhash64(embedding) AS print_1",
        "xxhash64(1, embedding) AS print_2",
        "embedding",
    )
    members = (
        fingerprinted.groupBy("vec_id")
        .agg(F.max(struct(*_VECTOR_DEDUP_KEYS)).alias("vector"))
        .select("vec_id", "vector.*")
    )
    members = write_staging_table(members, "vector-members")
    valid_members = members.filter("label IS NOT NULL")
    nodes = valid_members.groupBy(*_VECTOR_DEDUP_KEYS).agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    nodes = write_staging_table(nodes, "vector-nodes")
    distinct_vectors = (
        fingerprinted.drop("vec_id")
        .dropDuplicates(_VECTOR_DEDUP_KEYS)
        .join(nodes, _VECTOR_DEDUP_KEYS)
    )
    distinct_vectors = distinct_vectors.select(
        "label", "embedding", "node", "copies", size("embedding").alias("width")
    )
    distinct_vectors = write_staging_table(distinct_vectors, "distinct-vectors")

    edges = _find_similarity_edges(distinct_vectors, threshold, reach, cells, tile_rows)
    forest = write_staging_table(
        edges.filter("node != root").selectExpr("node AS a", "root AS b").distinct(),
        "vector-forest",
    )
    linked_nodes = write_staging_table(
        with_component(
            edges.groupBy("node").agg(F.sum("links").alias("links")), forest
        ),
        "vector-groups",
    )
    components = with_group_totals(
        linked_nodes, ["component"], F.min("node").alias("least_id")
    )

    valid_results = (
        valid_members.join(nodes, _VECTOR_DEDUP_KEYS)
        .join(components, "node", "left")
        .selectExpr(
            "vec_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(least_id, node) AS component_id",
        )
    )
    invalid_results = members.filter("label IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


register_module_by_value(__name__)
