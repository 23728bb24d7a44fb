"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citytide.llm.arrays import range_pairs, slice_batches
from citytide.llm.tables import select_id_and_text, write_staging_table
from citytide.llm.tiles import compare_in_tiles, crowded_keys, split_probe_and_build
from citytide.llm.words import Words, hash_spans
from citytide.operators.components import union_sets, with_component
from citytide.operators.joins import with_group_totals
from citytide.operators.workers import ranges, register_module_by_value

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in text order, and the shingle count of each text."""
    keep_mask = words.bytes != ord(" ")
    keep_mask[words.ends] = True
    single_spaced = words.bytes[keep_mask].tobytes()
    starts = np.append(0, np.cumsum(words.ends - words.starts + 1))
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    start_words = ranges(words.firsts, counts)
    end_words = start_words + np.repeat(np.minimum(words.counts, shingle_words), counts)
    return hash_spans(single_spaced, starts[start_words], starts[end_words] - 1), counts


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        hashes, counts = _hash_shingles(Words(rows["text"]), shingle_words)
        bin_offsets = np.repeat(np.arange(len(rows)) * 256, counts)
        # A histogram of each byte's values gives the counts for eight bits at once.
        bit_counts = [
            np.bincount(bin_offsets + values, minlength=len(rows) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A shingle is
    ``shingle_words`` ASCII-lowercased words joined by spaces. A shorter text forms a single shingle, and a null text
    or one without words has fingerprint 0.
    """
    compute_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return select_id_and_text(docs).mapInArrow(
        compute_fn, "doc_id bigint, fingerprint bigint"
    )


def _build_segment_lookups(
    nodes: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Index each fingerprint by each segment's value, and emit probes for the Hamming ball around that value.

    Fingerprints within ``max_distance`` differ by at most ``max_distance // num_segments`` bits in some segment. Only
    values up to the segment's own are probed, since the fingerprint with the larger value finds the other.
    """
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    stack_args = []
    for segment in range(num_segments):
        width = bounds[segment + 1] - bounds[segment]
        flips = [
            bits
            for size in range(max_distance // num_segments + 1)
            for bits in combinations(range(width), size)
        ]
        masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in flips)
        stack_args.append(
            f"{segment}, shiftrightunsigned(node, {bounds[segment]}) & {2**width - 1}L, array({masks})"
        )
    return (
        nodes.selectExpr(
            "node",
            f"stack({num_segments}, {', '.join(stack_args)}) AS (segment, own, flips)",
        )
        .selectExpr("node", "segment", "own", "explode(flips) AS flip")
        .filter("own ^ flip <= own")
        .selectExpr(
            "segment",
            "own ^ flip AS value",
            "node",
            "true AS asks",
            "flip = 0 AS listed",
        )
    )


def _link_matches(
    rows: pa.RecordBatch, tiles: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full Hamming distance of each candidate pair and yield a spanning forest of the matches."""
    simhashes = rows["node"].to_numpy()
    nodes, node_indices = np.unique(simhashes, return_inverse=True)
    roots = np.arange(len(nodes))
    probe_indices, build_indices = split_probe_and_build(rows)
    bounds = [
        np.searchsorted(tiles[build_indices], tiles[probe_indices], side)
        for side in ("left", "right")
    ]
    for probe_pos, build_pos in range_pairs(*bounds):
        a = probe_indices[probe_pos]
        b = build_indices[build_pos]
        is_match = (
            np.bitwise_count((simhashes[a] ^ simhashes[b]).view(np.uint64))
            <= max_distance
        )
        roots = union_sets(roots, node_indices[a[is_match]], node_indices[b[is_match]])
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    num_segments: int = 2,
    tile_rows: int = 2**11,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id reachable through similar fingerprints.

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs no more than one document.
    ``fingerprints_df`` is read twice. ``num_segments`` (2 to 64) and ``tile_rows`` only control how the work is
    partitioned and never change the result.
    """
    nodes = fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = write_staging_table(nodes, "fingerprints")
    lookups = _build_segment_lookups(nodes, max_distance, num_segments)
    skewed_keys = crowded_keys(lookups, ["segment", "value"], tile_rows)
    edges = compare_in_tiles(
        lookups,
        skewed_keys,
        "node",
        partial(_link_matches, max_distance=max_distance),
        "a bigint, b bigint",
    )
    edges = write_staging_table(edges.distinct(), "fingerprint-links")
    linked_nodes = nodes.join(
        edges.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
    )
    linked_nodes = write_staging_table(
        with_component(linked_nodes, edges), "fingerprint-components"
    )
    components = with_group_totals(
        linked_nodes, ["component"], F.min("first_id").alias("least_id")
    )
    min_ids = nodes.join(components.select("node", "least_id"), "node", "left")
    min_ids = write_staging_table(
        min_ids.selectExpr(
            "node AS fingerprint", "coalesce(least_id, first_id) AS component_id"
        ),
        "groups",
    )
    return fingerprints_df.join(min_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component is
    identified by its minimum id. Null texts and texts without words have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. Rows with a null id are linked too, but ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    return group_fingerprints(
        write_staging_table(fingerprints(docs, shingle_words), "document-fingerprints"),
        max_distance,
    )


register_module_by_value(__name__)
