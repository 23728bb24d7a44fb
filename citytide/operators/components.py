"""Connected components in O(log n) passes, where n is the size of the largest component."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from citytide.operators.workers import register_module_by_value
from citytide.sources.workspace import scratch_table

# Nodes whose ids fall in the same range of this size are first merged locally within one task.
BLOCK_NODES = 2**16


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair in ``a`` and ``b`` and return the updated roots (vectorized union-find).

    ``roots`` maps each index to the smallest member of its set.
    """
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_block(edges: pa.Table) -> pa.Table:
    """Label each node of a block with the smallest node id reachable within that block."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[union_sets(np.arange(len(nodes)), *np.split(endpoints, 2))],
        }
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabelled = _relabel(_relabel(edges, "a", labels), "b", labels).filter("a != b")
    return scratch_table(
        relabelled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
        "edges",
    )


def with_component(
    nodes: DataFrame, edges: DataFrame, block_size: int = BLOCK_NODES
) -> DataFrame:
    """Add a ``component`` id that identifies the connected component of each ``node``.

    Node ids are integers, and ``edges`` (``a``, ``b``) should be cheap to re-read. Edges within a block of ids are
    resolved in a single task, so giving neighbours nearby ids saves most of the work. Cross-block edges use randomized
    contraction: each node merges into the member of its neighbourhood with the smallest hash, which removes a constant
    fraction of the nodes per pass regardless of path length (Bögeholz, Brand and Todor, 2020).
    Once at most ``block_size`` edges remain, they are resolved as one final block.
    """
    in_block = expr(f"a DIV {block_size} = b DIV {block_size}")
    blocks = (
        edges.filter(in_block)
        .withColumn("block", expr(f"a DIV {block_size}"))
        .groupBy("block")
    )
    label_maps = [blocks.applyInArrow(_merge_block, "node bigint, label bigint")]
    remaining_edges = edges.filter(~in_block)
    if not remaining_edges.isEmpty():
        label_maps[0] = scratch_table(label_maps[0], "labels")
        while num_edges := (
            remaining_edges := _contract_edges(remaining_edges, label_maps[-1])
        ).count():
            if num_edges <= block_size:
                last_map = (
                    remaining_edges.coalesce(1)
                    .groupBy()
                    .applyInArrow(_merge_block, "node bigint, label bigint")
                )
                label_maps.append(scratch_table(last_map, "labels"))
                break
            neighbours = remaining_edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
            )
            next_map = neighbours.groupBy("node").agg(
                expr(f"min_by(near, xxhash64({len(label_maps)}, near)) AS label")
            )
            label_maps.append(scratch_table(next_map, "labels"))

    # Compose the label maps from last to first, so that each is joined only with smaller ones.
    labels = label_maps.pop()
    while len(label_maps) > 1:
        labels = _relabel(label_maps.pop(), "label", labels)
    labelled = nodes.withColumn("component", col("node"))
    for label_map in [*label_maps, labels]:
        labelled = _relabel(labelled, "component", label_map)
    return labelled


register_module_by_value(__name__)
