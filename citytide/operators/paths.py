"""Multi-source shortest paths by hop count, for several source sets at once and with no distance limit."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from citytide.sources.workspace import checkpoint_with_partitioning, scratch_table

# Number of steps chained in one query plan before materializing the result and checking for convergence.
_STEPS_PER_PASS = 6

# Shortcuts are only created through nodes where they add at most this many rows, to avoid quadratic growth at hubs.
_SHORTCUTS_PER_NODE = 256

_NODE_KEYS = ["layer", "node"]


def _relax_edges(
    frontier: DataFrame, best_paths: DataFrame | None, edges: DataFrame, step: int
) -> DataFrame:
    """Relax the outgoing edges of every node that improved in the previous step, and keep the best path per node.

    Only ``frontier``, the nodes that improved in this pass, is shuffled. ``best_paths`` keeps its partitioning.
    """
    candidates = frontier.join(
        edges, expr(f"node = a AND found_in = {step - 1}"), "left"
    ).selectExpr(
        "layer",
        "source",
        f"stack(2, node, hops, found_in, b, hops + length, {step}) AS (node, hops, found_in)",
    )
    by_node = candidates.filter("node IS NOT NULL").groupBy(*_NODE_KEYS)
    best_candidates = by_node.agg(expr("min((hops, source, found_in)) AS best")).select(
        *_NODE_KEYS, "best.*"
    )
    if best_paths is None:
        return best_candidates
    return (
        best_candidates.join(best_paths, _NODE_KEYS, "left")
        .filter("way IS NULL OR (hops, source) < way")
        .drop("way")
    )


def _merge_best_paths(best_paths: DataFrame | None, frontier: DataFrame) -> DataFrame:
    """Return each node's best path so far as ``way``. ``frontier`` is repartitioned by node to match ``best_paths``."""
    num_partitions = int(frontier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new_paths = frontier.selectExpr(*_NODE_KEYS, "(hops, source) AS way").repartition(
        num_partitions, *_NODE_KEYS
    )
    return (
        new_paths
        if best_paths is None
        else best_paths.union(new_paths)
        .groupBy(*_NODE_KEYS)
        .agg(F.min("way").alias("way"))
    )


def _with_shortcuts(edges: DataFrame, stride: int) -> DataFrame:
    """Add shortcuts that extend edges of length ``stride`` by one more edge, doubling the distance covered per step."""
    incoming = edges.filter(f"length = {stride}").selectExpr("a", "b AS middle")
    outgoing = edges.selectExpr("a AS middle", "b", "length")
    endpoints = edges.selectExpr(
        f"stack(2, b, int(length = {stride}), 0, a, 0, 1) AS (middle, arriving, leaving)"
    )
    low_degree_nodes = endpoints.groupBy("middle").agg(
        expr("sum(arriving) * sum(leaving) AS pairs")
    )
    low_degree_nodes = low_degree_nodes.filter(
        f"pairs BETWEEN 1 AND {_SHORTCUTS_PER_NODE}"
    )
    shortcuts = (
        incoming.join(low_degree_nodes, "middle", "left_semi")
        .join(outgoing, "middle")
        .filter("a != b")
    )
    all_edges = edges.unionByName(
        shortcuts.selectExpr("a", "b", f"length + {stride} AS length")
    )
    return scratch_table(
        all_edges.groupBy("a", "b").agg(F.min("length").alias("length")), "links"
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` per ``layer`` and reachable ``node``; ties go to the smallest source.

    ``sources`` has ``layer`` and ``node``. All layers share the distinct directed ``edges`` (``a``, ``b``), which should
    be cheap to recompute. Shortcuts are added if a pass does not converge, so long paths take far fewer steps than they
    have hops. The original edges are retained, so distances are exact with or without shortcuts.
    """
    edges = edges.selectExpr("a", "b", "1 AS length")
    frontier = sources.selectExpr(
        "layer", "node", "0 AS hops", "node AS source", "0 AS found_in"
    )
    best_paths, stride = None, 1
    for step in count(1):
        frontier = _relax_edges(frontier, best_paths, edges, step)
        if step % _STEPS_PER_PASS:
            continue
        frontier = scratch_table(frontier, "reached")
        best_paths = _merge_best_paths(best_paths, frontier)
        frontier = frontier.filter(f"found_in = {step}")
        if frontier.isEmpty():
            break
        best_paths = checkpoint_with_partitioning(best_paths)
        if stride < _SHORTCUTS_PER_NODE:
            edges = _with_shortcuts(edges, stride)
            stride = 2 * stride
    return best_paths.select(*_NODE_KEYS, "way.*")
