"""Check connected components and shortest paths against breadth-first search on graphs with long chains and hubs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import count, pairwise

import pyarrow as pa
import pytest

from citytide.operators.components import with_component
from citytide.operators.paths import find_nearest_sources
from tests.support import assert_same_rows, physical_plan, settings


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


def search(edges, sources) -> dict:
    """Map each reachable node to (hops, nearest source) using BFS, breaking ties by smallest source."""
    visited, frontier = {}, {source: source for source in sources}
    for hops in count():
        visited.update({node: (hops, source) for node, source in frontier.items()})
        candidates = sorted(
            ((frontier[a], b) for a, b in edges if a in frontier and b not in visited),
            reverse=True,
        )
        frontier = {node: source for source, node in candidates}
        if not frontier:
            return visited


@pytest.mark.parametrize("block_nodes", [1, 50, 10_000])
def test_connected_components_match_bfs(spark, block_nodes):
    rng = random.Random(block_nodes)
    nodes = rng.sample(range(900), 900)
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[401:600]),
        (nodes[0], nodes[0]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(130)] + edges[:5]

    members = defaultdict(set)
    labelled_df = with_component(
        make_df(spark, zip(nodes), "node"), make_df(spark, edges, "a", "b"), block_nodes
    )
    for node, component in labelled_df.collect():
        members[component].add(node)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert sum(map(len, members.values())) == 900
    assert all(
        group == search(undirected_edges, [min(group)]).keys()
        for group in members.values()
    )


def test_nearest_sources_match_bfs_with_chains_hub_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1, 300), 299)
    edges = {
        *pairwise(chain),
        *pairwise(chain[:200][::-1]),
        (chain[-1], chain[250]),
        (7, 7),
        (900, 901),
    }
    edges |= {
        edge
        for spoke in [chain[0], chain[20], *range(400, 440)]
        for edge in [(0, spoke), (spoke, 0)]
    }
    layers = {"hub": [0], "tied": [chain[40], chain[160], 999], "end": [chain[-1]]}

    sources_df = make_df(
        spark,
        [(layer, node) for layer, nodes in layers.items() for node in nodes],
        "layer",
        "node",
    )
    expected = [
        (layer, node, *nearest)
        for layer, nodes in layers.items()
        for node, nearest in search(edges, nodes).items()
    ]
    assert_same_rows(
        find_nearest_sources(sources_df, make_df(spark, edges, "a", "b")), expected
    )


def test_settled_nodes_are_not_reshuffled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_nearest_sources(
            make_df(spark, [("only", 0)], "layer", "node"),
            make_df(spark, pairwise(range(9)), "a", "b"),
        )
        operators = re.findall(
            r"^\(\d+\) (Scan \w+|Exchange)", physical_plan(result_df), re.MULTILINE
        )
    assert operators == ["Scan ExistingRDD", "Scan parquet", "Exchange"]
