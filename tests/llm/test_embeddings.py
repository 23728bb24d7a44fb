"""Tests for embedding neighbor counts and duplicate clusters against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from citytide.llm.embeddings import find_embedding_duplicates
from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_sorted

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    while (
        (
            updated_ids := np.where(adjacency, component_ids, len(component_ids)).min(
                axis=1
            )
        )
        != component_ids
    ).any():
        component_ids = updated_ids
    return [
        (index, degree - 1, component_id, component_id == index)
        for index, (degree, component_id) in enumerate(
            zip(adjacency.sum(axis=1), component_ids)
        )
    ]


def make_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )


def test_pairs_across_cells_and_in_skewed_cells_are_counted_once(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(700, 4))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:40] * 3,
            [base_vectors[0]] * 30,
            1 + rng.normal(0, 0.05, (300, 4)),
        ]
    )
    labels = rng.integers(0, 2, len(vectors))
    actual = find_embedding_duplicates(
        make_vectors_df(spark, vectors, labels), cells=24, tile_rows=50
    )
    assert_same_rows(actual, brute_force_groups(vectors, labels))


def test_small_search_radius_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(500, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.17, originals.shape)])
    labels = np.zeros(1000, int)
    expected = np.array([row[1] for row in brute_force_groups(vectors, labels)])
    actual = np.array(
        collect_sorted(
            find_embedding_duplicates(
                make_vectors_df(spark, vectors, labels), reach=0.25, cells=32
            )
        )
    )[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 500


def test_invalid_vectors_and_null_keys_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (None, [1.0, 1.0], 0),
    ]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e-300, 1e-300], 0),
        (31, [1e300, 1e300], 0),
        (31, [1e300, 1e300], 0),
    ]
    rows += [(40, [1.0, 1.0, 0.0], 0), (41, [2.0, 2.0, 0.1], 0)]
    matched = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(table(spark, rows, VECTOR_SCHEMA), cells=2),
        unmatched + matched,
    )


def test_deduplicates_rows_by_vector_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [9.0, float("nan")], 0), (2, [1.0, 0.0], 0)]
    rows += [
        (3, [0.0, 1.0], 0),
        (3, [0.0, 1.0], 1),
        (4, [0.0, 1.0], 0),
        (5, [-0.0, 1.0], 1),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 0, 4, True),
        (5, 1, 3, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(table(spark, rows, VECTOR_SCHEMA)), expected
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [], VECTOR_SCHEMA)).collect() == []
