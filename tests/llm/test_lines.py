"""Tests for line deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytide.llm.lines import JoinSizes, dedup_lines, drop_duplicate_lines
from citytide.llm.prefixes import (
    CandidatePairs,
    WordFrequencySketch,
    build_prefix_entries,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted


def is_jaccard_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_dedup(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for index, words in enumerate(
            set(split_words(line, lower=True)) for line in lines
        ):
            if any(is_jaccard_similar(words, other, threshold) for other in seen):
                removed.append(index)
            seen.append(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, deduped_text, len(lines), removed))
    return result


@pytest.mark.parametrize(
    "threshold, sizes",
    [
        (0.8, JoinSizes()),
        (
            0.6,
            JoinSizes(
                counter_bits=10, common_count=100, words_per_bucket=500, tile_rows=6
            ),
        ),
    ],
    ids=["usual", "crowded"],
)
def test_dedup_matches_brute_force_on_near_duplicate_clusters_and_chains(
    spark, threshold, sizes
):
    rng = random.Random(3)
    lines = [
        generate_text(rng, num_words) for num_words in (1, 2, 4, 5, 9, 10, 18, 30, 400)
    ] + ["", " "]
    lines += [mutate_text(rng, lines[6], rng.randrange(5)) for _ in range(200)]
    for _ in range(400):
        mutated_words = mutate_text(rng, rng.choice(lines), rng.randrange(3)).split(" ")
        lines.append(
            " ".join(rng.sample(mutated_words, len(mutated_words))[rng.randrange(2) :])
        )
    texts = [
        "\n".join(
            rng.choice([str, str.upper])(line) for line in rng.choices(lines, k=5)
        )
        for _ in range(150)
    ]
    actual = dedup_lines(documents(spark, enumerate(texts)), threshold, sizes)
    assert_same_rows(actual, brute_force_dedup(texts, Fraction(str(threshold))))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from("abcdefghijkl")), min_size=1, max_size=12),
    st.integers(2, 20),
)
def test_candidate_filters_have_no_false_negatives(word_sets, threshold_numerator):
    threshold = Fraction(threshold_numerator, 20)
    sketch = WordFrequencySketch(np.arange(1024).astype(np.uint8) % 3, 255, 0)
    entries, _ = build_prefix_entries(
        pa.array([" ".join(words) for words in word_sets]),
        np.arange(len(word_sets)),
        sketch,
        threshold,
        2,
    )
    all_indices = np.arange(len(entries))
    line_ids = entries["line"]
    candidates = CandidatePairs(
        entries, entries["word"], all_indices, all_indices, threshold
    )
    line_pairs = {
        pair for a, b, _ in candidates for pair in zip(line_ids[a], line_ids[b])
    }
    assert line_pairs >= {
        (a, b)
        for a, left in enumerate(word_sets)
        for b, right in enumerate(word_sets)
        if is_jaccard_similar(left, right, threshold)
    }


def test_handles_edge_cases_and_threshold_boundary(spark):
    rows = [
        (1, "a b c d\n\nsame\n\nsame"),
        (2, "A b c d e\na b c x\na row without an id\nOne"),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    deduped = drop_duplicate_lines(docs).cache()
    changed_texts = {
        1: "a b c d\n\nsame\n",
        2: "a b c x\na row without an id\nOne",
        9004: "",
    }
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        deduped,
        [
            (doc_id, changed_texts.get(doc_id, text), *rest)
            for doc_id, text, *rest in collect_sorted(docs)
        ],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
