"""Tests for source mixing: sampling is unbiased and meets each word target to within half a document."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from citytide.llm.mixing import mix_sources, assign_round_robin_weights
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import physical_plan, collect_sorted


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_mix_meets_targets_and_is_deterministic(spark):
    rng = random.Random(10)
    sources = ["hot"] * 12 + ["Z", "a", "a", "é", "😀", "￿", "", None]
    rows = [
        (n, "w " * rng.randrange(900), None, rng.choice(sources)) for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (700, None, None, "empty")]
    source_sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(source_sizes)

    docs = documents(spark, rows)
    mix = mix_sources(docs, assign_round_robin_weights(docs), fan_in=8)
    actual = collect_sorted(mix)
    sampled_words = Counter()
    for _, size, source_size, target, words, copies, source in actual:
        assert (
            source_size == source_sizes[source]
            and target == pytest.approx(targets[source])
            and words == copies * size
        )
        assert copies <= 3 and (
            abs(copies - target / source_size) < 1 if size else copies == 0
        )
        sampled_words[source] += words
    assert len(actual) == len(set(rows))
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )
    assert (
        collect_sorted(
            mix_sources(
                documents(spark, rows[::-1], 7),
                assign_round_robin_weights(docs),
                fan_in=8,
            )
        )
        == actual
    )
    assert not any(
        keyword in physical_plan(mix) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [
        (n, "w " * (1, 10, 100)[n % 3], None, f"s{n // 60}") for n in range(12_000)
    ] + [(-1, "w", None, "unlisted")]
    weights = spark.range(200).selectExpr("concat('s', id) AS source", "1 AS weight")
    mix = collect_sorted(
        mix_sources(documents(spark, rows), weights, budget_share=0.3),
        "doc_id",
        "copies",
    )
    assert mix[0] == (-1, 0)
    assert np.array(mix[1:])[:, 1].reshape(-1, 3).mean(axis=0) == pytest.approx(
        [0.3] * 3, abs=0.025
    )


def test_short_documents_offset_long_document_rounding_error(spark):
    sizes = [900] + [61] * 12 + [11] * 200
    rows = [
        (1000 * s + n, "w " * size, None, f"s{s}")
        for s in range(300)
        for n, size in enumerate(sizes)
    ]
    weights = spark.range(300).selectExpr("concat('s', id) AS source", "1 AS weight")
    mix = mix_sources(documents(spark, rows), weights, budget_share=0.4).toPandas()
    assert (
        mix.groupby("source")["taken"].sum() - 0.4 * sum(sizes)
    ).abs().max() <= 11 / 2 + 1e-6
    sampling_rates = mix.groupby("size")["copies"].mean()
    assert sampling_rates[900] == pytest.approx(0.4, abs=0.09)
    assert sampling_rates[[11, 61]].tolist() == pytest.approx([0.4, 0.4], abs=0.03)


def test_rejects_fan_in_below_two(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:2])
    with pytest.raises(ValueError, match="at least two"):
        mix_sources(docs, docs.selectExpr("source", "1 AS weight"), fan_in=1)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_round_robin_weights(docs)).collect() == []
