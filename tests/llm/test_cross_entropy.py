"""Tests for cross-entropy difference scores against two reference bigram models in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from citytide.llm import cross_entropy
from citytide.llm.cross_entropy import MAX_COMMON_WORDS, cross_entropy_difference
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def reference_losses(rows, target_ids) -> dict:
    doc_bigrams = [
        (row[0], list(pairwise([" end", *split_words(row[1], lower=True), " end"])))
        for row in rows
    ]
    vocab_size = len({word for _, bigrams in doc_bigrams for _, word in bigrams})
    losses = defaultdict(lambda: ([], []))
    for model_index, train_ids in enumerate(
        [target_ids, {doc_id for doc_id, _ in doc_bigrams}]
    ):
        bigram_counts = Counter(
            bigram
            for doc_id, bigrams in doc_bigrams
            if doc_id in train_ids
            for bigram in bigrams
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        total = bigram_counts.total()
        for doc_id, bigrams in doc_bigrams:
            doc_counts = Counter(bigrams if doc_id in train_ids else [])
            for prev, word in bigrams:
                bigram_prob = (
                    bigram_counts[prev, word] - doc_counts[prev, word]
                ) / max(unigram_counts[prev], 1)
                unigram_prob = (
                    (unigram_counts[word] - (doc_id in train_ids)) / total
                    if total
                    else 1 / vocab_size
                )
                losses[doc_id][model_index].append(
                    -math.log2(
                        (bigram_prob + 0.95 * unigram_prob + 0.05 / vocab_size) / 2
                    )
                )
    return {
        doc_id: (len(target), np.mean(target), np.mean(general))
        for doc_id, (target, general) in losses.items()
    }


@pytest.mark.parametrize(
    "targets, common_words, tokens_per_task",
    [(20, 65_535, 2**22), (0, 300, 5000), (20, 300, 5000), (20, 0, 5000)],
)
def test_losses_match_reference_for_typical_and_edge_case_rows(
    spark, targets, common_words, tokens_per_task
):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 150, "aa" if n < 40 else "bb")) for n in range(80)
    ] + [(80, "hot pair " * 9000), *EDGE_CASE_ROWS]
    target_ids = spark.range(targets).toDF("doc_id")
    scored = cross_entropy_difference(
        documents(spark, rows),
        target_ids,
        common_words=common_words,
        tokens_per_task=tokens_per_task,
    ).collect()
    expected = reference_losses(rows, range(targets))
    assert len(scored) == len(expected)
    for doc_id, *metrics, score in scored:
        assert (
            metrics == pytest.approx(expected[doc_id], abs=1e-6)
            and score == metrics[1] - metrics[2]
        )
    if targets:
        scores = {row.doc_id: row.score for row in scored}
        assert max(scores[n] for n in range(20, 40)) < min(
            scores[n] for n in range(40, 80)
        )


def test_rare_words_affect_loss_when_vocabulary_exceeds_broadcast_limit(spark):
    common_text = " ".join(f"w{n}" for n in range(MAX_COMMON_WORDS + 5000))
    rows = [(n, common_text) for n in range(3)] + [
        (3, "alder birch"),
        (4, "cobalt zinc"),
    ]
    rows += [(5, "birch alder"), (6, "zinc cobalt"), (7, "nowhere else")]
    scored = cross_entropy_difference(
        documents(spark, rows), spark.range(4).toDF("doc_id")
    ).collect()
    losses = {row.doc_id: row[1:4] for row in scored}
    expected = reference_losses(rows, range(4))
    assert losses == {
        doc_id: pytest.approx(metrics, abs=1e-6) for doc_id, metrics in expected.items()
    }
    assert losses[5][1] < losses[6][1] and losses[6][2] < losses[7][2]


def test_empty_input(spark):
    assert (
        cross_entropy_difference(documents(spark, []), documents(spark, [])).collect()
        == []
    )


def test_shuffle_size_is_nearly_independent_of_shard_count():
    texts = [
        " ".join(map(str, words))
        for words in np.random.default_rng(2).integers(10**4, size=(1000, 200))
    ]
    docs = pa.record_batch(
        {"doc_id": np.arange(1000), "text": texts, "in_target": [True] * 1000}
    )
    empty_vocab = cross_entropy._Vocabulary(
        1, (0, 0), pd.Index([], np.int64), np.zeros((0, 2), np.int64)
    )
    vocab_broadcast = SimpleNamespace(value=empty_vocab)
    blocks = [
        batch.append_column("block", pa.array([0]))
        for batch in cross_entropy._encode_blocks([docs], vocab_broadcast, 2**21)
    ]
    few_shards_bytes, many_shards_bytes = (
        sum(
            batch.nbytes
            for batch in cross_entropy._build_count_requests(
                blocks, vocab_broadcast, num_shards
            )
        )
        for num_shards in (16, 1024)
    )
    assert many_shards_bytes < 1.05 * few_shards_bytes
