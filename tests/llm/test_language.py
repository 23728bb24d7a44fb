"""Tests for language identification: held-out accuracy and agreement with reference trigram profiles."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from citytide.llm.language import LanguagePrototypes, identify_languages, fit_prototypes
from citytide.llm.queries import document_languages
from citytide.llm.tables import read_corpus
from citytide.operators.workers import broadcast_object
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import collect_sorted


def test_held_out_accuracy(spark, city):
    predictions = (
        document_languages(spark, city)
        .filter("held_out")
        .join(read_corpus(spark, city, "documents"), "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_scores_approximate_trigram_cosine_similarity(spark):
    def compute_weights(text: str) -> dict:
        padded = f" {text.rstrip('.')} "
        counts = Counter(
            padded[i - 1 : i + 2] for i in range(len(padded)) if padded[i] != " "
        )
        return {
            trigram: (count / counts.total()) ** 0.5
            for trigram, count in counts.items()
        }

    rng = random.Random(4)
    example = generate_text(rng, 300)
    texts = [
        example,
        example[::-1][1:],
        *(generate_text(rng, 20, language) for language in SYLLABLES),
    ]
    prototypes = fit_prototypes(documents(spark, [(0, example, "aa")]), dimensions=8192)
    scores = [
        row[2]
        for row in collect_sorted(
            identify_languages(documents(spark, enumerate(texts)), prototypes)
        )
    ]
    example_weights = compute_weights(example)
    expected = [
        sum(
            weight * example_weights.get(trigram, 0)
            for trigram, weight in compute_weights(text).items()
        )
        for text in texts
    ]
    assert scores == pytest.approx(expected, abs=4 / np.sqrt(8192))


def test_scores_full_text_and_handles_edge_cases(spark):
    rng = random.Random(5)
    examples = [
        (0, generate_text(rng, 200, language), language) for language in SYLLABLES
    ]
    prototypes = fit_prototypes(
        documents(
            spark, [*examples, (1, "123", "digits"), (2, None, "none"), (3, "x", None)]
        )
    )
    assert prototypes.languages == ("aa", "bb", "cc")

    rows = [
        (1, generate_text(rng, 100, "aa") + generate_text(rng, 20_000, "cc").upper()),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_sorted(identify_languages(documents(spark, rows), prototypes))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, _, score in actual)
    assert [
        doc_id for doc_id, language, score in actual if (language, score) == ("und", 0)
    ] == [-5, 9001, 9002, 9003]
    assert [language for doc_id, language, _ in actual if doc_id in (1, 9008)] == [
        "cc",
        "aa",
        "aa",
    ]


def test_broadcast_model_unpickles_without_citytide_installed(spark):
    broadcast = broadcast_object(spark, LanguagePrototypes(("aa",), np.ones((1, 9))))
    script = "import pickle, sys; sys.modules['citytide'] = None; print(pickle.load(sys.stdin.buffer).chance_score)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=Path(broadcast._path).read_bytes()
        )
        == b"1.0\n"
    )


def test_empty_input(spark):
    prototypes = fit_prototypes(documents(spark, []))
    assert identify_languages(documents(spark, []), prototypes).collect() == []
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), prototypes)
    ) == [(1, "und", 0)]
