"""Tests for line filtering rules, and for quality metrics against a reference implementation."""

from __future__ import annotations

import random
from collections import Counter

from citytide.llm.quality import QualityRules, clean_documents
from citytide.llm.queries import document_quality
from citytide.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference_for_random_and_edge_case_texts(spark):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é😀 ",
        "\n",
        "\r\n",
        "\t",
        "<#> ",
        "one two three four five six seven eight ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = clean_documents(documents(spark, rows)).select(*columns)
    assert_same_rows(actual, [(row[0], *reference_metrics(row[1])) for row in rows])


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [generate_text(random.Random(seed), 40) for seed in range(3)] + [
        f"On the privacy policy: {generate_text(random.Random(9), 40)}"
    ]
    # The copyright notice is synthetic test data.
    invalid_lines = [
        "Home | News | Shop.",
        "« Back to top",
        "© 2020. All Rights Reserved.",
        "buy$$$ now###.",
        "no end",
        "Yes.",
    ]
    text = "\n".join([valid_lines[0], "Yes.", *invalid_lines, "", *valid_lines[1:]])
    row = clean_documents(documents(spark, [(1, text)])).first()
    assert (
        row.text == "\n".join([valid_lines[0], "Yes.", "", *valid_lines[1:]])
        and row.kept
    )
    assert row.removed_lines.asDict() == {
        "navigation": 2,
        "boilerplate": 1,
        "symbols": 1,
        "punctuation": 1,
        "repeated": 1,
    }


def test_removed_text_limit_is_inclusive(spark):
    rows = [(1, "abcde.\nwxyz"), (2, "abcde.\nvwxyz"), (3, None), (4, "")]
    actual = clean_documents(
        documents(spark, rows), QualityRules(min_words=1, notices=(), menu_items=())
    )
    assert collect_sorted(actual, "doc_id", "kept", "text") == [
        (1, True, "abcde."),
        (2, False, "abcde."),
        (3, False, None),
        (4, False, ""),
    ]


def test_filter_agrees_with_quality_labels(spark, city):
    predictions = (
        document_quality(spark, city)
        .filter("n_words >= 20")
        .join(read_corpus(spark, city, "labels"), "doc_id")
    )
    pass_rates = dict(
        predictions.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1


def test_empty_input(spark):
    assert clean_documents(documents(spark, [])).collect() == []
