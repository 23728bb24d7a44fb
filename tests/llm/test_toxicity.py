"""Tests for toxic passage detection and for the segment scan against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytide.llm.queries import document_toxicity
from citytide.llm.segments import NullDistribution, Scan, fit_null_distribution
from citytide.llm.tables import read_corpus
from citytide.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find maximal segments by taking the top-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (start, stop, sum(scores[start:stop]))
        for start in range(low, high)
        for stop in range(start + 1, high + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    return (
        [
            *reference_segments(scores, low, best[0]),
            best,
            *reference_segments(scores, best[1], high),
        ]
        if best[2] > 0
        else []
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(-5, 5), max_size=25), min_size=1, max_size=3),
    st.integers(0, 6),
)
def test_scan_finds_all_maximal_segments(sequences, threshold):
    scores = [score for sequence in sequences for score in sequence]
    row_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    bounds = np.searchsorted(row_ids, np.arange(len(sequences) + 1))
    expected = [
        (row, *span)
        for row in range(len(sequences))
        for span in reference_segments(scores, *bounds[row : row + 2])
    ]
    scan = Scan(np.array(scores, np.int64), row_ids, len(sequences))
    assert list(scan.segments_above(np.full(len(sequences), threshold))) == [
        span for span in expected if span[3] > threshold
    ]
    assert list(scan.best) == [
        max([0, *(span[3] for span in expected if span[0] == row)])
        for row in range(len(sequences))
    ]


def test_null_distribution_gives_same_false_positive_rate_across_lengths():
    lengths = np.repeat([200, 2000], 2000)
    scores = np.rint(np.random.default_rng(1).normal(-50, 100, lengths.sum())).astype(
        np.int64
    )
    max_scores = Scan(
        scores, np.repeat(np.arange(len(lengths)), lengths), len(lengths)
    ).best
    null_dist = fit_null_distribution(max_scores, lengths, NullDistribution(1, 1, 0))
    assert null_dist.decay == pytest.approx(2 * 50 / 100**2, rel=0.1)
    assert (max_scores > null_dist.floor(lengths, 0.05)).reshape(2, -1).mean(
        axis=1
    ) == pytest.approx([0.05, 0.05], abs=0.02)


def test_locates_injected_passages_without_flagging_edge_case_rows(spark):
    # The insults are made up for the test.
    rng = random.Random(6)
    insults = ["grawlix", "grawlixen", "grawlixer", "blörf", "snorgle"]
    texts = [
        f"{generate_text(rng, 40)} {' '.join(rng.sample(insults, 2 * (n % 5 == 0)))} {generate_text(rng, 40)}"
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (None, 1),
        (9004, None),
        (9001, 0),
    ]
    model = train_toxicity_model(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    toxic_text = f"É😀 {generate_text(rng, 3000)} «BLÖRF, snorgle!» {generate_text(rng, 3000)} grawlixest grawlix"
    scored_rows = score_toxicity(
        documents(
            spark, [(1, toxic_text), (2, generate_text(rng, 6000)), *EDGE_CASE_ROWS]
        ),
        model,
    ).collect()
    assert len(scored_rows) == 2 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    (toxic_row,) = [row for row in scored_rows if row.score >= 0.5]
    detected = [
        toxic_text[passage.start : passage.start + passage.length]
        for passage in toxic_row.passages
    ]
    assert (
        len(detected) == 2
        and "BLÖRF, snorgle" in detected[0]
        and detected[1].endswith("grawlixest grawlix")
    )
    assert max(map(len, detected)) < 60

    single, repeated = (
        score_toxicity(documents(spark, [(1, "blörf"), (2, "blörf " * 9)]), model)
        .sort("doc_id")
        .collect()
    )
    assert [passage.log_odds for passage in repeated.passages] == [
        single.passages[0].log_odds
    ]


def test_held_out_f1_score(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions_df = (
        document_toxicity(spark, folder)
        .filter("held_out")
        .join(read_corpus(spark, folder, "labels"), "doc_id")
    )
    assert (
        predictions_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.9
    )


def test_empty_corpus(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "any text")]), model).first().score < 0.5
    )
