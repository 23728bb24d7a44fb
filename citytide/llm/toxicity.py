"""Toxic passage detection using the maximal-scoring segments of a text's per-word log-odds.

A word's odds are estimated from the labelled documents that contain it, smoothed by a Dirichlet prior centred on other
words with the same prefix, so that rare inflections of an insult are still recognized. Segment scores are calibrated
against the best scores of clean documents, so that length alone does not make a text look toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    exp,
    expr,
    lit,
    log1p,
    shiftrightunsigned,
    xxhash64,
)

from citytide.llm.arrays import splitmix64_mix, slice_batches, iter_partial_sums
from citytide.llm.segments import NullDistribution, Scan, fit_null_distribution
from citytide.llm.tables import (
    collect_top_by_weight,
    select_id_and_text,
    write_staging_table,
)
from citytide.llm.words import LOWERCASE_NO_PUNCTUATION_MAP, Words
from citytide.operators.workers import broadcast_object, register_module_by_value
from citytide.sources.workspace import short_lived_scratch

# Lengths, in bytes, of the prefixes (stems) used to smooth odds across related words.
STEM_BYTES = (4, 5, 6, 7)

# A word repeated within this many words adds no evidence; otherwise repetition alone could produce a passage.
ECHO_WORDS = 8

# Scores are fixed-point integers in hundredths of a nat, so that sums are exact.
_SCALE = 100

# Fallback until there are enough clean examples: in theory, the log-odds tail decays at a rate of one per nat.
_THEORETICAL_NULL_DISTRIBUTION = NullDistribution(decay=1 / _SCALE, rate=0.01, onset=0)

# Non-ASCII punctuation and whitespace blocks: Latin-1, general and CJK.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"

_PASSAGES_TYPE = (
    "array<struct<start: bigint, length: bigint, log_odds: double, expected: double>>"
)


class _Tokens:
    """A batch's lowercased words, without punctuation. Features are computed once per distinct word and label."""

    def __init__(self, rows: pa.RecordBatch):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(rows["text"]), _UNICODE_PUNCTUATION, " "
        )
        self.words = words = Words(normalized, LOWERCASE_NO_PUNCTUATION_MAP)
        is_labelled = "toxic" in rows.schema.names
        labels = (
            rows["toxic"].to_numpy() if is_labelled else np.zeros(len(rows), np.int64)
        )
        hashes = words.hashes()
        self.numbers, uniques = pd.factorize(hashes.view(np.int64) ^ labels[words.rows])
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[self.numbers] = np.arange(len(hashes))
        stems = [
            splitmix64_mix(words.heads(unique_indices, size) | np.uint64(size << 56))
            for size in STEM_BYTES
        ]
        # One row per stem length, plus a final row for the whole word.
        self.features = np.stack([*stems, hashes[unique_indices]]).view(np.int64)
        # The contribution of one document with the word's label to the (clean, toxic) counts.
        self.own = (
            np.eye(2, dtype=np.int32)[:, labels[words.rows[unique_indices]]]
            * is_labelled
        )

    def echoes(self) -> np.ndarray:
        """Return a mask of the words that repeat one of the previous ``ECHO_WORDS`` words in the same text."""
        keys = self.numbers * len(self.words.counts) + self.words.rows
        is_repeat = np.zeros(len(keys), bool)
        for lag in range(1, ECHO_WORDS + 1):
            is_repeat[lag:] |= keys[lag:] == keys[:-lag]
        return is_repeat


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies per word and stem. The last column is for out-of-vocabulary features."""

    features: pd.Index
    counts: np.ndarray
    least_count: int
    toxic_share: float
    prior_strength: float
    word_cost: float

    def scores(self, tokens: _Tokens) -> np.ndarray:
        """Return each word's log-odds minus ``word_cost``, using leave-one-out counts for labelled documents."""
        counts = []
        for features in tokens.features:
            doc_freqs = (
                self.counts.take(self.features.get_indexer(features), axis=1)
                - tokens.own
            ).clip(0)
            counts.append(doc_freqs * (doc_freqs[0] + doc_freqs[1] >= self.least_count))
        toxic_prob = self.toxic_share
        for level_counts, finer_counts in zip(counts, [*counts[1:], 0]):
            clean, toxic = (level_counts - finer_counts).clip(0)
            toxic_prob = (toxic + self.prior_strength * toxic_prob) / (
                clean + toxic + self.prior_strength
            )
        log_odds = _logit(toxic_prob) - _logit(self.toxic_share)
        scores = np.rint((log_odds - self.word_cost) * _SCALE).astype(np.int64)[
            tokens.numbers
        ]
        return np.minimum(scores, 0, out=scores, where=tokens.echoes())


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution on clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: NullDistribution
    significance: float
    intercept: float = 0.0
    slope: float = 0.0


def _logit(prob: np.ndarray | float) -> np.ndarray:
    prob = np.clip(prob, 1e-9, 1 - 1e-9)
    return np.log(prob / (1 - prob))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = _Tokens(rows)
        doc_freqs = np.bincount(
            pd.unique(tokens.numbers * len(rows) + tokens.words.rows) // len(rows)
        )
        return tokens.features.ravel(), np.tile(
            (tokens.own * doc_freqs).T, (len(tokens.features), 1)
        )

    for features, counts in iter_partial_sums(
        map(count_slice, slice_batches(batches)), 2**19
    ):
        yield pa.record_batch(
            {"feature": features, "clean": counts[:, 0], "toxic": counts[:, 1]}
        )


def _fit_lexicon(
    examples: DataFrame, max_features: int, prior_strength: float, word_cost: float
) -> Lexicon:
    counts_df = examples.mapInArrow(
        _count_features, "feature bigint, clean bigint, toxic bigint"
    )
    sums = [coalesce(F.sum(label), lit(0)).alias(label) for label in ("clean", "toxic")]
    counts_df = write_staging_table(
        counts_df.groupBy("feature").agg(*sums), "toxicity-counts"
    )
    clean, toxic = counts_df.agg(*sums).first()
    top_features = collect_top_by_weight(counts_df, expr("clean + toxic"), max_features)
    counts = np.array(
        [np.append(top_features[label].to_numpy(), 0) for label in ("clean", "toxic")],
        np.int32,
    )
    min_count = int(counts[:, :-1].sum(axis=0).min()) if len(top_features) else 0
    features = pd.Index(top_features["feature"].to_numpy())
    return Lexicon(
        features,
        counts,
        min_count,
        (toxic + 1) / (clean + toxic + 2),
        prior_strength,
        word_cost,
    )


def _compute_best_scores(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        tokens = _Tokens(rows)
        scan = Scan(lexicon.value.scores(tokens), tokens.words.rows, len(rows))
        yield pa.record_batch({"best": scan.best, "words": tokens.words.counts})


def _segments_to_passages(
    words: Words, segments: np.ndarray, surprisals: np.ndarray
) -> pa.ListArray:
    """Convert word segments to code point spans, grouped by text."""
    rows, starts, stops, scores = segments
    continuation_offsets = np.flatnonzero(words.bytes & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.offsets[rows],
            words.starts[starts],
            words.ends[stops - 1],
        )
    )
    fields = {
        "start": start - text_start,
        "length": end - start,
        "log_odds": scores / _SCALE,
        "expected": np.exp(-surprisals),
    }
    spans = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(words.counts) + 1)), spans
    )


def _find_passages(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    lexicon = model.value.lexicon
    null_dist = model.value.law
    for rows in slice_batches(batches):
        tokens = _Tokens(rows)
        lengths = tokens.words.counts
        scan = Scan(lexicon.scores(tokens), tokens.words.rows, len(rows))
        segments = list(
            scan.segments_above(null_dist.floor(lengths, model.value.significance))
        )
        segments = np.array(segments, np.int64).reshape(-1, 4).T
        surprisals = null_dist.surprise(segments[3], lengths[segments[0]])
        # Sum over the significant passages. A text without any is ranked by its best segment.
        best_surprisal = np.where(
            scan.best > null_dist.onset, null_dist.surprise(scan.best, lengths), 0
        )
        evidence = np.maximum(
            np.bincount(segments[0], surprisals, len(rows)), best_surprisal
        )
        scored = rows.drop_columns("text").append_column("evidence", pa.array(evidence))
        yield scored.append_column(
            "passages", _segments_to_passages(tokens.words, segments, surprisals)
        )


def _with_passages(df: DataFrame, model: ToxicityModel) -> DataFrame:
    find_fn = partial(_find_passages, model=broadcast_object(df.sparkSession, model))
    (passthrough_column,) = df.drop("text").columns
    return df.mapInArrow(
        find_fn,
        f"{passthrough_column} bigint, evidence double, passages {_PASSAGES_TYPE}",
    )


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its intercept and slope.

    A weak prior keeps both finite and favours the clean class when there are no examples.
    """
    design = np.column_stack([np.ones(len(values)), values])
    prior_mean = np.array([-3.0, 1.0])
    prior_strength = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (
            design * (probs * (1 - probs))[:, None]
        ) + prior_strength * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (labels - probs) - prior_strength * (weights - prior_mean),
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Deduplicate labels by id and sample at most ``limit`` ids, taking those with the smallest hashes."""
    valid_df = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "bigint(toxic) AS toxic")
        .dropna()
        .where("toxic IN (0, 1)")
    )
    valid_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    # Filter out ids far above the cutoff, so that they are not sent to the single task that applies the limit.
    return (
        valid_df.where(sample_key * valid_df.count() <= 2 * limit + 100)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 2**18,
    prior_strength: float = 10.0,
    word_cost: float = 0.5,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by id hash, and the ``max_features`` most frequent words and stems are
    kept; these limits bound the data that is collected and broadcast. ``prior_strength`` is the prior's weight in
    documents. ``word_cost`` is a per-word log-odds penalty that stops a passage from extending past its evidence. A
    passage is significant if the expected number of passages scoring at least as high in a clean text of the same
    length is below ``significance``.

    Null labels and ids are skipped, and an id with several labels takes the maximum. With no training examples, the
    model classifies everything as clean.
    """
    spark = docs.sparkSession
    with short_lived_scratch(spark):
        labelled = select_id_and_text(docs).join(
            broadcast(_sample_labels(labels, max_examples)), "doc_id"
        )
        examples = write_staging_table(labelled.drop("doc_id"), "toxicity-examples")
        lexicon = _fit_lexicon(examples, max_features, prior_strength, word_cost)

        score_fn = partial(
            _compute_best_scores, lexicon=broadcast_object(spark, lexicon)
        )
        clean = (
            examples.where("toxic = 0")
            .mapInArrow(score_fn, "best bigint, words bigint")
            .toArrow()
        )
        null_dist = fit_null_distribution(
            clean["best"].to_numpy(),
            clean["words"].to_numpy(),
            _THEORETICAL_NULL_DISTRIBUTION,
        )
        scored = (
            _with_passages(examples, ToxicityModel(lexicon, null_dist, significance))
            .drop("passages")
            .toArrow()
        )
    coefficients = _fit_logistic(
        np.log1p(scored["evidence"].to_numpy()), scored["toxic"].to_numpy()
    )
    return ToxicityModel(lexicon, null_dist, significance, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, the probability ``score`` that its whole ``text`` is toxic, and the evidence.

    ``passages`` lists every significant passage with its zero-based ``start`` and its ``length`` in code points, its
    ``log_odds``, and the ``expected`` number scoring at least as high in a clean text of the same length. ``evidence``
    sums their surprisal. A null text or one without words has no passages and is scored with zero evidence. Rows are
    scored independently, so null ids and duplicate rows are preserved. Other columns are ignored, and empty input
    gives an empty result.
    """
    score = 1 / (1 + exp(-model.intercept - model.slope * log1p("evidence")))
    return _with_passages(select_id_and_text(docs), model).select(
        "doc_id", score.alias("score"), "evidence", "passages"
    )


register_module_by_value(__name__)
