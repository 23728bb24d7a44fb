"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models with the same smoothing are trained, one on the target documents and one on the whole corpus. Both
use the full corpus vocabulary. A document is similar to the target if the target model predicts it better than the
background model does.

Word and bigram counts grow with the corpus, so no single task holds them all. The corpus is split into blocks of
documents. Each block sends its local counts to the shards that own their keys, receives the global counts in the same
order, and uses them to score its documents. A block sends each distinct key once, without document ids, so the number
of keys shuffled does not grow with bigram frequency or shard count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from citytide.llm.arrays import (
    SLICE_BYTES,
    chunk_by_weight,
    pack_records,
    get_bytes_and_offsets,
    splitmix64_mix,
    slice_batches,
    iter_partial_sums,
)
from citytide.llm.tables import (
    broadcast_if_few,
    collect_top_by_weight,
    select_id_and_text,
    write_staging_table,
)
from citytide.llm.words import Words
from citytide.operators.workers import (
    broadcast_object,
    find_run_starts,
    register_module_by_value,
)

# Common words are dictionary-encoded as 16-bit codes. Code 0 marks any other word, which is stored as its full hash.
MAX_COMMON_WORDS = 2**16 - 1

_MIN_SHARDS = 2**4
_TOKENS_PER_BATCH = 2**15

# Counts are encoded in one byte. Counts at or above this marker are replaced by it and stored separately as int64.
_OVERFLOW_MARKER = 255

# Block and response rows are large, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

# Sentinel hash for the end-of-text token, which is also the context for the first word of the next text.
_BOUNDARY = 0

# Losses are summed as fixed-point integers so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**24

_MODELS = ("target", "background")
_SUM_COLUMNS = ("n_tokens", *_MODELS)

_BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, codes binary, hashes binary"
_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, small binary, large binary"


@dataclass(frozen=True)
class _Vocabulary:
    """Broadcast vocabulary statistics: its ``size``, the token total of each model, and the ``common`` words.

    ``counts`` has a row for each common word and a column for each model.
    """

    size: int
    totals: tuple[int, int]
    common: pd.Index
    counts: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        return (self.common.get_indexer(hashes) + 1).astype("<u2")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with a boundary token after each text, and the row index of each token."""
    words = Words(texts)
    hashes = np.insert(
        words.hashes().view(np.int64), words.firsts + words.counts, _BOUNDARY
    )
    return hashes, np.repeat(np.arange(len(texts)), words.counts + 1)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered (integer, hash) pair into a 64-bit key."""
    return splitmix64_mix(~left.view(np.uint64)).view(np.int64) ^ right


def _count_by_model(key_indices: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    background = np.bincount(key_indices)
    return np.column_stack(
        [np.bincount(key_indices[in_target], minlength=len(background)), background]
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, row_indices = _hash_tokens(docs["text"])
        word_indices, words = pd.factorize(hashes)
        return words, _count_by_model(
            word_indices, docs["in_target"].to_numpy(zero_copy_only=False)[row_indices]
        )

    for words, counts in iter_partial_sums(
        map(count_batch, slice_batches(batches)), 2**19
    ):
        yield pa.record_batch({"key": words, **dict(zip(_MODELS, counts.T))})


def _build_vocabulary(word_counts: DataFrame, common_words: int) -> _Vocabulary:
    size, *totals = word_counts.agg(
        count("*"), *(coalesce(F.sum(model), lit(0)) for model in _MODELS)
    ).first()
    common = collect_top_by_weight(word_counts, col("background"), common_words)
    counts = np.column_stack([common[model].to_numpy() for model in _MODELS])
    return _Vocabulary(size, tuple(totals), pd.Index(common["key"].to_numpy()), counts)


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of whole documents, with the codes of all tokens and the hashes of rare tokens."""

    def build_block(buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, in_target, lengths, codes, hashes = zip(*buffer)
        lists = [pa.concat_arrays(parts) for parts in (doc_ids, in_target, lengths)]
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in lists
        ]
        columns += [
            pack_records(np.concatenate(parts), np.zeros(1, np.int64))
            for parts in (codes, hashes)
        ]
        return pa.record_batch(
            columns, ["doc_ids", "in_target", "lengths", "codes", "hashes"]
        )

    buffer, n_tokens = [], 0
    for docs in slice_batches(batches, limit=min(SLICE_BYTES, block_tokens)):
        hashes, row_indices = _hash_tokens(docs["text"])
        codes = vocabulary.value.codes(hashes)
        buffer.append(
            (
                docs["doc_id"],
                docs["in_target"],
                pa.array(np.bincount(row_indices)),
                codes,
                hashes[codes == 0],
            )
        )
        n_tokens += len(codes)
        if n_tokens >= block_tokens:
            yield build_block(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield build_block(buffer)


class _TokenBlock:
    """The tokens of one row from :func:`_encode_blocks`. ``rare`` indexes the tokens that are not common words."""

    def __init__(self, row: pa.RecordBatch):
        self._row = row
        self.codes = get_bytes_and_offsets(row["codes"])[0].view("<u2")
        self.rare = np.flatnonzero(self.codes == 0)
        self.lengths = row["lengths"].flatten().to_numpy()
        self.in_target = (
            row["in_target"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .repeat(self.lengths)
        )

    def keys(self, vocabulary: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the inverse indices: first for all bigrams, then for the rare words."""
        hashes = np.append(0, vocabulary.common)[self.codes]
        hashes[self.rare] = get_bytes_and_offsets(self._row["hashes"])[0].view(np.int64)
        keys = np.append(_pair_keys(np.roll(hashes, 1), hashes), hashes[self.rare])
        order = np.argsort(keys)
        keys = keys[order]
        is_new = np.append(True, keys[1:] != keys[:-1])
        key_indices = np.empty(len(keys), np.int32)
        key_indices[order] = np.cumsum(is_new, dtype=np.int32) - 1
        return keys[is_new], key_indices


def _pack_counts(counts: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """Split ``counts`` at ``starts`` and pack each run into two binary columns: one-byte counts and overflow values."""
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    small_counts = counts.astype(np.uint8)
    small_counts.put(overflow_indices, _OVERFLOW_MARKER)
    overflow_starts = np.searchsorted(overflow_indices, len(_MODELS) * starts)
    return {
        "small": pack_records(small_counts, starts),
        "large": pack_records(counts.take(overflow_indices), overflow_starts),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = get_bytes_and_offsets(rows["small"].combine_chunks())[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = get_bytes_and_offsets(
        rows["large"].combine_chunks()
    )[0].view(np.int64)
    return counts.reshape(-1, len(_MODELS))


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and shard, with the block's keys in the shard's range and their local counts."""

    def build_requests(row: pa.RecordBatch) -> pa.RecordBatch:
        block = _TokenBlock(row)
        keys, key_indices = block.keys(vocabulary.value)
        counts = _count_by_model(
            key_indices, np.append(block.in_target, block.in_target[block.rare])
        )
        shard_ids = ((keys >> 32) + 2**31) * shards >> 32
        starts = find_run_starts(shard_ids)
        columns = {
            "block": pa.repeat(row["block"][0], len(starts)),
            "shard": shard_ids[starts],
            "keys": pack_records(keys, starts),
        }
        return pa.record_batch(columns | _pack_counts(counts, starts))

    for batch in batches:
        yield from (
            build_requests(batch.slice(index, 1)) for index in range(len(batch))
        )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's requests and return the global counts of each request's keys."""
    keys, offsets = get_bytes_and_offsets(requests["keys"].combine_chunks())
    key_indices, distinct_keys = pd.factorize(keys.view(np.int64))
    counts = _unpack_counts(requests)
    for column in counts.T:
        totals = np.zeros(len(distinct_keys), np.int64)
        np.add.at(totals, key_indices, column)
        column[:] = totals[key_indices]
    id_columns = {name: requests[name] for name in ("block", "shard")}
    return pa.table(id_columns | _pack_counts(counts, offsets[:-1] // 8))


def _score_block(
    row: pa.RecordBatch,
    responses: pa.Table,
    vocabulary: _Vocabulary,
    bigram_weight: float,
    uniform_weight: float,
) -> pa.Table:
    """Return the token count and total fixed-point loss under each model for every document in a block."""
    block = _TokenBlock(row)
    bigram_indices, rare_word_indices = np.split(
        block.keys(vocabulary)[1] + len(vocabulary.common), [len(block.codes)]
    )
    word_indices = block.codes.astype(np.int32) - 1
    word_indices[block.rare] = rare_word_indices
    counts = np.concatenate(
        [vocabulary.counts, _unpack_counts(responses.sort_by("shard"))]
    )
    doc_offsets = np.append(0, np.cumsum(block.lengths))
    loss_sums = np.empty((len(_MODELS), len(block.lengths)), np.int64)
    for start, stop in chunk_by_weight(block.lengths, _TOKENS_PER_BATCH):
        token_slice = slice(doc_offsets[start], doc_offsets[stop])
        doc_indices = np.repeat(np.arange(start, stop), block.lengths[start:stop])
        doc_bigram_ids = pd.factorize(
            doc_indices * len(counts) + bigram_indices[token_slice]
        )[0]
        doc_bigram_counts = np.bincount(doc_bigram_ids)[doc_bigram_ids]
        ngram_counts = (
            counts.take(indices[token_slice], axis=0).T
            for indices in (bigram_indices, word_indices)
        )
        memberships = (block.in_target[token_slice], True)
        for model_losses, bigram_counts, word_counts, total, is_member in zip(
            loss_sums, *ngram_counts, vocabulary.totals, memberships
        ):
            bigram_prob = (bigram_counts - doc_bigram_counts * is_member) / np.roll(
                word_counts, 1
            ).clip(1)
            unigram_prob = (
                (word_counts - is_member) / total if total else 1 / vocabulary.size
            )
            smoothed_unigram_prob = (
                1 - uniform_weight
            ) * unigram_prob + uniform_weight / vocabulary.size
            loss = -np.log2(
                bigram_weight * bigram_prob
                + (1 - bigram_weight) * smoothed_unigram_prob
            )
            fixed_point_loss = np.rint(loss * _FIXED_POINT_SCALE).astype(np.int64)
            model_losses[start:stop] = np.add.reduceat(
                fixed_point_loss, doc_offsets[start:stop] - doc_offsets[start]
            )
    return pa.table(
        [row["doc_ids"].flatten(), block.lengths, *loss_sums], ["doc_id", *_SUM_COLUMNS]
    )


def _compute_losses(
    docs: DataFrame, vocabulary: Broadcast, tokens_per_task: int, **weights
) -> DataFrame:
    shards = max(math.ceil(vocabulary.value.totals[1] / tokens_per_task), _MIN_SHARDS)
    # Responses are matched to tokens by position only, so materialise the blocks to keep task retries deterministic.
    blocks = docs.mapInArrow(
        partial(_encode_blocks, vocabulary=vocabulary, block_tokens=tokens_per_task),
        _BLOCK_SCHEMA,
    )
    blocks = write_staging_table(
        blocks.withColumn("block", monotonically_increasing_id()),
        "token-blocks",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, vocabulary=vocabulary, shards=shards),
        _REQUEST_SCHEMA,
    )
    responses = write_staging_table(
        requests.groupBy("shard").applyInArrow(
            _build_count_responses, _RESPONSE_SCHEMA
        ),
        "block-counts",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )

    def score(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            block.to_batches()[0], block_responses, vocabulary.value, **weights
        )

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        score, ", ".join(f"{name} bigint" for name in ("doc_id", *_SUM_COLUMNS))
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    bigram_weight: float = 0.5,
    uniform_weight: float = 0.05,
    common_words: int = MAX_COMMON_WORDS,
    tokens_per_task: int = 2**21,
) -> DataFrame:
    """Score each full ``text`` by its similarity to the documents whose ``doc_id`` is in ``target_ids``.

    Returns one row per ``doc_id`` with ``n_tokens``, the mean ``target_loss`` and ``background_loss`` in bits per
    token, and their difference ``score``. Lower scores are closer to the target.

    Tokens are words with A-Z lowercased, plus an end-of-text token. Rare words are never mapped to an unknown token.
    Each model interpolates the bigram probability, weighted by ``bigram_weight``, with the unigram probability, which
    is in turn smoothed with a uniform distribution weighted by ``uniform_weight``. Both models share that probability
    floor, so the smaller one has no advantage on unseen words. Leave-one-out counts stop a document from biasing its
    own score: all its occurrences of a bigram are subtracted from the bigram count, and the token being scored is
    subtracted from the unigram count. ``common_words`` and ``tokens_per_task`` affect performance only.

    A null text or one with no words is scored on its end-of-text token only. With no target documents, the target model
    is uniform. Rows that share an id, including the null id, are counted separately and aggregated into one result.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 <= bigram_weight < 1 and 0 < uniform_weight <= 1):
        raise ValueError(
            "the weights are shares, and must leave some probability to a word that was never seen"
        )
    if not 0 <= common_words <= MAX_COMMON_WORDS:
        raise ValueError(f"at most {MAX_COMMON_WORDS} words can be broadcast")
    targets = target_ids.select(
        col("doc_id").cast("bigint"), lit(True).alias("in_target")
    ).distinct()
    docs = (
        select_id_and_text(docs)
        .join(broadcast_if_few(targets), "doc_id", "left")
        .fillna({"in_target": False})
    )
    word_counts = docs.mapInArrow(
        _count_words, "key bigint, target bigint, background bigint"
    )
    word_counts = write_staging_table(
        word_counts.groupBy("key").agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        ),
        "word-counts",
    )
    vocabulary = broadcast_object(
        docs.sparkSession, _build_vocabulary(word_counts, common_words)
    )
    mean_losses = [
        (F.sum(model) / F.sum("n_tokens") / _FIXED_POINT_SCALE).alias(f"{model}_loss")
        for model in _MODELS
    ]
    return (
        _compute_losses(
            docs,
            vocabulary,
            tokens_per_task,
            bigram_weight=bigram_weight,
            uniform_weight=uniform_weight,
        )
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *mean_losses)
        .withColumn("score", expr("target_loss - background_loss"))
    )


register_module_by_value(__name__)
