"""Candidate filters for an exact set-similarity join on the word sets of lines (Xiao, Wang, Lin and Yu, 2008).

Each line's distinct words are sorted in a global order, rarest first. Two lines with Jaccard similarity of at least
``t`` must share a word in their *prefixes*, the first ``size - ceil(t * size) + 1`` words of each. An *entry* is one
prefix word plus the metadata that the length, position and bitmap filters need to prune a candidate without reading
its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citytide.llm.arrays import (
    pack_records,
    range_pairs,
    get_bytes_and_offsets,
    slice_batches,
)
from citytide.llm.tables import frugal
from citytide.llm.words import Words
from citytide.operators.workers import ranges, find_run_starts, register_module_by_value

_BANDS = 2**10
_LEVELS_PER_DOUBLING = 4

# A word is considered common if its count exceeds the median counter value by this amount.
COMMON_COUNT = 2**15


@dataclass(frozen=True)
class WordFrequencySketch:
    """Approximate corpus word frequencies, stored in a fixed number of one-byte, log-scale counters.

    Hash collisions overestimate frequencies. This can add candidates but never drops a match, because the filters are
    valid for any word order that is consistent across lines.
    """

    grades: np.ndarray
    common_grade: int
    total_words: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.grades[_counter_index(hashes, len(self.grades))]


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


def _quantise_counts(counts: np.ndarray) -> np.ndarray:
    return (np.log2(counts + 1) * _LEVELS_PER_DOUBLING).astype(np.uint8)


def build_frequency_sketch(
    docs: DataFrame, counter_bits: int, common_count: int = COMMON_COUNT
) -> WordFrequencySketch:
    """Count the words in ``text`` using ``2 ** counter_bits`` hashed counters. At least 1,024 counters are required."""
    num_counters = 2**counter_bits

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts, _counter_index(Words(batch["text"]).hashes(), num_counters), 1
            )
        nonzero = np.flatnonzero(counts)
        bands, offsets = np.divmod(nonzero, num_counters // _BANDS)
        starts = find_run_starts(bands)
        yield pa.record_batch(
            {
                "band": bands[starts],
                "counts": pack_records(
                    np.column_stack([offsets, counts[nonzero]]), starts
                ),
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters // _BANDS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                *get_bytes_and_offsets(batch["counts"])[0]
                .view(np.int64)
                .reshape(-1, 2)
                .T,
            )
        yield pa.record_batch(
            {
                "band": batch["band"][:1],
                "grades": [_quantise_counts(counts).tobytes()],
                "total": [counts.sum()],
            }
        )

    bands = (
        docs.select("text")
        .mapInArrow(count_partition, "band bigint, counts binary")
        .groupBy("band")
    )
    with frugal(docs.sparkSession):
        band_rows = bands.applyInArrow(
            merge_counts, "band bigint, grades binary, total bigint"
        ).collect()
    log_counts = np.zeros((_BANDS, num_counters // _BANDS), np.uint8)
    total_words = 0
    for row in band_rows:
        log_counts[row.band] = np.frombuffer(row.grades, np.uint8)
        total_words += row.total
    median_count = 2 ** ((np.median(log_counts) + 1) / _LEVELS_PER_DOUBLING)
    return WordFrequencySketch(
        log_counts.ravel(),
        int(_quantise_counts(median_count + common_count)),
        total_words,
    )


def entry_dtype(lanes: int) -> np.dtype:
    """Return the prefix entry dtype: ``line`` id, ``word`` hash, line ``size``, number of words from this one onwards
    (``rest``), and a bitmap (``bits``) of ``lanes * 64`` bits in which each word of the line toggles one bit.
    """
    return np.dtype(
        [
            ("line", "<i8"),
            ("bits", "<u8", (lanes,)),
            ("word", "<i4"),
            ("size", "<i4"),
            ("rest", "<i4"),
        ]
    )


def build_prefix_entries(
    lines: pa.Array,
    line_ids: np.ndarray,
    rarity: WordFrequencySketch,
    threshold: Fraction,
    lanes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix entries for ``lines``, identified by ``line_ids``, and the full hash of each entry's word."""
    words = Words(lines)
    hashes = words.hashes()
    # Pack line, frequency and hash into a composite key so that a single sort is enough.
    sort_key = ((words.rows << 8 | rarity.of(hashes)) << 44).view(
        np.uint64
    ) | hashes >> np.uint64(20)
    hashes = hashes[np.argsort(sort_key)]
    distinct_idx = find_run_starts(words.rows, hashes)
    rows = words.rows[distinct_idx]
    hashes = hashes[distinct_idx]
    sizes = np.bincount(rows, minlength=len(lines))

    bitmaps = np.zeros(len(lines) * lanes, np.uint64)
    lane = (hashes.view(np.int64) >> 6) & (lanes - 1)
    np.bitwise_xor.at(
        bitmaps, rows * lanes + lane, np.uint64(1) << (hashes & np.uint64(63))
    )

    prefix_sizes = np.minimum(
        sizes,
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
    )
    ends = np.cumsum(sizes)
    prefix_idx = ranges(ends - sizes, prefix_sizes)
    rows = rows[prefix_idx]
    hashes = hashes[prefix_idx]
    entries = np.empty(len(prefix_idx), entry_dtype(lanes))
    entries["line"], entries["bits"] = line_ids[rows], bitmaps.reshape(-1, lanes)[rows]
    entries["word"], entries["size"], entries["rest"] = (
        hashes.astype(np.int32),
        sizes[rows],
        ends[rows] - prefix_idx,
    )
    return entries, hashes


class CandidatePairs:
    """Candidate matches between probe entries (``asking``) and indexed entries (``listed``) in the same group.

    If the entries' word is the first one two lines share, their overlap is at most the smaller ``rest``. Combined with
    the length filter, this gives each probe one range of size-sorted candidates, from ``starts`` to ``stops``.
    """

    def __init__(
        self,
        entries: np.ndarray,
        groups: np.ndarray,
        asking: np.ndarray,
        listed: np.ndarray,
        threshold: Fraction,
    ):
        self._top, self._bottom = numerator, denominator = (
            threshold.numerator,
            threshold.denominator,
        )
        self._sizes = entries["size"].astype(np.int64)
        self._rests = entries["rest"].astype(np.int64)
        self._lanes = np.ascontiguousarray(entries["bits"].T)
        group_offsets = groups.astype(np.int64) << 32
        sort_keys = group_offsets + self._sizes
        self._asking = asking
        self._listed = listed[np.argsort(sort_keys[listed], kind="stable")]
        sizes = self._sizes[asking]
        indexed_keys = sort_keys[self._listed]
        min_sizes = -(-sizes * numerator // denominator)
        max_sizes = self._rests[asking] * (numerator + denominator) // numerator - sizes
        self.starts = np.searchsorted(indexed_keys, group_offsets[asking] + min_sizes)
        self.stops = np.searchsorted(
            indexed_keys,
            group_offsets[asking] + np.clip(max_sizes, 0, 2**32 - 1),
            "right",
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indexes of pairs that pass all filters, with a lower bound on each symmetric difference size."""
        numerator, denominator = self._top, self._bottom
        for probe_idx, candidate_idx in range_pairs(self.starts, self.stops):
            a, b = self._asking[probe_idx], self._listed[candidate_idx]
            hamming_distance = sum(
                np.bitwise_count(lane[a] ^ lane[b]).astype(np.int32)
                for lane in self._lanes
            )
            size_sum = self._sizes[a] + self._sizes[b]
            valid = np.flatnonzero(
                hamming_distance * (numerator + denominator)
                <= size_sum * (denominator - numerator)
            )
            valid = valid[
                self._rests[b[valid]] * (numerator + denominator)
                >= size_sum[valid] * numerator
            ]
            yield a[valid], b[valid], hamming_distance[valid]


register_module_by_value(__name__)
