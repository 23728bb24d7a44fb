"""Corpus-wide removal of exact and near-duplicate lines using an exact similarity join.

The join runs in two stages, so that full lines are shuffled only when they may be needed. *Screening* applies the
filters to compact prefix entries of all lines to select candidates. Each candidate is then paired with earlier
candidates, and the pairs are verified on their actual word sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from citytide.functions.barriers import evaluate_once
from citytide.llm.arrays import pack_records, get_bytes_and_offsets, slice_batches
from citytide.llm.prefixes import (
    COMMON_COUNT,
    CandidatePairs,
    entry_dtype,
    build_prefix_entries,
    build_frequency_sketch,
)
from citytide.llm.tables import (
    broadcast_if_few,
    alias_passthrough_columns,
    select_id_and_text,
    restore_passthrough_columns,
    write_staging_table,
)
from citytide.llm.tiles import compare_in_tiles, crowded_keys, split_probe_and_build
from citytide.llm.words import split_lines, hash_texts
from citytide.operators.ordering import number_rows
from citytide.operators.workers import (
    broadcast_object,
    find_run_starts,
    register_module_by_value,
)

# Composite key that identifies and orders lines. The text hash distinguishes different documents that share an id.
_LINE_KEYS = ("doc_id", "text_hash", "line_no")

# Candidates get wider bitmaps, which remain selective for long lines.
_SCREEN_LANES, _MATCH_LANES = 2, 8


@dataclass(frozen=True)
class JoinSizes:
    """Tuning parameters for the similarity join. None of them affects the result."""

    counter_bits: int = (
        22  # 2 ** counter_bits bytes are broadcast; increase for larger vocabularies
    )
    common_count: int = COMMON_COUNT
    words_per_bucket: int = 2**20
    tile_rows: int = 2**10


def _bucket_entries(
    batches: Iterable[pa.RecordBatch],
    rarity: Broadcast,
    threshold: Fraction,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the packed prefix entries of all lines, bucketed by word. Lines are identified by the hash of their text.

    Common words would skew their buckets, so their entries are salted by document instead. They also get size 0, which
    marks their lines as candidates without any comparison.
    """
    for batch in batches:
        lines = split_lines(batch["text"])
        salts = np.repeat(
            batch["salt"].to_numpy().view(np.uint64), lines.value_lengths().to_numpy()
        )
        entry_chunks, bucket_ids = [], []
        for rows in slice_batches(
            [pa.record_batch({"text": lines.flatten(), "salt": salts})]
        ):
            line_hashes = hash_texts(rows["text"]).view(np.int64)
            entries, word_hashes = build_prefix_entries(
                rows["text"],
                np.arange(len(rows)),
                rarity.value,
                threshold,
                _SCREEN_LANES,
            )
            is_common = rarity.value.of(word_hashes) > rarity.value.common_grade
            word_hashes[is_common] = rows["salt"].to_numpy()[entries["line"][is_common]]
            entries["size"][is_common] = 0
            entries["line"] = line_hashes[entries["line"]]
            entry_chunks.append(entries)
            bucket_ids.append((word_hashes >> np.uint64(32)).view(np.int64) % buckets)
        bucket_ids = np.concatenate(bucket_ids)
        order = np.argsort(bucket_ids)
        starts = find_run_starts(bucket_ids[order])
        packed = pack_records(np.concatenate(entry_chunks).take(order), starts)
        yield pa.record_batch({"bucket": bucket_ids[order[starts]], "entries": packed})


def _screen_bucket(
    packed: pa.Array, threshold: Fraction, max_candidates: int
) -> pa.Table:
    """Return the hashes of the lines in a bucket that are exact duplicates or near-duplicate candidates.

    A line is a candidate if one of its pairs passes the filters, or if it has too many pairs to check here.
    """
    entries = get_bytes_and_offsets(packed)[0].view(entry_dtype(_SCREEN_LANES))
    entries = entries.take(np.argsort(entries["line"] ^ entries["word"]))
    run_starts = find_run_starts(entries["word"], entries["line"], entries["rest"])
    entries, is_duplicate = (
        entries.take(run_starts),
        np.diff(run_starts, append=len(entries)) > 1,
    )
    order = np.argsort((entries["word"].astype(np.int64) << 32) + entries["size"])
    entries, is_duplicate, all_indices = (
        entries.take(order),
        is_duplicate[order],
        np.arange(len(entries)),
    )

    pairs = CandidatePairs(
        entries, entries["word"], all_indices, all_indices, threshold
    )
    is_candidate = (entries["size"] == 0) | (
        pairs.stops - pairs.starts > max_candidates
    )
    pairs.stops[is_candidate] = 0
    for probe, build, _ in pairs:
        is_candidate[probe[probe != build]] = True
    line_hashes = np.unique(entries["line"][is_candidate | is_duplicate])
    return pa.table(
        {
            "print_1": line_hashes,
            "suspected": np.isin(line_hashes, entries["line"][is_candidate]),
        }
    )


def _screen_lines(
    docs: DataFrame, rarity: Broadcast, threshold: Fraction, sizes: JoinSizes
) -> DataFrame:
    """Return the hash (``print_1``) of every duplicated line and every near-duplicate candidate (``suspected``)."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        8 * partitions, math.ceil(rarity.value.total_words / sizes.words_per_bucket)
    )
    assign_buckets = partial(
        _bucket_entries, rarity=rarity, threshold=threshold, buckets=buckets
    )

    def screen(bucket: pa.Table) -> pa.Table:
        return _screen_bucket(
            bucket["entries"].combine_chunks(), threshold, sizes.tile_rows
        )

    salted = docs.select("text", xxhash64("doc_id").alias("salt"))
    entries = salted.mapInArrow(assign_buckets, "bucket bigint, entries binary")
    screened = entries.groupBy("bucket").applyInArrow(
        screen, "print_1 bigint, suspected boolean"
    )
    return write_staging_table(
        screened.groupBy("print_1").agg(bool_or("suspected").alias("suspected")),
        "screened-lines",
    )


def _build_index_entries(
    batches: Iterable[pa.RecordBatch], rarity: Broadcast, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        entries, word_hashes = build_prefix_entries(
            rows["text"], rows["line"].to_numpy(), rarity.value, threshold, _MATCH_LANES
        )
        packed = pack_records(entries, np.arange(len(entries)))
        yield pa.record_batch(
            {
                "word": word_hashes.view(np.int64),
                "line": entries["line"].copy(),
                "entry": packed,
            }
        )


def _generate_candidates(
    rows: pa.RecordBatch, tiles: np.ndarray, threshold: Fraction, best_only: bool
) -> Iterator[pa.RecordBatch]:
    """Pair each probe entry with the earlier lines that pass the filters, or only the closest if ``best_only``."""
    entries = get_bytes_and_offsets(rows["entry"])[0].view(entry_dtype(_MATCH_LANES))
    lines = rows["line"].to_numpy()
    for probe, build, distances in CandidatePairs(
        entries, tiles, *split_probe_and_build(rows), threshold
    ):
        selected = np.flatnonzero(lines[build] < lines[probe])
        if best_only:
            selected = selected[
                np.lexsort(
                    [lines[build[selected]], distances[selected], probe[selected]]
                )
            ]
            selected = selected[find_run_starts(probe[selected])]
        yield pa.record_batch(
            {
                "line": lines[probe[selected]],
                "earlier": lines[build[selected]],
                "differing": distances[selected],
            }
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def is_similar(left: bytes, right: bytes) -> bool:
        left_words = set(left.lower().split())
        right_words = set(right.lower().split())
        overlap = len(left_words & right_words)
        return (
            overlap * threshold.denominator
            >= (len(left_words) + len(right_words) - overlap) * threshold.numerator
        )

    for rows in slice_batches(batches):
        texts = (
            rows[name].cast(pa.binary()).to_pylist()
            for name in ("text", "earlier_text")
        )
        yield rows.select(["line"]).filter(list(map(is_similar, *texts)))


def _find_near_duplicates(
    candidates: DataFrame, rarity: Broadcast, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return the line keys of the ``candidates`` that are similar to an earlier candidate.

    One match is enough to remove a line, so each line is first verified against its best candidate only. This resolves
    most of a near-duplicate cluster in linear time. The remaining lines are verified against all their candidates.
    """
    candidates = write_staging_table(
        number_rows(candidates, _LINE_KEYS, "line"), "numbered-lines"
    )
    texts = candidates.select("line", "text")
    build_entries = partial(_build_index_entries, rarity=rarity, threshold=threshold)
    entries = write_staging_table(
        texts.mapInArrow(build_entries, "word bigint, line bigint, entry binary"),
        "line-entries",
    )

    def find_matches(
        rows: DataFrame, skewed_keys: DataFrame, best_only: bool
    ) -> DataFrame:
        generate_pairs = partial(
            _generate_candidates, threshold=threshold, best_only=best_only
        )
        pairs = compare_in_tiles(
            rows,
            skewed_keys,
            "line",
            generate_pairs,
            "line bigint, earlier bigint, differing int",
            best_only,
        )
        best_pairs = pairs.groupBy("line").agg(
            expr("min(struct(differing, earlier)).earlier AS earlier")
        )
        pairs_to_verify = (
            best_pairs if best_only else pairs.select("line", "earlier").distinct()
        )
        text_pairs = pairs_to_verify.join(texts, "line").join(
            texts.toDF("earlier", "earlier_text"), "earlier"
        )
        return write_staging_table(
            text_pairs.mapInArrow(
                partial(_verify_candidates, threshold=threshold), "line bigint"
            ).distinct(),
            "near-repeats",
        )

    duplicates = texts.select("line").filter("false")
    max_key_rows = math.inf
    while True:
        unmatched = entries.join(duplicates, "line", "left_anti").selectExpr(
            "*", "true AS asks", "true AS listed"
        )
        skewed_keys = crowded_keys(unmatched, ["word"], tile_rows)
        duplicates = duplicates.union(
            find_matches(unmatched, skewed_keys, best_only=True)
        )
        # Each tile's first line stays unmatched. Repeat while the largest key exceeds a tile and shrinks by over half.
        prev_max_key_rows = max_key_rows
        max_key_rows = skewed_keys.agg(F.max("_rows")).first()[0] or 1
        if not tile_rows < max_key_rows < prev_max_key_rows / 2:
            break

    flagged_entries = entries.join(
        broadcast_if_few(duplicates.withColumn("settled", lit(True))), "line", "left"
    )
    final_entries = flagged_entries.selectExpr(
        "word", "line", "entry", "settled IS NULL AS asks", "true AS listed"
    )
    duplicates = duplicates.union(
        find_matches(
            final_entries,
            crowded_keys(final_entries, ["word"], tile_rows),
            best_only=False,
        )
    )
    return candidates.join(duplicates, "line").select(*_LINE_KEYS)


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, sizes: JoinSizes = JoinSizes()
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and zero-based ``line_no`` of every line :func:`dedup_lines` removes."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(10_000)
    docs = select_id_and_text(docs).dropna()
    rarity = broadcast_object(
        docs.sparkSession,
        build_frequency_sketch(docs, sizes.counter_bits, sizes.common_count),
    )
    screened = broadcast_if_few(_screen_lines(docs, rarity, threshold, sizes))

    lines = (
        docs.withColumn("text_hash", xxhash64("text"))
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("print_1", xxhash64("line"))
        .join(screened, "print_1")
        .selectExpr(
            "print_1",
            "xxhash64(1, line) AS print_2",
            *_LINE_KEYS,
            "if(suspected, line, NULL) AS text",
        )
    )
    lines = write_staging_table(lines, "lines")
    # Group identical lines by a 128-bit fingerprint. Only the first occurrence enters the similarity join.
    first_occurrences = lines.groupBy("print_1", "print_2").agg(
        F.min(struct(struct(*_LINE_KEYS).alias("place"), "text")).alias("first"),
        count("*").alias("copies"),
    )
    first_occurrences = write_staging_table(
        first_occurrences.filter("copies > 1 OR first.text IS NOT NULL"), "first-lines"
    )
    exact_duplicates = lines.join(
        first_occurrences.filter("copies > 1").select(
            "print_1", "print_2", "first.place"
        ),
        ["print_1", "print_2"],
    )
    exact_duplicates = exact_duplicates.filter(
        struct(*_LINE_KEYS) != col("place")
    ).select(*_LINE_KEYS)
    candidates = first_occurrences.select("first.place.*", "first.text").filter(
        "text IS NOT NULL"
    )
    return exact_duplicates.union(
        _find_near_duplicates(candidates, rarity, threshold, sizes.tile_rows)
    )


def _rewrite_texts(
    docs: DataFrame, threshold: float, sizes: JoinSizes, *extra_columns: Column
) -> DataFrame:
    removed_lines = find_duplicate_lines(docs, threshold, sizes).groupBy(
        "doc_id", "text_hash"
    )
    removed_lines = removed_lines.agg(
        sort_array(collect_set("line_no")).alias("removed")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    return (
        select_id_and_text(docs, *extra_columns)
        .withColumn("text_hash", xxhash64("text"))
        .join(removed_lines, ["doc_id", "text_hash"], "left")
        .withColumn("lines", evaluate_once(split("text", "\n")))
        .withColumn(
            "text",
            evaluate_once(
                when(isnull("removed"), col("text")).otherwise(
                    array_join(remaining_lines, "\n")
                )
            ),
        )
    )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, sizes: JoinSizes = JoinSizes()
) -> DataFrame:
    """Remove from each ``text`` the lines whose word set is similar to that of any earlier line in the corpus.

    Text is split on line feeds, A-Z is lowercased, and lines match at a Jaccard similarity of ``threshold`` or more.
    Lines are ordered by ``doc_id`` and then line number; an earlier line counts as a match even if it is also removed.

    Returns each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines`` and removed line numbers
    ``removed_lines``. Lines with no words are always kept. A null text stays null and has no lines, and rows with a
    null id are excluded from matching. Duplicate rows are treated as one document and get the same result; different
    texts that share an id are ordered by hash. Other columns are ignored, and empty input returns an empty result.
    """
    return _rewrite_texts(docs, threshold, sizes).selectExpr(
        "doc_id",
        "text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(removed, array()) AS removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, sizes: JoinSizes = JoinSizes()
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`dedup_lines` and all other columns unchanged."""
    deduplicated = _rewrite_texts(
        docs, threshold, sizes, *alias_passthrough_columns(docs)
    )
    return restore_passthrough_columns(deduplicated, docs, text=col("text"))


register_module_by_value(__name__)
