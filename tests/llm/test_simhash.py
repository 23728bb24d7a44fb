"""Tests for SimHash fingerprints and clusters against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from citytide.llm.simhash import group_fingerprints, find_simhash_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def brute_force_groups(
    fingerprints: list[tuple[int | None, int]], max_distance: int
) -> list[tuple]:
    components = {bits: {bits} for _, bits in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    component_ids = {
        bits: min(
            (
                i
                for i, other in fingerprints
                if other in components[bits] and i is not None
            ),
            default=None,
        )
        for bits in components
    }
    return [
        (doc_id, signed(bits), component_ids[bits]) for doc_id, bits in fingerprints
    ]


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(10)]
    texts = [
        mutate_text(rng, rng.choice(originals), rng.randrange(4)) for _ in range(100)
    ] + [originals[0].upper()]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force_groups([(row[0], fingerprint(row[1])) for row in rows], 3)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(find_simhash_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (7, 3)])
def test_finds_all_matches_with_transitive_chains_and_skewed_segments(
    spark, max_distance, segments
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(5)] + [
        2**64 - 1 - rng.getrandbits(14) for _ in range(60)
    ]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randrange(2))
            )
        )
    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id bigint, fingerprint bigint"
    )
    actual = group_fingerprints(df, max_distance, segments, tile_rows=8)
    assert_same_rows(
        actual, brute_force_groups(list(enumerate(fingerprints)), max_distance)
    )


def test_empty_input(spark):
    assert find_simhash_duplicates(documents(spark, [])).collect() == []
