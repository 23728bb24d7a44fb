"""Tests for sequence packing: each document's token ids round-trip and match the reference tokenizer."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citytide.llm.packing import (
    MERGED_PARTITIONS,
    pack_documents,
    build_padded_sequences,
)
from citytide.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"ab1 \n\t\r\x0b\x0c\x1c\x00'.é가ж’ \u0085　😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_file()))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_encoder_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_on_bmp_characters(tokenizer, encoder):
    texts = [
        f"a{chr(code_point)}1{chr(code_point)}. {chr(code_point)}  x"
        for code_point in range(0xD800)
    ]
    assert encoder.encode(pa.array(texts)) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_applies_custom_normalizer(tokenizer):
    lowercase_config = json.dumps(
        json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    )
    assert Encoder(lowercase_config).encode(pa.array(["SOME Text"])) == [
        encode_token_ids(tokenizer, "some text")
    ]


@pytest.mark.parametrize("length, partitions", [(2048, 2), (100, 40)])
def test_round_trip_with_bounded_padding(spark, tokenizer, length, partitions):
    rng = random.Random(9)
    rows = [
        (n, generate_text(rng, int(rng.lognormvariate(3, 1.3)))) for n in range(500)
    ] + EDGE_CASE_ROWS
    chunks = pack_documents(
        documents(spark, rows, partitions), length=length, open_windows=4, max_padding=3
    )
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(chunks, length).collect()
    }

    restored = defaultdict(bytes)
    token_counts = Counter()
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.start):
        sequence, key = sequences[chunk.sequence_id], (
            chunk.doc_id,
            chunk.row_id,
            chunk.doc_tokens,
        )
        assert (
            len(restored[key]) == 4 * chunk.start
            and chunk.offset in sequence.offsets
            and chunk.length > 0
        )
        restored[key] += bytes(
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
        )
        token_counts[chunk.sequence_id] += chunk.length
    assert all(
        len(ids) == 4 * doc_tokens for (_, _, doc_tokens), ids in restored.items()
    )
    assert Counter((key[0], ids) for key, ids in restored.items()) == Counter(
        (row[0], encode_token_ids(tokenizer, row[1], 1)) for row in rows
    )
    assert max(token_counts.values()) <= length and {
        len(row.ids) for row in sequences.values()
    } == {4 * length}
    assert sum(count < length - 3 for count in token_counts.values()) <= math.ceil(
        partitions / MERGED_PARTITIONS
    )


def test_packs_best_fit_and_evicts_fullest_window(spark):
    sizes = [5, 7, 2, 6, 4, 5]
    docs = spark.createDataFrame(
        [(n, " a" * (size - 1)) for n, size in enumerate(sizes)],
        "doc_id int, text string",
    )
    sequences = defaultdict(list)
    for chunk in (
        pack_documents(docs.coalesce(1), length=10, open_windows=2, max_padding=1)
        .sort("offset")
        .collect()
    ):
        sequences[chunk.sequence_id].append(chunk.doc_id)
    assert [doc_ids for _, doc_ids in sorted(sequences.items())] == [
        [1, 2],
        [3, 4],
        [0, 5],
    ]


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
