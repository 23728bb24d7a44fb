"""Tokenization with a ``tokenizers`` vocabulary file, with an equivalent fast path for byte-level BPE."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from citytide.llm.arrays import pack_records, get_bytes_and_offsets
from citytide.operators.workers import ranges, register_module_by_value

ID_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters classified identically in all Unicode versions, excluding non-ASCII whitespace: ASCII, Latin, Greek,
# Cyrillic, common punctuation, kana, Han and Hangul.
_STABLE_CHAR_RANGES = r"\t-\r -~¡-ɏΑ-ΡΣ-ώЀ-ҁ‐-‧€ぁ-んァ-ヶ一-龥가-힣"

_SEPARATOR, _SEPARATOR_ID = "\0", 2**31


def default_tokenizer_file() -> Path:
    """Return the path of the byte-level BPE vocabulary file in ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _to_tiktoken_encoding(description: dict) -> tiktoken.Encoding | None:
    """Convert a vocabulary to ``tiktoken``. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    byte_tokens = [token for token in vocab if len(token) == 1]
    if len(byte_tokens) != 256 or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in [*byte_tokens, *merged_tokens]
    }
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "ranked",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, built from a vocabulary file's JSON."""

    def __init__(self, description: str):
        self._description = description
        self._tokenizer = None
        config = json.loads(description)
        self._merges = _to_tiktoken_encoding(config)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unusual = "|".join([f"[^{_STABLE_CHAR_RANGES}]", *added_token_patterns])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32. A null text has no tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._merges is None:
            return self._by_text(texts)
        use_slow = pc.match_substring_regex(texts, self._unusual).to_numpy(
            zero_copy_only=False
        )
        fast_ids = iter(self._by_word(texts.filter(~use_slow)))
        slow_ids = iter(self._by_text(texts.filter(use_slow)))
        return [next(slow_ids if flag else fast_ids) for flag in use_slow]

    def _by_text(self, texts: pa.Array) -> list[bytes]:
        if len(texts) and self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._description)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_DTYPE).tobytes() for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode each distinct word, with its leading whitespace, only once.

        This is safe because no token extends from a word into the whitespace after it.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_space = data <= ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pack_records(data, word_bounds[:-1]).dictionary_encode()
        delimited = get_bytes_and_offsets(
            pc.binary_join_element_wise(words.dictionary, b"", _SEPARATOR.encode())
        )[0]
        ids = self._merges.encode_to_numpy(
            delimited.tobytes().decode(), allowed_special="all"
        )
        stops = np.flatnonzero(ids == _SEPARATOR_ID)
        lengths = np.diff(stops, prepend=-1) - 1
        word_indices = words.indices.to_numpy()
        ids = ids[
            ranges((stops - lengths)[word_indices], lengths[word_indices])
        ].astype(ID_DTYPE, copy=False)
        text_bounds = np.append(0, np.cumsum(lengths[word_indices]))[
            np.searchsorted(word_bounds, offsets)
        ]
        return [
            ids[start:stop].tobytes() for start, stop in pairwise(text_bounds.tolist())
        ]


register_module_by_value(__name__)
