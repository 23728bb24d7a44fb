"""Vectorized word splitting that represents words as offsets into one buffer rather than as Python strings."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citytide.llm.arrays import get_bytes_and_offsets, splitmix64_mix
from citytide.operators.workers import register_module_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the seed of Spark's ``xxhash64``, so that Python code and SQL expressions hash a text identically.
HASH_SEED = 42

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_byte_map(separators: str, lower: bool) -> bytes:
    byte_map = bytes.maketrans(separators.encode(), b" " * len(separators))
    return byte_map.lower() if lower else byte_map


# Translation tables for normalizing text. Each maps its separators to spaces, and the last two also lowercase A-Z.
CASE_SENSITIVE_MAP = _build_byte_map(string.whitespace, lower=False)
LOWERCASE_MAP = _build_byte_map(string.whitespace, lower=True)
LOWERCASE_NO_PUNCTUATION_MAP = _build_byte_map(
    string.whitespace + string.punctuation, lower=True
)


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, byte_map: bytes = LOWERCASE_MAP):
        delimited, self.offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        # Pad the buffer so that an eight-byte load from any word start stays in bounds.
        self.data = delimited.tobytes().translate(byte_map) + b" " * 8
        self.bytes = np.frombuffer(self.data, np.uint8)
        word_bounds = np.flatnonzero(np.diff(self.bytes != _SPACE, prepend=False))
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")

    def heads(self, indices: np.ndarray, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of the words at ``indices``, packed as integers."""
        starts = self.starts[indices]
        return self._load(starts, np.minimum(self.ends[indices] - starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        salts = lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = splitmix64_mix(self._load(self.starts, lengths) + salts)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = splitmix64_mix(
                hashes[pending]
                ^ self._load(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = hash_spans(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each span of ``data``."""
    digest = xxhash.xxh64_intdigest
    return np.array(
        [digest(data[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())],
        np.uint64,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    return hash_spans(data.tobytes(), offsets[:-1], offsets[1:])


def split_lines(texts: pa.Array) -> pa.ListArray:
    """Split each text into lines. A null text is treated as empty and yields one empty line."""
    return pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")


register_module_by_value(__name__)
