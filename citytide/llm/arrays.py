"""NumPy helpers for processing a task's rows in bounded-size batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citytide.operators.workers import ranges, find_run_starts, register_module_by_value

SLICE_BYTES = 2**20
SLICE_ROWS = 2**11
PAIRS_PER_BATCH = 2**17


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last item of each, is below ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    return pairwise([*find_run_starts(prefix_sums // limit).tolist(), len(weights)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_ROWS`` rows and about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in chunk_by_weight(
            np.maximum(sizes, limit // SLICE_ROWS), limit
        ):
            yield batch.slice(start, stop - start)


def range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, value) pairs in bounded batches. A range is never split across batches."""
    lengths = np.maximum(stops - starts, 0)
    for low, high in chunk_by_weight(lengths, PAIRS_PER_BATCH):
        yield np.repeat(np.arange(low, high), lengths[low:high]), ranges(
            starts[low:high], lengths[low:high]
        )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run of fixed-width records into one binary value, which is far cheaper to shuffle than one row each."""
    data = np.ascontiguousarray(records)
    offsets = np.append(starts, len(data)) * (data.nbytes // max(len(data), 1))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray, *attributes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their summed ``counts`` and their ``attributes`` (assumed constant per key)."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    sums = np.add.reduceat(counts.take(order, axis=0), starts, dtype=np.int64)
    return (
        keys[starts],
        sums,
        *(values.take(order[starts], axis=0) for values in attributes),
    )


def iter_partial_sums(
    batches: Iterable[tuple[np.ndarray, ...]], limit: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Incrementally sum ``(keys, counts, *attributes)`` batches by key, flushing when sums exceed ``limit`` keys."""
    buffer, num_merged, num_pending = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_pending += len(batch[0])
        if num_pending > max(num_merged, PAIRS_PER_BATCH):
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            num_merged, num_pending = len(buffer[0][0]), 0
            if num_merged > limit:
                yield buffer.pop()
                num_merged = 0
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


register_module_by_value(__name__)
