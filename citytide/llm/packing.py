"""Pack tokenised documents into training sequences using online, bounded-space bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, rpad, sort_array, struct

from citytide.llm.arrays import slice_batches
from citytide.llm.tables import select_id_and_text, write_staging_table
from citytide.llm.tokens import ID_DTYPE, Encoder, default_tokenizer_file
from citytide.operators.workers import register_module_by_value

# Number of partitions whose leftovers are merged by one task. Each task leaves at most one underfilled sequence.
MERGED_PARTITIONS = 4

# Number of low bits reserved for partition-local row and sequence ids. Merged sequences use the range's upper half.
_LOCAL_BITS = 33

_NUMERIC_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_PIECES_DDL = ", ".join(
    [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
)


class _Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


class _BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_windows`` windows open, sorted by free space."""

    def __init__(self, length: int, open_windows: int, max_padding: int, first_id: int):
        self._length = length
        self._limit = open_windows
        self._max_padding = max_padding
        self._next_id = first_id
        self._open: list[_Window] = []
        self._rows: list[tuple] = []

    def place(self, piece: _Piece) -> None:
        while len(piece.ids):
            best_fit_idx = bisect_left(
                self._open, len(piece.ids), key=attrgetter("free")
            )
            if best_fit_idx < len(self._open):
                window = self._open.pop(best_fit_idx)
            elif len(self._open) < self._limit or len(piece.ids) >= self._length:
                window = _Window(self._length)
            elif self._open[0].free <= self._max_padding:
                self._emit(self._open.pop(0))
                continue
            else:
                # Even the fullest window would need too much padding, so split the piece to fill it before emitting.
                window = self._open.pop(0)
            piece = window.take(piece)
            if window.free:
                insort(self._open, window, key=attrgetter("free"))
            else:
                self._emit(window)

    def close(self, leave_over: bool) -> None:
        """Flush all open windows. If ``leave_over`` is set, underfilled windows get a null ``sequence_id``."""
        for window in self._open:
            self._emit(
                window, is_left_over=leave_over and window.free > self._max_padding
            )
        self._open = []

    def _emit(self, window: _Window, is_left_over: bool = False) -> None:
        offset = 0
        for *metadata, ids in window.pieces:
            self._rows.append(
                (
                    *metadata,
                    len(ids),
                    None if is_left_over else self._next_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
        self._next_id += 1

    def emitted(self) -> pa.RecordBatch:
        """Return the pieces emitted since the last call and clear the buffer."""
        rows, self._rows = self._rows, []
        return pa.record_batch(
            [[row[index] for row in rows] for index in range(len(_PIECES_SCHEMA))],
            schema=_PIECES_SCHEMA,
        )


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    new_packer: partial,
) -> Iterator[pa.RecordBatch]:
    row_id = TaskContext.get().partitionId() << _LOCAL_BITS
    packer = new_packer(first_id=row_id)
    encoder = None
    eos_bytes = np.array(end_id, ID_DTYPE).tobytes()
    # Repeated words are encoded only once per slice, so larger slices save work.
    for docs in slice_batches(batches, limit=2**22):
        encoder = encoder or Encoder(vocabulary.value)
        for doc_id, encoded in zip(
            docs["doc_id"].to_pylist(), encoder.encode(docs["text"])
        ):
            ids = np.frombuffer(encoded + eos_bytes, ID_DTYPE)
            packer.place(_Piece(doc_id, row_id, len(ids), 0, ids))
            row_id += 1
        yield packer.emitted()
    packer.close(leave_over=True)
    yield packer.emitted()


def _merge_leftovers(group_id: int, pieces: pa.Table, new_packer: partial) -> pa.Table:
    packer = new_packer(
        open_windows=1, first_id=(2 * group_id + 1) << (_LOCAL_BITS - 1)
    )
    for row in (
        pieces.sort_by([("row_id", "ascending"), ("start", "ascending")])
        .select(_Piece._fields)
        .to_pylist()
    ):
        packer.place(_Piece(**row | {"ids": np.frombuffer(row["ids"], ID_DTYPE)}))
    packer.close(leave_over=False)
    return pa.Table.from_batches([packer.emitted()])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and pack the ids into sequences of at most ``length`` tokens.

    Each partition keeps up to ``open_windows`` sequences open and assigns documents by best fit. If none has enough
    space, the fullest is emitted. A document is split only if it exceeds the sequence length, or to fill a sequence
    that would otherwise be emitted with more than ``max_padding`` padding tokens. Leftover sequences are merged across
    partitions, so at most one sequence per ``MERGED_PARTITIONS`` partitions exceeds that padding limit.

    Returns one row per piece: its ``doc_id``, the document's token count (``doc_tokens``), the piece's ``start`` and
    ``length`` within the document, its ``sequence_id`` and ``offset`` within the sequence, and its token ``ids`` as
    little-endian uint32. All rows are packed, including duplicates and rows with a null id; ``row_id`` distinguishes
    them. A null or empty text yields only ``end_id``. Other columns are ignored, and empty input gives an empty result.

    ``tokenizer_file`` is read on the driver only. Literal special-token strings are encoded as those special tokens.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("packing needs at least one window of at least one token")
    tokenizer_config = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_config)
    new_packer = partial(
        _BestFitPacker,
        length=length,
        open_windows=open_windows,
        max_padding=max_padding,
    )
    pack = partial(
        _pack_partition, vocabulary=vocabulary, end_id=end_id, new_packer=new_packer
    )
    # Packing depends on row order, so materialise the result once before any downstream use.
    pieces = write_staging_table(
        select_id_and_text(docs).mapInArrow(pack, _PIECES_DDL), "packed-pieces"
    )

    def merge_group(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        return _merge_leftovers(key[0].as_py(), leftovers, new_packer)

    group_id = expr(f"shiftright(row_id, {_LOCAL_BITS}) DIV {MERGED_PARTITIONS}")
    leftovers = (
        pieces.filter("sequence_id IS NULL")
        .withColumn("group", group_id)
        .groupBy("group")
    )
    return pieces.filter("sequence_id IS NOT NULL").union(
        leftovers.applyInArrow(merge_group, _PIECES_DDL)
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into padded ``ids``, with their start positions in ``offsets``."""
    padding = lit(np.array(pad_id, ID_DTYPE).tobytes())
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = rpad(
        expr("aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids)"),
        length * ID_DTYPE.itemsize,
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


register_module_by_value(__name__)
