"""Read a JSON script of any size and formatting in parallel by splitting it into smaller scripts.

The file is read in chunks that end after a closing brace. Counting each chunk's quotes and brackets gives the nesting
depth at which the next chunk starts, and whether it starts inside a string. The document's large array can then be
split between two items, closed before the split and reopened after it, which leaves all parsing and validation to
Spark's JSON reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, udf

from citytide.operators.workers import find_run_starts, register_module_by_value
from citytide.sources.files import FileSystem
from citytide.sources.workspace import checkpoint, setting

PART_BYTES = 2**20

# Per-chunk statistics are collected to the driver, so cap the chunk count. Larger documents get larger chunks.
_MAX_CHUNKS = 100_000
_PARTS_PER_TASK = 16

_CHUNK_SCHEMA = "start bigint, number bigint, text binary, quotes bigint, rise bigint, quoted_rise bigint"
_SPLIT_POINT_SCHEMA = "chunk bigint, openings bigint, last_opened string, cut bigint, opened_before_cut string"
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def _scan_delimiters(
    text: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Locate the unescaped quotes and the brackets in ``text``.

    Return the quote offsets, the bracket offsets, each bracket's depth change, and whether an odd number of quotes
    precedes each bracket.
    """
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    is_opening, is_closing = (
        (data == square) | (data == curly) for square, curly in (b"[{", b"]}")
    )
    brackets = np.flatnonzero(is_opening | is_closing)
    return (
        quotes,
        brackets,
        np.where(is_opening[brackets], 1, -1),
        np.searchsorted(quotes, brackets) % 2 == 1,
    )


def _build_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine brace-delimited fragments into chunks of about ``chunk_bytes``.

    A chunk's net depth change is ``quoted_rise`` if it starts inside a string, and ``rise`` otherwise.
    """
    seq_num = 0
    for batch in batches:
        block_starts = batch["start"].to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for low, high in pairwise(
            [
                *find_run_starts(
                    block_starts, np.cumsum(sizes) // chunk_bytes
                ).tolist(),
                len(batch),
            ]
        ):
            text = b"}".join([*batch["text"][low:high].to_pylist(), b""])
            quotes, _, deltas, odd_parity = _scan_delimiters(text)
            stats = {
                "quotes": len(quotes),
                "rise": deltas[~odd_parity].sum(),
                "quoted_rise": deltas[odd_parity].sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"start": block_starts[low], "number": seq_num, "text": text, **stats}]
            )
            seq_num += 1


def _matches_field_name(text: bytes, quotes: np.ndarray, field: str) -> bool:
    """Return whether the JSON string between the last two ``quotes`` offsets decodes to ``field``."""
    try:
        return (
            len(quotes) > 1 and json.loads(text[quotes[-2] : quotes[-1] + 1]) == field
        )
    except ValueError:
        return False


def _find_split_point(
    chunk: int, text: bytes, depth: int, in_string: bool, field: str
) -> tuple:
    """Find a chunk's candidate split point and count how many times the chunk opens ``field``.

    The split point is the first offset just past an object that is an item of any top-level field. The result also
    reports which top-level field the chunk opened last, both at that point and at the end of the chunk: the opening
    bracket for ``field``, an empty string for any other field, or ``None`` if it opened none.
    """
    quotes, brackets, deltas, odd_parity = _scan_delimiters(text)
    brackets, deltas = (
        brackets[odd_parity == in_string],
        deltas[odd_parity == in_string],
    )
    at_field_depth = depth + np.cumsum(deltas) == 2
    item_ends = (
        pos + 1
        for pos in brackets[at_field_depth & (deltas < 0)].tolist()
        if text[pos] == ord("}")
    )
    split_pos = next(item_ends, None)
    open_count = 0
    last_opened = None
    opened_before_split = None
    for pos in brackets[at_field_depth & (deltas > 0)].tolist():
        last_opened = (
            chr(text[pos])
            if _matches_field_name(text, quotes[: np.searchsorted(quotes, pos)], field)
            else ""
        )
        open_count += bool(last_opened)
        opened_before_split = (
            last_opened if split_pos and pos < split_pos else opened_before_split
        )
    return chunk, open_count, last_opened, split_pos, opened_before_split


def _index_chunks(chunks: DataFrame, size: int) -> DataFrame:
    """Add a sequential ``chunk`` index and the initial parser state to each chunk of a ``size``-byte file."""
    stats = chunks.selectExpr(
        "start", "number", "length(text)", "quotes", "rise", "quoted_rise"
    ).collect()
    states, depth, in_string = [], 0, False
    for chunk, (
        block_start,
        seq_num,
        length,
        quote_count,
        delta,
        quoted_delta,
    ) in enumerate(sorted(stats)):
        # Every fragment had a closing brace appended. Only the file size shows whether the final one is real.
        state = {
            "chunk": chunk,
            "depth": depth,
            "in_string": in_string,
            "length": min(length, size),
        }
        states.append({"start": block_start, "number": seq_num, **state})
        depth = depth + (quoted_delta if in_string else delta)
        in_string = in_string != quote_count % 2
        size = size - length
    chunk_states = broadcast(
        chunks.sparkSession.createDataFrame(pa.Table.from_pylist(states))
    )
    return chunks.join(chunk_states, ["start", "number"]).withColumn(
        "text", expr("substring(text, 1, int(length))")
    )


def _plan_splits(chunks: DataFrame, var_name: str, field: str) -> pa.Table:
    """Return the chunk segments that make up each ``part``, with the text to add ``before`` and ``after`` them."""
    split_udf = udf(
        partial(_find_split_point, field=field), _SPLIT_POINT_SCHEMA, useArrow=True
    )
    with setting(
        chunks.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        split_points = sorted(
            row[0]
            for row in chunks.select(
                split_udf("chunk", "text", "depth", "in_string")
            ).collect()
        )
    # Do not split a duplicated field: only its last occurrence counts, which cannot be determined from a single part.
    is_field_unique = sum(point.openings for point in split_points) == 1
    segments, part, current_bracket = [], 0, ""
    for chunk, _, last_opened, split_pos, opened_before_split in split_points:
        enclosing_bracket = (
            current_bracket if opened_before_split is None else opened_before_split
        )
        if is_field_unique and split_pos and enclosing_bracket:
            placeholder = "{}" if enclosing_bracket == "[" else '"":{}'
            segments.append(
                (
                    chunk,
                    part,
                    0,
                    split_pos,
                    "",
                    _CLOSING_BRACKETS[enclosing_bracket] + "};",
                )
            )
            part += 1
            segments.append(
                (
                    chunk,
                    part,
                    split_pos,
                    None,
                    f'window.{var_name} = {{"{field}":{enclosing_bracket}{placeholder}',
                    "",
                )
            )
        else:
            segments.append((chunk, part, 0, None, "", ""))
        current_bracket = current_bracket if last_opened is None else last_opened
    types = {
        "chunk": pa.int64(),
        "part": pa.int32(),
        "skip": pa.int32(),
        "take": pa.int32(),
    }
    schema = pa.schema(types | {"before": pa.string(), "after": pa.string()})
    return pa.table([list(values) for values in zip(*segments)], schema=schema)


def read_script_parts(
    spark: SparkSession,
    path: str,
    var_name: str,
    field: str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the script ``window.<var_name> = {...};`` as smaller scripts of the same form.

    Each row has a zero-based ``part`` index and the script text in ``value``. The objects in the top-level array or
    map ``field`` are split, in order, into parts of about ``part_bytes``. In every part but the first, they are
    preceded by an empty placeholder object that represents all earlier items. Other fields are in the first or last
    part. All parts are valid if and only if the original script is.
    """
    size = FileSystem(spark, path).size(path)
    if size <= part_bytes:
        return spark.read.text(path, wholetext=True).select(
            lit(0).alias("part"), "value"
        )
    fragments = spark.read.text(path, lineSep="}")
    fragments = fragments.selectExpr(
        "_metadata.file_block_start AS start", "binary(value) AS text"
    )
    build_chunks = partial(
        _build_chunks, chunk_bytes=max(part_bytes, size // _MAX_CHUNKS)
    )
    chunks = _index_chunks(
        checkpoint(fragments.mapInArrow(build_chunks, _CHUNK_SCHEMA)), size
    )
    segments = chunks.join(
        broadcast(spark.createDataFrame(_plan_splits(chunks, var_name, field))), "chunk"
    )
    text_sql = "concat(binary(before), substring(text, skip + 1, coalesce(take, length(text))), binary(after)) AS text"
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        size // (PART_BYTES * _PARTS_PER_TASK),
    )
    repartitioned = segments.selectExpr("part", "chunk", text_sql).repartition(
        min(num_tasks, size // part_bytes + 1), "part"
    )
    value_sql = "array_join(transform(sort_array(collect_list((chunk, text))), one -> string(one.text)), '') AS value"
    return repartitioned.groupBy("part").agg(expr(value_sql))


register_module_by_value(__name__)
