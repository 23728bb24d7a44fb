"""Skew-tolerant pairwise comparison of rows that share a key.

A row is on the probe side (``asks``), the build side (``listed``), or both. The comparisons for a key form a matrix of
probe rows by build rows. A skewed key's matrix is split into tiles of bounded size that run in parallel, with every
comparison made exactly once. Candidate pairs exist only in task memory, and each task emits only its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, pmod, xxhash64

from citytide.llm.tables import write_staging_table
from citytide.operators.workers import find_run_starts, register_module_by_value

# Takes a batch of complete tiles and each row's tile id, in ascending order.
TileComparator = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

_ROW_TILES_SQL = """array_union(
    if(asks, sequence(_row * _columns, (_row + 1) * _columns - 1), array()),
    if(listed, sequence(_column, (_rows - 1) * _columns + _column, _columns), array()))"""


def crowded_keys(df: DataFrame, keys: Sequence[str], tile_rows: int) -> DataFrame:
    """Return the skewed keys that need more than one tile, with their grid dimensions ``_rows`` and ``_columns``."""
    grids = df.groupBy(*keys).agg(
        expr(f"greatest(1, ceil(count_if(asks) / {tile_rows})) AS _rows"),
        expr(f"greatest(1, ceil(count_if(listed) / {tile_rows})) AS _columns"),
    )
    return write_staging_table(grids.filter("_rows * _columns > 1"), "crowded-keys")


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(
            *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
        )
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), np.repeat(
                np.arange(len(starts) - 1), np.diff(starts)
            )
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def compare_in_tiles(
    df: DataFrame,
    skewed_keys: DataFrame,
    id_column: str,
    compare: TileComparator,
    schema: str,
    diagonal: bool = False,
) -> DataFrame:
    """Run ``compare`` over all tiles. The key columns are taken from ``skewed_keys`` and must not contain nulls.

    ``id_column`` identifies the rows within a key. With ``diagonal``, each row is assigned to a single tile, which
    samples a skewed key's comparisons at linear cost.
    """
    keys = skewed_keys.columns[:-2]
    tile_keys = [*keys, "_tile"]
    row_hash = xxhash64(*keys, id_column)
    tiles_sql = "array(_row * _columns + _column)" if diagonal else _ROW_TILES_SQL
    side_flags = {
        "asks": expr("asks AND (_rows IS NULL OR _tile DIV _columns = _row)"),
        "listed": expr("listed AND (_rows IS NULL OR _tile % _columns = _column)"),
    }

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tile_ids in _iter_complete_tiles(batches, tile_keys):
            yield from compare(rows, tile_ids)

    return (
        df.join(skewed_keys, keys, "left")
        .withColumns(
            {"_row": pmod(row_hash, "_rows"), "_column": pmod(row_hash, "_columns")}
        )
        .withColumn(
            "_tile", explode(expr(f"if(_rows IS NULL, array(0L), {tiles_sql})"))
        )
        .withColumns(side_flags)
        .select(*df.columns, "_tile")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(compare_partition, schema)
    )


def split_probe_and_build(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the probe-side rows and of the build-side rows."""
    return tuple(
        np.flatnonzero(rows[side].to_numpy(zero_copy_only=False))
        for side in ("asks", "listed")
    )


register_module_by_value(__name__)
