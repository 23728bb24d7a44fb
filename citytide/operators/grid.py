"""Square grids that turn a spatial search into an equi-join.

No single cell size suits objects of very different sizes: large ones would span too many cells, and too many small
ones would share a cell. Objects are therefore bucketed into a few grids, one per size class present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

CELL_KEYS = ("cell_size", "cell_x", "cell_y")

# Each grid holds objects whose sizes are within a factor of 2**3.
_OCTAVES_PER_GRID = 3

# Sizes are clamped between 2**-30 degrees (about 0.1 mm) and a maximum that still fits in a double.
_SMALLEST_OCTAVE, _LARGEST_OCTAVE = -30, 1000


def compute_size_classes(df: DataFrame, extent_sql: str) -> list[float]:
    """Return the ascending upper bounds of the size classes that cover the values of ``extent_sql``."""
    octave_sql = f"least(greatest(ceil(log2({extent_sql})), {_SMALLEST_OCTAVE}), {_LARGEST_OCTAVE})"
    upper_octaves: list[int] = []
    for octave in sorted(
        (row[0] for row in df.selectExpr(octave_sql).distinct().collect()), reverse=True
    ):
        if not upper_octaves or octave <= upper_octaves[-1] - _OCTAVES_PER_GRID:
            upper_octaves.append(octave)
    return [2.0**exponent for exponent in reversed(upper_octaves)] or [1.0]


def size_class(extent_sql: str, upper_bounds: Sequence[float]) -> Column:
    """Return the upper bound of the size class that ``extent_sql`` falls into."""
    branches_sql = "".join(
        f"IF({extent_sql} <= {bound}D, {bound}D, NULL), " for bound in upper_bounds[:-1]
    )
    return expr(f"coalesce({branches_sql}{upper_bounds[-1]}D)")


def explode_cell_range(low: str, high: str) -> Column:
    """Emit one row per cell index from coordinate ``low`` to ``high`` along one axis of the row's grid."""
    return expr(
        f"explode(sequence(floor(({low}) / cell_size), floor(({high}) / cell_size)))"
    )
