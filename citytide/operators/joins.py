"""Join helpers with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from citytide.sources.workspace import scratch_table

# Number of hash buckets for the keys of a selective join, which bounds the broadcast size.
_MARKS = 2**22


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def selective_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join where few ``left`` rows have a match. Key types must be the same on both sides.

    A broadcast semi-join on key hash buckets prefilters ``left`` before the shuffle, however large ``right`` is.
    ``right`` is read twice.
    """
    bucket = pmod(xxhash64(*keys), lit(_MARKS))
    right_buckets = broadcast(right.select(bucket.alias("_mark")).distinct())
    return left.join(right_buckets, bucket == col("_mark"), "left_semi").join(
        right, list(keys)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row; rows with a null key get nulls. ``df`` is read twice.

    A window would send a hot group to one task. So would joining directly to the aggregation, since adaptive query
    execution does not split that join. Materializing the totals first lets Spark broadcast them if they are small and
    apply skew join handling otherwise.
    """
    totals = scratch_table(df.groupBy(*keys).agg(*aggregates), "group-totals")
    return df.join(totals, list(keys), "left")
