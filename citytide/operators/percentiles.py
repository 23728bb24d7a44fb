"""Exact order statistics that never hold a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from citytide.operators.ordering import running_total


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *extra_aggs: Column,
    weight: str = "1",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with a percentile column per named fraction, followed by ``extra_aggs``.

    Percentile ``p`` of ``n`` non-null values is at position ``p * (n - 1)``, with linear interpolation. Each row
    represents ``weight`` values, so a histogram can be passed instead of the raw values.
    """

    def value_at_sql(position: str) -> str:
        return f"max(IF({position} >= before AND {position} < before + {weight}, {value_col}, NULL))"

    def percentile(fraction: float) -> Column:
        position = f"({float(fraction)}D * (total - 1))"
        low = value_at_sql(f"floor{position}")
        high = value_at_sql(f"ceil{position}")
        fractional_part = f"max({position} - floor{position})"
        return expr(
            f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * {fractional_part})"
        )

    ranked = running_total(df, keys, [value_col], expr(weight), sized_by)
    return ranked.groupBy(*keys).agg(
        *[percentile(fraction).alias(name) for name, fraction in fractions.items()],
        *extra_aggs,
    )


def quantile_lower_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Split each group's non-null values into equal-frequency buckets, keeping ties in the same bucket.

    Returns one row per group with ``floors``: the 1-based ``number`` and minimum (``least``) of each non-empty bucket.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return (
        running_total(histogram, keys, [value_col], col("copies"))
        .groupBy(*keys, expr(f"int(1 + {num_buckets} * before DIV total) AS number"))
        .agg(F.min(value_col).alias("least"))
        .groupBy(*keys)
        .agg(collect_list(struct("number", "least")).alias("floors"))
    )
