"""Row numbers, running totals and lag over tables and groups that are too large for one task.

A window function sends each group to a single task. These operators range-partition an oversized (hot) group into
slices by its sort order, run the window within each slice, and carry one summary row from slice to slice. Slices are
checkpointed, so a retried task sees the same ranges as the original attempt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from citytide.functions.text import fingerprint
from citytide.operators.joins import null_safe_join
from citytide.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Groups with more rows than this session setting allows are split into slices.
HOT_GROUP_SETTING = "spark.citytide.hotGroupRows"
HOT_GROUP_ROWS = 250_000

# Expected sample size for a group at the threshold, which makes its size estimate accurate to about 5%.
_SAMPLES_PER_HOT_GROUP = 400

# Only the largest groups are split, which bounds the broadcast size. Any other group holds under a ten-thousandth of
# the rows and gets the same result from a plain window.
MAX_HOT_GROUPS = 10_000

# Slice summary rows are also broadcast, so beyond this count the slices get larger instead.
MAX_SLICES = 100_000

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_MASK = 2**33 - 1


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_slice`` and the ``_row`` within it. Ties split by source partition."""
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _compute_slice_offsets(sliced: DataFrame, weight: Column) -> Column:
    """Return the total integer ``weight`` of the slices preceding each row's own. Collects one value per slice."""
    totals = dict(sliced.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in ``order``. The result is checkpointed and sorted in that order."""
    sliced = _range_partition(df, order)
    return sliced.withColumn(
        output_col, _compute_slice_offsets(sliced, lit(1)) + col("_row") + 1
    ).drop("_slice", "_row")


def cumulative_sum(
    df: DataFrame, order: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the global cumulative sum of an integer ``weight`` in ``order``, including the current row."""
    sliced = _range_partition(df, order)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.withColumn(
        output_col,
        _compute_slice_offsets(sliced, weight) + F.sum(weight).over(running_window),
    ).drop("_slice", "_row")


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))


def estimate_partition_count(df: DataFrame, row_count: int) -> int:
    """Estimate the partitions needed to sort or group ``row_count`` rows in memory, at least the session default."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        min(math.ceil(row_count / _get_hot_group_threshold(df)), MAX_SLICES),
    )


def _partition_count_override(df: DataFrame, row_count: int) -> int | None:
    """Return an explicit partition count for ``row_count`` rows, or ``None`` if they are few enough to let Spark decide.

    Spark sizes partitions by compressed bytes, so it could put any number of duplicate rows in a single one.
    """
    return (
        estimate_partition_count(df, row_count)
        if row_count > _get_hot_group_threshold(df)
        else None
    )


def sort_evenly(df: DataFrame, order: SortOrder, row_count: int) -> DataFrame:
    """Sort ``df`` into partitions balanced by row count rather than compressed size."""
    num_partitions = _partition_count_override(df, row_count)
    return (
        df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
        if num_partitions
        else df.orderBy(*order)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame | None, int]:
    """Return the keys of groups over the threshold, with a broadcast hint, and their estimated total row count.

    Sizes are estimated by sampling, as in Spark's range partitioner, to avoid shuffling every key. The estimate only
    affects partitioning: every row is processed and the result is the same on either side of the threshold.
    """
    threshold = _get_hot_group_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
    group_sizes = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / fraction).alias("_rows"))
    )
    hot_groups = (
        group_sizes.filter(f"_rows > {threshold}")
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_GROUPS)
        .toArrow()
    )
    if not hot_groups.num_rows:
        return None, 0
    hot_keys = df.sparkSession.createDataFrame(hot_groups, group_sizes.schema).drop(
        "_rows"
    )
    return broadcast(hot_keys), sum(hot_groups["_rows"].to_pylist())


def collapse_hot_duplicates(
    df: DataFrame, row_count: int, weight_col: str
) -> DataFrame:
    """Deduplicate hot groups of identical rows, adding ``weight_col`` with the number of input rows each represents.

    The result can be shuffled before it is aggregated without sending a large number of duplicates to a single task.
    """
    weighted = df.withColumn(weight_col, lit(1).cast("bigint"))
    hot_keys = (
        _find_hot_keys(df, df.columns)[0]
        if row_count > _get_hot_group_threshold(df)
        else None
    )
    if hot_keys is None:
        return weighted
    hot_groups = null_safe_join(weighted, hot_keys, df.columns, "left_semi").groupBy(
        *df.columns
    )
    return null_safe_join(weighted, hot_keys, df.columns, "left_anti").unionByName(
        hot_groups.agg(F.sum(weight_col).alias(weight_col))
    )


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Add a ``_slice`` column that increases with ``order`` in hot groups and is 0 in all others.

    Returns all rows and the hot-group rows alone (``None`` if there are none). If ``df`` is expensive to compute, pass
    ``sized_by`` to estimate group sizes from a cheaper DataFrame with at least as many rows per key.
    """
    hot_keys, hot_row_count = _find_hot_keys(df if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return df.withColumn("_slice", lit(0)), None

    num_partitions = _partition_count_override(df, hot_row_count)
    df = df if sized_by is None else checkpoint(df)
    # A unique tiebreaker spreads tied rows across slices. Sorting each partition first keeps it stable on retries.
    hot_df = checkpoint(
        null_safe_join(df, hot_keys, keys, "left_semi")
        .withColumn("_tie", fingerprint(*df.columns)[0])
        .sortWithinPartitions("_tie")
        .withColumn("_tie", monotonically_increasing_id())
        .repartitionByRange(num_partitions, *keys, *order, "_tie")
        .select(*df.columns, spark_partition_id().alias("_slice"))
    )
    non_hot_df = null_safe_join(df, hot_keys, keys, "left_anti").withColumn(
        "_slice", lit(0)
    )
    return (
        non_hot_df.unionByName(hot_df).repartition(num_partitions, *keys, "_slice"),
        hot_df,
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    weight: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows in ``order``, and the group ``total``."""
    sliced, hot_df = slice_hot_groups(df, keys, order, sized_by)

    def build_window_sums(amount: Column, window) -> list[Column]:
        running_sum = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        window_total = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return [running_sum - amount, window_total]

    preceding_sum, total = build_window_sums(
        weight,
        Window.partitionBy(*keys, *([] if hot_df is None else ["_slice"])).orderBy(
            *order
        ),
    )
    with_sums = sliced.withColumns({"before": preceding_sum, "total": total})
    if hot_df is None:
        return with_sums.drop("_slice")
    slice_offset, group_total = build_window_sums(
        col("_weight"), Window.partitionBy(*keys).orderBy("_slice")
    )
    slice_totals = hot_df.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_weight"))
    slice_totals = slice_totals.select(
        *keys, "_slice", slice_offset.alias("_carried"), group_total.alias("_whole")
    )
    return (
        null_safe_join(with_sums, broadcast(slice_totals), [*keys, "_slice"], "left")
        .withColumns(
            {
                "before": expr("before + coalesce(_carried, 0)"),
                "total": expr("coalesce(_whole, total)"),
            }
        )
        .drop("_slice", "_carried", "_whole")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    *,
    name: str = "previous",
    backwards: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a struct of ``time_col`` and ``value_cols`` from the group's previous row, or null for its first row.

    Times must be non-null and unique within a group. Set ``backwards`` to get the next row instead.
    """
    order = desc(time_col) if backwards else asc(time_col)
    value = struct(time_col, *value_cols)
    sliced, hot_df = slice_hot_groups(df, keys, [order], sized_by)
    if hot_df is None:
        return df.withColumn(
            name, lag(value).over(Window.partitionBy(*keys).orderBy(order))
        )
    lagged = sliced.withColumn(
        name, lag(value).over(Window.partitionBy(*keys, "_slice").orderBy(order))
    )
    slice_ends = hot_df.groupBy(*keys, "_slice").agg(
        (F.min if backwards else F.max)(value).alias("_end")
    )
    slice_ends = slice_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*keys).orderBy("_slice"))
    )
    lagged = null_safe_join(lagged, broadcast(slice_ends), [*keys, "_slice"], "left")
    return lagged.withColumn(name, coalesce(name, "_end")).drop("_slice", "_end")
