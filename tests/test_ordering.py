"""Check ordering operators against plain Python implementations, with and without hot-group slicing."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from citytide.operators import ordering
from citytide.operators.percentiles import exact_percentiles
from tests.support import assert_same_rows, collect_sorted, settings

KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", ""]


@pytest.fixture(params=["1000000", "60"], ids=["plain", "sliced"], autouse=True)
def hot_limit(request, spark):
    conf = {
        ordering.HOT_GROUP_SETTING: request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**conf, "spark.sql.shuffle.partitions": "8"}):
        yield int(request.param)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    return [(rng.choice(KEYS), time, rng.randrange(1, 6)) for time in range(500)]


@pytest.fixture
def frame(spark, events):
    shuffled = random.Random(4).sample(events, len(events))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*shuffled))), names=["key", "time", "weight"])
    )


def groups(events):
    return [[event for event in events if event[0] == key] for key in set(KEYS)]


def test_row_numbers_and_cumulative_sums_span_partitions(frame, events):
    assert [
        tuple(row) for row in ordering.number_rows(frame, ["time"], "n").collect()
    ] == [(*event, event[1] + 1) for event in events]
    sums_df = ordering.cumulative_sum(frame, ["time"], col("weight"), "sum")
    assert collect_sorted(sums_df, "time", "sum") == list(
        enumerate(accumulate(event[2] for event in events))
    )


def test_duplicate_rows_get_unique_numbers_without_partition_skew(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 4000, 1, 8).select(lit("same").alias("key")), ["key"], "n"
    )
    assert collect_sorted(numbered_df, "n") == [(n,) for n in range(1, 4001)]
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 1500
    )


def test_only_groups_over_the_limit_are_sliced(frame, hot_limit):
    sliced_df, _ = ordering.slice_hot_groups(frame, ["key"], ["time"])
    sliced_keys = {
        key
        for key, slices in sliced_df.groupBy("key")
        .agg(count_distinct("_slice"))
        .collect()
        if slices > 1
    }
    assert sliced_keys == ({"hot", None} if hot_limit == 60 else set())


def test_hot_group_of_duplicate_rows_is_sliced_evenly(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "IF(id < 30000, 0, id DIV 10) AS key", "1 AS time"
    )
    with settings(spark, {ordering.HOT_GROUP_SETTING: "5000"}):
        _, hot_df = ordering.slice_hot_groups(df, ["key"], ["time"])
        totals_df = ordering.running_total(df, ["key"], ["time"], lit(1)).filter(
            "key = 0"
        )
    slice_sizes = [size for _, size in hot_df.groupBy("_slice").count().collect()]
    assert sum(slice_sizes) == 30_000 and max(slice_sizes) < 6000
    assert collect_sorted(totals_df, "before", "total") == [
        (offset, 30_000) for offset in range(30_000)
    ]


def test_running_totals(frame, events):
    expected = [
        (
            *event,
            sum(other[2] for other in group[:index]),
            sum(other[2] for other in group),
        )
        for group in groups(events)
        for index, event in enumerate(group)
    ]
    assert_same_rows(
        ordering.running_total(frame, ["key"], ["time"], col("weight")), expected
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_with_previous_lags_rows_within_each_group(frame, events, backwards):
    ordered = groups(events[::-1] if backwards else events)
    expected = [
        (*event, prev and prev[1:])
        for group in ordered
        for prev, event in zip([None, *group], group)
    ]
    assert_same_rows(
        ordering.with_previous(frame, ["key"], "time", ["weight"], backwards=backwards),
        expected,
    )


def test_weighted_percentiles_match_numpy(frame, events):
    quantiles = {"least": 0, "p10": 0.1, "median": 0.5, "most": 1}
    expected = [
        (
            group[0][0],
            *np.quantile(
                [time for _, time, weight in group for _ in range(weight)],
                [*quantiles.values()],
            ),
        )
        for group in groups(events)
    ]
    assert_same_rows(
        exact_percentiles(frame, ["key"], "time", quantiles, weight="weight"), expected
    )
