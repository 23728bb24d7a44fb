"""Tests for physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import to_date

from citytide.jobs import discover_jobs
from citytide.operators import joins
from citytide.operators.boards import DEFAULT_TARGET, get_latest_event
from citytide.sources.tables import read_table
from tests.support import physical_plan, collect_sorted, settings

JOBS = discover_jobs()


def test_run_id_filter_is_pushed_down_to_scan(spark, city):
    assert "EqualTo(dag_run_id," in physical_plan(JOBS["join_run_rows"](spark, city))


def test_run_selection_avoids_global_sort_and_prunes_columns(spark, city):
    plan = physical_plan(JOBS["asof_run_pick"](spark, city))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "struct<dag_run_id:string,event_at:timestamp_ntz>" in plan


def test_date_column_enables_partition_pruning(spark, rough, tmp_path):
    arrivals_df = read_table(spark, rough, "subway_arrivals")
    arrivals_df.withColumn("day", to_date("event_at")).write.partitionBy("day").parquet(
        str(tmp_path / "log")
    )
    latest_df = get_latest_event(
        spark.read.parquet(str(tmp_path / "log")), DEFAULT_TARGET, date_column="day"
    )
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ >= 2026-07-13", physical_plan(latest_df)
    )
    assert collect_sorted(latest_df) == collect_sorted(
        get_latest_event(arrivals_df, DEFAULT_TARGET)
    )


def test_zone_dimension_is_broadcast_only_below_threshold(spark, city):
    assert "BroadcastHashJoin" in physical_plan(
        JOBS["zone_hourly_profile"](spark, city)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in physical_plan(
            JOBS["zone_hourly_profile"](spark, city)
        )


@pytest.mark.parametrize(
    "name", ["zone_hourly_profile", "agg_station_arrivals", "project_feature"]
)
def test_exports_use_no_python_udfs(spark, city, name):
    assert not re.search("Python|Pandas|Arrow", physical_plan(JOBS[name](spark, city)))


def test_features_are_built_without_shuffle_and_wkt_is_parsed_once(spark, city):
    assert "Exchange" not in physical_plan(JOBS["project_feature"](spark, city))
    assert physical_plan(JOBS["district_outlines"](spark, city)).count("from_json") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, city):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(JOBS["busiest_zones_by_hour"](spark, city)),
    )


def test_bus_zone_join_is_broadcast_without_shuffle_or_sort(spark, city):
    plan = physical_plan(JOBS["bus_position_zones"](spark, city))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange|Sort", plan)


@pytest.mark.parametrize("marks", [3, 2**22], ids=["shared marks", "own marks"])
def test_selective_join_prefilters_before_shuffle_and_is_exact(
    spark, monkeypatch, marks
):
    monkeypatch.setattr(joins, "_MARKS", marks)
    df = spark.range(1000).selectExpr("nullif(id % 100, 0) AS key", "id AS payload")
    keys_df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.selective_join(df, keys_df.union(keys_df), ["key"])
        assert re.search(
            r"Exchange \(\d+\)\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
            physical_plan(joined_df),
        )
        assert collect_sorted(joined_df) == sorted(
            (n % 100, n) for n in [*range(1000)] * 2 if n % 100 in (1, 2)
        )
