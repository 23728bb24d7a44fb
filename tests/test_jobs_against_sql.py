"""Check each job against its reference SQL, where it has one, on typical, dirty and empty tables."""

from __future__ import annotations

import pytest

from citytide.jobs import discover_jobs
from citytide.operators.ordering import HOT_GROUP_SETTING
from citytide.plans.sql import sql_path
from tests.support import assert_matches_sql, settings, write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_path(job).exists()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

# Force the large-input code paths: slice hot groups, and disable partition coalescing and automatic broadcast joins.
# Implicit cross joins raise an error.
LARGE_INPUT_SETTINGS = {
    HOT_GROUP_SETTING: "3",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, city, name):
    assert_matches_sql(JOBS[name], JOBS[name](spark, city), city)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_tables_with_large_input_settings(spark, rough, name):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_matches_sql(JOBS[name], JOBS[name](spark, rough), rough)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(JOBS[name], JOBS[name](spark, empty), empty)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_have_same_schema_on_dirty_and_empty_tables(
    spark, rough, empty, name
):
    dirty_result = JOBS[name](spark, rough)
    empty_result = JOBS[name](spark, empty)
    assert dirty_result.dtypes == empty_result.dtypes
    assert len(empty_result.collect()) <= len(dirty_result.collect())
