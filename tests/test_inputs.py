"""Tests for reading tables from directories and catalogs, and for the shared scratch directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit, to_date

from citytide.jobs import discover_jobs
from citytide.plans.exports.arrivals import BoardOptions, arrival_board_export
from citytide.plans.exports.profile import zone_profile_export
from citytide.plans.exports.refresh import full_refresh
from citytide.plans.quality.inputs import input_table_check
from citytide.plans.steps.board import join_run_rows
from citytide.sources.schemas import EXPORT_INPUTS
from citytide.sources.tables import CatalogSchema, InputError, read_table, stream_table
from citytide.sources.workspace import (
    CHECKPOINT_SETTING,
    scratch_table,
    get_checkpoint_root,
    short_lived_scratch,
)
from citytide.streaming.arrivals import stream_arrival_ingest
from citytide.streaming.buses import stream_bus_trips
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def altered(spark, rough, tmp_path):
    """Return a factory that copies the export inputs with one table transformed, or omitted if given no transform."""

    def write_inputs(table: str, transform=None) -> str:
        for other_table in set(EXPORT_INPUTS) - {table}:
            shutil.copy(Path(rough, f"{other_table}.parquet"), tmp_path)
        if transform:
            transform(read_table(spark, rough, table)).write.parquet(
                str(tmp_path / f"{table}.parquet")
            )
        return str(tmp_path)

    return write_inputs


def test_catalog_and_file_inputs_give_same_results(spark, rough):
    input_table_check(spark, rough, schema="rough_town")
    assert {table.name for table in spark.catalog.listTables("rough_town")} == set(
        EXPORT_INPUTS
    )
    spark.sql(
        "CREATE VIEW rough_town.neighbourhoods AS SELECT 1 AS extra, * FROM rough_town.zone_dim"
    )
    location = CatalogSchema(
        "spark_catalog", "rough_town", {"zone_dim": "neighbourhoods"}
    )
    assert_matches_sql(zone_profile_export, zone_profile_export(spark, location), rough)


def test_jobs_accept_dataframes_as_inputs(spark, rough):
    batch_dfs = {
        table: read_table(spark, rough, table).withColumn("extra", lit(1))
        for table in EXPORT_INPUTS
    }
    assert_matches_sql(input_table_check, input_table_check(spark, batch_dfs), rough)
    streaming_dfs = {"bus_positions": stream_table(spark, rough, "bus_positions")}
    assert_matches_sql(stream_bus_trips, stream_bus_trips(spark, streaming_dfs), rough)
    with pytest.raises(InputError, match="table bus_positions is missing"):
        stream_bus_trips(spark, batch_dfs)


def test_reads_date_partitioned_table(spark, rough, tmp_path):
    arrivals_df = read_table(spark, rough, "subway_arrivals").withColumn(
        "day", to_date("event_at")
    )
    arrivals_df.write.partitionBy("day").parquet(
        str(tmp_path / "subway_arrivals.parquet")
    )
    board_df = arrival_board_export(
        spark, str(tmp_path), options=BoardOptions(date_column="day")
    )
    assert_matches_sql(arrival_board_export, board_df, rough)
    for job in (join_run_rows, stream_arrival_ingest):
        assert_matches_sql(job, job(spark, str(tmp_path)), rough)


@pytest.mark.parametrize("job", [input_table_check, full_refresh])
def test_error_names_missing_table(spark, altered, job):
    with pytest.raises(InputError, match="table zone_dim is missing"):
        job(spark, altered("zone_dim"))
    with pytest.raises(InputError, match="table zone_hourly is missing"):
        job(spark, CatalogSchema("spark_catalog", "nowhere"))


@pytest.mark.parametrize("job", [input_table_check, full_refresh])
def test_error_names_missing_column(spark, altered, job):
    with pytest.raises(InputError, match="table zone_dim has no column gu"):
        job(spark, altered("zone_dim", lambda df: df.drop("gu")))


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("zone_profile_export", "zone_hourly", "admin_dong_code"),
        ("boundary_geojson_export", "zone_boundaries", "boundary_wkt"),
        ("arrival_board_export", "subway_arrivals", "statn_nm"),
        ("stream_station_hourly_wait", "subway_arrivals", "barvl_dt_sec"),
    ],
)
def test_renamed_column_fails_job_and_preserves_existing_output(
    spark, rough, altered, tmp_path_factory, name, table, column
):
    job = discover_jobs()[name]
    out_dir = tmp_path_factory.mktemp("out")

    def read_output_files() -> dict:
        return {
            path: path.read_bytes() for path in out_dir.rglob("*") if path.is_file()
        }

    job(spark, rough, str(out_dir))
    before = read_output_files()
    with pytest.raises(InputError, match=f"table {table} has no column {column}"):
        job(
            spark,
            altered(table, lambda df: df.withColumnRenamed(column, "renamed")),
            str(out_dir),
        )
    assert before and read_output_files() == before


def test_rejects_schema_registered_to_another_directory(spark, rough, tables):
    for _ in range(2):
        input_table_check(spark, rough, schema="checked_twice")
    with pytest.raises(InputError, match="table zone_hourly is registered"):
        input_table_check(spark, tables(), schema="checked_twice")


def test_rejects_string_type_for_boolean_column(spark, altered):
    data_dir = altered(
        "subway_arrivals", lambda df: df.withColumn("is_last_train", lit("0"))
    )
    with pytest.raises(InputError, match="is_last_train .* is string, not boolean"):
        read_table(spark, data_dir, "subway_arrivals")


def test_casts_numeric_column_to_schema_type(spark, altered):
    data_dir = altered(
        "subway_arrivals", lambda df: df.withColumn("barvl_dt_sec", expr("1.9BD"))
    )
    assert set(
        collect_sorted(read_table(spark, data_dir, "subway_arrivals"), "barvl_dt_sec")
    ) == {(1,)}


def test_supports_paths_with_spaces_and_non_ascii_characters(spark, rough, tmp_path):
    data_dir = str(shutil.copytree(rough, tmp_path / "도시 자료"))
    assert_matches_sql(
        stream_bus_trips,
        stream_bus_trips(spark, data_dir, f"{data_dir}/결과 1"),
        data_dir,
    )
    assert_matches_sql(input_table_check, input_table_check(spark, data_dir), data_dir)


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(scratch_table(spark.range(1), "test").inputFiles()[0]).path
        )

    outer_file = write_scratch_file()
    with short_lived_scratch(spark):
        scoped_file = write_scratch_file()
    assert (
        outer_file.exists()
        and not scoped_file.exists()
        and write_scratch_file().exists()
    )


def test_cluster_requires_configured_checkpoint_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
