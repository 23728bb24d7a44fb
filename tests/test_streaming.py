"""Streaming jobs produce the same tables regardless of micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

import random
import threading
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citytide.operators.ordering import HOT_GROUP_SETTING
from citytide.session import SETTINGS
from citytide.sources.stored import StoredTable, read_stored_table
from citytide.streaming.arrivals import (
    stream_arrival_ingest,
    stream_latest_station_board,
    stream_station_hourly_wait,
)
from citytide.streaming.buses import stream_bus_trips, stream_route_crowding
from citytide.streaming.hourly import stream_hourly_vs_typical, stream_zone_profile
from citytide.streaming.parking import stream_parking_alerts
from citytide.streaming.runner import TriggerOptions
from tests import rough_town
from tests.support import (
    arrival,
    make_arrow_table,
    assert_matches_sql,
    at,
    physical_plan,
    collect_sorted,
    settings,
    crash_at_rename,
)

# Maps each job to its source table and the index of its event-time column.
FEEDS = {
    stream_zone_profile: ("zone_hourly", 1),
    stream_hourly_vs_typical: ("zone_hourly", 1),
    stream_arrival_ingest: ("subway_arrivals", 1),
    stream_latest_station_board: ("subway_arrivals", 1),
    stream_station_hourly_wait: ("subway_arrivals", 1),
    stream_route_crowding: ("bus_positions", 2),
    stream_bus_trips: ("bus_positions", 2),
    stream_parking_alerts: ("parking_readings", 1),
}
ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


def append_file(data_dir: Path, table_name: str, rows) -> None:
    """Atomically add one Parquet file to a source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", FEEDS)
def test_output_matches_sql_despite_late_data_and_crashes(spark, tmp_path, job):
    dataset, (table_name, time_index) = rough_town.generate_tables(seed=11), FEEDS[job]
    append_file(tmp_path, "zone_dim", dataset["zone_dim"])
    late_rows = dataset[table_name][:60]
    sorted_rows = sorted(
        dataset[table_name][60:], key=lambda row: row[time_index] or datetime.max
    )
    chunk_size = len(sorted_rows) // 3
    for rows in (
        sorted_rows[:chunk_size],
        sorted_rows[2 * chunk_size :: 2],
        late_rows,
        [],
        sorted_rows[chunk_size : 2 * chunk_size],
    ):
        append_file(tmp_path, table_name, rows)

    def run_job():
        return job(spark, str(tmp_path), str(tmp_path / "out"), ONE_FILE_PER_BATCH)

    for after in (False, True):
        with crash_at_rename(at_rename=2, after=after), pytest.raises(
            StreamingQueryException
        ):
            run_job()
    run_job()
    append_file(tmp_path, table_name, sorted_rows[2 * chunk_size + 1 :: 2])
    assert_matches_sql(job, run_job(), str(tmp_path))


def test_profile_stream_resumes_with_cluster_state_store_provider(spark, tmp_path):
    dataset = rough_town.generate_tables(seed=12)
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    append_file(tmp_path, "zone_dim", dataset["zone_dim"])
    with settings(spark, {provider_key: SETTINGS[provider_key]}):
        for offset in (0, 1):
            append_file(tmp_path, "zone_hourly", dataset["zone_hourly"][offset::2])
            profile_df = stream_zone_profile(spark, str(tmp_path), str(tmp_path))
    assert_matches_sql(stream_zone_profile, profile_df, str(tmp_path))


def test_incomplete_arrivals_are_quarantined_once_with_their_reasons(spark, tmp_path):
    rows = [
        arrival(None, None),
        arrival("r", at("08:00"), None),
        arrival("", at("08:00")),
    ]
    append_file(tmp_path, "subway_arrivals", rows)
    with crash_at_rename(at_rename=2, after=False), pytest.raises(
        StreamingQueryException
    ):
        stream_arrival_ingest(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted(
        stream_arrival_ingest(spark, str(tmp_path), str(tmp_path)), "dag_run_id"
    ) == [("",)]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/arrival_log/quarantine"), "reasons"
    ) == [
        ("no_run,no_time",),
        ("no_station",),
    ]


def test_write_task_size_is_bounded_for_large_batch_with_many_duplicates(
    spark, tmp_path
):
    rows = [arrival("r", at("08:00"), f"station {n % 3}", eta=n) for n in range(1500)]
    append_file(tmp_path, "subway_arrivals", rows[:1400] + rows[:1] * 300)
    append_file(
        tmp_path, "subway_arrivals", rows[1300:] + rows[:1] * 300 + rows[-1:] * 300
    )
    with settings(spark, {HOT_GROUP_SETTING: "100"}):
        arrivals_df = stream_arrival_ingest(
            spark, str(tmp_path), str(tmp_path), ONE_FILE_PER_BATCH
        )
    assert collect_sorted(arrivals_df, "barvl_dt_sec") == [(n,) for n in range(1500)]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("arrival_log/table/*/*/*.parquet")
        )
        < 200
    )


def test_ingest_reads_small_splits_and_deduplicates_without_aggregation(
    spark, tmp_path, monkeypatch
):
    original_append = StoredTable.append
    partition_counts = []
    plans = []

    def spy_append(table, batch_id, df):
        partition_counts.append(df.rdd.getNumPartitions())
        plans.append(physical_plan(df))
        original_append(table, batch_id, df)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    # Use random message payloads so that compression does not shrink the files.
    rng = random.Random(5)
    for _ in range(4):
        append_file(
            tmp_path,
            "subway_arrivals",
            [arrival("r", at("08:00"), msg=rng.randbytes(2**20 + 2**18).hex())],
        )
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "64m",
        },
    ):
        assert stream_arrival_ingest(spark, str(tmp_path), str(tmp_path)).count() == 4
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert partition_counts[0] == 4 and "Aggregate" not in plans[1]


def test_deduplication_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    rows = [
        arrival("r", at("08:00"), msg=msg, dest=dest)
        for msg in (None, "", " ")
        for dest in (None, "")
    ]
    append_file(tmp_path, "subway_arrivals", rows[:4] * 2)
    append_file(tmp_path, "subway_arrivals", rows[2:] * 2 + [arrival(None, None, None)])
    assert (
        collect_sorted(
            stream_arrival_ingest(
                spark, str(tmp_path), str(tmp_path), ONE_FILE_PER_BATCH
            )
        )
        == rows
    )


def test_board_restores_all_rows_when_earlier_run_becomes_latest(spark, tmp_path):
    snapshots = []
    for run_id, time_of_day, eta in [
        ("a", "08:00", 1),
        ("b", "08:10", 2),
        ("a", "08:05", 3),
        ("a", "08:20", 4),
    ]:
        append_file(
            tmp_path, "subway_arrivals", [arrival(run_id, at(time_of_day), eta=eta)]
        )
        snapshots.append(
            collect_sorted(
                stream_latest_station_board(spark, str(tmp_path), str(tmp_path)),
                "eta_s",
            )
        )
    assert snapshots == [[(1,)], [(2,)], [(2,)], [(1,), (3,), (4,)]]


def test_late_position_merges_two_trips_across_midnight(spark, tmp_path):
    append_file(
        tmp_path,
        "bus_positions",
        [(1, 1, at("23:51", 12), None, None, 3), (1, 1, at("00:11"), None, None, 0)],
    )
    assert stream_bus_trips(spark, str(tmp_path), str(tmp_path)).count() == 2
    append_file(tmp_path, "bus_positions", [(1, 1, at("00:01"), None, None, 5)])
    merged_df = stream_bus_trips(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted(merged_df) == [(1, at("23:51", 12), at("00:11"), 3, 4, 5)]


def test_late_readings_update_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*readings):
        append_file(
            tmp_path,
            "parking_readings",
            [(1, at("12:00", day), occupied, 100) for day, occupied in readings],
        )
        alerts_df = stream_parking_alerts(spark, str(tmp_path), str(tmp_path))
        return [
            (event_at.day, state)
            for event_at, state in collect_sorted(alerts_df, "event_at", "new_state")
        ]

    assert ingest_and_get_alerts((2, 90), (3, 80), (4, 95)) == [
        (2, "full"),
        (3, "open"),
        (4, "full"),
    ]
    assert ingest_and_get_alerts((5, 99), (6, 81)) == [
        (2, "full"),
        (3, "open"),
        (4, "full"),
    ]
    assert ingest_and_get_alerts((3, 85)) == [(2, "full")]
    assert ingest_and_get_alerts((1, 100), (7, 0)) == [(1, "full"), (7, "open")]


def get_written_partitions(table_dir: Path, run_job) -> set[str]:
    """Call `run_job` and return the partitions it wrote to the stored table."""
    existing_paths = set(table_dir.glob("step-*/part=*"))
    run_job()
    return {
        path.name.removeprefix("part=")
        for path in set(table_dir.glob("step-*/part=*")) - existing_paths
    }


def test_late_position_rewrites_only_its_own_date_and_bucket(spark, tmp_path):
    append_file(
        tmp_path,
        "bus_positions",
        [(n % 8, 1, at("12:00", 1 + n // 8), None, None, 3) for n in range(32)],
    )
    stream_bus_trips(spark, str(tmp_path), str(tmp_path))
    append_file(tmp_path, "bus_positions", [(1, 1, at("12:05", 2), None, None, 3)])
    (partition,) = get_written_partitions(
        tmp_path / "bus_trips/table",
        lambda: stream_bus_trips(spark, *[str(tmp_path)] * 2),
    )
    assert partition.startswith("2026-07-02_2026-07-02_")


def test_late_reading_rewrites_only_same_and_next_date_in_its_bucket(spark, tmp_path):
    readings = [
        (lot_id, at("12:00", day), 100 * (day % 2), 100)
        for lot_id in range(8)
        for day in range(1, 6)
    ]
    append_file(tmp_path, "parking_readings", readings)
    stream_parking_alerts(spark, str(tmp_path), str(tmp_path))
    append_file(tmp_path, "parking_readings", [(1, at("13:00", 2), 100, 100)])
    table_dir = tmp_path / "parking_alerts/table"
    written_partitions = get_written_partitions(
        table_dir, lambda: stream_parking_alerts(spark, *[str(tmp_path)] * 2)
    )
    dates, buckets = map(
        set, zip(*(partition.split("_") for partition in written_partitions))
    )
    assert dates <= {"2026-07-02", "2026-07-03"} and len(buckets) == 1
    assert_matches_sql(
        stream_parking_alerts, read_stored_table(spark, str(table_dir)), str(tmp_path)
    )


def test_arrivals_are_partitioned_by_date_and_stale_run_does_not_rewrite_board(
    spark, tmp_path
):
    def run_job():
        stream_latest_station_board(
            spark, str(tmp_path), str(tmp_path), ONE_FILE_PER_BATCH
        )

    for minute in range(3):
        append_file(
            tmp_path, "subway_arrivals", [arrival(f"run {minute}", at(f"08:0{minute}"))]
        )
    run_job()
    append_file(tmp_path, "subway_arrivals", [arrival("run 0", at("08:01"))])
    assert get_written_partitions(tmp_path / "station_boards/table", run_job) == set()
    assert {path.name for path in tmp_path.glob("station_boards/rows/*/part=*")} == {
        "part=2026-07-13"
    }


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    def wait_for_predictions(expected_count: int) -> None:
        deadline = time.monotonic() + 60
        table_dir = tmp_path / "station_hourly_wait" / "table"
        while time.monotonic() < deadline:
            if (table_dir / "_current.json").exists() and read_stored_table(
                spark, str(table_dir)
            ).first().predictions == expected_count:
                return
            time.sleep(0.1)
        raise AssertionError(f"the table never showed {expected_count} predictions")

    append_file(tmp_path, "subway_arrivals", [arrival("r", at("08:00"))])
    job_args = (
        spark,
        str(tmp_path),
        str(tmp_path),
        TriggerOptions(every="100 milliseconds"),
    )
    stream_thread = threading.Thread(target=stream_station_hourly_wait, args=job_args)
    stream_thread.start()
    try:
        wait_for_predictions(1)
        append_file(tmp_path, "subway_arrivals", [arrival("r", at("08:59"))])
        wait_for_predictions(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
