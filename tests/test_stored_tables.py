"""Stored tables stay consistent across reruns, crashes and out-of-order updates."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from citytide.plans.exports.arrivals import arrival_board_archive
from citytide.plans.exports.profile import zone_profile_export
from citytide.plans.quality.boundaries import boundary_validation
from citytide.plans.quality.hourly import hourly_validation
from citytide.plans.upkeep.hourly_table import (
    HourlyUpsertTable,
    hourly_revision_merge,
    zone_hourly_build,
)
from citytide.plans.upkeep.profile_history import (
    IncrementalProfile,
    profile_incremental_refresh,
    profile_trailing_week,
)
from citytide.sources import stored
from citytide.sources.stored import StoredTable
from citytide.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_fact,
    collect_sorted,
    crash_at_rename,
)


@pytest.mark.parametrize(
    "job",
    [
        arrival_board_archive,
        profile_trailing_week,
        zone_hourly_build,
        hourly_validation,
    ],
)
def test_rerun_is_idempotent(spark, rough, tmp_path, job):
    job(spark, rough, str(tmp_path))
    assert_matches_sql(job, job(spark, rough, str(tmp_path)), rough)


@pytest.mark.parametrize("job", [hourly_revision_merge, profile_incremental_refresh])
@pytest.mark.parametrize(
    "after", [False, True], ids=["before a step takes effect", "after it"]
)
def test_rerun_after_crash_produces_same_table(spark, rough, tmp_path, job, after):
    with crash_at_rename(at_rename=2, after=after), pytest.raises(SimulatedCrash):
        job(spark, rough, str(tmp_path))
    assert_matches_sql(job, job(spark, rough, str(tmp_path)), rough)


def test_upsert_handles_out_of_order_and_replayed_batches(spark, rough, tmp_path):
    table = HourlyUpsertTable(spark, str(tmp_path))
    table.start_from(read_table(spark, rough, "zone_hourly"))
    for batch_id in (2, 0, 2, 1, 0):
        table.apply(
            read_table(spark, rough, "zone_hourly_revisions").filter(
                col("revision_id") % 3 == batch_id
            )
        )
    assert_matches_sql(hourly_revision_merge, table.read(), rough)


def test_incremental_load_needs_only_new_facts_and_loads_each_interval_once(
    spark, tables, tmp_path
):
    for day, bus in [(13, 3), (14, 4), (13, 5)]:
        facts_df = read_table(
            spark,
            tables(zone_hourly=[make_fact("zone", at("00:00", day), bus=bus)]),
            "zone_hourly",
        )
        IncrementalProfile(spark, str(tmp_path)).add(
            facts_df, f"2026-07-{day}", at("00:00", day + 1)
        )
    with pytest.raises(ValueError, match="overlaps"):
        IncrementalProfile(spark, str(tmp_path)).add(
            facts_df, "2026-07-12", "2026-07-14"
        )
    assert collect_sorted(
        IncrementalProfile(spark, str(tmp_path)).read(), "bus", "bus_obs"
    ) == [(3.5, 2)]


def test_incremental_refresh_loads_newly_arrived_days(spark, tables, tmp_path):
    facts = []
    for day, time_of_day in [
        (12, "08:00"),
        (14, "08:00"),
        (14, "09:00"),
        (15, "08:00"),
    ]:
        facts.append(make_fact("zone", at(time_of_day, day), bus=day))
        data_dir = tables(zone_hourly=facts)
        profile_df = profile_incremental_refresh(spark, data_dir, str(tmp_path))
    assert_matches_sql(profile_incremental_refresh, profile_df, data_dir)


def test_hourly_build_preserves_other_hours_in_date_partition(spark, tables, tmp_path):
    for time_of_day, congestion in [("08:00", 3), ("09:00", 4), ("09:30", 5)]:
        hourly_df = zone_hourly_build(
            spark,
            tables(bus_positions=[(1, 1, at(time_of_day), None, None, congestion)]),
            str(tmp_path),
        )
    assert collect_sorted(hourly_df, "hour_at", "bus_congestion_avg") == [
        (at("08:00"), 3),
        (at("09:00"), 5),
    ]


def test_merge_rewrites_only_partitions_with_newer_revisions(spark, tables, tmp_path):
    def merge_and_list_paths(*revision_specs) -> set:
        revisions = [
            (
                revision_id,
                at("00:00", 20),
                *make_fact("zone", at("08:00", day), 4),
                False,
            )
            for revision_id, day in revision_specs
        ]
        facts = [make_fact("zone", at("08:00", day), 3) for day in (1, 2, 3)]
        hourly_revision_merge(
            spark,
            tables(zone_hourly=facts, zone_hourly_revisions=revisions),
            str(tmp_path),
        )
        return set(tmp_path.rglob("*"))

    initial_paths = merge_and_list_paths((5, 1), (6, 2))
    assert merge_and_list_paths((5, 1), (6, 2), (4, 2)) == initial_paths
    added_paths = merge_and_list_paths((5, 1), (6, 2), (7, 2)) - initial_paths
    assert [path.parent.name for path in added_paths if path.suffix == ".parquet"] == [
        "part=2026-07-02"
    ]


def test_commit_rewrites_only_affected_partitions_and_run_deletes_only_its_own_files(
    spark, tmp_path
):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), "id bigint, n bigint", col("id") % 2)

    open_table().append(0, spark.range(4).withColumn("n", lit(1).cast("bigint")))
    initial_files = set(tmp_path.rglob("*.parquet"))
    reopened_table = open_table()
    for batch_id in (1, 2, 2, 3, 4, 5):
        reopened_table.add_up(batch_id, spark.range(1).withColumn("n", lit(10)), ["id"])

    assert collect_sorted(open_table().read()) == [(0, 51), (1, 1), (2, 1), (3, 1)]
    files = set(tmp_path.rglob("*.parquet"))
    assert (
        initial_files <= files
        and [path.parent.name for path in files - initial_files] == ["part=0"] * 2
    )
    assert len(open_table().retired_folders()) == 2


def test_small_appends_are_compacted_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    table = StoredTable(spark, str(tmp_path), "id bigint", lit("one"))
    for batch_id in (0, 1, 2, 2, 3):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert (
        collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]
        and len(table.read().inputFiles()) == 2
    )


def test_profile_export_reads_hourly_build_output(spark, rough, tmp_path):
    zone_hourly_build(spark, rough, str(tmp_path))
    read_table(spark, rough, "zone_dim").write.parquet(
        str(tmp_path / "zone_dim.parquet")
    )
    profile_df = zone_profile_export(spark, str(tmp_path))
    assert not profile_df.isEmpty()
    assert_matches_sql(zone_profile_export, profile_df, str(tmp_path))


def test_every_fact_is_either_accepted_or_quarantined(spark, rough, tmp_path):
    hourly_validation(spark, rough, str(tmp_path))
    accepted = collect_sorted(spark.read.parquet(str(tmp_path / "hourly_accepted")))
    rejected = collect_sorted(spark.read.parquet(str(tmp_path / "hourly_quarantine")))
    assert accepted and rejected
    reconstructed = accepted + [
        row for *row, row_count, _ in rejected for _ in range(row_count)
    ]
    assert_same_rows(read_table(spark, rough, "zone_hourly"), reconstructed)


def test_range_checks_reject_nan_and_infinity_and_accept_boundary_values(spark, tables):
    values = [
        (3, 0, 0),
        (5, 1e308, 1),
        (float("nan"),) * 3,
        (float("inf"),) * 3,
        (float("-inf"),) * 3,
    ]
    data_dir = tables(
        zone_hourly=[
            make_fact("1234567890", at(f"0{hour}:00"), *row)
            for hour, row in enumerate(values)
        ]
    )
    assert (
        collect_sorted(hourly_validation(spark, data_dir), "reasons")
        == [("bus_range,subway_range,parking_range",)] * 3
    )


def test_every_boundary_is_either_accepted_or_quarantined_with_its_wkt(
    spark, rough, tmp_path
):
    statuses = [
        status
        for (status,) in collect_sorted(
            boundary_validation(spark, rough, str(tmp_path)), "status"
        )
    ]
    accepted = collect_sorted(spark.read.parquet(str(tmp_path / "boundaries_accepted")))
    rejected = collect_sorted(
        spark.read.parquet(str(tmp_path / "boundaries_quarantine"))
    )
    assert len(set(statuses)) == 10
    assert sorted(["ok"] * len(accepted) + [row[-1] for row in rejected]) == statuses
    assert_same_rows(
        read_table(spark, rough, "zone_boundaries"),
        accepted + [row[:-1] for row in rejected],
    )
