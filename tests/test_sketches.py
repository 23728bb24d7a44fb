"""Sketch-based estimates are within tolerance of the exact results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from citytide.plans.subway.sketches import (
    approx_feed_coverage,
    approx_wait_percentiles,
    combine_feed_summaries,
)
from tests.support import arrival, at, query_duckdb, collect_sorted, write_tables


@pytest.fixture(scope="module")
def varied(tmp_path_factory) -> str:
    """Write an arrival log whose name and ETA cardinalities far exceed sketch capacity."""
    rng = random.Random(12)

    def make_random_arrival():
        station = "하늬벌" if rng.random() < 1 / 3 else f"역{rng.randrange(3000)}"
        service = f"행{rng.randrange(10**6)}"
        eta = int(rng.paretovariate(2) * 1000)
        return arrival(
            "r",
            at("08:00", rng.randint(1, 3)),
            station,
            rng.choice(["1001", "1002"]),
            service,
            eta=eta,
        )

    return write_tables(
        tmp_path_factory.mktemp("varied"),
        subway_arrivals=[make_random_arrival() for _ in range(90_000)],
    )


@pytest.fixture(params=["city", "rough", "varied"])
def log(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, log):
    waits_sql = """
        SELECT statn_nm, list(barvl_dt_sec) FROM subway_arrivals
        WHERE statn_nm IS NOT NULL AND barvl_dt_sec > 0 GROUP BY ROLLUP (statn_nm)
    """
    waits_by_station = {
        station: np.array(values)
        for station, values in query_duckdb(log, waits_sql).fetchall()
    }
    rows = collect_sorted(approx_wait_percentiles(spark, log))
    assert {row[0]: row[1] for row in rows} == {
        station: len(values) for station, values in waits_by_station.items()
    }
    for station, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in waits_by_station[station]
            assert (waits_by_station[station] <= estimate).sum() >= (
                quantile - 0.001
            ) * n - 1
            assert (waits_by_station[station] < estimate).sum() <= (
                quantile + 0.001
            ) * n + 1


def test_distinct_counts_are_estimated_from_compact_stored_sketches(
    spark, log, tmp_path
):
    exact_counts_sql = """
        SELECT subway_id, day, count(*), count(DISTINCT statn_nm),
               count(DISTINCT (statn_nm, train_line_nm)) FILTER (train_line_nm IS NOT NULL)
        FROM (SELECT *, event_at::DATE AS day FROM subway_arrivals)
        WHERE subway_id IS NOT NULL AND day IS NOT NULL AND statn_nm IS NOT NULL GROUP BY CUBE (subway_id, day)
    """
    estimates = collect_sorted(approx_feed_coverage(spark, log, str(tmp_path)))
    assert {row[:3]: row[3:] for row in estimates} == {
        row[:3]: pytest.approx(row[3:], rel=0.03, abs=1)
        for row in query_duckdb(log, exact_counts_sql).fetchall()
    }
    summaries_df = spark.read.parquet(str(tmp_path / "feed_summaries"))
    assert collect_sorted(combine_feed_summaries(summaries_df)) == estimates
    assert (
        max(
            len(sketch)
            for row in collect_sorted(summaries_df, "stations", "services")
            for sketch in row
        )
        < 17_000
    )
