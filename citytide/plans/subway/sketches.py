"""Approximate aggregations using bounded-size sketches that are built per task and merged losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# A HyperLogLog sketch has 2**14 registers: 16 KB at most, for a standard error of 0.8%.
SKETCH_BITS = 14


def approx_wait_percentiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate p50, p90 and p99 predicted waits per station, plus an overall row with a null station."""
    waits = read_table(spark, location, "subway_arrivals").filter(
        "statn_nm IS NOT NULL AND barvl_dt_sec > 0"
    )
    station_stats = waits.rollup("statn_nm").agg(
        count("*").alias("predictions"),
        percentile_approx("barvl_dt_sec", [0.5, 0.9, 0.99], RANK_ACCURACY).alias(
            "found"
        ),
    )
    return station_stats.selectExpr(
        "statn_nm AS station",
        "predictions",
        "found[0] AS p50_s",
        "found[1] AS p90_s",
        "found[2] AS p99_s",
    )


def build_daily_feed_summaries(arrivals: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of stations and (station, service) pairs per line and date."""
    valid_arrivals = arrivals.dropna(subset=["subway_id", "event_at", "statn_nm"])
    # Hashing reduces a pair to a single value and ensures empty names are counted, which a sketch would otherwise skip.
    service_hash = when(
        col("train_line_nm").isNotNull(), xxhash64("statn_nm", "train_line_nm")
    )
    return valid_arrivals.groupBy(
        "subway_id", to_date("event_at").alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("statn_nm"), SKETCH_BITS).alias("stations"),
        hll_sketch_agg(service_hash, SKETCH_BITS).alias("services"),
    )


def combine_feed_summaries(summaries: DataFrame) -> DataFrame:
    """Merge sketches into estimates per line and date, per line, per date and overall, without rescanning the log."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("stations", "services")
    ]
    return summaries.cube("subway_id", "event_date").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def approx_feed_coverage(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Write the ``feed_summaries`` table and use it to estimate distinct station and service counts."""
    summaries = build_daily_feed_summaries(
        read_table(spark, location, "subway_arrivals")
    )
    return combine_feed_summaries(
        write_table(
            summaries,
            f"{resolve_output_folder(spark, out_dir, 'tables')}/feed_summaries",
        )
    )
