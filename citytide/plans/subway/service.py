"""Subway service metrics: wait times, headways and last train times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    hour,
    lit,
    to_date,
    when,
)

from citytide.functions.times import SECOND
from citytide.operators.ordering import with_previous
from citytide.operators.percentiles import exact_percentiles
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

DIRECTION_KEYS = ("subway_id", "updn_line")
PLATFORM_KEYS = ("station", *DIRECTION_KEYS)

# A reading is a snapshot of one platform's board at one timestamp.
READING_KEYS = ("event_at", *PLATFORM_KEYS)

# Trains before this time of day belong to the previous service day.
SERVICE_DAY_START = timedelta(hours=4)


def _load_valid_arrivals(spark: SparkSession, location: Location) -> DataFrame:
    arrivals = read_table(spark, location, "subway_arrivals").withColumnRenamed(
        "statn_nm", "station"
    )
    return arrivals.filter("station IS NOT NULL AND event_at IS NOT NULL")


def station_wait_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Compute next-train wait statistics per platform and hour of day. Zero countdowns are treated as missing."""
    countdowns = _load_valid_arrivals(spark, location).filter("barvl_dt_sec > 0")
    waits = countdowns.groupBy(*READING_KEYS).agg(F.min("barvl_dt_sec").alias("wait_s"))
    return waits.groupBy(*PLATFORM_KEYS, hour("event_at").alias("hour_of_day")).agg(
        count("*").alias("readings"),
        count_distinct(to_date("event_at")).alias("days_seen"),
        avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
    )


def train_headways(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the mean, median and standard deviation of headways per line, direction and hour of day.

    A headway is the time between consecutive trains in a reading. Headways are whole seconds, so the exact median is
    computed from their histogram.
    """
    countdowns = (
        _load_valid_arrivals(spark, location)
        .filter("barvl_dt_sec > 0")
        .select(*READING_KEYS, "barvl_dt_sec")
    )
    trains = with_previous(
        countdowns.distinct(), READING_KEYS, "barvl_dt_sec", sized_by=countdowns
    )
    headways = trains.filter("previous IS NOT NULL").selectExpr(
        *DIRECTION_KEYS,
        "hour(event_at) AS hour_of_day",
        "double(barvl_dt_sec - previous.barvl_dt_sec) AS seconds",
    )
    histogram = checkpoint(
        headways.groupBy(*headways.columns).agg(count("*").alias("copies"))
    )

    keys = [*DIRECTION_KEYS, "hour_of_day"]
    # Decimal sums are exact, which avoids catastrophic cancellation in the variance.
    moments = [
        F.sum("copies").alias("headways"),
        expr("sum(CAST(seconds AS decimal(10)) * copies) AS total_s"),
        expr(
            "sum(CAST(bigint(seconds) * bigint(seconds) AS decimal(19)) * CAST(copies AS decimal(18))) AS squares"
        ),
    ]
    stats = exact_percentiles(
        histogram, keys, "seconds", {"median_s": 0.5}, *moments, weight="copies"
    )
    variance = "try_divide(double(squares * headways - total_s * total_s) / headways, headways - 1)"
    return stats.selectExpr(
        *keys,
        "headways",
        "double(total_s) / headways AS mean_s",
        "median_s",
        f"sqrt({variance}) AS spread_s",
    )


def last_train_times(spark: SparkSession, location: Location) -> DataFrame:
    """Return the last train's expected arrival time per service date and platform, based on its latest report."""
    reports = _load_valid_arrivals(spark, location).filter("is_last_train")
    service_date = to_date(col("event_at") - lit(SERVICE_DAY_START)).alias(
        "service_date"
    )
    latest_reports = reports.groupBy(service_date, *PLATFORM_KEYS).agg(
        count("*").alias("reports"),
        expr("max((event_at, barvl_dt_sec, terminal_statn_nm)) AS final"),
    )
    reported_at = col("final.event_at")
    seconds = col("final.barvl_dt_sec")
    return latest_reports.select(
        "service_date",
        *PLATFORM_KEYS,
        "reports",
        reported_at.alias("reported_at"),
        when(seconds > 0, reported_at + lit(SECOND) * seconds).alias("expected_at"),
        expr("coalesce(final.terminal_statn_nm, '') AS dest"),
    )
