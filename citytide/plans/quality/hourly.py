"""Validity and completeness checks for the hourly fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, to_date, when

from citytide.operators.profiles import (
    unpivot_metrics,
    compute_date_coverage,
    select_valid_facts,
    per_metric_exprs,
)
from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder, scratch_table

# Maps each rule name to the condition that flags a violation. Spark sorts NaN above infinity.
RULES = {
    "no_code": "admin_dong_code IS NULL",
    "bad_code": r"admin_dong_code NOT RLIKE r'\A[0-9]{10}\z'",
    "no_time": "hour_at IS NULL",
    "off_hour": "minute(hour_at) != 0 OR extract(SECOND FROM hour_at) != 0",
    "no_metric": "coalesce(bus_congestion_avg, subway_wait_avg_s, parking_occupancy_avg) IS NULL",
    "bus_range": "bus_congestion_avg NOT BETWEEN 3 AND 5",
    "subway_range": "subway_wait_avg_s < 0 OR subway_wait_avg_s >= double('Infinity')",
    "parking_range": "parking_occupancy_avg NOT BETWEEN 0 AND 1",
    "repeated_key": "rows_with_key > 1",
}


def hourly_validation(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Split the facts into the ``hourly_accepted`` and ``hourly_quarantine`` tables, and return the quarantine table.

    It holds each distinct rejected row once, with its number of ``copies`` and the rules it violates.
    """
    hourly = read_table(spark, location, "zone_hourly")
    folder = resolve_output_folder(spark, out_dir, "validation")
    key_cols = ["admin_dong_code", "hour_at"]
    # Duplicate keys are usually few enough for a broadcast join, which avoids shuffling the full fact table.
    key_counts = (
        hourly.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("rows_with_key"))
    )
    duplicate_keys = scratch_table(
        key_counts.filter(RULES["repeated_key"]), "repeated-keys"
    )
    reasons = concat_ws(
        ",", *[when(expr(condition), name) for name, condition in RULES.items()]
    )
    validated = hourly.join(duplicate_keys, key_cols, "left").select(
        *hourly.columns, reasons.alias("reasons")
    )

    write_table(
        validated.filter("reasons = ''").drop("reasons"), f"{folder}/hourly_accepted"
    )
    rejected = (
        validated.filter("reasons != ''")
        .groupBy(*validated.columns)
        .agg(count("*").alias("copies"))
    )
    return write_table(
        rejected.select(*hourly.columns, "copies", "reasons"),
        f"{folder}/hourly_quarantine",
    )


def zone_observation_coverage(spark: SparkSession, location: Location) -> DataFrame:
    """Report observation, hour and day counts, coverage ratio and longest gap for each zone and metric.

    A date's observed hours are encoded as a 24-bit mask, so each task shuffles only one row per zone and date.
    """
    hourly = read_table(spark, location, "zone_hourly")
    daily = select_valid_facts(hourly).groupBy("code", to_date("hour_at").alias("day"))
    daily = daily.agg(
        *per_metric_exprs(
            "count({m}) AS {m}_obs",
            "bit_or(IF({m} IS NULL, NULL, shiftleft(1, hour_of_day))) AS {m}_hours",
        )
    )
    daily_metrics = unpivot_metrics(
        daily, ["code", "day"], observations="{m}_obs", hours="{m}_hours"
    ).selectExpr(
        "*",
        "24L * unix_date(day) + bit_count((hours & -hours) - 1) AS first_hour",
        "24L * unix_date(day) + length(bin(hours)) - 1 AS last_hour",
        "array_max(transform(regexp_extract_all(bin(hours), '1(0*)(?=1)'), gap -> length(gap))) AS inner_gap",
    )
    prior_days_window = (
        Window.partitionBy("code", "metric")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_metrics = daily_metrics.withColumn(
        "leading_gap",
        col("first_hour") - F.max("last_hour").over(prior_days_window) - 1,
    )
    summary = daily_metrics.groupBy("code", "metric").agg(
        F.sum("observations").alias("observations"),
        expr("coalesce(sum(bit_count(hours)), 0) AS hours_seen"),
        count("hours").alias("days_seen"),
        expr("min(day) FILTER (WHERE observations > 0) AS first_date"),
        expr("max(day) FILTER (WHERE observations > 0) AS last_date"),
        expr("max(greatest(inner_gap, leading_gap)) AS longest_gap_hours"),
    )
    coverage = col("hours_seen") / (
        24 * compute_date_coverage(hourly).select("days").scalar()
    )
    return summary.select(
        *summary.columns[:-1], coverage.alias("coverage"), "longest_gap_hours"
    )
