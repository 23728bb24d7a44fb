"""Typical-day profile variants: day types, district rollups, percentile bands, peak windows and top zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    weekday,
)

from citytide.functions.numbers import METRIC_PLACES
from citytide.operators.percentiles import exact_percentiles
from citytide.operators.profiles import (
    SLOT_KEYS,
    unpivot_metrics,
    select_valid_facts,
    unpivot_metric_values,
    per_metric_exprs,
    compute_rounded_means_long,
    totals,
)
from citytide.operators.zones import with_district, with_zone_names
from citytide.sources.tables import Location, read_table


def profile_by_day_type(spark: SparkSession, location: Location) -> DataFrame:
    """Compute weekday and weekend means per slot, which the published profile pools. Holidays are not special-cased."""
    facts = select_valid_facts(read_table(spark, location, "zone_hourly")).withColumn(
        "weekend", weekday("hour_at") >= 5
    )
    aggregates = {
        "weekday_mean": "avg({m}) FILTER (WHERE NOT weekend)",
        "weekend_mean": "avg({m}) FILTER (WHERE weekend)",
        "weekday_obs": "count({m}) FILTER (WHERE NOT weekend)",
        "weekend_obs": "count({m}) FILTER (WHERE weekend)",
    }
    slots = facts.groupBy(*SLOT_KEYS).agg(
        *per_metric_exprs(
            *[f"{sql} AS {{m}}_{name}" for name, sql in aggregates.items()]
        )
    )
    unpivoted = unpivot_metrics(
        slots, SLOT_KEYS, **{name: f"{{m}}_{name}" for name in aggregates}
    )
    return unpivoted.filter("weekday_obs + weekend_obs > 0").select(
        "code", "metric", "hour_of_day", *aggregates
    )


def district_hour_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each metric's mean per district and overall, both by hour of day and for the whole day.

    Facts are pre-aggregated per slot, so the district join and the four grouping sets see at most 24 slots per zone.
    """
    slot_totals = (
        select_valid_facts(read_table(spark, location, "zone_hourly"))
        .groupBy(*SLOT_KEYS)
        .agg(*totals())
    )
    enriched = with_district(slot_totals, read_table(spark, location, "zone_dim"))
    unpivoted = unpivot_metrics(
        enriched, [*SLOT_KEYS, "district"], total="{m}_sum", n="{m}_obs"
    ).filter("n > 0")
    # Order matters: each grain's index must equal its grouping ID.
    grains = {
        "district_hour": ["metric", "district", "hour_of_day"],
        "district": ["metric", "district"],
        "all_hour": ["metric", "hour_of_day"],
        "all": ["metric"],
    }
    rollup = unpivoted.groupingSets(
        list(grains.values()), *grains["district_hour"]
    ).agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        expr("sum(total) / sum(n) AS mean_value"),
        F.sum("n").alias("observations"),
        count_distinct("code").alias("zones"),
    )
    return rollup.select(
        "grain",
        "metric",
        "district",
        "hour_of_day",
        "mean_value",
        "observations",
        "zones",
    )


def profile_percentile_bands(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the exact p10, p50 and p90 of each slot to show day-to-day variability."""
    values = unpivot_metric_values(
        select_valid_facts(read_table(spark, location, "zone_hourly")), SLOT_KEYS
    )
    keys = ["code", "metric", "hour_of_day"]
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    bands = exact_percentiles(
        values, keys, "metric_value", percentiles, count("*").alias("observations")
    )
    return bands.select(*keys, "observations", *percentiles)


def zone_peak_window(
    spark: SparkSession, location: Location, window_hours: int = 3
) -> DataFrame:
    """Find the peak hour, lowest hour and peak window per zone and metric. The window may wrap around midnight.

    Means are compared at their published precision, and ties go to the earlier hour.
    """
    slot_means = compute_rounded_means_long(
        select_valid_facts(read_table(spark, location, "zone_hourly"))
    )
    profiles = slot_means.groupBy("code", "metric").agg(
        expr("collect_list(struct(hour_of_day AS hour, mean_value AS level)) AS hours")
    )
    # Sum each window in whole thousandths so that floating-point error cannot break ties.
    scale = 10**METRIC_PLACES
    window_sum_sql = " + ".join(
        f"rint(day[(h.hour + {offset}) % 24] * {scale})"
        for offset in range(window_hours)
    )
    windows_sql = f"transform(hours, h -> struct({window_sum_sql} AS total, -h.hour AS earliness))"
    extremes = profiles.withColumn("day", map_from_entries("hours")).selectExpr(
        "code",
        "metric",
        "size(hours) AS filled_hours",
        "array_max(transform(hours, h -> struct(h.level AS level, -h.hour AS earliness))) AS peak",
        "array_min(transform(hours, h -> struct(h.level AS level, h.hour AS hour))) AS low",
        f"array_max(filter({windows_sql}, stretch -> stretch.total IS NOT NULL)) AS busiest",
    )
    return extremes.selectExpr(
        "code",
        "metric",
        "filled_hours",
        "-peak.earliness AS peak_hour",
        "peak.level AS peak_level",
        "low.hour AS low_hour",
        "low.level AS low_level",
        "-busiest.earliness AS window_start",
        f"busiest.total / {scale * window_hours} AS window_level",
    )


def busiest_zones_by_hour(
    spark: SparkSession, location: Location, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` zones by published mean for each metric and hour of day, with their names.

    Spark applies the rank limit within each task before the shuffle, so only each task's top rows are shuffled.
    """
    slot_means = compute_rounded_means_long(
        select_valid_facts(read_table(spark, location, "zone_hourly"))
    )
    rank_window = Window.partitionBy("metric", "hour_of_day").orderBy(
        desc("mean_value"), "code"
    )
    top_zones = slot_means.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    enriched = with_zone_names(top_zones, read_table(spark, location, "zone_dim"))
    return enriched.select(
        "metric",
        "hour_of_day",
        "place",
        "code",
        "name",
        "gu",
        "mean_value",
        "observations",
    )
