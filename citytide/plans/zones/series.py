"""Hourly time series analyses of each zone's metrics.

All jobs first aggregate to one row per zone and clock hour, so window sizes scale with the time range rather than
with the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnan,
    lead,
    row_number,
    var_pop,
    var_samp,
)

from citytide.functions.times import HOUR, period_start
from citytide.operators.profiles import (
    compute_hourly_means,
    select_valid_facts,
    unpivot_metric_values,
)
from citytide.sources.tables import Location, read_table


def hourly_gap_fill(
    spark: SparkSession, location: Location, max_gap_hours: int = 3
) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in each hourly series by linear interpolation and flag the filled rows."""
    hourly_means = compute_hourly_means(
        select_valid_facts(read_table(spark, location, "zone_hourly"))
    )
    series_window = Window.partitionBy("code", "metric").orderBy("clock_hour")
    deltas = unpivot_metric_values(hourly_means, ["code", "clock_hour"]).withColumns(
        {
            "span": lead("clock_hour").over(series_window) - col("clock_hour"),
            "rise": lead("metric_value").over(series_window) - col("metric_value"),
        }
    )
    exploded = deltas.withColumn(
        "ahead",
        expr(f"explode(sequence(0L, IF(span <= {max_gap_hours + 1}, span - 1, 0L)))"),
    )
    return exploded.select(
        "code",
        "metric",
        period_start(expr("clock_hour + ahead"), HOUR).alias("hour_at"),
        expr(
            "IF(ahead = 0, metric_value, metric_value + rise * ahead / span) AS metric_value"
        ),
        expr("ahead > 0 AS is_filled"),
    )


def hourly_anomalies(
    spark: SparkSession,
    location: Location,
    z_threshold: float = 3.0,
    min_peers: int = 7,
    min_stddev: float = 0.0001,
) -> DataFrame:
    """Return the zone-hours whose absolute leave-one-out z-score exceeds ``z_threshold``.

    The baseline is the same zone and hour of day on all other dates, computed by subtracting the value from the
    slot's totals. That would lose precision for a spike that accounts for most of the variance. A slot can have only
    one such spike, so its baseline is computed directly from the remaining values.
    """
    hourly_means = compute_hourly_means(
        select_valid_facts(read_table(spark, location, "zone_hourly"))
    )
    slot_window = Window.partitionBy("code", "metric", "hour_of_day")
    value = col("metric_value")
    non_spike = expr("IF(is_spike, NULL, metric_value)")
    slot_stats = {"dates": count(value), "mean": avg(value), "var": var_pop(value)}
    scored = (
        unpivot_metric_values(
            hourly_means, ["code", "clock_hour", "clock_hour % 24 AS hour_of_day"]
        )
        .withColumns(
            {name: stat.over(slot_window) for name, stat in slot_stats.items()}
        )
        .filter(col("dates") > max(min_peers, 2))
        .selectExpr(
            "*",
            "dates - 1 AS peers",
            "mean - (metric_value - mean) / peers AS typical",
            "(var - pow(metric_value - mean, 2) / peers) * dates AS peer_squares",
            "peer_squares < var * dates / 4 AS is_spike",
        )
        .withColumns(
            {
                "calm_mean": avg(non_spike).over(slot_window),
                "calm_var": var_samp(non_spike).over(slot_window),
            }
        )
        .withColumn("typical", expr("IF(is_spike, calm_mean, typical)"))
        .withColumn(
            "spread", expr("sqrt(IF(is_spike, calm_var, peer_squares / (peers - 1)))")
        )
        .withColumn("score", expr("try_divide(metric_value - typical, spread)"))
    )
    anomalies = scored.filter(
        (col("spread") > min_stddev) & (F.abs("score") > z_threshold) & ~isnan("score")
    )
    hour_at = period_start("clock_hour", HOUR).alias("hour_at")
    return anomalies.select(
        "code", "metric", hour_at, "metric_value", "peers", "typical", "spread", "score"
    )


def parking_full_episodes(
    spark: SparkSession, location: Location, min_occupancy: float = 0.9
) -> DataFrame:
    """Find runs of consecutive hours in which a zone's parking occupancy is at least ``min_occupancy``."""
    facts = select_valid_facts(read_table(spark, location, "zone_hourly")).filter(
        "parking IS NOT NULL"
    )
    high_occupancy = compute_hourly_means(facts).filter(
        (col("parking") >= min_occupancy) & ~isnan("parking")
    )
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive hours.
    episode_id = col("clock_hour") - row_number().over(
        Window.partitionBy("code").orderBy("clock_hour")
    )
    episodes = high_occupancy.withColumn("episode", episode_id).groupBy(
        "code", "episode"
    )
    return episodes.agg(
        period_start(F.min("clock_hour"), HOUR).alias("first_hour"),
        period_start(F.max("clock_hour"), HOUR).alias("last_hour"),
        count("*").alias("length_hours"),
        F.max("parking").alias("peak_occupancy"),
    ).drop("episode")


def bus_parking_lag_correlation(
    spark: SparkSession, location: Location, max_lag: int = 3
) -> DataFrame:
    """Correlate each zone's bus congestion with parking occupancy ``lag_hours`` later, to show which one leads."""
    facts = select_valid_facts(read_table(spark, location, "zone_hourly")).filter(
        "bus IS NOT NULL OR parking IS NOT NULL"
    )
    # Rows within max_lag hours are also within max_lag rows, so one window pass replaces a self-join per lag.
    series_window = Window.partitionBy("code").orderBy("clock_hour")
    shifted_parking = [
        lead("parked", offset).over(series_window)
        for offset in range(-max_lag, max_lag + 1)
    ]
    pairs = (
        compute_hourly_means(facts)
        .withColumn("parked", expr("struct(clock_hour AS parking_hour, parking)"))
        .withColumn("nearby", array(*shifted_parking))
        .filter("bus IS NOT NULL")
        .selectExpr("code", "clock_hour", "bus", "inline(nearby)")
        .filter(f"parking IS NOT NULL AND abs(parking_hour - clock_hour) <= {max_lag}")
    )
    valid_sample_sql = (
        "count(*) >= 3 AND min(bus) < max(bus) AND min(parking) < max(parking)"
    )
    pearson_sql = (
        "try_divide(covar_pop(bus, parking), stddev_pop(bus) * stddev_pop(parking))"
    )
    return pairs.groupBy(
        "code", expr("int(parking_hour - clock_hour) AS lag_hours")
    ).agg(
        count("*").alias("pairs"),
        expr(f"IF({valid_sample_sql}, {pearson_sql}, NULL) AS correlation"),
    )
