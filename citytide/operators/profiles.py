"""Aggregate hourly facts into a daily profile for each zone.

A slot is a (zone, hour of day) pair. Every function pre-aggregates before the shuffle, so even for a heavily skewed
zone each task emits at most one row per slot or clock hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, struct

from citytide.functions.numbers import is_finite, round_half_even
from citytide.functions.times import HOUR, period_number

# Maps each published metric to its source column in the fact table, in document order.
METRICS = {
    "parking": "parking_occupancy_avg",
    "bus": "bus_congestion_avg",
    "subway": "subway_wait_avg_s",
}
COUNT_COLUMNS = tuple(f"{metric}_obs" for metric in METRICS)
TOTAL_COLUMNS = (*(f"{metric}_sum" for metric in METRICS), *COUNT_COLUMNS)
SLOT_KEYS = ("code", "hour_of_day")
HOURS_OF_DAY = "sequence(0, 23)"


def per_metric_exprs(*templates: str) -> list[Column]:
    """Expand each SQL template once per metric, replacing ``{m}`` with the metric name."""
    return [
        expr(template.format(m=metric)) for template in templates for metric in METRICS
    ]


def unpivot_metrics(df: DataFrame, keys: Sequence[str], **templates: str) -> DataFrame:
    """Unpivot per-metric columns into one row per ``metric``, with one output column for each SQL template."""

    def build_metric_struct(metric: str) -> str:
        fields = ", ".join(
            f"{template.format(m=metric)} AS {name}"
            for name, template in templates.items()
        )
        return f"struct('{metric}' AS metric, {fields})"

    return df.selectExpr(
        *keys, f"inline(array({', '.join(map(build_metric_struct, METRICS))}))"
    )


def select_valid_facts(hourly: DataFrame) -> DataFrame:
    """Select ``code``, ``hour_at``, ``hour_of_day`` and the metrics from facts with a non-null zone and timestamp."""
    return hourly.filter(
        "admin_dong_code IS NOT NULL AND hour_at IS NOT NULL"
    ).selectExpr(
        "admin_dong_code AS code",
        "hour_at",
        "hour(hour_at) AS hour_of_day",
        *[f"{column} AS {metric}" for metric, column in METRICS.items()],
    )


def unpivot_metric_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the metrics into ``metric`` and ``metric_value``, dropping null values."""
    return unpivot_metrics(df, keys, metric_value="{m}").filter(
        "metric_value IS NOT NULL"
    )


def compute_slot_means(facts: DataFrame) -> DataFrame:
    """Compute the mean and observation count of each metric per slot, across all dates."""
    return facts.groupBy(*SLOT_KEYS).agg(
        *per_metric_exprs("avg({m}) AS {m}", "count({m}) AS {m}_obs")
    )


def compute_rounded_means(facts: DataFrame) -> DataFrame:
    """Return :func:`compute_slot_means` rounded to the published precision."""
    return compute_slot_means(facts).withColumns(
        {metric: round_half_even(metric) for metric in METRICS}
    )


def compute_rounded_means_long(facts: DataFrame) -> DataFrame:
    """Return the rounded ``mean_value`` and count of ``observations`` for each slot and metric that has data."""
    means = unpivot_metrics(
        compute_slot_means(facts), SLOT_KEYS, mean_value="{m}", observations="{m}_obs"
    ).filter("observations > 0")
    return means.withColumn("mean_value", round_half_even("mean_value"))


def totals() -> list[Column]:
    """Return per-metric sum and count expressions. Unlike means, these can be re-aggregated later."""
    return per_metric_exprs("sum({m}) AS {m}_sum", "count({m}) AS {m}_obs")


def sum_totals_exprs() -> list[Column]:
    """Return expressions that re-aggregate the output of :func:`totals`."""
    return per_metric_exprs("sum({m}_sum) AS {m}_sum", "sum({m}_obs) AS {m}_obs")


def means_from_totals() -> list[Column]:
    """Return expressions that derive means and counts from the output of :func:`totals`."""
    return per_metric_exprs("try_divide({m}_sum, {m}_obs) AS {m}", "{m}_obs")


def compute_hourly_means(facts: DataFrame) -> DataFrame:
    """Compute the mean of each metric per zone and ``clock_hour`` index (at most 8,784 rows per zone per year)."""
    return facts.groupBy(
        "code", period_number("hour_at", HOUR).alias("clock_hour")
    ).agg(*per_metric_exprs("avg({m}) AS {m}"))


def build_daily_profiles(slot_means: DataFrame) -> DataFrame:
    """Build one row per zone with 24-hour arrays per metric: means in ``m`` (null if missing) and counts in ``obs``."""
    fields = ", ".join([*METRICS, *COUNT_COLUMNS])
    hour_maps = slot_means.groupBy("code").agg(
        expr(f"map_from_entries(collect_list((hour_of_day, struct({fields})))) AS day")
    )
    return hour_maps.select(
        "code",
        struct(
            *per_metric_exprs(f"transform({HOURS_OF_DAY}, h -> day[h].{{m}}) AS {{m}}")
        ).alias("m"),
        struct(
            *per_metric_exprs(
                f"transform({HOURS_OF_DAY}, h -> coalesce(day[h].{{m}}_obs, 0)) AS {{m}}"
            )
        ).alias("obs"),
    )


def explode_daily_profiles(profiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the output of :func:`build_daily_profiles` into 24 rows per zone, including hours with no data."""
    exploded = profiles.withColumn("hour_of_day", explode(expr(HOURS_OF_DAY)))
    return exploded.select(
        *SLOT_KEYS,
        *keep_cols,
        *per_metric_exprs(
            "m.{m}[hour_of_day] AS {m}", "obs.{m}[hour_of_day] AS {m}_obs"
        ),
    )


def build_complete_profiles(facts: DataFrame, metric: str) -> DataFrame:
    """Build a ``profile`` of 24 unrounded means for each zone whose mean of ``metric`` is finite at every hour."""
    slot_means = (
        facts.filter(col(metric).isNotNull())
        .groupBy(*SLOT_KEYS)
        .agg(avg(metric).alias("level"))
    )
    slot_means = slot_means.filter(is_finite("level"))
    profiles = slot_means.groupBy("code").agg(
        expr("sort_array(collect_list(struct(hour_of_day, level))).level AS profile")
    )
    return profiles.filter("size(profile) = 24")


def compute_date_coverage(hourly: DataFrame) -> DataFrame:
    """Return a single row with the table's ``first_date``, ``last_date`` and number of distinct ``days``."""
    dates = hourly.selectExpr("date(hour_at) AS day").distinct()
    return dates.selectExpr(
        "min(day) AS first_date", "max(day) AS last_date", "count(day) AS days"
    )
