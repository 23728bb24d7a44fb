"""Choropleth colour classes for each zone, metric and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from citytide.operators.percentiles import quantile_lower_bounds
from citytide.operators.profiles import (
    SLOT_KEYS,
    unpivot_metrics,
    explode_daily_profiles,
    build_daily_profiles,
    select_valid_facts,
    compute_rounded_means,
)
from citytide.operators.shapes import select_mappable_boundaries
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint


def choropleth_map_layer(
    spark: SparkSession, location: Location, num_classes: int = 5
) -> DataFrame:
    """Assign each mappable zone a ``colour_class`` per metric and hour: its quantile class, or 0 (grey) for no data.

    Each metric uses one scale for the whole day, so colours are comparable across hours.
    """
    zones = (
        select_mappable_boundaries(read_table(spark, location, "zone_boundaries"))
        .select("code")
        .distinct()
    )
    profiles = build_daily_profiles(
        compute_rounded_means(
            select_valid_facts(read_table(spark, location, "zone_hourly"))
        )
    )
    slot_means = unpivot_metrics(
        explode_daily_profiles(checkpoint(zones.join(profiles, "code", "left"))),
        SLOT_KEYS,
        mean_value="{m}",
    )
    class_breaks = broadcast(
        quantile_lower_bounds(slot_means, ["metric"], "mean_value", num_classes)
    )  # one row per metric
    colour_expr = "coalesce(array_max(filter(floors, class -> class.least <= mean_value).number), 0)"
    return slot_means.join(class_breaks, "metric", "left").selectExpr(
        "code", "metric", "hour_of_day", "mean_value", f"{colour_expr} AS colour_class"
    )
