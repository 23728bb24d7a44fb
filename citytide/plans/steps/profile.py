"""Steps that transform hourly facts into zone profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citytide.functions.numbers import round_half_even
from citytide.functions.times import format_local_minute
from citytide.operators import profiles
from citytide.operators.ordering import number_rows
from citytide.operators.zones import with_zone_names, deduplicate_zone_names
from citytide.plans.exports.profile import zone_profiles
from citytide.sources.tables import Location, read_table


def filter_keyed_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Return the facts that have the zone code and timestamp required for a profile."""
    return profiles.select_valid_facts(read_table(spark, location, "zone_hourly"))


def time_parts(spark: SparkSession, location: Location) -> DataFrame:
    """Extract the hour of day, date and ISO date string from each fact."""
    return read_table(spark, location, "zone_hourly").selectExpr(
        "admin_dong_code",
        "hour_at",
        "hour(hour_at) AS hour_of_day",
        "date(hour_at) AS day",
        "string(day) AS day_text",
    )


def round_metric(spark: SparkSession, location: Location) -> DataFrame:
    """Round each fact's metrics to the published precision."""
    hourly = read_table(spark, location, "zone_hourly")
    return hourly.withColumns(
        {column: round_half_even(column) for column in profiles.METRICS.values()}
    )


def agg_hour_of_day_mean(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the unrounded mean of each metric per zone and hour of day."""
    return profiles.compute_slot_means(filter_keyed_facts(spark, location)).drop(
        *profiles.COUNT_COLUMNS
    )


def agg_observation_count(spark: SparkSession, location: Location) -> DataFrame:
    """Count the observations that contribute to each mean."""
    return profiles.compute_slot_means(filter_keyed_facts(spark, location)).drop(
        *profiles.METRICS
    )


def agg_dense_hour_slots(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate each zone's rounded means and counts into 24-element hourly arrays."""
    daily_profiles = profiles.build_daily_profiles(
        profiles.compute_rounded_means(filter_keyed_facts(spark, location))
    )
    return daily_profiles.select(
        "code", "m.*", *profiles.per_metric_exprs("obs.{m} AS {m}_obs")
    )


def agg_date_coverage(spark: SparkSession, location: Location) -> DataFrame:
    """Return the first date, last date and number of distinct dates in the facts."""
    return profiles.compute_date_coverage(read_table(spark, location, "zone_hourly"))


def stamp_generated(
    spark: SparkSession, location: Location, now: datetime | str | None = None
) -> DataFrame:
    """Return the profile document's header: its generation timestamp and date coverage."""
    return agg_date_coverage(spark, location).select(
        lit(format_local_minute(now)).alias("generated"), "*"
    )


def dedup_dimension(spark: SparkSession, location: Location) -> DataFrame:
    """Deduplicate the zone dimension to one name and district per code."""
    return deduplicate_zone_names(read_table(spark, location, "zone_dim"))


def join_zone_lookup(spark: SparkSession, location: Location) -> DataFrame:
    """Look up the published names for each zone that has facts."""
    zones = filter_keyed_facts(spark, location).select("code").distinct()
    return with_zone_names(zones, read_table(spark, location, "zone_dim"))


def sort_by_code(spark: SparkSession, location: Location) -> DataFrame:
    """Assign each named zone its position in the profile document, ordered by code."""
    return number_rows(join_zone_lookup(spark, location), ["code"], "zone_pos")


def zone_hourly_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Return the profile document as a DataFrame with one nested row per zone."""
    hourly, zone_dim = (
        read_table(spark, location, table) for table in ("zone_hourly", "zone_dim")
    )
    return zone_profiles(hourly, zone_dim).select("code", "name", "gu", "m", "obs")
