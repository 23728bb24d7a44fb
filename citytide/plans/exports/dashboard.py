"""End-to-end pipeline from the raw feeds to the published documents, with row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from citytide.functions.times import HOUR, period_start
from citytide.operators.boards import DEFAULT_TARGET, TargetTime
from citytide.operators.containment import ShapeIndex
from citytide.operators.profiles import unpivot_metrics
from citytide.plans.exports.refresh import refresh
from citytide.plans.upkeep.hourly_table import build_hourly, feed_totals
from citytide.sources.schemas import EXPORT_INPUTS
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder, scratch_table


def _reconcile_row_counts(totals: DataFrame) -> DataFrame:
    totals_with_date = totals.withColumn(
        "event_date", to_date(period_start("clock_hour", HOUR))
    )
    count_templates = {
        "received": "{m}_received",
        "different": "{m}_different",
        "usable": "{m}_obs",
    }
    feed_counts = unpivot_metrics(
        totals_with_date, ["event_date", "code"], **count_templates
    ).filter("received > 0")
    return feed_counts.groupBy(col("metric").alias("feed"), "event_date").agg(
        expr("sum(received) AS received"),
        expr("sum(received - different) AS repeated"),
        expr("sum(different - usable) AS unusable"),
        expr("sum(IF(code IS NULL, usable, 0)) AS unplaced"),
        expr("sum(IF(code IS NULL, 0, usable)) AS published"),
        expr("count(DISTINCT IF(usable > 0, code, NULL)) AS zones"),
    )


def feeds_to_dashboard(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
) -> DataFrame:
    """Build the hourly table from the raw feeds, publish the three documents, and return a row count reconciliation.

    The table and documents are written to ``out_dir``; a failure leaves the existing documents unchanged. Per feed and
    date, each ``received`` row is counted in the first matching category: ``repeated`` (duplicate), ``unusable``
    (missing timestamp or value), ``unplaced`` (no matching zone) or ``published``. ``zones`` is the number of distinct
    zones with published rows.
    """
    folder = resolve_output_folder(spark, out_dir, "site")
    inputs = {
        table: read_table(spark, location, table)
        for table in EXPORT_INPUTS
        if table != "zone_hourly"
    }
    zone_index = ShapeIndex.of_zones(inputs["zone_boundaries"])
    # The table and the reconciliation share these totals, so each feed is deduplicated and mapped to zones only once.
    totals = scratch_table(
        feed_totals(zone_index, spark, location, every_row=True), "feed-totals"
    )
    hourly = build_hourly(totals, f"{folder}/zone_hourly.parquet")
    refresh(spark, {**inputs, "zone_hourly": hourly}, folder, target)
    return _reconcile_row_counts(totals)
