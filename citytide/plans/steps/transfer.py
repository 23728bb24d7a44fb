"""Steps that read inputs, write outputs and summarise the exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citytide.operators.boards import DEFAULT_TARGET, TargetTime
from citytide.plans.exports.refresh import refresh
from citytide.plans.steps.profile import dedup_dimension, zone_hourly_profile
from citytide.sources.sinks import write_json_lines, write_named_documents
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder


def scan_table(
    spark: SparkSession,
    location: Location,
    table: str = "zone_hourly",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read ``columns`` from an input table in a folder or catalog, after validating that its declared columns exist."""
    return read_table(spark, location, table).select(*columns)


def sink_json(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Write the profiles to the folder ``zone_profiles`` as one nested JSON record per zone, and read them back."""
    path = f"{resolve_output_folder(spark, out_dir, 'records')}/zone_profiles"
    return write_json_lines(zone_hourly_profile(spark, location), path)


def sink_named_document(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Write each zone's names to the folder ``zone_cards`` as a script that sets ``window.ZONE``, and read it back."""
    path = f"{resolve_output_folder(spark, out_dir, 'site')}/zone_cards"
    return write_named_documents(dedup_dimension(spark, location), "ZONE", path)


def agg_export_summary(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
) -> DataFrame:
    """Publish all three documents and return a summary with one string-valued row per product and measure."""
    report = refresh(spark, location, out_dir, target)
    string_report = report.select(
        [col(column).cast("string") for column in report.columns]
    )
    return string_report.unpivot("product", None, "measure", "value").filter(
        "value IS NOT NULL"
    )
