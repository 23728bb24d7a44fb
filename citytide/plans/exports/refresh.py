"""Scheduled entry point that rebuilds the published documents and returns a summary report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from citytide.operators import boards
from citytide.operators.boards import DEFAULT_TARGET, TargetTime
from citytide.operators.profiles import compute_date_coverage
from citytide.plans.exports.arrivals import (
    DEFAULT_BOARD_OPTIONS,
    BoardOptions,
    add_arrivals_document,
    build_board_entries,
    get_current_run,
)
from citytide.plans.exports.boundary import (
    add_boundary_document,
    build_boundary_features,
    with_feature_position,
)
from citytide.plans.exports.profile import add_profile_document, zone_profiles
from citytide.sources.documents import Publication
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder

_REPORT_SCHEMA = pa.schema(
    {
        "product": pa.string(),
        "entities": pa.int64(),
        "trains": pa.int64(),
        "first_date": pa.date32(),
        "last_date": pa.date32(),
        "days": pa.int64(),
        "snapshot_kst": pa.string(),
        "size_kb": pa.float64(),
    }
)


def refresh(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
    arrivals_only: bool = False,
    options: BoardOptions = DEFAULT_BOARD_OPTIONS,
    now: datetime | str | None = None,
) -> DataFrame:
    """Publish the profile, boundary and arrivals documents to ``out_dir``, or just arrivals if ``arrivals_only``.

    The documents are built concurrently, and no existing file is replaced until all are complete. The report has one
    row per product, where ``entities`` counts its zones, features or stations, plus a row with the ``total`` size.
    """
    publication = Publication(spark, resolve_output_folder(spark, out_dir, "site"))

    def profile() -> dict:
        hourly = read_table(spark, location, "zone_hourly")
        coverage = compute_date_coverage(hourly).first().asDict()
        profiles = checkpoint(
            zone_profiles(hourly, read_table(spark, location, "zone_dim"))
        )
        return {
            "bytes": add_profile_document(publication, profiles, coverage, now),
            "entities": profiles.count(),
            **coverage,
        }

    def boundary() -> dict:
        boundaries = with_feature_position(
            read_table(spark, location, "zone_boundaries")
        )
        return {
            "bytes": add_boundary_document(
                publication, build_boundary_features(boundaries)
            ),
            "entities": boundaries.count(),
        }

    def arrivals() -> dict:
        arrival_log = read_table(
            spark, location, "subway_arrivals", options.date_column
        )
        current_arrivals, totals = get_current_run(arrival_log, target, options)
        entries = build_board_entries(
            current_arrivals, boards.compute_station_totals(current_arrivals)
        )
        size_bytes = add_arrivals_document(publication, entries, totals, options)
        return {"bytes": size_bytes, "entities": totals.stations, **totals.asDict()}

    builders = [arrivals] if arrivals_only else [profile, boundary, arrivals]
    with publication, ThreadPoolExecutor(len(builders)) as pool:
        futures = {
            builder.__name__: pool.submit(inheritable_thread_target(spark)(builder))
            for builder in builders
        }
        reports = [
            {"product": product, **future.result()}
            for product, future in futures.items()
        ]
    reports.append(
        {"product": "total", "bytes": sum(report["bytes"] for report in reports)}
    )
    rows = [
        {**report, "size_kb": round(report["bytes"] / 1024, 1)} for report in reports
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def full_refresh(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
) -> DataFrame:
    """Rebuild all three documents and report the contents and size of each, plus the total size."""
    return refresh(spark, location, out_dir, target).drop("trains")


def arrivals_only_refresh(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
) -> DataFrame:
    """Republish only the arrivals document, without reading other tables or modifying other files."""
    report = refresh(spark, location, out_dir, target, arrivals_only=True).filter(
        "product = 'arrivals'"
    )
    return report.selectExpr(
        "entities AS stations", "trains", "snapshot_kst", "size_kb"
    )
