"""Build the hourly zone fact table from the raw feeds and upsert revisions into it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, isnull, struct, to_date

from citytide.functions.times import HOUR, period_number, period_start
from citytide.operators.containment import ShapeIndex
from citytide.operators.profiles import (
    METRICS,
    sum_totals_exprs,
    means_from_totals,
    per_metric_exprs,
)
from citytide.plans.feeds import FEEDS, Feed
from citytide.sources.schemas import COLUMNS, get_schema_ddl
from citytide.sources.sinks import replace_partitions
from citytide.sources.stored import StoredTable
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder, scratch_table

ZONE_HOUR_KEYS = ["admin_dong_code", "hour_at"]


def _aggregate_hourly_totals(
    deduplicated: DataFrame, key_col: str, feed: Feed
) -> DataFrame:
    value = expr(f"IF({feed.is_observation}, {feed.value}, NULL) AS value")
    df = deduplicated.select(
        key_col, period_number("event_at", HOUR).alias("clock_hour"), value, "copies"
    )
    # Deduplication spreads each site-hour across tasks, so partial aggregation before the shuffle only wastes memory.
    df = df.repartition(key_col, "clock_hour") if feed.site else df
    return df.groupBy(key_col, "clock_hour").agg(
        expr(f"double(sum(value)) AS {feed.name}_sum"),
        count("value").alias(f"{feed.name}_obs"),
        F.sum("copies").alias(f"{feed.name}_received"),
        count("*").alias(f"{feed.name}_different"),
    )


def feed_totals(
    zone_index: ShapeIndex,
    spark: SparkSession,
    location: Location,
    every_row: bool = False,
) -> DataFrame:
    """Sum and count each feed's deduplicated observations per zone ``code`` and ``clock_hour``.

    The result also has received and distinct row counts. These include rows with a missing timestamp or value only
    when ``every_row`` is set; otherwise such rows are filtered out on read.
    """

    def aggregate_feed(feed: Feed) -> DataFrame:
        df = feed.rows(spark, location)
        df = df if every_row else df.filter(feed.is_observation)
        deduplicated = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        if feed.site is None:
            return _aggregate_hourly_totals(
                zone_index.locate(deduplicated), "code", feed
            )
        site_totals = _aggregate_hourly_totals(deduplicated, feed.site, feed)
        return site_totals.join(
            feed.site_zones(spark, location, zone_index), feed.site, "left"
        ).drop(feed.site)

    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(aggregate_feed, FEEDS),
    )
    row_counts = per_metric_exprs(
        "sum({m}_received) AS {m}_received", "sum({m}_different) AS {m}_different"
    )
    return combined.groupBy("code", "clock_hour").agg(*sum_totals_exprs(), *row_counts)


def build_hourly(totals: DataFrame, path: str) -> DataFrame:
    """Write the :func:`feed_totals` hours that have observations to ``path`` and return the full table."""
    observed = totals.filter(" OR ".join(f"{feed.name}_obs > 0" for feed in FEEDS))
    hourly_means = observed.select("code", "clock_hour", *means_from_totals())
    facts = hourly_means.select(
        col("code").alias("admin_dong_code"),
        period_start("clock_hour", HOUR).alias("hour_at"),
        *[col(feed.name).alias(METRICS[feed.name]) for feed in FEEDS],
        *[expr(f"coalesce({feed.name}_obs, 0) AS {feed.name}_obs") for feed in FEEDS],
    )
    output = facts.withColumns({"day": to_date("hour_at"), "hour": hour("hour_at")})
    return replace_partitions(
        output.hint("rebalance", "day", "hour"), path, "day", "hour"
    ).drop("day", "hour")


def zone_hourly_build(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly facts from the bus, subway and parking feeds, and write them partitioned by date and hour.

    The table is written as ``zone_hourly.parquet``, so ``out_dir`` can serve as another job's input location. A rerun
    overwrites only the partitions it builds. Feed rows are deduplicated, and rows outside every zone get a null code.
    Stations and parking lots do not move, so each is mapped to a zone once and joined to its hourly totals rather
    than to its raw feed rows.
    """
    zone_index = ShapeIndex.of_zones(read_table(spark, location, "zone_boundaries"))
    path = f"{resolve_output_folder(spark, out_dir, 'tables')}/zone_hourly.parquet"
    return build_hourly(feed_totals(zone_index, spark, location), path)


class HourlyUpsertTable:
    """Hourly fact table that applies revisions idempotently, regardless of their order or batching.

    The table keeps the latest revision of each revised zone-hour, including retractions as tombstones, so a
    late-arriving older revision cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, get_schema_ddl("zone_hourly_revisions"), to_date("hour_at")
        )

    def start_from(self, hourly: DataFrame) -> None:
        """Initialize the table with the unrevised facts, unless they are already loaded."""
        self._table.append(
            "unrevised",
            self._table.read([]).unionByName(hourly, allowMissingColumns=True),
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert and retract zone-hours, rewriting only the date partitions that receive a newer revision."""
        precedence = struct(
            "revised_at", "revision_id", *METRICS.values(), "is_retracted"
        )

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            latest = (
                updates.groupBy(*ZONE_HOUR_KEYS)
                .agg(F.max(precedence).alias("winner"))
                .select(*ZONE_HOUR_KEYS, "winner.*")
            )
            latest = scratch_table(latest, "winning-revisions")
            return existing.join(latest, ZONE_HOUR_KEYS, "left_anti").unionByName(
                latest
            )

        revisions = revisions.dropna(subset=ZONE_HOUR_KEYS)
        current = self._table.read_around(revisions).filter("revision_id IS NOT NULL")
        candidates = revisions.join(
            current.select(*ZONE_HOUR_KEYS, precedence.alias("standing")),
            ZONE_HOUR_KEYS,
            "left",
        )
        self._table.merge(
            None,
            candidates.filter(isnull("standing") | (precedence > col("standing"))),
            upsert,
        )

    def read(self) -> DataFrame:
        """Return the current, non-retracted facts, with ``revision_id`` set on revised rows."""
        return (
            self._table.read()
            .filter("is_retracted IS NOT TRUE")
            .select(*COLUMNS["zone_hourly"], "revision_id")
        )


def hourly_revision_merge(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Merge late, corrected and retracted zone-hours into the ``hourly_revised`` table and return it."""
    table = HourlyUpsertTable(
        spark, f"{resolve_output_folder(spark, out_dir, 'tables')}/hourly_revised"
    )
    table.start_from(read_table(spark, location, "zone_hourly"))
    table.apply(read_table(spark, location, "zone_hourly_revisions"))
    return table.read()
