"""Incremental refresh, change reporting and per-date backfill of the typical-day profile."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_from_unix_date,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    to_date,
    unix_date,
)

from citytide.functions.numbers import round_half_even
from citytide.functions.times import MICROSECOND, as_wall_clock, timestamp_ntz_lit
from citytide.operators.profiles import (
    METRICS,
    SLOT_KEYS,
    TOTAL_COLUMNS,
    sum_totals_exprs,
    unpivot_metrics,
    select_valid_facts,
    means_from_totals,
    per_metric_exprs,
    totals,
)
from citytide.sources.sinks import replace_partitions
from citytide.sources.stored import StoredTable
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import resolve_output_folder

# Default boundaries for splitting the facts into loads: the history, one more day, and the remainder.
LOAD_BOUNDARIES = ("2026-07-13", "2026-07-14")


class IncrementalProfile:
    """A profile stored as sums and counts, so new loads can be added without rereading earlier facts."""

    def __init__(self, spark: SparkSession, path: str):
        totals_ddl = ", ".join(
            f"{metric}_sum double, {metric}_obs bigint" for metric in METRICS
        )
        # Each daily load touches every slot, so partitioning the table would not help.
        self._table = StoredTable(
            spark, path, f"code string, hour_of_day int, {totals_ddl}, last_date date"
        )

    def loaded_until(self) -> datetime:
        """Return the high-water mark: the end of the latest load, or ``datetime.min`` if there is none."""
        return max(
            (as_wall_clock(load_id.split("/")[1]) for load_id in self._table.loads()),
            default=datetime.min,
        )

    def add(
        self, hourly: DataFrame, start: datetime | str, end: datetime | str
    ) -> None:
        """Add the facts in ``[start, end)`` as a single load.

        A load that was already committed is skipped, even if that run failed afterwards. A load that partially
        overlaps an earlier one raises ``ValueError``, since it would double-count facts.
        """
        start = as_wall_clock(start)
        end = as_wall_clock(end)
        load_id = f"{start}/{end}"
        for prior_load_id in set(self._table.loads()) - {load_id}:
            prior_start, prior_end = map(as_wall_clock, prior_load_id.split("/"))
            if start < prior_end and prior_start < end:
                raise ValueError(
                    f"the load {load_id} overlaps the earlier load {prior_load_id}"
                )

        facts = select_valid_facts(hourly).filter(
            col("hour_at") >= timestamp_ntz_lit(start)
        )
        load_totals = facts.filter(col("hour_at") < timestamp_ntz_lit(end)).groupBy(
            *SLOT_KEYS
        )
        load_totals = load_totals.agg(
            *totals(), to_date(F.max("hour_at")).alias("last_date")
        )
        combined = self._table.read().unionByName(load_totals).groupBy(*SLOT_KEYS)
        updated_totals = combined.agg(
            *sum_totals_exprs(), F.max("last_date").alias("last_date")
        )
        self._table.replace(load_id, updated_totals, self._table.partitions())

    def read(self) -> DataFrame:
        """Return each slot's unrounded means, observation counts and latest contributing date."""
        return self._table.read().select(*SLOT_KEYS, *means_from_totals(), "last_date")


def profile_incremental_refresh(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Incrementally load new facts into the ``profile_totals`` table and return the profile.

    Facts are split into loads at ``boundaries``. The last load ends just after its latest fact, and the next run
    resumes from there; late-arriving facts for an already loaded range require a rebuild. The last load is submitted
    twice, as a scheduler would retry an unacknowledged run, and the retry is a no-op.
    """
    hourly = read_table(spark, location, "zone_hourly")
    profile = IncrementalProfile(
        spark, f"{resolve_output_folder(spark, out_dir, 'tables')}/profile_totals"
    )
    start = profile.loaded_until()
    max_ts = (
        select_valid_facts(hourly)
        .filter(col("hour_at") >= timestamp_ntz_lit(start))
        .agg(F.max("hour_at"))
        .first()[0]
    )
    if max_ts is not None:
        cutoffs = sorted(
            cutoff
            for cutoff in map(as_wall_clock, boundaries)
            if start < cutoff <= max_ts
        )
        load_ranges = list(pairwise([start, *cutoffs, max_ts + MICROSECOND]))
        for load_range in [*load_ranges, load_ranges[-1]]:
            profile.add(hourly, *load_range)
    return profile.read()


def profile_change_report(spark: SparkSession, location: Location) -> DataFrame:
    """Report the published means changed by the latest date's facts, for review before releasing a refresh.

    The old and new profiles are computed in a single aggregation.
    """
    facts = select_valid_facts(read_table(spark, location, "zone_hourly"))
    latest_date = facts.select(to_date(F.max("hour_at"))).first()[0]
    aggregates = {
        "old_mean": "avg({m}) FILTER (WHERE is_old)",
        "new_mean": "avg({m})",
        "old_obs": "count({m}) FILTER (WHERE is_old)",
        "new_obs": "count({m})",
    }
    agg_exprs = per_metric_exprs(
        *[f"{sql} AS {{m}}_{name}" for name, sql in aggregates.items()]
    )
    slots = (
        facts.withColumn("is_old", to_date("hour_at") < lit(latest_date))
        .groupBy(*SLOT_KEYS)
        .agg(bool_or("is_old").alias("was_known"), *agg_exprs)
        .withColumn("was_known", expr("bool_or(was_known) OVER (PARTITION BY code)"))
    )
    unpivoted = unpivot_metrics(
        slots,
        [*SLOT_KEYS, "was_known"],
        **{name: f"{{m}}_{name}" for name in aggregates},
    )
    rounded = unpivoted.withColumns(
        {name: round_half_even(name) for name in ("old_mean", "new_mean")}
    )
    change_kind_sql = "CASE WHEN NOT was_known THEN 'new_zone' WHEN old_obs = 0 THEN 'new_slot' ELSE 'changed' END"
    return rounded.filter("old_mean IS DISTINCT FROM new_mean").selectExpr(
        "code",
        "metric",
        "hour_of_day",
        *aggregates,
        f"{change_kind_sql} AS change_kind",
    )


def profile_trailing_week(
    spark: SparkSession, location: Location, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Write and return the profile over a trailing window of ``days`` days for every date that has facts.

    The ``profile_history`` table is partitioned by ``as_of``, and a rerun overwrites the partitions it computes.
    """
    facts = select_valid_facts(read_table(spark, location, "zone_hourly")).withColumn(
        "day", unix_date(to_date("hour_at"))
    )
    dates = broadcast(
        facts.selectExpr("day AS as_of").distinct()
    )  # at most 366 rows a year
    date_window = Window.partitionBy(*SLOT_KEYS).orderBy("day")
    # Fill date gaps: extend each row to the later dates whose window includes it and that have no row for the slot.
    last_as_of = least(lead("day").over(date_window) - 1, col("day") + (days - 1))
    trailing_window = (
        Window.partitionBy(*SLOT_KEYS).orderBy("as_of").rangeBetween(1 - days, 0)
    )
    daily_totals = facts.groupBy(*SLOT_KEYS, "day").agg(*totals())
    sums = {
        name: F.sum(expr(f"IF(as_of = day, {name}, NULL)")).over(trailing_window)
        for name in TOTAL_COLUMNS
    }
    history = (
        daily_totals.withColumn("reach", last_as_of)
        .withColumn("as_of", explode(sequence("day", "reach")))
        .withColumns(sums)
        .join(dates, "as_of", "left_semi")
        .select(
            date_from_unix_date("as_of").alias("as_of"),
            *SLOT_KEYS,
            *means_from_totals(),
        )
    )
    path = f"{resolve_output_folder(spark, out_dir, 'tables')}/profile_history"
    return replace_partitions(history.hint("rebalance", "as_of"), path, "as_of")
