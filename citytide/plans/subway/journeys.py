"""Reconstruct individual train journeys from predictions that have no train ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    median,
    trim,
    when,
)

from citytide.functions.arrivals import (
    IS_VALID_COUNTDOWN,
    STOPPED_MARKER,
    heading,
    parse_message_fields,
    next_station,
)
from citytide.functions.barriers import evaluate_once
from citytide.functions.times import DAY, SECOND, period_number, period_start
from citytide.operators.ordering import (
    cumulative_sum,
    collapse_hot_duplicates,
    estimate_partition_count,
)
from citytide.operators.tracking import STOP_CALLS_SCHEMA, extract_route_stop_calls
from citytide.plans.subway.service import SERVICE_DAY_START
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import scratch_table

# Columns that are constant within a journey.
ROUTE_KEYS = ("subway_id", "updn_line", "heading")

_ROUTE_DAY_KEYS = (*ROUTE_KEYS, "day")
_HOP_KEYS = (*ROUTE_KEYS, "previous", "station")

# Reason code for rows that cannot be assigned to a journey.
_UNPLACED_REASON_SQL = f"""CASE
    WHEN made IS NULL THEN 'no_time'
    WHEN coalesce(station, '') = '' THEN 'no_station'
    WHEN {" OR ".join(f"coalesce({name}, '') = ''" for name in ROUTE_KEYS)} THEN 'no_route'
    WHEN seconds IS NULL AND stops IS NULL THEN 'no_position'
END"""

# Approximate fraction of a hop remaining when a train is entering a station.
_ENTERING_STOPS = 0.15


def _parse_predictions(predictions: DataFrame) -> DataFrame:
    """Parse each prediction into a route and train position, with an ``unplaced`` reason for unusable rows."""
    message = col("arvl_msg2")
    fields = parse_message_fields(message)
    # A message names the last station the train reached. Unless it is stopped there, assume it is halfway to the next.
    stops = when(trim(message).endswith(STOPPED_MARKER), fields["stops"]).otherwise(
        fields["stops"] - 0.5
    )
    stops = when(fields["kind"] == "entering", _ENTERING_STOPS).otherwise(stops)
    countdown = coalesce(
        when(expr(IS_VALID_COUNTDOWN), col("barvl_dt_sec")), fields["eta_s"]
    )
    service = col("train_line_nm")
    parsed = predictions.withColumn(
        "seconds", evaluate_once(countdown.cast("double"))
    ).select(
        "subway_id",
        "updn_line",
        heading(service).alias("heading"),
        trim("statn_nm").alias("station"),
        trim(next_station(service)).alias("next_station"),
        period_number("event_at", SECOND).alias("made"),
        "seconds",
        when(isnull("seconds"), stops).alias("stops"),
        "train_id",
    )
    return parsed.withColumn("unplaced", expr(_UNPLACED_REASON_SQL))


def _build_stop_calls(observations: DataFrame, row_count: int) -> DataFrame:
    """Build one row per journey and station. Deduplication, tracking and per-call aggregation share one shuffle."""
    service_day = expr(f"(made - {SERVICE_DAY_START // SECOND}) DIV {DAY // SECOND}")
    routes = observations.withColumn("day", service_day).drop("unplaced")
    # Tracking is expensive relative to its input size, so set the partition count to prevent AQE coalescing.
    repartitioned = collapse_hot_duplicates(routes, row_count, "reports").repartition(
        estimate_partition_count(routes, row_count), *_ROUTE_DAY_KEYS
    )
    deduplicated = repartitioned.groupBy(*routes.columns).agg(
        F.sum("reports").alias("reports")
    )
    keys_ddl, train_id_ddl = (
        routes.select(*names).schema.toNullable().toDDL()
        for names in (_ROUTE_DAY_KEYS, ["train_id"])
    )
    route_days = deduplicated.groupBy(*_ROUTE_DAY_KEYS)
    return route_days.applyInArrow(
        lambda group: extract_route_stop_calls(group, _ROUTE_DAY_KEYS),
        f"{keys_ddl}, {STOP_CALLS_SCHEMA}, {train_id_ddl}",
    )


def _with_median_hop_times(stop_calls: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``usual_s``, the median time over all days of the hop ending at each call. Partitions by route and day."""
    hops = (
        stop_calls.filter("hop_s IS NOT NULL")
        .repartition(num_partitions, *_HOP_KEYS)
        .groupBy(*_HOP_KEYS)
    )
    median_agg = median("hop_s").alias(
        "usual_s"
    )  # Low cardinality: values are whole seconds within a day
    medians = hops.agg(median_agg, collect_set("day").alias("day")).withColumn(
        "day", explode("day")
    )
    # Use a union and a window: joining on hop keys would split journeys across partitions and need a second shuffle.
    combined = stop_calls.unionByName(
        scratch_table(medians, "usual-hops"), allowMissingColumns=True
    )
    hop_median = F.max("usual_s").over(Window.partitionBy(*_HOP_KEYS, "day"))
    return (
        combined.repartition(num_partitions, *_ROUTE_DAY_KEYS)
        .withColumn("usual_s", hop_median)
        .filter("stop_no IS NOT NULL")
    )


def link_journeys(predictions: DataFrame) -> DataFrame:
    """Link predictions into journeys, with one row per train and station. ``train_id`` is only passed through.

    ``hop_s`` is the time since the journey's previous stop, and ``delay_s`` is the cumulative delay since its first
    stop relative to the route's median hop times; neither is capped. ``countdown_error_s`` is how much later the train
    arrived than its first countdown predicted, and is set only if there was a later prediction.

    Rows missing a timestamp, station, route or position are aggregated into one row per ``unplaced`` reason, so
    ``reports`` sums to the input row count.
    """
    observations = scratch_table(_parse_predictions(predictions), "sightings")
    row_count = observations.count()
    stop_calls = scratch_table(
        _build_stop_calls(observations.filter("unplaced IS NULL"), row_count), "calls"
    )
    offsets = cumulative_sum(
        stop_calls.groupBy(*_ROUTE_DAY_KEYS).count(),
        _ROUTE_DAY_KEYS,
        col("count"),
        "calls_so_far",
    )
    offsets = scratch_table(
        offsets.selectExpr(*_ROUTE_DAY_KEYS, "calls_so_far - count AS earlier_calls"),
        "route-days",
    )
    hops = _with_median_hop_times(
        stop_calls, estimate_partition_count(stop_calls, row_count)
    ).join(offsets, list(_ROUTE_DAY_KEYS))
    journey_window = Window.partitionBy(*_ROUTE_DAY_KEYS, "first_call").orderBy(
        "stop_no"
    )
    linked = hops.select(
        expr("earlier_calls + first_call AS journey_id"),
        "stop_no",
        *ROUTE_KEYS,
        "station",
        period_start("arrival", SECOND).alias("arrival_at"),
        "hop_s",
        coalesce(F.sum(expr("hop_s - usual_s")).over(journey_window), lit(0.0)).alias(
            "delay_s"
        ),
        "reports",
        "countdown_error_s",
        "train_id",
    )
    unplaced_counts = (
        observations.filter("unplaced IS NOT NULL")
        .groupBy("unplaced")
        .agg(count("*").alias("reports"))
    )
    return linked.unionByName(unplaced_counts, allowMissingColumns=True)


def train_journey_linking(spark: SparkSession, location: Location) -> DataFrame:
    """Reconstruct journeys from the arrival log, with delays and countdown errors. See :func:`link_journeys`."""
    arrivals = read_table(spark, location, "subway_arrivals")
    return link_journeys(
        arrivals.withColumn("train_id", lit(None).cast("bigint"))
    ).drop("train_id")


def dense_feed_journeys(spark: SparkSession, location: Location) -> DataFrame:
    """Reconstruct journeys from the dense prediction feed, including the operator's train ID where available."""
    return link_journeys(read_table(spark, location, "train_predictions"))
