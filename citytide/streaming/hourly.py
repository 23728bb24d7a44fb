"""Streaming jobs for the hourly zone facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, to_date

from citytide.functions.times import timestamp_ntz_lit
from citytide.operators.profiles import (
    COUNT_COLUMNS,
    METRICS,
    SLOT_KEYS,
    select_valid_facts,
    unpivot_metric_values,
    compute_rounded_means,
)
from citytide.operators.zones import with_zone_names
from citytide.sources.stored import StoredTable
from citytide.sources.tables import Location, read_table, stream_table
from citytide.sources.workspace import checkpoint, resolve_output_folder, scratch_table
from citytide.streaming.runner import AVAILABLE_NOW, TriggerOptions, run_stream

# Default cutoff date. Earlier facts form the historical baseline that later facts are compared against.
LIVE_FROM = "2026-07-08"

_ANOMALY_STATUS_SQL = """CASE
    WHEN typical IS NULL THEN 'unknown'
    WHEN metric_value > highest THEN 'high'
    WHEN metric_value < lowest THEN 'low'
    ELSE 'usual'
END"""


def stream_zone_profile(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the typical-day profile, enriched with zone names, as hourly facts arrive.

    State is bounded at 24 hourly slots per zone, so the running sums can stay in Spark's state store. The table is
    partitioned by hour of day, so a batch covering a single hour rewrites a single partition.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/zone_profile"
    measures = [
        *(f"{metric} double" for metric in METRICS),
        *(f"{count} bigint" for count in COUNT_COLUMNS),
    ]
    schema = (
        f"code string, hour_of_day int, name string, gu string, {', '.join(measures)}"
    )
    profile_table = StoredTable(spark, f"{job_dir}/table", schema, col("hour_of_day"))
    zone_dim = read_table(spark, location, "zone_dim")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances when a batch is evaluated, so materialize it even if it is already committed.
        profile_table.upsert(
            batch_id, with_zone_names(checkpoint(batch_df), zone_dim), SLOT_KEYS
        )

    facts = select_valid_facts(
        stream_table(spark, location, "zone_hourly", pace.files_per_batch)
    )
    run_stream(compute_rounded_means(facts), process_batch, job_dir, pace, "update")
    return profile_table.read()


def stream_hourly_vs_typical(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    live_from: str = LIVE_FROM,
    history_location: Location | None = None,
) -> DataFrame:
    """Classify each incoming value as above, below or within the historical range for its zone and hour of day.

    The baseline uses facts before ``live_from``, read at startup from ``history_location`` (default: ``location``).
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/hourly_vs_typical"
    schema = "code string, hour_at timestamp_ntz, metric string, metric_value double, typical double, verdict string"
    status_table = StoredTable(spark, f"{job_dir}/table", schema, to_date("hour_at"))

    is_live = col("hour_at") >= timestamp_ntz_lit(live_from)
    historical_facts = select_valid_facts(
        read_table(spark, history_location or location, "zone_hourly")
    ).filter(~is_live)
    historical_metrics = unpivot_metric_values(historical_facts, SLOT_KEYS)
    baseline = historical_metrics.groupBy(*SLOT_KEYS, "metric").agg(
        avg("metric_value").alias("typical"),
        F.min("metric_value").alias("lowest"),
        F.max("metric_value").alias("highest"),
    )
    facts = select_valid_facts(
        stream_table(spark, location, "zone_hourly", pace.files_per_batch)
    ).filter(is_live)
    # Materialize the baseline once to avoid recomputing it for every micro-batch.
    joined_df = unpivot_metric_values(facts, [*SLOT_KEYS, "hour_at"]).join(
        scratch_table(baseline, "ranges"), [*SLOT_KEYS, "metric"], "left"
    )
    classified_df = joined_df.withColumn("verdict", expr(_ANOMALY_STATUS_SQL))
    run_stream(
        classified_df,
        lambda batch_df, batch_id: status_table.append(batch_id, batch_df),
        job_dir,
        pace,
    )
    return status_table.read()
