"""Streaming jobs for the subway arrival feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
)

from citytide.functions.times import HOUR, minute_text, period_number, period_start
from citytide.operators.boards import build_display_rows, number_arrivals
from citytide.operators.joins import selective_join
from citytide.operators.ordering import (
    collapse_hot_duplicates,
    estimate_partition_count,
)
from citytide.sources.schemas import get_schema_ddl
from citytide.sources.stored import StoredTable, hash_bucket
from citytide.sources.tables import Location, stream_table
from citytide.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    scratch_table,
    setting,
)
from citytide.streaming.runner import AVAILABLE_NOW, TriggerOptions, run_stream

# Columns that must be non-null for a row to appear on a board, keyed by quarantine reason.
REQUIRED_COLUMNS = {
    "no_run": "dag_run_id",
    "no_time": "event_at",
    "no_station": "statn_nm",
}

# Parquet dictionary-encodes the feed's repeated strings, so a default-sized split decodes to gigabytes of rows. A
# shuffle to many partitions buffers the whole split in memory, or spills it. The file open cost is scaled down with the
# split size so that many small files are still packed into one task.
_SPLIT_BYTES = 4 * 2**20
_OPEN_COST_BYTES = _SPLIT_BYTES // 32

_BOARD_SCHEMA = """
    station string, arrival_pos int, dag_run_id string, received string, subway_id string, service string, updn string,
    eta_s int, msg string, dest string, is_last boolean, newest_at timestamp_ntz
"""


def _deduplicate_new_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows that have no occurrence flagged ``is_known``.

    Duplicates are rare, so map-side aggregation would only spill. The single shuffle range-partitions by date and
    station, clustering similar rows that compress well in both the shuffle and the log. Sort-based deduplication then
    buffers each row once; an aggregate would buffer it twice, in its partial and final phases.
    """
    row_count = df.count()
    columns = df.drop("is_known").columns
    dated_df = collapse_hot_duplicates(df, row_count, "copies").select(
        *df.columns, to_date("event_at").alias("day")
    )
    sort_keys = dict.fromkeys(["statn_nm", *columns])
    repartitioned_df = dated_df.repartitionByRange(
        estimate_partition_count(df, row_count), "day", *sort_keys
    )
    row_number = F.row_number().over(
        Window.partitionBy(*sort_keys, "day").orderBy(desc("is_known"))
    )
    return (
        repartitioned_df.withColumn("copy_no", row_number)
        .filter("copy_no = 1 AND NOT is_known")
        .select(*columns)
    )


def stream_arrival_ingest(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each distinct row of the feed exactly once, and quarantine rows missing a run, time or station.

    A duplicate has the same date and run as the original, however late it arrives, so each batch reads only the
    matching date partitions and deduplicates only against rows from the same runs. The session uses a small file split
    size while the stream runs.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/arrival_log"
    schema = get_schema_ddl("subway_arrivals")
    log_table = StoredTable(spark, f"{job_dir}/table", schema, to_date("event_at"))
    quarantine_table = StoredTable(
        spark, f"{job_dir}/quarantine", f"{schema}, reasons string"
    )
    reasons = concat_ws(
        ",",
        *[when(isnull(column), reason) for reason, column in REQUIRED_COLUMNS.items()],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_id, batch_df.withColumn("reasons", reasons).filter("reasons != ''")
        )
        valid_df = batch_df.dropna(subset=list(REQUIRED_COLUMNS.values()))
        flagged_df = valid_df.withColumn("is_known", lit(False))
        if dates := log_table.partitions_of(valid_df):
            run_ids = scratch_table(valid_df.select("dag_run_id").distinct(), "runs")
            existing_df = log_table.read(dates).join(run_ids, "dag_run_id", "left_semi")
            flagged_df = flagged_df.unionByName(
                scratch_table(existing_df, "known").withColumn("is_known", lit(True))
            )
        log_table.append(batch_id, _deduplicate_new_rows(flagged_df))

    stream_df = stream_table(spark, location, "subway_arrivals", pace.files_per_batch)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(_SPLIT_BYTES)),
        setting(spark, "spark.sql.files.openCostInBytes", str(_OPEN_COST_BYTES)),
    ):
        run_stream(stream_df, process_batch, job_dir, pace, keep_batch=True)
    return log_table.read()


def stream_latest_station_board(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    buckets: int = 8,
) -> DataFrame:
    """Maintain each station's current arrival board: its rows from the run that contains its latest event.

    A late row can make an earlier run current again, so all rows are retained, partitioned by date, with an index of
    each run's dates. A batch rebuilds only the boards whose current run has new rows, and reads only those runs' dates.
    Boards and runs are hash-partitioned into ``buckets`` buckets; this count must not change across restarts.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/station_boards"
    history_table = StoredTable(
        spark,
        f"{job_dir}/rows",
        f"{get_schema_ddl('subway_arrivals')}, day date",
        col("day"),
    )
    run_index = StoredTable(
        spark,
        f"{job_dir}/runs",
        "dag_run_id string, day date",
        hash_bucket("dag_run_id", buckets),
    )
    boards_table = StoredTable(
        spark, f"{job_dir}/table", _BOARD_SCHEMA, hash_bucket("station", buckets)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if boards_table.has(batch_id):
            return
        batch_df = batch_df.withColumn("day", to_date("event_at"))
        history_table.append(batch_id, batch_df)
        run_index.append(batch_id, batch_df.select("dag_run_id", "day").distinct())

        runs = batch_df.selectExpr(
            "statn_nm AS station",
            "dag_run_id",
            "event_at AS newest_at",
            "true AS has_grown",
        )
        existing_runs = (
            boards_table.read_around(runs)
            .filter("arrival_pos = 1")
            .withColumn("has_grown", lit(False))
        )
        runs = runs.unionByName(existing_runs.select(*runs.columns)).groupBy(
            "station", "dag_run_id"
        )
        runs = runs.agg(
            F.max("newest_at").alias("newest_at"), F.max("has_grown").alias("has_grown")
        )
        latest_runs = runs.groupBy("station").agg(
            expr("max((newest_at, dag_run_id, has_grown)) AS head")
        )
        latest_runs = latest_runs.filter("head.has_grown").selectExpr(
            "station AS statn_nm", "head.dag_run_id", "head.newest_at"
        )
        latest_runs = scratch_table(latest_runs, "heads")

        history = history_table.read_around(
            run_index.read_around(latest_runs).join(
                latest_runs, "dag_run_id", "left_semi"
            )
        )
        arrivals = selective_join(
            history, latest_runs, ["statn_nm", "dag_run_id"]
        ).withColumn("event_at", col("newest_at"))
        time_cols = {"newest_at": col("event_at"), "received": minute_text("event_at")}
        boards_table.upsert(
            batch_id,
            number_arrivals(checkpoint(build_display_rows(arrivals))).withColumns(
                time_cols
            ),
            ["station"],
        )

    stream_df = stream_table(spark, location, "subway_arrivals", pace.files_per_batch)
    run_stream(
        stream_df.dropna(subset=list(REQUIRED_COLUMNS.values())),
        process_batch,
        job_dir,
        pace,
        keep_batch=True,
    )
    return boards_table.read().drop("newest_at")


def stream_station_hourly_wait(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean predicted wait per station and hour. A late row updates the hour of its event time."""
    job_dir = f"{resolve_output_folder(spark, out_dir, 'live')}/station_hourly_wait"
    schema = "station string, hour_at timestamp_ntz, predictions bigint, timed_predictions bigint, wait_s bigint"
    wait_table = StoredTable(spark, f"{job_dir}/table", schema, to_date("hour_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy(
            col("statn_nm").alias("station"),
            period_number("event_at", HOUR).alias("hour"),
        ).agg(
            count("*").alias("predictions"),
            expr("count_if(barvl_dt_sec > 0) AS timed_predictions"),
            expr("sum(greatest(barvl_dt_sec, 0)) AS wait_s"),
        )
        wait_table.add_up(
            batch_id,
            totals.withColumn("hour_at", period_start("hour", HOUR)),
            ["station", "hour_at"],
        )

    stream_df = stream_table(spark, location, "subway_arrivals", pace.files_per_batch)
    run_stream(
        stream_df.dropna(subset=["statn_nm", "event_at"]), process_batch, job_dir, pace
    )
    return (
        wait_table.read()
        .withColumn("wait_avg_s", try_divide("wait_s", "timed_predictions"))
        .drop("wait_s")
    )
