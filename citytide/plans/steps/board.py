"""Steps that transform the arrival log into arrival boards as of a target time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from citytide.functions.arrivals import RECORD_FIELDS, line_label
from citytide.functions.times import minute_text
from citytide.operators import boards
from citytide.operators.boards import DEFAULT_TARGET, TargetTime
from citytide.sources.tables import Location, read_table


def project_arrival(spark: SparkSession, location: Location) -> DataFrame:
    """Project each arrival log row to a display record."""
    return boards.build_display_rows(
        read_table(spark, location, "subway_arrivals")
    ).select(*RECORD_FIELDS)


def lookup_line_label(spark: SparkSession, location: Location) -> DataFrame:
    """Return the label and row count for each line code in the log, to help find unmapped codes."""
    lines = (
        read_table(spark, location, "subway_arrivals")
        .groupBy("subway_id")
        .agg(count("*").alias("row_count"))
    )
    return lines.select(
        "subway_id", line_label(col("subway_id")).alias("line"), "row_count"
    )


def format_minute(spark: SparkSession, location: Location) -> DataFrame:
    """Return each row's event timestamp with the formatted minute displayed on the board."""
    return read_table(spark, location, "subway_arrivals").select(
        "event_at", minute_text("event_at").alias("received")
    )


def filter_lookback(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Filter arrivals to the lookback window used to select the run."""
    return boards.filter_to_lookback(
        read_table(spark, location, "subway_arrivals"), target
    )


def asof_run_pick(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return the run selected as of ``target``, with the timestamp of the event that selected it."""
    return boards.get_latest_event(
        read_table(spark, location, "subway_arrivals"), target
    )


def join_run_rows(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return all rows of the run selected as of ``target``."""
    return boards.get_run_as_of(read_table(spark, location, "subway_arrivals"), target)


def _load_display_rows(
    spark: SparkSession, location: Location, target: TargetTime
) -> DataFrame:
    return boards.build_display_rows(join_run_rows(spark, location, target))


def sort_arrivals(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return the displayed arrivals with their position on each station's board."""
    return boards.number_arrivals(_load_display_rows(spark, location, target)).select(
        "station", "arrival_pos", *RECORD_FIELDS
    )


def agg_station_arrivals(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Aggregate each station's arrivals into an ordered array."""
    return boards.build_nested_boards(
        _load_display_rows(spark, location, target)
    ).select("station", "arrivals")


def agg_station_received(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return the train count and latest event minute for each station."""
    return boards.compute_station_totals(_load_display_rows(spark, location, target))


def agg_snapshot_time(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return the totals and latest event minute for the selected run."""
    return boards.compute_run_totals(
        _load_display_rows(spark, location, target), target
    )


def sort_station_priority(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Assign each station its position in the document, with featured stations first."""
    return boards.number_stations(
        _load_display_rows(spark, location, target).select("station").distinct()
    )


def arrival_board(
    spark: SparkSession, location: Location, target: TargetTime = DEFAULT_TARGET
) -> DataFrame:
    """Return the arrivals document as a DataFrame with one nested row per station."""
    stations = boards.number_stations(
        boards.build_nested_boards(_load_display_rows(spark, location, target))
    )
    return stations.selectExpr("station_pos", "station AS name", "received", "arrivals")
