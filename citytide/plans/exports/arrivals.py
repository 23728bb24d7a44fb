"""Arrival board exports: a snapshot as of a target time, a full archive, and the arrivals log as display records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, struct, when

from citytide.functions.arrivals import (
    FEATURED_STATIONS,
    LINE_LABELS,
    RECORD_FIELDS,
    station_sort_keys,
)
from citytide.functions.jsontext import JsonEnvelope, to_json_members, to_json_string
from citytide.operators import boards
from citytide.operators.boards import DEFAULT_TARGET, LOOKBACK, TargetTime
from citytide.operators.joins import null_safe_join
from citytide.operators.ordering import sort_evenly
from citytide.sources.documents import Publication
from citytide.sources.sinks import write_json_lines, write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder

ARRIVALS_FILE = "arrivals.js"

# The attribution shown under the boards: "real-time subway arrival information".
ATTRIBUTION = "지하철 실시간 도착정보"


@dataclass(frozen=True)
class BoardOptions:
    """Run selection and display options for the arrivals document.

    If the log is partitioned by event date, set ``date_column`` to the partition column to enable partition pruning.
    """

    featured: Sequence[str] = FEATURED_STATIONS
    line_labels: Mapping[str, str] = field(default_factory=LINE_LABELS.copy)
    attribution: str = ATTRIBUTION
    lookback: timedelta = LOOKBACK
    date_column: str | None = None


DEFAULT_BOARD_OPTIONS = BoardOptions()


def get_current_run(
    arrivals: DataFrame, target: TargetTime, options: BoardOptions
) -> tuple[DataFrame, Row]:
    """Return the display rows and totals of the run as of ``target``, checkpointing so the run is read only once."""
    run = boards.get_run_as_of(arrivals, target, options.lookback, options.date_column)
    display_rows = checkpoint(boards.build_display_rows(run, options.line_labels))
    return display_rows, boards.compute_run_totals(display_rows, target).first()


def build_board_entries(display_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Number one run's arrivals by board position and join them to ``stations``."""
    return null_safe_join(boards.number_arrivals(display_rows), stations, ["station"])


def add_arrivals_document(
    publication: Publication, entries: DataFrame, totals: Row, options: BoardOptions
) -> int:
    """Build the arrivals document from the output of :func:`build_board_entries`, and return its size.

    To avoid collecting a board into an array, its first row emits the opening JSON and its last row the closing JSON.
    """
    train = struct(
        *[
            col(name).alias("last" if name == "is_last" else name)
            for name in RECORD_FIELDS
        ]
    )
    header = to_json_members(struct(col("station").alias("name"), "received"))
    json_fragment = concat(
        when(
            col("arrival_pos") == 1, format_string('{%s,"arrivals":[', header)
        ).otherwise(""),
        to_json_string(train),
        when(col("arrival_pos") == col("trains"), "]}").otherwise(""),
    )
    ordered = sort_evenly(
        entries,
        [*station_sort_keys(col("station"), options.featured), "arrival_pos"],
        totals.trains,
    )
    envelope = JsonEnvelope.around(
        source=options.attribution, snapshot_kst=totals.snapshot_kst, stations=[]
    )
    return publication.add(
        ARRIVALS_FILE, envelope.assigned_to("ARRIVALS"), ordered.select(json_fragment)
    )


def arrival_board_export(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
    options: BoardOptions = DEFAULT_BOARD_OPTIONS,
) -> DataFrame:
    """Publish ``arrivals.js`` with every station's board as of ``target``, and return one row per train shown."""
    display_rows, totals = get_current_run(
        read_table(spark, location, "subway_arrivals", options.date_column),
        target,
        options,
    )
    entries = checkpoint(
        build_board_entries(
            display_rows,
            boards.number_stations(
                boards.compute_station_totals(display_rows), options.featured
            ),
        )
    )
    with Publication(
        spark, resolve_output_folder(spark, out_dir, "site")
    ) as publication:
        add_arrivals_document(publication, entries, totals, options)
    snapshot = lit(totals.snapshot_kst).alias("snapshot_kst")
    return entries.select(
        "station_pos", "arrival_pos", "station", "received", snapshot, *RECORD_FIELDS
    )


def arrival_board_archive(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Write every station's board for every run to the ``board_archive`` table, and return it.

    The only shuffle range-partitions by run and station. This spreads a large run across many tasks and limits each
    file to a few adjacent runs, so :func:`read_archived_run` can skip all other files using their min/max statistics.
    """
    display_rows = boards.build_display_rows(
        read_table(spark, location, "subway_arrivals").filter("dag_run_id IS NOT NULL")
    )
    board_keys = ["dag_run_id", "station"]
    nested = boards.build_nested_boards(
        display_rows.repartitionByRange(*board_keys)
    ).sortWithinPartitions(*board_keys)
    return write_table(
        nested, f"{resolve_output_folder(spark, out_dir, 'archive')}/board_archive"
    )


def read_archived_run(spark: SparkSession, out_dir: str, run_id: str) -> DataFrame:
    """Read the archived boards for one run."""
    return spark.read.parquet(f"{out_dir}/board_archive").filter(
        col("dag_run_id") == run_id
    )


def arrival_records_json_export(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the full log as display records to the JSON Lines folder ``arrival_records``, and read it back.

    Files are ``.json.gz`` by default. Setting ``compression`` to ``"none"`` writes much larger plain ``.json`` files.
    """
    display_rows = boards.build_display_rows(
        read_table(spark, location, "subway_arrivals")
    )
    records = display_rows.select("dag_run_id", "event_at", "station", *RECORD_FIELDS)
    return write_json_lines(
        records,
        f"{resolve_output_folder(spark, out_dir, 'records')}/arrival_records",
        compression,
    )
