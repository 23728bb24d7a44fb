"""Run streaming queries with configurable triggers and checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citytide.sources.workspace import short_lived_scratch


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. If ``every`` is a processing-time interval, such as
    ``"1 minute"``, the query polls for new files until stopped; otherwise it ends after the files available at startup.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerOptions()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger_options: TriggerOptions,
    output_mode: str = "append",
    keep_batch: bool = False,
) -> None:
    """Call ``process_batch`` with each micro-batch of ``stream_df`` and its ID, checkpointing under ``job_dir``.

    Set ``keep_batch`` to cache each batch when ``process_batch`` reuses it, so the source is read only once.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with short_lived_scratch(batch_df.sparkSession):
                process_batch(batch_df.persist() if keep_batch else batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_options.every}
        if trigger_options.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    query = writer.foreachBatch(process_batch_with_cleanup).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
