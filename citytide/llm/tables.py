"""Helpers for reading corpus tables, staging intermediate results and collecting small extracts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from citytide.sources.workspace import scratch_table, setting

MAX_BROADCAST_IDS = 10**6


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, from ``<corpus_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only an operator's input columns, to avoid name collisions with the columns it adds."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_columns
    )


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns by position, so that they can pass through an operator regardless of their names."""
    return [
        col("`" + name.replace("`", "``") + "`").alias(f"_{index}")
        for index, name in enumerate(docs.columns)
    ]


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` for ``docs``, replacing any columns named in ``overrides``."""
    return df.select(
        *(
            overrides.get(name, col(f"_{index}")).alias(name)
            for index, name in enumerate(docs.columns)
        )
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set that no model trains on. Null ids are held out."""
    return expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)")


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily send small Arrow batches to Python and clean up each job's shuffle files as soon as it ends."""
    with (
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def write_staging_table(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory, using the :func:`frugal` settings."""
    with frugal(df.sparkSession):
        return scratch_table(df, purpose, **options)


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """Count ``ids`` and add a broadcast hint if it is small enough. Assumes only a few numeric columns.

    Broadcasting avoids shuffling the texts on the other side of a join. Larger tables are returned without a hint.
    """
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def collect_top_by_weight(df: DataFrame, weight: Column, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``weight``. Tied rows are all included or all excluded."""
    histogram = (
        df.groupBy(weight.alias("level"))
        .count()
        .orderBy(desc("level"))
        .limit(limit)
        .toArrow()
    )
    top_weights = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return df.filter(
        weight >= top_weights[-1].item() if len(top_weights) else lit(False)
    ).toArrow()
