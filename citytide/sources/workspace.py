"""Checkpoints and scratch tables on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from citytide.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citytide-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the checkpoint root."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/citytide/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return ``out_dir`` if given, otherwise a new path under the checkpoint root."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_folder(spark, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its partitions and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))
    return df.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and retain its output partitioning, so later operations on the same keys avoid a shuffle."""
    # An adaptive plan does not expose its output partitioning.
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df)


def scratch_table(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table under the checkpoint root, passing ``options`` to the writer.

    A checkpoint inherits the optimizer's size estimate, whereas a table reports its actual size. Use this for a join
    side that should be broadcast only when it is small, and in loops, where estimates compound across iterations.
    """
    path = new_scratch_folder(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    _temp_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit, so they do not accumulate."""
    paths: list[str] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            FileSystem(spark, path).remove_own(path)
