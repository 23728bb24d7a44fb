"""Partitioned Parquet tables with atomic, idempotent commits, each identified by a ``step``.

Spark cannot safely overwrite files that the same job reads, and an interrupted overwrite loses data. Each commit
therefore writes its changed partitions to a new directory, then renames a small manifest into place that lists the
active directories. With a table format such as Iceberg, ``MERGE`` serves the same purpose.

A run deletes only the data it wrote itself. Superseded directories from earlier runs remain until they are cleaned up
separately; :meth:`StoredTable.retired_folders` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
)

from citytide.sources.files import FileSystem
from citytide.sources.workspace import checkpoint, setting

# Identifies a commit: a load name, an increasing micro-batch ID, or None for a change that is already idempotent.
PartitionValue = str | int | None

_MANIFEST_FILE = "_current.json"

# Maximum number of appends a partition can accumulate before it is compacted.
MAX_APPENDS = 64

# Concurrent partition writers per task. Beyond this limit a task falls back to sorting, which may spill all its rows.
_OPEN_FILES = 16


def hash_bucket(key: str, buckets: int) -> Column:
    """Hash ``key`` to a deterministic bucket number in ``[0, buckets)``."""
    return pmod(xxhash64(key), lit(buckets))


def composite_partition_key(*columns: Column) -> Column:
    """Build a partition key by joining several columns with underscores."""
    return concat_ws("_", *columns)


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Cluster rows by table partition, splitting large partitions across tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "part")
    # The rebalance hint requires adaptive query execution (AQE), which is disabled for stateful streams.
    return df.repartitionByRange("part", xxhash64(*df.columns))


class StoredTable:
    """A single-writer table at ``path``.

    ``partition`` is an optional partition expression. It should have low cardinality, such as dates or hash buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._is_divided = partition is not None
        self._partition = (
            coalesce(partition.cast("string"), lit("none"))
            if self._is_divided
            else lit("all")
        )
        self._empty = (
            spark.range(1).select(inline(array(from_json(lit("{}"), schema)))).limit(0)
        )
        self._files = FileSystem(spark, path)
        self._listing = f"{path}/{_MANIFEST_FILE}"
        self._own_folders: set[str] = set()

    def has(self, step: PartitionValue) -> bool:
        """Return whether ``step`` has already been committed."""
        manifest = self._state()
        return (
            step <= manifest["batch"]
            if isinstance(step, int)
            else step in manifest["loads"]
        )

    def loads(self) -> list[str]:
        """Return the names of the committed loads."""
        return self._state()["loads"]

    def partitions(self) -> list[str]:
        return sorted(self._state()["folders"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition values in ``df``. If the table is empty, skip the Spark job and return an empty list."""
        return (
            sorted(row[0] for row in df.select(self._partition).distinct().collect())
            if self.partitions()
            else []
        )

    def retired_folders(self) -> list[str]:
        """List the directories that the manifest does not reference. They can be deleted while no writer is active."""
        active = {
            folder
            for folders in self._state()["folders"].values()
            for folder in folders
        }
        commits = [
            name for name in self._files.names(self._path) if name.startswith("step-")
        ]
        existing = [
            f"{commit}/{name}"
            for commit in commits
            for name in self._files.names(f"{self._path}/{commit}")
        ]
        return sorted(
            f"{self._path}/{folder}"
            for folder in existing
            if "/part=" in folder and folder not in active
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self._state()["folders"]
        selected = folders if partitions is None else partitions
        paths = [
            f"{self._path}/{folder}"
            for partition in selected
            for folder in folders.get(partition, [])
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else self._empty
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self.read(self.partitions_of(df))

    def append(self, step: PartitionValue, df: DataFrame) -> None:
        """Append rows without a shuffle, then compact any partition that exceeds ``MAX_APPENDS``."""
        with setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_OPEN_FILES),
        ):
            self._write(step, self._placed(df), set())
        if fragmented := [
            key
            for key, folders in self._state()["folders"].items()
            if len(folders) > MAX_APPENDS
        ]:
            self.replace(None, self.read(fragmented), fragmented)

    def replace(
        self, step: PartitionValue, df: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Drop the existing data in ``partitions`` and write ``df``, rebalanced into evenly sized files."""
        output_df = self._placed(df)
        self._write(
            step,
            _repartition_for_write(output_df) if self._is_divided else output_df,
            set(partitions),
        )

    def merge(
        self,
        step: PartitionValue,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)``; no others are read."""
        if self.has(step):
            return
        updates = updates.select(*self._empty.columns)
        updates = checkpoint(updates) if self.partitions() else updates
        affected_partitions = self.partitions_of(updates)
        if affected_partitions or step is not None or not self.partitions():
            self.replace(
                step,
                merge_fn(self.read(affected_partitions), updates),
                affected_partitions,
            )

    def upsert(self, step: PartitionValue, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by ``keys``, which must be non-null and determine the partition."""
        self.merge(
            step,
            df,
            lambda existing, new: existing.join(
                new, list(keys), "left_anti"
            ).unionByName(new),
        )

    def add_up(self, step: PartitionValue, df: DataFrame, keys: Sequence[str]) -> None:
        """Increment each key's stored counters by the values in ``df``. Every non-key column is a counter."""
        sums = [
            F.sum(name).alias(name) for name in self._empty.columns if name not in keys
        ]
        self.merge(
            step,
            df,
            lambda existing, new: existing.unionByName(new).groupBy(*keys).agg(*sums),
        )

    def _state(self) -> dict:
        if not self._files.exists(self._listing):
            return {"schema": self._schema, "batch": -1, "loads": [], "folders": {}}
        return json.loads(self._files.read_text(self._listing))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._empty.columns, self._partition.alias("part"))

    def _write(self, step: PartitionValue, df: DataFrame, dropped: set[str]) -> None:
        if not self.has(step):
            name = f"step-{uuid.uuid4().hex}"
            df.write.partitionBy("part").parquet(f"{self._path}/{name}")
            self._commit(step, name, dropped)

    def _commit(self, step: PartitionValue, name: str, dropped: set[str]) -> None:
        manifest = self._state()
        previous_folders = {
            folder for folders in manifest["folders"].values() for folder in folders
        }
        previous_folders |= {folder.partition("/")[0] for folder in previous_folders}
        written = {
            f"{name}/{part}"
            for part in self._files.names(f"{self._path}/{name}")
            if part.startswith("part=")
        }
        manifest["folders"] = {
            key: folders
            for key, folders in manifest["folders"].items()
            if key not in dropped
        }
        for folder in written:
            manifest["folders"].setdefault(folder.partition("=")[2], []).append(folder)
        if step is not None:
            manifest.update(
                {"batch": step}
                if isinstance(step, int)
                else {"loads": [*manifest["loads"], step]}
            )
        self._files.write_text(f"{self._path}/{name}/_next.json", json.dumps(manifest))
        self._files.move_into_place(f"{self._path}/{name}/_next.json", self._listing)

        # Delete this run's superseded directories one commit later, once their readers have finished.
        for folder in self._own_folders - previous_folders:
            self._files.remove_own(f"{self._path}/{folder}")
        self._own_folders = (self._own_folders & previous_folders) | written | {name}


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table at ``path`` using the schema recorded in its manifest."""
    schema = json.loads(FileSystem(spark, path).read_text(f"{path}/{_MANIFEST_FILE}"))[
        "schema"
    ]
    return StoredTable(spark, path, schema).read()
