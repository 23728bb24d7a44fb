"""SparkSession builders tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Collected groups are small (a day's slots, a tile's zones), so keep more in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, streaming state fits in memory, and small files need small partitions to keep every core busy.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    # Each sort and aggregation in a task zeroes a full memory page, which by default is far larger than its data.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def create_cluster_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("citytide")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with ``cores`` threads."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(overrides or {})}
    )
