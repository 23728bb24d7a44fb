"""File sinks. Most read their output back and return it, so a job reports what was actually persisted."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, struct

from citytide.functions.jsontext import JSON_OPTIONS, JsonEnvelope, to_json_string

# A compressed file is not splittable and is read by a single task, so cap the number of records per file.
_RECORDS_PER_FILE = 10**6


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing data."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return _read_back(df, path)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` and leave the others unchanged."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
    return _read_back(df, path)


def write_json_lines(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Overwrite ``path`` with JSON Lines, preserving nulls and microsecond precision.

    Every line repeats the field names, so the files are compressed unless ``compression`` is ``"none"``.
    """
    writer = df.write.mode("overwrite").options(
        **JSON_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.json(path, compression=compression)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(mode="FAILFAST", lineSep="\n")
        .json(path)
    )


def write_named_documents(df: DataFrame, variable_name: str, path: str) -> DataFrame:
    """Overwrite ``path`` with one JavaScript line ``window.<variable_name> = <json>;`` per row."""
    script = (
        JsonEnvelope("", "")
        .assigned_to(variable_name)
        .wrap(array(to_json_string(struct("*"))))
    )
    df.select(script).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path, lineSep="\n").toDF("document")


def write_keyed_texts(df: DataFrame, path: str, key_col: str, text_col: str) -> None:
    """Overwrite ``path`` with single-line texts, in one partition ``<key_col>_sha256=<digest>`` per key.

    A digest is a valid directory name regardless of the key's length or character set, or the system locale.
    """
    partition_col = f"{key_col}_sha256"
    # File creation dominates the write time, so distribute the keys across all tasks even when the texts are short.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.select(
        text_col, sha2(key_col, 256).alias(partition_col)
    ).repartition(num_partitions, partition_col)
    hashed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(partition_col).text(path)


def read_keyed_texts(
    spark: SparkSession, path: str, key_col: str, key_value: str
) -> DataFrame:
    """Read the texts that :func:`write_keyed_texts` wrote for a single key value."""
    return spark.read.text(
        f"{path}/{key_col}_sha256={hashlib.sha256(key_value.encode()).hexdigest()}",
        lineSep="\n",
    )
