"""Input tables, read from a directory of Parquet files or by name from a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from citytide.sources.files import FileSystem
from citytide.sources.schemas import COLUMNS, get_schema_ddl
from citytide.sources.workspace import new_scratch_folder

_NUMBER_TYPES = ("int", "bigint", "double")
_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")


class InputError(ValueError):
    """An input table or one of its columns is missing or has the wrong type."""


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in any catalog available to the session. ``names`` maps logical table names to catalog overrides."""

    catalog: str
    schema: str
    names: Mapping[str, str] = field(default_factory=dict)

    def identifier(self, table: str) -> str:
        return _quote_identifier(
            self.catalog, self.schema, self.names.get(table, table)
        )


# A base path with a ``<table>.parquet`` file or directory per table, a catalog schema, or DataFrames by table name.
Location = str | CatalogSchema | Mapping[str, DataFrame]


def _path(base_dir: str, table: str) -> str:
    return f"{base_dir}/{table}.parquet"


def _load_table(spark: SparkSession, location: Location, table: str) -> DataFrame:
    if isinstance(location, Mapping):
        if table not in location:
            raise InputError(f"table {table} is missing from the given frames")
        return location[table]
    try:
        if isinstance(location, CatalogSchema):
            return spark.table(location.identifier(table))
        return spark.read.parquet(_path(location, table))
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            raise InputError(f"table {table} is missing from {location}") from error
        if (
            error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        ):  # The directory has no files yet.
            return spark.read.schema(get_schema_ddl(table)).parquet(
                _path(location, table)
            )
        raise


def _conform_schema(
    df: DataFrame, table: str, partition_col: str | None = None
) -> DataFrame:
    """Validate the schema and cast numeric columns to their declared types. Other type mismatches are rejected, because
    a cast would silently change the meaning of a string flag or a timezone-aware timestamp.
    """
    input_types = {column.name.lower(): column.dataType for column in df.schema}
    for name, expected in COLUMNS[table].items():
        if name not in input_types:
            raise InputError(f"table {table} has no column {name}")
        actual = input_types[name].simpleString()
        if actual != expected and not (
            expected in _NUMBER_TYPES and isinstance(input_types[name], NumericType)
        ):
            raise InputError(
                f"column {name} of table {table} is {actual}, not {expected}"
            )
    casts = [
        f"CAST({name} AS {expected}) AS {name}"
        for name, expected in COLUMNS[table].items()
    ]
    return df.selectExpr(*casts, *filter(None, [partition_col]))


def read_table(
    spark: SparkSession,
    location: Location,
    table: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a table, validate its schema, and select its declared columns plus the optional ``partition_col``."""
    return _conform_schema(_load_table(spark, location, table), table, partition_col)


def stream_table(
    spark: SparkSession,
    location: Location,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's existing and new files, or use the streaming DataFrame supplied for it.

    The schema is validated against the files present at startup.
    """
    if isinstance(location, Mapping):
        return read_table(spark, location, table)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if isinstance(location, CatalogSchema):
        return _conform_schema(reader.table(location.identifier(table)), table)
    fields = [
        column
        for column in _load_table(spark, location, table).schema
        if column.name.lower() in COLUMNS[table]
    ]
    # The file source requires a directory or a glob, so use a glob to match a single file.
    path = _path(location, table)
    path = (
        path
        if FileSystem(spark, path).is_folder(path)
        else f"{location}/{{{table}.parquet}}"
    )
    return _conform_schema(
        reader.schema(StructType(fields))
        .option("recursiveFileLookup", True)
        .parquet(path),
        table,
    )


def register_tables(
    spark: SparkSession, base_dir: str, target: CatalogSchema, tables: Iterable[str]
) -> None:
    """Register tables under ``base_dir`` as external tables. Fail if a name already points to another location."""
    schema_dir = (
        new_scratch_folder(spark, "schema").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(target.catalog, target.schema)} LOCATION '{schema_dir}'"
    )
    fs = FileSystem(spark, base_dir)
    for table in tables:
        name, path = target.identifier(table), fs.qualified(_path(base_dir, table))
        if not fs.exists(path):
            raise InputError(f"table {table} is missing from {base_dir}")
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path, source="parquet")
            continue
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        if metadata.get("Location", "").replace(":///", ":/") != path:
            raise InputError(
                f"table {table} is registered as {name} at {metadata.get('Location')}, not at {path}"
            )
        spark.catalog.refreshTable(name)
