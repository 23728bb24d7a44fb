"""Data quality check that the export input tables are registered in the catalog and populated."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from citytide.sources.schemas import COLUMNS, EXPORT_INPUTS
from citytide.sources.tables import CatalogSchema, Location, read_table, register_tables


def _compute_column_counts(df: DataFrame, table: str) -> DataFrame:
    """Compute counts for all columns in one scan. Unpivots to one field per data type to avoid casting to string."""
    types = sorted(set(COLUMNS[table].values()))

    def build_struct_expr(name: str, column_type: str) -> str:
        value_exprs = (
            f"CAST({name if dtype == column_type else 'NULL'} AS {dtype}) AS {dtype}_value"
            for dtype in types
        )
        return f"struct('{name}' AS column_name, {name} IS NULL AS is_null, {', '.join(value_exprs)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(build_struct_expr(*column) for column in COLUMNS[table].items())}))"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("copies"))
    return value_counts.groupBy(lit(table).alias("table_name"), "column_name").agg(
        F.sum("copies").alias("row_count"),
        expr("sum(copies) FILTER (WHERE is_null) AS null_count"),
        expr("count_if(NOT is_null) AS distinct_count"),
    )


def input_table_check(
    spark: SparkSession,
    location: Location,
    catalog: str = "spark_catalog",
    schema: str | None = None,
) -> DataFrame:
    """Read the export inputs by name and return row, null and distinct counts for each declared column.

    Tables in a folder are first registered under ``catalog`` and ``schema``, or in a new schema if none is given.
    Raises :class:`~citytide.sources.tables.InputError`, naming the table or column, if one is missing or if a table is
    already registered in the schema with a different location.
    """
    if not isinstance(location, (CatalogSchema, Mapping)):
        folder, location = location, CatalogSchema(
            catalog, schema or f"citytide_{uuid.uuid4().hex}"
        )
        register_tables(spark, folder, location, EXPORT_INPUTS)
    counts = [
        _compute_column_counts(read_table(spark, location, table), table)
        for table in EXPORT_INPUTS
    ]
    declared_columns = [
        {"table_name": table, "column_name": name, "data_type": data_type}
        for table in EXPORT_INPUTS
        for name, data_type in COLUMNS[table].items()
    ]
    column_stats = broadcast(
        reduce(DataFrame.unionByName, counts)
    )  # At most one row per declared column
    report = spark.createDataFrame(pa.Table.from_pylist(declared_columns)).join(
        column_stats, ["table_name", "column_name"], "left"
    )
    return report.fillna(0)
