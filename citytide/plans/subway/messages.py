"""Analyses of arrival board messages. Messages are aggregated first, so each distinct one is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from citytide.functions.arrivals import parse_message_fields
from citytide.sources.tables import Location, read_table


def _count_messages(spark: SparkSession, location: Location) -> DataFrame:
    arrivals = read_table(spark, location, "subway_arrivals").filter(
        "arvl_msg2 IS NOT NULL"
    )
    return arrivals.groupBy(col("arvl_msg2").alias("msg")).agg(
        count("*").alias("row_count"),
        expr("count_if(barvl_dt_sec = 0) AS zero_eta_rows"),
    )


def arrival_message_parse(spark: SparkSession, location: Location) -> DataFrame:
    """Parse each distinct message into ETA seconds, stops away and location, with total and zero-ETA row counts."""
    fields = parse_message_fields(col("msg"))
    return (
        _count_messages(spark, location)
        .withColumns(fields)
        .select("msg", *fields, "row_count", "zero_eta_rows")
    )


def frequent_arrival_messages(
    spark: SparkSession, location: Location, one_in: int = 1000
) -> DataFrame:
    """Return messages found in at least one in ``one_in`` rows, to flag feed faults and prioritise translation.

    Messages have low cardinality, so exact counts are as cheap as a sketch and ``estimated_rows`` is exact.
    """
    counts = _count_messages(spark, location)
    total_rows = counts.select(F.sum("row_count")).scalar()
    frequencies = counts.select(
        "msg", col("row_count").alias("estimated_rows"), total_rows.alias("total_rows")
    )
    return frequencies.filter(col("estimated_rows") * one_in >= col("total_rows"))
