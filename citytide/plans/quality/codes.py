"""Reconcile zone codes and names across the fact, dimension and boundary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from citytide.functions.text import name_key
from citytide.sources.tables import Location, read_table

_STATUS_SQL = """CASE
    WHEN shape_rows = 0 THEN 'no_shape'
    WHEN dim_rows = 0 THEN 'no_name'
    WHEN name_variants > 1 THEN 'name_conflict'
    WHEN hourly_rows = 0 THEN 'no_data'
    ELSE 'ok'
END"""


def zone_code_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Report missing data and name conflicts for every code in the fact, dimension or boundary table.

    The tables are unioned and aggregated together to avoid two full outer joins.
    """
    count_cols = ("hourly_rows", "dim_rows", "boundary_rows", "shape_rows")

    def read_codes(table: str, *exprs: str) -> DataFrame:
        with_code = read_table(spark, location, table).filter(
            "admin_dong_code IS NOT NULL"
        )
        return with_code.selectExpr("admin_dong_code", *exprs).toDF(
            "code", "name", "gu", *count_cols
        )

    combined = (
        read_codes("zone_hourly", "string(NULL)", "string(NULL)", "1", "0", "0", "0")
        .union(read_codes("zone_dim", "admin_dong", "gu", "0", "1", "0", "0"))
        .union(
            read_codes(
                "zone_boundaries",
                "dong",
                "sigungu",
                "0",
                "0",
                "1",
                "int(boundary_wkt IS NOT NULL)",
            )
        )
    )
    sum_exprs = [F.sum(column).alias(column) for column in count_cols]
    name_variants = combined.groupBy("code", "name", "gu").agg(*sum_exprs)
    code_stats = name_variants.groupBy("code").agg(
        *sum_exprs, expr("count_if(dim_rows + boundary_rows > 0) AS name_variants")
    )
    return code_stats.withColumn("status", expr(_STATUS_SQL))


def boundary_code_recovery(spark: SparkSession, location: Location) -> DataFrame:
    """Propose codes for boundaries missing one, where exactly one zone matches by name and district.

    Name matching ignores whitespace and differences in Unicode composition.
    """
    boundaries = read_table(spark, location, "zone_boundaries")
    missing_code = boundaries.filter(
        "admin_dong_code IS NULL AND boundary_wkt IS NOT NULL"
    )
    unresolved = missing_code.groupBy("dong", "sigungu").agg(count("*").alias("shapes"))
    unresolved = unresolved.withColumns(
        {"name_key": name_key(col("dong")), "gu_key": name_key(col("sigungu"))}
    )

    zone_dim = read_table(spark, location, "zone_dim").dropna()
    zone_dim = zone_dim.withColumns(
        {"name_key": name_key(col("admin_dong")), "gu_key": name_key(col("gu"))}
    )
    # Aggregate by join key first to avoid fan-out on common names.
    code_lookup = zone_dim.groupBy("name_key", "gu_key").agg(
        count_distinct("admin_dong_code").alias("codes"),
        F.min("admin_dong_code").alias("least_code"),
    )
    return unresolved.join(code_lookup, ["name_key", "gu_key"], "left").selectExpr(
        "dong",
        "sigungu",
        "shapes",
        "coalesce(codes, 0) AS candidates",
        "IF(codes = 1, least_code, NULL) AS code",
    )
