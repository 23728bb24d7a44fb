"""Zone name and district lookups.

The zone dimension grows with the map, so these joins have no broadcast hint. Spark auto-broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit


def deduplicate_zone_names(zone_dim: DataFrame) -> DataFrame:
    """Keep the maximum (``name``, ``gu``) pair per ``code``, so the result is independent of row order."""
    grouped = zone_dim.filter("admin_dong_code IS NOT NULL").groupBy(
        col("admin_dong_code").alias("code")
    )
    return grouped.agg(expr("max(struct(admin_dong AS name, gu)) AS entry")).select(
        "code", "entry.*"
    )


def with_zone_names(df: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Add ``name`` and ``gu``. Unmatched zones default to their code and an empty ``gu``; matched zones keep nulls."""
    joined = df.join(
        deduplicate_zone_names(zone_dim).withColumn("is_listed", lit(True)),
        "code",
        "left",
    )
    fallbacks = {
        "name": expr("IF(is_listed, name, code)"),
        "gu": expr("IF(is_listed, gu, '')"),
    }
    return joined.withColumns(fallbacks).drop("is_listed")


def with_district(df: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Add zone names and the ``district`` grouping key, which is an empty string when unknown."""
    return with_zone_names(df, zone_dim).withColumn(
        "district", expr("coalesce(gu, '')")
    )
