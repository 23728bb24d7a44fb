"""The rail network graph, derived from the service descriptions in the arrival log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from citytide.functions.arrivals import FEATURED_STATIONS, next_station
from citytide.operators.paths import find_nearest_sources
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import scratch_table


def station_network_hops(
    spark: SparkSession, location: Location, origins: Sequence[str] = FEATURED_STATIONS
) -> DataFrame:
    """Compute shortest-path hops from each origin to every station, with predecessor ``via`` (ties broken by name)."""
    arrivals = read_table(spark, location, "subway_arrivals").filter(
        "statn_nm IS NOT NULL"
    )
    services = arrivals.select("statn_nm", "train_line_nm").distinct()
    station_pairs = services.select(
        col("statn_nm").alias("a"), next_station(col("train_line_nm")).alias("b")
    )
    station_pairs = scratch_table(station_pairs.distinct(), "links")
    edges = station_pairs.filter("b IS NOT NULL")
    stations = (
        station_pairs.selectExpr("explode(array(a, b)) AS node").dropna().distinct()
    )

    origin_nodes = stations.filter(col("node").isin(*origins))
    distances = find_nearest_sources(
        origin_nodes.selectExpr("node AS layer", "node"), edges
    )
    predecessors = (
        distances.join(edges, expr("node = a"))
        .groupBy("layer", "b", expr("hops + 1"))
        .agg(F.min("a"))
    )
    shortest_paths = distances.join(
        predecessors.toDF("layer", "node", "hops", "via"),
        ["layer", "node", "hops"],
        "left",
    )

    layers = lit([row.node for row in origin_nodes.collect()]).cast("array<string>")
    origin_station_pairs = stations.withColumn("layer", explode(layers)).join(
        shortest_paths, ["layer", "node"], "left"
    )
    return origin_station_pairs.selectExpr(
        "layer AS origin", "node AS station", "hops", "via"
    )
