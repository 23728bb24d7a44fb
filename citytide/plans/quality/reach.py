"""Feed coverage per zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from citytide.operators.containment import ShapeIndex
from citytide.plans.feeds import BUS, PARKING, SUBWAY, Feed
from citytide.sources.tables import Location, read_table


def zone_feed_sources(spark: SparkSession, location: Location) -> DataFrame:
    """Count total and reporting sources (stations, car parks or bus routes) per zone and feed.

    A zone's colour on the map reflects only its reporting sources, which may be one car park of many. A source is
    reporting if it contributes an observation to the hourly table, so among stations sharing a name only the lowest ID
    qualifies. Routes have no dimension table and are derived from the feed. Sources outside every zone, or reporting
    but missing from the site table, are grouped under a null code.
    """

    def get_site_status(feed: Feed) -> DataFrame:
        sites = read_table(spark, location, feed.site_table)
        sites = sites.selectExpr(
            f"{feed.site_id} AS source", f"{feed.site} AS site", "lon", "lat"
        )
        reporting_sites = (
            feed.rows(spark, location)
            .filter(feed.is_observation)
            .selectExpr(f"{feed.site} AS site")
            .distinct()
        )
        reporting_sites = reporting_sites.join(
            sites.groupBy("site").agg(F.min("source").alias("source")), "site", "left"
        )
        joined = zones.locate(sites).join(
            reporting_sites.selectExpr("source", "true AS reports"), "source", "full"
        )
        return joined.select("code", lit(feed.name).alias("feed"), "reports")

    zones = ShapeIndex.of_zones(read_table(spark, location, "zone_boundaries"))
    routes = zones.locate(BUS.rows(spark, location)).groupBy(
        "code", lit(BUS.name).alias("feed"), "route_id"
    )
    routes = routes.agg(expr(f"bool_or({BUS.is_observation}) AS reports")).drop(
        "route_id"
    )
    sources = reduce(
        DataFrame.unionByName,
        [routes, get_site_status(SUBWAY), get_site_status(PARKING)],
    )
    return sources.groupBy("code", "feed").agg(
        count("*").alias("sources"), count_if("reports").alias("reporting")
    )
