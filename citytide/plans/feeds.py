"""The three raw feeds and the validity rules for their map observations, shared by all jobs that explain the map."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from citytide.functions.text import fingerprint
from citytide.operators.containment import ShapeIndex
from citytide.operators.readings import HAS_VALID_CONGESTION, HAS_VALID_COUNTS
from citytide.sources.tables import Location, read_table


@dataclass(frozen=True)
class Feed:
    """A feed's source ``table``, its ``value`` expression, and the ``has_value`` predicate that validates it.

    A row either has its own coordinates or references ``site_table`` through the ``site`` join key. If a site has
    several rows in that table, the one with the lowest ``site_id`` is used.
    """

    name: str
    table: str
    value: str
    has_value: str
    site: str | None = None
    site_table: str | None = None
    site_id: str | None = None

    @property
    def is_observation(self) -> str:
        return f"event_at IS NOT NULL AND {self.has_value}"

    def rows(self, spark: SparkSession, location: Location) -> DataFrame:
        """Read the feed, replacing the string columns needed only for deduplication with a fingerprint."""
        df = read_table(spark, location, self.table)
        string_columns = [
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name != self.site
        ]
        return (
            df.select(*df.drop(*string_columns).columns, *fingerprint(*string_columns))
            if string_columns
            else df
        )

    def site_zones(
        self, spark: SparkSession, location: Location, zone_index: ShapeIndex
    ) -> DataFrame:
        """Map each site in ``site_table`` to its zone ``code``."""
        sites = read_table(spark, location, self.site_table).groupBy(self.site)
        site_coordinates = sites.agg(
            *[min_by(axis, self.site_id).alias(axis) for axis in ("lon", "lat")]
        )
        return zone_index.locate(site_coordinates).select(self.site, "code")


BUS = Feed("bus", "bus_positions", "congestion", HAS_VALID_CONGESTION)
SUBWAY = Feed(
    "subway",
    "subway_arrivals",
    "barvl_dt_sec",
    "barvl_dt_sec > 0",
    "statn_nm",
    "subway_stations",
    "station_id",
)
PARKING = Feed(
    "parking",
    "parking_readings",
    "parked_cars / total_spaces",
    HAS_VALID_COUNTS,
    "lot_id",
    "parking_lots",
    "lot_id",
)
FEEDS = (BUS, SUBWAY, PARKING)
