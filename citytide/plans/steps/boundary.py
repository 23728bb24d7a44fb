"""Steps that transform WKT boundaries into GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytide.operators import shapes
from citytide.plans.exports.boundary import (
    build_boundary_features,
    with_feature_position,
)
from citytide.sources.tables import Location, read_table

_FEATURE_EXPRS = (
    "'Feature' AS type",
    "struct(code, name, gu) AS properties",
    "struct(geometry_type AS type, coordinates) AS geometry",
)


def filter_mappable_boundaries(spark: SparkSession, location: Location) -> DataFrame:
    """Return the boundary rows that have both a zone code and a WKT string."""
    return shapes.select_mappable_boundaries(
        read_table(spark, location, "zone_boundaries")
    )


def wkt_to_geojson(spark: SparkSession, location: Location) -> DataFrame:
    """Parse mappable WKT into a type and unrounded coordinates. Invalid WKT fails the job, reporting its zone code."""
    parsed = shapes.with_validated_geometry(filter_mappable_boundaries(spark, location))
    return parsed.select("code", "geometry_type", "coordinates")


def round_coordinates(spark: SparkSession, location: Location) -> DataFrame:
    """Return the geometry of each mappable boundary, rounded to the published precision."""
    rounded = shapes.with_rounded_geometry(filter_mappable_boundaries(spark, location))
    return rounded.select("code", "geometry_type", "coordinates")


def project_feature(spark: SparkSession, location: Location) -> DataFrame:
    """Project each mappable boundary to the fields of a GeoJSON Feature."""
    return shapes.with_rounded_geometry(
        filter_mappable_boundaries(spark, location)
    ).selectExpr(*_FEATURE_EXPRS)


def boundary_collection(spark: SparkSession, location: Location) -> DataFrame:
    """Return the boundary document as one nested row per feature, with its position in the collection."""
    features = build_boundary_features(
        with_feature_position(read_table(spark, location, "zone_boundaries"))
    )
    return features.selectExpr("feature_pos", *_FEATURE_EXPRS)
