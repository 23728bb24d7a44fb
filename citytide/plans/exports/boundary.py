"""Export zone boundaries as a single GeoJSON FeatureCollection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from citytide.functions.jsontext import JsonEnvelope
from citytide.operators.ordering import number_rows
from citytide.operators.shapes import (
    select_mappable_boundaries,
    with_rounded_geometry,
    zone_feature,
)
from citytide.sources.documents import Publication
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder

BOUNDARY_FILE = "boundary.js"
FEATURE_COLLECTION = JsonEnvelope.around(type="FeatureCollection", features=[])


def with_feature_position(boundaries: DataFrame) -> DataFrame:
    """Sort the mappable boundaries and add their row number as ``feature_pos``, keeping duplicates."""
    sort_keys = [asc_nulls_last(column) for column in ("code", "name", "gu", "wkt")]
    return number_rows(select_mappable_boundaries(boundaries), sort_keys, "feature_pos")


def build_boundary_features(boundaries: DataFrame) -> DataFrame:
    """Build features from :func:`with_feature_position` output. Geometry is rounded, but not repaired or simplified."""
    return with_rounded_geometry(boundaries).select(
        "feature_pos", "code", "name", "gu", "geometry_type", "coordinates"
    )


def add_boundary_document(publication: Publication, features: DataFrame) -> int:
    """Build the boundary document from the output of :func:`build_boundary_features`, and return its size."""
    return publication.add(
        BOUNDARY_FILE,
        FEATURE_COLLECTION.assigned_to("BOUNDARY"),
        features.select(zone_feature()),
    )


def boundary_geojson_export(
    spark: SparkSession, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Publish ``boundary.js`` and return its features. Invalid geometry fails the job, leaving the old file intact."""
    features = checkpoint(
        build_boundary_features(
            with_feature_position(read_table(spark, location, "zone_boundaries"))
        )
    )
    with Publication(
        spark, resolve_output_folder(spark, out_dir, "site")
    ) as publication:
        add_boundary_document(publication, features)
    return features
