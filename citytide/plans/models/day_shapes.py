"""Nearest-neighbour search, clustering and PCA on the zones' daily parking profiles."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from citytide.functions.barriers import evaluate_once
from citytide.operators.kmeans import k_means
from citytide.operators.neighbours import find_nearest_neighbours
from citytide.operators.profiles import build_complete_profiles, select_valid_facts
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "hour_of_day": pa.int32(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "zones": pa.int64(),
    }
)


def _load_parking_profiles(spark: SparkSession, location: Location) -> DataFrame:
    return build_complete_profiles(
        select_valid_facts(read_table(spark, location, "zone_hourly")), "parking"
    )


def similar_zone_profiles(
    spark: SparkSession, location: Location, num_neighbours: int = 5
) -> DataFrame:
    """Find each zone's exact nearest neighbours by daily parking profile."""
    profiles = checkpoint(_load_parking_profiles(spark, location).toDF("id", "vector"))
    return find_nearest_neighbours(profiles, num_neighbours).toDF(
        "code", "place", "similar_code", "distance"
    )


def zone_day_shape_clusters(
    spark: SparkSession, location: Location, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones into types, such as office or evening areas, by their mean-centred daily parking profiles."""
    profiles = _load_parking_profiles(spark, location).withColumn(
        "level", evaluate_once("aggregate(profile, 0D, (sum, v) -> sum + v) / 24")
    )
    # Round off the floating-point error from centring so that profiles with the same shape compare equal.
    centred = checkpoint(
        profiles.selectExpr(
            "code", "transform(profile, v -> rint((v - level) * 1e13) / 1e13) AS vector"
        )
    )
    assignments = k_means(centred, num_clusters)
    min_codes = sorted(
        assignments.groupBy("cluster").agg(F.min("code")).collect(),
        key=lambda row: row[1],
    )
    cluster_id = (
        array_position(
            lit([cluster for cluster, _ in min_codes]).cast("array<int>"),
            col("cluster"),
        )
        - 1
    )
    return assignments.select(
        "code", cluster_id.cast("int").alias("cluster_id"), "distance"
    )


def profile_principal_shapes(
    spark: SparkSession, location: Location, num_components: int = 3
) -> DataFrame:
    """Compute the principal component loadings of the zones' daily parking profiles.

    The result is empty unless there are more zones than components and their profiles differ. Each component's sign is
    chosen so that its largest-magnitude loading is positive.
    """
    profiles = checkpoint(_load_parking_profiles(spark, location))
    zone_count, has_variance = profiles.selectExpr(
        "count(*)", "min(profile) != max(profile)"
    ).first()
    rows = []
    if zone_count > num_components and has_variance:
        model = PCA(k=num_components, inputCol="day").fit(
            profiles.select(array_to_vector("profile").alias("day"))
        )
        for component, (loadings, variance_share) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        ):
            sign = 1 if max(loadings, key=abs) > 0 else -1
            rows += [
                (component, hour, sign * loading, variance_share, zone_count)
                for hour, loading in enumerate(loadings)
            ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows], _LOADINGS_SCHEMA
        )
    )
