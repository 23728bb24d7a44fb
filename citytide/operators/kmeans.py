"""MLlib k-means with multiple restarts, keeping the lowest-cost model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from citytide.sources.workspace import checkpoint

STARTS = 10

_VECTORS_PER_TASK = 100_000


def k_means(points: DataFrame, k: int, num_starts: int = STARTS) -> DataFrame:
    """Assign each finite ``vector`` to one of ``k`` clusters, adding ``cluster`` and ``distance`` to its centroid.

    Every run is initialized from all rows and iterates until its centroids converge. There are fewer than ``k``
    clusters only if there are fewer distinct vectors. ``points`` should be cheap to recompute.
    """
    row_count, k = points.count(), points.select("vector").distinct().limit(k).count()
    if not row_count:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    # Initial centroids are sampled by position, so reproducible runs need deterministic partitioning and row order.
    training_df = points.repartition(
        row_count // _VECTORS_PER_TASK + 1, *points.columns
    ).sortWithinPartitions(*points.columns)
    training_df = checkpoint(
        training_df.withColumn("features", array_to_vector("vector"))
    )

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            predictionCol="cluster",
            initSteps=k + 1,
            maxIter=300,
            tol=1e-12,
            seed=seed,
        ).fit(training_df)

    if k == 1:
        clustered = training_df.withColumn("cluster", lit(0))
    else:
        with ThreadPoolExecutor(num_starts) as pool:
            best_model = min(
                pool.map(fit, range(num_starts)),
                key=lambda model: model.summary.trainingCost,
            )
        clustered = best_model.transform(training_df)
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    distance_sql = "sqrt(aggregate(zip_with(vector, mean, (v, m) -> (v - m) * (v - m)), 0D, (total, v) -> total + v))"
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        *points.columns, "cluster", f"{distance_sql} AS distance"
    )
