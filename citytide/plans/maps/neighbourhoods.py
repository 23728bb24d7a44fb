"""Zone adjacency graph analyses: crowding clusters, coverage gaps and interpolation of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, isnan, lit

from citytide.operators import shapes
from citytide.operators.components import with_component
from citytide.operators.joins import with_group_totals
from citytide.operators.ordering import number_rows
from citytide.operators.paths import find_nearest_sources
from citytide.operators.profiles import (
    HOURS_OF_DAY,
    METRICS,
    SLOT_KEYS,
    unpivot_metrics,
    select_valid_facts,
    per_metric_exprs,
    compute_slot_means,
)
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, scratch_table

# Number of iterations chained in one query plan before the result is materialized to truncate the lineage.
_SWEEPS_PER_PLAN = 5


def build_zone_graph(boundaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (codes with a valid shape) and the edges (``a``, ``b``) between neighbours in both directions."""
    valid_shapes = checkpoint(
        shapes.parse_valid_shapes(boundaries).select("code", "coordinates")
    )
    edges = shapes.shared_borders(valid_shapes).selectExpr(
        "stack(2, code_a, code_b, code_b, code_a) AS (a, b)"
    )
    return valid_shapes.select("code").distinct(), scratch_table(edges, "neighbours")


def crowded_zone_clusters(
    spark: SparkSession, location: Location, min_congestion: float = 3.5
) -> DataFrame:
    """Find connected components of zones with mean bus congestion of at least ``min_congestion``, per hour of day."""
    zones, edges = build_zone_graph(read_table(spark, location, "zone_boundaries"))
    slot_means = compute_slot_means(
        select_valid_facts(read_table(spark, location, "zone_hourly")).filter(
            "bus IS NOT NULL"
        )
    )
    crowded_slots = (
        slot_means.filter((col("bus") >= min_congestion) & ~isnan("bus"))
        .join(zones, "code")
        .select(*SLOT_KEYS)
    )
    # Consecutive codes are geographically close, so numbering by hour and code keeps most edges within one node block.
    nodes = number_rows(crowded_slots, ["hour_of_day", "code"], "node")
    nodes = nodes.withColumn("node", expr("shiftleft(bigint(hour_of_day), 48) + node"))
    crowded_edges = (
        edges.filter("a < b")
        .join(nodes.selectExpr("code AS a", "hour_of_day", "node AS node_a"), "a")
        .join(
            nodes.selectExpr("code AS b", "hour_of_day", "node AS node_b"),
            ["b", "hour_of_day"],
        )
        .selectExpr("node_a AS a", "node_b AS b")
    )
    components = checkpoint(with_component(nodes, checkpoint(crowded_edges)))
    cluster_aggs = [
        F.min("code").alias("cluster_code"),
        count("*").alias("cluster_size"),
    ]
    clustered = with_group_totals(components, ["component"], *cluster_aggs)
    return clustered.select("hour_of_day", "code", "cluster_code", "cluster_size")


def nearest_covered_zone(spark: SparkSession, location: Location) -> DataFrame:
    """For each zone and metric, find the nearest zone with observations and its distance in hops."""
    zones, edges = build_zone_graph(read_table(spark, location, "zone_boundaries"))
    facts = select_valid_facts(read_table(spark, location, "zone_hourly"))
    counts = facts.groupBy("code").agg(*per_metric_exprs("count({m}) AS {m}"))
    covered_zones = unpivot_metrics(counts, ["code"], observations="{m}").filter(
        "observations > 0"
    )
    nearest_sources = find_nearest_sources(
        covered_zones.selectExpr("metric AS layer", "code AS node"), edges
    )
    nearest_zones = nearest_sources.selectExpr(
        "node AS code", "layer AS metric", "hops", "source AS source_code"
    )
    return zones.withColumn("metric", explode(lit(list(METRICS)))).join(
        nearest_zones, ["code", "metric"], "left"
    )


def uncovered_zone_interpolation(
    spark: SparkSession, location: Location, num_iterations: int = 10
) -> DataFrame:
    """Compute mean parking occupancy per zone and hour, interpolating unobserved slots from neighbouring zones.

    Uses Jacobi iteration: each unobserved slot takes the mean of its neighbours' values from the previous iteration.
    """
    zones, edges = build_zone_graph(read_table(spark, location, "zone_boundaries"))
    slot_means = compute_slot_means(
        select_valid_facts(read_table(spark, location, "zone_hourly")).filter(
            "parking IS NOT NULL"
        )
    )
    slots = zones.withColumn("hour_of_day", explode(expr(HOURS_OF_DAY))).join(
        slot_means, list(SLOT_KEYS), "left"
    )
    slots = scratch_table(slots.selectExpr(*SLOT_KEYS, "parking AS occupancy"), "slots")
    observed = slots.filter("occupancy IS NOT NULL")
    unobserved = slots.filter("occupancy IS NULL").select(*SLOT_KEYS)

    # Values propagate only to unobserved slots, so each iteration joins on just their incoming edges.
    incoming_edges = unobserved.join(edges, expr("code = b")).selectExpr(
        "a AS code", "hour_of_day", "b AS receiver"
    )
    incoming_edges = scratch_table(incoming_edges, "inflows")
    estimates = observed.limit(0)
    for iteration in range(1, num_iterations + 1):
        neighbour_values = observed.unionByName(estimates).join(
            incoming_edges, list(SLOT_KEYS)
        )
        estimates = (
            neighbour_values.groupBy("receiver", "hour_of_day")
            .agg(avg("occupancy"))
            .toDF(*SLOT_KEYS, "occupancy")
        )
        if iteration % _SWEEPS_PER_PLAN == 0 and iteration < num_iterations:
            estimates = scratch_table(estimates, "estimates")

    interpolated = unobserved.join(estimates, list(SLOT_KEYS), "left").selectExpr(
        *SLOT_KEYS, "false AS is_observed", "occupancy"
    )
    return observed.selectExpr(
        *SLOT_KEYS, "true AS is_observed", "occupancy"
    ).unionByName(interpolated)
