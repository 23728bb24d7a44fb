"""Area-weighted interpolation of daily zone profiles onto a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, row_number

from citytide.operators import shapes
from citytide.operators.crossings import find_crossing_pairs, turn
from citytide.operators.ordering import estimate_partition_count
from citytide.operators.profiles import (
    METRICS,
    SLOT_KEYS,
    select_valid_facts,
    unpivot_metric_values,
)
from citytide.operators.shapes import SEGMENT_COLUMNS
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import (
    checkpoint,
    checkpoint_with_partitioning,
    scratch_table,
    setting,
)

# A band starts as one grid column. For a detailed zone, bands are halved up to _MAX_SPLIT_DEPTH times, until they
# average at most _POINTS_PER_BAND of its vertices.
_POINTS_PER_BAND = 512
_MAX_SPLIT_DEPTH = 16
_ZONE_BAND_KEYS = ("code", "bands_per_cell", "band")


def _height_in_cell_sql(west: str, east: str) -> str:
    """Return SQL for a line segment's mean height above the bottom of the row's cell, clipped to the cell."""
    min_y, max_y = (
        f"({func}({west}, {east}) - cell_y)" for func in ("least", "greatest")
    )
    bottom, top = (f"least(greatest({bound}, 0), 1)" for bound in (min_y, max_y))
    integral = f"({top} - {bottom}) * ({top} + {bottom}) / 2 + (greatest({max_y}, 1) - greatest({min_y}, 1))"
    return f"coalesce(try_divide({integral}, {max_y} - {min_y}), {bottom})"


def _partition_segments_by_band(zones: DataFrame, cells_per_degree: int) -> DataFrame:
    """Explode non-vertical segments into one row per ``band`` they span, and repartition by zone and band."""
    points_per_cell = (
        f"try_divide(size(xs), (array_max(xs) - array_min(xs)) * {cells_per_degree})"
    )
    split_depth = f"least(greatest(ceil(log2({points_per_cell} / {_POINTS_PER_BAND})), 0), {_MAX_SPLIT_DEPTH})"
    banded_zones = zones.withColumn(
        "xs", expr("transform(flatten(flatten(coordinates)), point -> point[0])")
    )
    banded_zones = banded_zones.withColumn(
        "bands_per_cell", expr(f"shiftleft(1, int({split_depth}))")
    )
    segments = checkpoint(
        shapes.segments(banded_zones, "code", "bands_per_cell").filter("x1 < x2")
    )
    west, east = (f"{x} * {cells_per_degree} * bands_per_cell" for x in ("x1", "x2"))
    band_segments = segments.withColumn(
        "band", expr(f"explode(sequence(floor({west}), ceil({east}) - 1))")
    )
    return checkpoint_with_partitioning(
        band_segments.repartition(
            estimate_partition_count(band_segments, band_segments.count()),
            *_ZONE_BAND_KEYS,
        )
    )


def _compute_band_shares(segments: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute :func:`cell_shares` from :func:`_partition_segments_by_band` output. Only the final sum shuffles."""
    crossing_fraction = f"{turn(3, 4, 1)} / ({turn(3, 4, 1)} - {turn(3, 4, 2)})"
    crossings = find_crossing_pairs(segments, _ZONE_BAND_KEYS).selectExpr(
        *_ZONE_BAND_KEYS,
        f"(x1 + (x2 - x1) * {crossing_fraction}) * {cells_per_degree} AS west",
    )
    edges = segments.withColumns(
        {name: col(name) * cells_per_degree for name in SEGMENT_COLUMNS}
    )
    band_start = "band / bands_per_cell"
    band_end = "(band + 1) / bands_per_cell"
    edges = edges.withColumns(
        {
            "entry": expr(f"greatest(x1, {band_start})"),
            "exit": expr(f"least(x2, {band_end})"),
        }
    )
    split_points = edges.selectExpr(
        *_ZONE_BAND_KEYS, "explode(array(entry, exit)) AS west"
    )
    split_points = split_points.union(
        crossings.filter(f"west BETWEEN {band_start} AND {band_end}")
    )
    band_window = Window.partitionBy(*_ZONE_BAND_KEYS).orderBy("west")
    strip_columns = {
        "strip": row_number().over(band_window),
        "east": lead("west").over(band_window),
    }
    # A task has about as many strips as edges. A hash join on the strips avoids sorting the many exploded edge rows.
    strips = checkpoint_with_partitioning(
        split_points.distinct().withColumns(strip_columns)
    ).hint("shuffle_hash")

    strip_window = Window.partitionBy(*_ZONE_BAND_KEYS, "strip").orderBy(
        expr("at.west + at.east")
    )
    edge_heights_sql = ", ".join(
        f"y1 + (y2 - y1) * ({side} - x1) / (x2 - x1) AS {side}"
        for side in ("west", "east")
    )
    trapezoids = (
        edges.join(
            strips.selectExpr(*_ZONE_BAND_KEYS, "west AS entry", "strip AS first"),
            [*_ZONE_BAND_KEYS, "entry"],
        )
        .join(
            strips.selectExpr(*_ZONE_BAND_KEYS, "west AS exit", "strip - 1 AS last"),
            [*_ZONE_BAND_KEYS, "exit"],
        )
        .withColumn("strip", expr("explode(sequence(first, last))"))
        .join(strips, [*_ZONE_BAND_KEYS, "strip"])
        .selectExpr(
            *_ZONE_BAND_KEYS,
            "strip",
            "east - west AS width",
            f"struct({edge_heights_sql}) AS at",
        )
        .withColumns(
            {
                "place": row_number().over(strip_window),
                "above": lead("at").over(strip_window),
            }
        )
        .filter("place % 2 = 1")
    )
    cell_y_sql = "explode(sequence(floor(least(at.west, at.east)), floor(greatest(above.west, above.east))))"
    height_sql = f"{_height_in_cell_sql('above.west', 'above.east')} - {_height_in_cell_sql('at.west', 'at.east')}"
    return (
        trapezoids.withColumn("cell_y", expr(cell_y_sql))
        .groupBy("code", expr(f"floor({band_start})").alias("cell_x"), "cell_y")
        .agg(expr(f"sum(width * ({height_sql})) AS weight"))
    )


def cell_shares(zones: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute the fraction of each grid cell covered by each ``code``, using the even-odd rule for intersecting rings.

    Each zone is split into vertical strips at its vertices, edge intersections and the grid lines. No edges cross
    within a strip, so from south to north they alternately enter and exit the interior, decomposing it into trapezoids.

    Strips never extend beyond their band, so segments are shuffled once by zone and band, and the decomposition runs
    within each partition. A wide or detailed zone has many bands, which distributes it across many tasks.
    """
    segments = _partition_segments_by_band(zones, cells_per_degree)
    # By default, Spark reshuffles both sides of a join when they are partitioned by only a subset of the join keys.
    with setting(
        zones.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        return scratch_table(
            _compute_band_shares(segments, cells_per_degree), "cell-shares"
        )


def zone_grid_apportionment(
    spark: SparkSession,
    location: Location,
    cells_per_degree: int = 128,
    least_weight: float = 0.001,
) -> DataFrame:
    """Compute each metric's area-weighted mean per grid cell and hour, for comparison with gridded data or older maps.

    A zone's weight is the fraction of the cell it covers, and weights below ``least_weight`` are dropped. Overlapping
    zones each contribute, so ``covered_share`` can exceed 1.
    """
    shares = cell_shares(
        shapes.deduplicate_zone_shapes(read_table(spark, location, "zone_boundaries")),
        cells_per_degree,
    )
    slots = select_valid_facts(read_table(spark, location, "zone_hourly")).groupBy(
        *SLOT_KEYS
    )
    slot_means = unpivot_metric_values(
        slots.agg(*[avg(metric).alias(metric) for metric in METRICS]), SLOT_KEYS
    )
    return (
        shares.filter(col("weight") >= least_weight)
        .join(slot_means, "code")
        .groupBy("cell_x", "cell_y", "metric", "hour_of_day")
        .agg(
            count("*").alias("zones"),
            F.sum("weight").alias("covered_share"),
            expr("sum(weight * metric_value) / sum(weight) AS mean_value"),
        )
    )
