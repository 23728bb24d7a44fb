"""Repair zone boundaries so that every point belongs to exactly one valid geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    struct,
    when,
)

from citytide.functions.wkt import AREA_TYPES
from citytide.operators import overlay, shapes
from citytide.operators.containment import OUTLINE_EDGES, ShapeIndex
from citytide.operators.ordering import number_rows
from citytide.operators.overlay import ENCLOSED_AREA_SQL, LENGTH_SQL
from citytide.operators.shapes import SEGMENT_COLUMNS
from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    scratch_table,
    setting,
)

# A gap up to this fraction of its neighbour's area is treated as a sliver; a larger one as a missing zone.
SLIVER_SHARE = 0.25

_VALID_COORDINATES_SQL = (
    "forall(flatten(flatten(coordinates)), p -> abs(p[0]) <= 180 AND abs(p[1]) <= 90)"
)
_CLOSE_RINGS_SQL = "transform(coordinates, rings -> transform(rings, ring -> concat(ring, slice(ring, 1, 1))))"

# Rows with the same code and WKT share an outline ID.
_OUTLINE_HASH_SQL = "md5(to_json((admin_dong_code, boundary_wkt)))"

# The reason a WKT string is rejected, or null if it is usable.
_ERROR_REASON_SQL = f"""CASE
    WHEN wkt IS NULL THEN 'no_text'
    WHEN geometry_type IS NULL THEN 'unreadable'
    WHEN geometry_type NOT IN {AREA_TYPES} THEN 'not_an_area'
    WHEN NOT {_VALID_COORDINATES_SQL} THEN 'off_the_globe'
END"""


def _parse_outlines(boundaries: DataFrame) -> DataFrame:
    """Parse distinct outlines, closing rings and recording any ``fault``. ``claimant`` is the code, or else the outline ID."""
    distinct_wkt = boundaries.groupBy("admin_dong_code", "boundary_wkt").agg(
        expr("max((dong, sigungu)) AS names")
    )
    return shapes.with_geometry(
        distinct_wkt.withColumn("wkt", col("boundary_wkt"))
    ).selectExpr(
        f"{_OUTLINE_HASH_SQL} AS outline",
        "coalesce(admin_dong_code, outline) AS claimant",
        "admin_dong_code",
        "names.*",
        f"{_ERROR_REASON_SQL} AS fault",
        f"{_CLOSE_RINGS_SQL} AS coordinates",
    )


def _rank_outlines(outlines: DataFrame) -> DataFrame:
    """Rank outlines by descending fit and store the rank in ``label``.

    Fit is the fraction of an outline's length shared with other zones; a stale or shifted outline shares none.
    """
    segments = shapes.segments(outlines, "outline", "claimant")
    shared_flags = segments.groupBy(*SEGMENT_COLUMNS).agg(
        expr("min(claimant) != max(claimant) AS is_shared")
    )
    fit_scores = segments.join(
        shared_flags.hint("merge"), list(SEGMENT_COLUMNS)
    ).groupBy("outline")
    fit_scores = fit_scores.agg(
        expr(
            f"round(sum(IF(is_shared, {LENGTH_SQL}, 0)) / sum({LENGTH_SQL}), 6) AS fit"
        ),
        expr(f"round(sum({LENGTH_SQL}), 6) AS length"),
    )
    sort_keys = [
        desc("fit"),
        asc_nulls_last("admin_dong_code"),
        desc("length"),
        "outline",
    ]
    return number_rows(outlines.join(fit_scores, "outline"), sort_keys, "label")


def _assign_owners(ranked: DataFrame, index: ShapeIndex) -> DataFrame:
    """Map each non-stale outline's ``label`` to its ``owner``, the top-ranked label with the same code.

    An outline is stale if it overlaps a higher-ranked, non-stale outline with the same code, meaning that either covers
    an edge of the other. Disjoint or touching outlines of one code, such as a mainland and its island, are all kept.
    """
    claimants = ranked.select("label", "claimant")
    code_stats = claimants.groupBy("claimant").agg(
        F.min("label").alias("owner"), count("*").alias("outlines")
    )
    candidates = ranked.join(code_stats.filter("outlines > 1"), "claimant", "left_semi")
    covered = overlay.find_covering_labels(
        shapes.segments(candidates, "label", "claimant"), index, "label", "claimant"
    )
    overlaps = checkpoint(
        covered.filter("array_contains(labels, label)")
        .selectExpr(
            "label", "claimant", "explode(array_remove(labels, label)) AS other"
        )
        .join(claimants.toDF("other", "claimant"), ["other", "claimant"], "left_semi")
        .groupBy(greatest("label", "other").alias("worse"))
        .agg(F.min(least("label", "other")).alias("better"))
    )
    stale = overlaps.join(
        overlaps.selectExpr("worse AS better"), "better", "left_anti"
    ).selectExpr("worse AS label")
    return (
        claimants.join(stale, "label", "left_anti")
        .join(code_stats, "claimant")
        .select("label", "owner")
    )


def _find_dropped_rows(
    boundaries: DataFrame,
    outlines: DataFrame,
    ranked: DataFrame,
    owners: DataFrame,
    edge_owners: DataFrame,
):
    """Return the input rows that contribute no area to the repaired map, each with a ``reason``."""
    used_labels = edge_owners.selectExpr(
        "explode(array(on_left.label, on_right.label)) AS label"
    ).distinct()
    outline_status = outlines.join(
        ranked.select("outline", "label"), "outline", "left"
    ).join(owners, "label", "left")
    reason_sql = "coalesce(fault, IF(label IS NOT NULL AND owner IS NULL, 'stale', 'no_ground')) AS reason"
    dropped = outline_status.join(used_labels, "label", "left_anti").selectExpr(
        "outline", reason_sql
    )
    return (
        boundaries.withColumn("outline", expr(_OUTLINE_HASH_SQL))
        .join(dropped, "outline")
        .drop("outline")
    )


def _find_gap_sides(unowned_edges: DataFrame) -> DataFrame:
    """Return the half-edges of uncovered areas enclosed by zones, with a ``gap`` ID. The map's exterior is excluded.

    A counter-clockwise loop is the exterior ring of a gap. A clockwise loop encloses covered area and is a hole in
    the smallest gap that contains it, if any.
    """
    half_edges = checkpoint(overlay.with_loop_id(unowned_edges))
    loops = half_edges.groupBy("loop").agg(
        expr(f"{ENCLOSED_AREA_SQL} AS area"),
        F.min(struct(*SEGMENT_COLUMNS)).alias("side"),
    )
    loops = checkpoint(loops)
    exteriors = loops.filter("area > 0")
    islands = loops.filter("area < 0")
    gaps = exteriors.selectExpr("loop", "loop AS gap")
    if islands.count() > 1:
        outlines = half_edges.join(exteriors, "loop").groupBy(
            struct("area", "loop").alias("label")
        )
        index = ShapeIndex(
            outlines.agg(collect_list(struct(*SEGMENT_COLUMNS)).alias("edges"))
        )
        located_islands = index.locate(
            overlay.with_probe_point(islands.select("loop", "side.*")), "holder"
        )
        gaps = gaps.unionByName(
            located_islands.filter("holder IS NOT NULL").selectExpr(
                "loop", "holder.loop AS gap"
            )
        )
    return half_edges.join(gaps, "loop")


def _fill_gaps(half_edges: DataFrame, sliver_share: float) -> DataFrame:
    """Return the half-edges of all zones and gaps, merging each sliver into the zone with the longest shared border.
    Larger gaps get their own negative ID. A hole inside a single zone, such as a lake, is intentional and left unfilled.
    """
    zone_edges = half_edges.filter("owner IS NOT NULL")
    gap_edges = checkpoint(
        _find_gap_sides(half_edges.filter("owner IS NULL").drop("owner"))
    )
    shared_borders = gap_edges.groupBy("gap", "neighbour").agg(
        expr(f"round(sum({LENGTH_SQL}), 12) AS length"),
        expr(f"{ENCLOSED_AREA_SQL} AS area"),
    )
    gaps = shared_borders.groupBy("gap").agg(
        expr("min_by(neighbour, (-length, neighbour)) AS heir"),
        F.sum("area").alias("area"),
        count("*").alias("n"),
    )
    zone_areas = zone_edges.groupBy(col("owner").alias("heir")).agg(
        expr(f"{ENCLOSED_AREA_SQL} AS heir_area")
    )
    owner = when(col("area") <= sliver_share * col("heir_area"), col("heir")).otherwise(
        -col("gap")
    )
    owners = (
        gaps.filter("n > 1")
        .join(zone_areas, "heir")
        .select("gap", owner.alias("owner"))
    )
    return zone_edges.select("owner", *SEGMENT_COLUMNS).union(
        gap_edges.join(owners, "gap").select("owner", *SEGMENT_COLUMNS)
    )


def boundary_repair(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    sliver_share: float = SLIVER_SHARE,
) -> DataFrame:
    """Rebuild the boundaries as one valid geometry per code, with no overlaps or gaps.

    Open rings are closed and self-intersecting rings are split at their intersections. All non-stale outlines of a code
    are merged. Overlaps are assigned to the higher-ranked outline, and slivers to a neighbour. A large gap becomes a
    separate geometry, with ``is_gap`` set and no code.

    The result is written to the ``repaired`` folder, which can serve as another job's input location. Its
    ``dropped_boundaries`` table lists every input row that contributed no area, with the reason: ``no_text``,
    ``unreadable``, ``not_an_area``, ``off_the_globe``, ``stale``, or ``no_ground`` if it enclosed no area or all of its
    area was assigned to other outlines.
    """
    boundaries = read_table(spark, location, "zone_boundaries")
    outlines = checkpoint(_parse_outlines(boundaries))
    ranked = _rank_outlines(outlines.filter("fault IS NULL"))
    index = ShapeIndex(ranked.selectExpr("label", f"{OUTLINE_EDGES} AS edges"))
    owners = scratch_table(_assign_owners(ranked, index), "outline-owners")
    edges = overlay.split_at_intersections(
        checkpoint(shapes.segments(ranked.join(owners, "label")).distinct())
    )
    edge_owners = checkpoint(overlay.assign_edge_owners(edges, index, owners))

    rebuilt_outlines = overlay.outlines(
        _fill_gaps(overlay.extract_border_half_edges(edge_owners), sliver_share)
    )
    repaired = rebuilt_outlines.join(
        ranked.withColumnRenamed("label", "owner"), "owner", "left"
    ).selectExpr(
        "admin_dong_code", "dong", "sigungu", "boundary_wkt", "owner < 0 AS is_gap"
    )
    folder = f"{resolve_output_folder(spark, out_dir, 'tables')}/repaired"
    write_table(
        _find_dropped_rows(boundaries, outlines, ranked, owners, edge_owners),
        f"{folder}/dropped_boundaries.parquet",
    )
    # Each row holds all edges of a zone, so the default Arrow batch of 10,000 rows would hold much of the map.
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"):
        return write_table(repaired, f"{folder}/zone_boundaries.parquet")
