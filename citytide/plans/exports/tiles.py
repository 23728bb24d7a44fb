"""Export zone features grouped by web map tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from citytide.functions.numbers import round_coordinates
from citytide.operators.joins import with_group_totals
from citytide.operators.ordering import running_total
from citytide.operators.shapes import parse_valid_shapes, zone_feature
from citytide.plans.exports.boundary import FEATURE_COLLECTION
from citytide.sources.sinks import write_table
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder

TILE_KEYS = ("zoom", "tile_x", "tile_y")
ZOOMS = (10, 12, 14)

# Latitude limit of the Web Mercator projection.
MAX_LATITUDE = 85.05

_POLYGON_BBOXES_SQL = """
    transform(filter(transform(coordinates, polygon -> flatten(polygon)), points -> size(points) > 0), points -> struct(
        array_min(transform(points, p -> p[0])) AS west, array_max(transform(points, p -> p[0])) AS east,
        array_min(transform(points, p -> p[1])) AS south, array_max(transform(points, p -> p[1])) AS north))
"""


def _tile_index_sql(normalized_coord: str) -> str:
    return f"int(least(greatest(floor(shiftleft(1, zoom) * {normalized_coord}), 0), shiftleft(1, zoom) - 1))"


def _tile_x_sql(longitude: str) -> str:
    return _tile_index_sql(f"({longitude} + 180) / 360")


def _tile_y_sql(latitude: str) -> str:
    lat_radians = (
        f"radians(least(greatest({latitude}, -{MAX_LATITUDE}D), {MAX_LATITUDE}D))"
    )
    return _tile_index_sql(
        f"(1 - ln(tan({lat_radians}) + sec({lat_radians})) / pi()) / 2"
    )


def _find_covered_tiles(features: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Find the tiles that intersect each polygon's bounding box. Only the feature key is replicated per tile."""
    tile_columns = (
        features.selectExpr("code", "feature_id", "inline(boxes)")
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumn(
            "tile_x",
            expr(f"explode(sequence({_tile_x_sql('west')}, {_tile_x_sql('east')}))"),
        )
    )
    # Repartition by tile column first so that a very large polygon is not exploded in a single task.
    tiles = tile_columns.repartition("feature_id", "zoom", "tile_x").withColumn(
        "tile_y",
        expr(f"explode(sequence({_tile_y_sql('north')}, {_tile_y_sql('south')}))"),
    )
    return tiles.select(*TILE_KEYS, "code", "feature_id").distinct()


def _build_tile_fragments(covered_tiles: DataFrame, features: DataFrame) -> DataFrame:
    """Build each tile's FeatureCollection as numbered ``text`` fragments: a prefix, one per feature, and a suffix."""

    def build_fragment(condition_sql: str, index_sql: str, text: Column) -> Column:
        return when(
            expr(condition_sql),
            struct(expr(index_sql).alias("piece"), text.alias("text")),
        )

    fragments = array(
        build_fragment("before = 0", "0L", lit(FEATURE_COLLECTION.opening)),
        build_fragment(
            "true", "before + 1", expr("concat(IF(before = 0, '', ','), feature)")
        ),
        build_fragment(
            "before + 1 = total", "total + 1", lit(FEATURE_COLLECTION.closing)
        ),
    )
    feature_offsets = running_total(
        covered_tiles, TILE_KEYS, ["code", "feature_id"], lit(1)
    )
    tile_features = feature_offsets.join(
        features.select("feature_id", "feature").hint("merge"), "feature_id"
    )
    return tile_features.select(*TILE_KEYS, inline(array_compact(fragments)))


def zone_tile_export(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    zooms: Sequence[int] = ZOOMS,
) -> DataFrame:
    """Write a FeatureCollection of unclipped zones per tile to ``zone_tiles``, so a map loads only its viewport.

    Returns the zones in each tile. The output is a table because one file per tile would create millions of small
    files. Every tile, regardless of size, is stored as ordered fragments, which :func:`read_tile` streams.
    """
    shapes = parse_valid_shapes(
        read_table(spark, location, "zone_boundaries"), "name", "gu"
    )
    shapes = shapes.withColumns(
        {
            "boxes": expr(_POLYGON_BBOXES_SQL),
            "coordinates": round_coordinates("coordinates"),
        }
    )
    feature_id = unhex(md5(to_json(struct("code", "name", "gu", "wkt")))).alias(
        "feature_id"
    )
    features = checkpoint(
        shapes.select("code", "boxes", feature_id, zone_feature().alias("feature"))
    )
    covered_tiles = checkpoint(_find_covered_tiles(features, zooms))

    fragments = _build_tile_fragments(covered_tiles, features).orderBy(
        *TILE_KEYS, "piece"
    )
    write_table(
        fragments,
        f"{resolve_output_folder(spark, out_dir, 'tiles')}/zone_tiles",
        "zoom",
    )

    return with_group_totals(
        covered_tiles.select(*TILE_KEYS, "code").distinct(),
        TILE_KEYS,
        count("*").alias("zones_in_tile"),
    )


def read_tile(
    spark: SparkSession, out_dir: str, zoom: int, tile_x: int, tile_y: int
) -> Iterator[str]:
    """Stream a stored tile's FeatureCollection as text fragments. The iterator is empty if the tile has no zones."""
    fragments = spark.read.parquet(f"{out_dir}/zone_tiles")
    tile_filter = (
        (col("zoom") == zoom) & (col("tile_x") == tile_x) & (col("tile_y") == tile_y)
    )
    return (
        row.text
        for row in fragments.filter(tile_filter)
        .orderBy("piece")
        .select("text")
        .toLocalIterator()
    )
