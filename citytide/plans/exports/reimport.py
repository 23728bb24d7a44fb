"""Load published documents back into tables, for users who have the files but not the source data."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    repeat,
    when,
)

from citytide.functions.barriers import evaluate_once
from citytide.functions.text import lookup
from citytide.functions.wkt import NESTING_DEPTHS
from citytide.operators.boards import DEFAULT_TARGET, TargetTime
from citytide.operators.profiles import METRICS
from citytide.plans.exports.arrivals import ARRIVALS_FILE
from citytide.plans.exports.boundary import BOUNDARY_FILE
from citytide.plans.exports.profile import PROFILE_FILE
from citytide.plans.exports.refresh import refresh
from citytide.sources.files import FileSystem
from citytide.sources.scripts import PART_BYTES, read_script_parts
from citytide.sources.sinks import write_table
from citytide.sources.tables import InputError, Location
from citytide.sources.workspace import checkpoint, resolve_output_folder

# Parse all numbers as doubles so that 3, 3.0 and 3e0 are equivalent. Coordinates are read as raw JSON strings.
_METRIC_ARRAYS_TYPE = (
    f"struct<{', '.join(f'{metric}: array<double>' for metric in METRICS)}>"
)
_PROFILE_SCHEMA = f"""generated string, range array<string>, days double,
    dongs map<string, struct<name: string, gu: string, m: {_METRIC_ARRAYS_TYPE}, obs: {_METRIC_ARRAYS_TYPE}>>"""
_BOUNDARY_SCHEMA = """type string, features array<struct<
    properties: struct<code: string, name: string, gu: string>, geometry: struct<type: string, coordinates: string>>>"""
_ARRIVALS_SCHEMA = """source string, snapshot_kst string, stations array<struct<name: string, received: string,
    arrivals: array<struct<
        line: string, service: string, updn: string, eta_s: double, msg: string, dest: string, last: boolean>>>>"""

_EXPLODE_HOURS_SQL = "explode(sequence(0, 23)) AS hour_of_day"


def _read_document(
    spark: SparkSession,
    path: str,
    js_variable: str,
    schema: str,
    field: str,
    part_bytes: int,
) -> DataFrame:
    """Parse the script at ``path`` into one row per ``part``. ``earlier`` counts the ``field`` items in prior parts."""
    if not FileSystem(spark, path).exists(path):
        raise InputError(f"the document {path} is missing")
    body = regexp_extract(
        "value", rf"(?s)\A\s*window\.{js_variable}\s*=\s*(\{{.*\}})\s*;\s*\z", 1
    )
    parsed = from_json(
        body, f"{schema}, broken string", {"columnNameOfCorruptRecord": "broken"}
    )
    parts = read_script_parts(spark, path, js_variable, field, part_bytes).select(
        "part", evaluate_once(parsed).alias("document")
    )
    parts = checkpoint(
        parts.select("part", "document.*").withColumn(
            "broken", isnotnull("broken") | isnull(field)
        )
    )
    part_stats = sorted(
        parts.selectExpr(
            "part", "broken", f"size({field}) - int(part > 0) AS items"
        ).collect()
    )
    if not part_stats or any(row.broken for row in part_stats):
        raise InputError(f"the document {path} cannot be read as window.{js_variable}")
    offsets_sql = ", ".join(
        map(str, accumulate((row["items"] for row in part_stats), initial=0))
    )
    return parts.withColumn("earlier", expr(f"array({offsets_sql})[part]"))


def _explode_items(document: DataFrame, field: str, *aliases: str) -> DataFrame:
    """Explode ``field`` with a document-wide ``index``, dropping the leading placeholder of parts after the first."""
    items = document.selectExpr(
        "part", "earlier", f"posexplode({field}) AS (index, {', '.join(aliases)})"
    )
    return items.filter("part = 0 OR index > 0").selectExpr(
        "earlier + index - int(part > 0) AS index", *aliases
    )


def _extract_header(document: DataFrame, document_name: str, *fields: str) -> DataFrame:
    """Return one row with the last non-null value of each of ``fields`` across the document's parts."""
    header_exprs = [
        max_by(field, when(isnotnull(field), col("part"))).alias(field)
        for field in fields
    ]
    return document.agg(lit(document_name).alias("document"), *header_exprs)


def _extract_profile_slots(profile: DataFrame) -> DataFrame:
    zones = _explode_items(profile, "dongs", "code", "zone").selectExpr(
        "*", _EXPLODE_HOURS_SQL
    )
    return zones.selectExpr(
        *("index + 1 AS zone_pos", "code", "hour_of_day", "zone.name", "zone.gu"),
        *[f"get(zone.m.{metric}, hour_of_day) AS {metric}" for metric in METRICS],
        *[
            f"bigint(get(zone.obs.{metric}, hour_of_day)) AS {metric}_obs"
            for metric in METRICS
        ],
    )


def _extract_features(boundary: DataFrame) -> DataFrame:
    features = _explode_items(boundary, "features", "feature")
    raw_json = col("feature.geometry.coordinates")
    padding = 4 - lookup(col("feature.geometry.type"), NESTING_DEPTHS)
    padded_json = concat(repeat(lit("["), padding), raw_json, repeat(lit("]"), padding))
    coordinates = from_json(
        when(raw_json.rlike(r"^\[\s*\]$"), raw_json).otherwise(padded_json),
        "array<array<array<array<double>>>>",
    )
    return features.select(
        expr("index + 1 AS feature_pos"),
        "feature.properties.*",
        expr("feature.geometry.type AS geometry_type"),
        coordinates.alias("coordinates"),
    )


def _extract_arrivals(arrivals: DataFrame) -> DataFrame:
    stations = _explode_items(arrivals, "stations", "board")
    trains = stations.selectExpr(
        "index", "board.name", "board.received", "posexplode_outer(board.arrivals)"
    )
    trains = trains.selectExpr(
        "index + 1 AS station_pos",
        "name AS station",
        "received",
        "pos + 1 AS arrival_pos",
        "col.*",
    )
    return trains.withColumn("eta_s", col("eta_s").cast("int")).withColumnRenamed(
        "last", "is_last"
    )


def import_documents(
    spark: SparkSession, site_dir: str, out_dir: str, part_bytes: int = PART_BYTES
) -> dict[str, DataFrame]:
    """Load the three documents in ``site_dir`` into tables under ``out_dir`` and return the tables keyed by name.

    ``profile_slots``, ``features`` and ``arrivals`` preserve nulls, duplicates and positions, and ``headings`` holds
    each document's remaining fields. A missing or unreadable file raises an error with its path before any table is
    overwritten. Documents are read in parallel in parts of about ``part_bytes``, which does not affect the result.
    """
    profile = _read_document(
        spark,
        f"{site_dir}/{PROFILE_FILE}",
        "PROFILE",
        _PROFILE_SCHEMA,
        "dongs",
        part_bytes,
    )
    boundary = _read_document(
        spark,
        f"{site_dir}/{BOUNDARY_FILE}",
        "BOUNDARY",
        _BOUNDARY_SCHEMA,
        "features",
        part_bytes,
    )
    arrivals = _read_document(
        spark,
        f"{site_dir}/{ARRIVALS_FILE}",
        "ARRIVALS",
        _ARRIVALS_SCHEMA,
        "stations",
        part_bytes,
    )
    features = checkpoint(_extract_features(boundary))
    if not features.filter("coordinates IS NULL").isEmpty():
        raise InputError(
            f"the document {site_dir}/{BOUNDARY_FILE} has a geometry that cannot be read"
        )
    headers = [
        _extract_header(profile, "profile", "generated", "range", "days").withColumn(
            "days", expr("bigint(days)")
        ),
        _extract_header(boundary, "boundary", "type"),
        _extract_header(arrivals, "arrivals", "source", "snapshot_kst"),
    ]
    tables = {
        "profile_slots": _extract_profile_slots(profile),
        "features": features,
        "arrivals": _extract_arrivals(arrivals),
        "headings": reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), headers
        ),
    }
    return {name: write_table(df, f"{out_dir}/{name}") for name, df in tables.items()}


def published_documents_import(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    target: TargetTime = DEFAULT_TARGET,
) -> DataFrame:
    """Publish the documents, reimport them under ``imported``, and join each zone's profile to its geometry stats.

    Returns 24 rows for each code in the profile or the features. When ``in_profile`` is false, the names come from the
    zone's first feature. Use :func:`import_documents` to load a folder that was published elsewhere.
    """
    site_dir = resolve_output_folder(spark, out_dir, "site")
    refresh(spark, location, site_dir, target)
    tables = import_documents(spark, site_dir, f"{site_dir}/imported")
    geometry_stats = (
        tables["features"]
        .groupBy("code")
        .agg(
            expr("min_by(struct(name, gu), feature_pos) AS first"),
            count("*").alias("features"),
            expr(
                "sum(size(filter(flatten(flatten(coordinates)), point -> size(point) > 0))) AS points"
            ),
        )
    )
    return (
        tables["profile_slots"]
        .join(
            geometry_stats.selectExpr("*", _EXPLODE_HOURS_SQL),
            ["code", "hour_of_day"],
            "full",
        )
        .selectExpr(
            *("code", "hour_of_day", "zone_pos IS NOT NULL AS in_profile"),
            *[
                f"IF(zone_pos IS NULL, first.{name}, {name}) AS {name}"
                for name in ("name", "gu")
            ],
            *METRICS,
            *[
                f"coalesce({name}, 0) AS {name}"
                for name in (
                    *(f"{metric}_obs" for metric in METRICS),
                    "features",
                    "points",
                )
            ],
        )
    )
