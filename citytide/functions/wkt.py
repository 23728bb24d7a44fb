"""Convert well-known text (WKT) to coordinate arrays and GeoJSON using Spark's built-in string and JSON functions.

A column has a single type, so coordinates are always nested four levels deep (polygons, rings, points, ordinates) and
shallower geometries are wrapped in single-element arrays. A third ordinate is Z (height) unless tagged as M (measure).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    to_json,
    upper,
    when,
)

from citytide.functions.jsontext import to_json_string
from citytide.functions.text import lookup

# Coordinate nesting depth of each GeoJSON geometry type.
NESTING_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
AREA_TYPES = ("Polygon", "MultiPolygon")
COLLECTION = "GeometryCollection"

# Every quantifier is possessive, so Java matches a ring of any length in one pass and without recursion.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:E[+-]?+\d++)?+"
_TAG = r"(?:\s++(?:ZM|Z|M))?+\b\s*+"


def _list_pattern(item: str) -> str:
    return rf"(?:EMPTY|\((?:\s*+{item}\s*+(?:,(?!\s*+\))|(?=\))))++\))"


def _geometry_pattern(tag: str, num_ordinates: int) -> str:
    position = rf"{_NUMBER}(?:\s++{_NUMBER}){{{num_ordinates - 1}}}+"
    point = rf"(?:EMPTY|\(\s*+{position}\s*+\))"
    line = _list_pattern(position)
    body_patterns = {
        "POLYGON|MULTILINESTRING": _list_pattern(line),
        "MULTIPOLYGON": _list_pattern(_list_pattern(line)),
        "LINESTRING": line,
        "POINT": point,
        "MULTIPOINT": _list_pattern(f"(?:{point}|{position})"),
    }
    return "|".join(
        rf"\b(?:{keywords}){tag}\b\s*+{body}"
        for keywords, body in body_patterns.items()
    )


_GEOMETRY = "|".join(
    _geometry_pattern(*variant)
    for variant in [("", 2), (r"(?:\s++[ZM])?+", 3), (r"\s++ZM", 4)]
)


def _extract_keyword(wkt: Column) -> Column:
    return upper(regexp_extract(wkt, r"^\s*+([A-Za-z]*+)", 1))


def _is_collection(wkt: Column) -> Column:
    """Validate a geometry collection: replace members with ``#`` and openings with ``[``, then check the nesting."""
    masked_wkt = regexp_replace(wkt, rf"(?i){_GEOMETRY}|\b{COLLECTION}{_TAG}EMPTY", "#")
    tokens = regexp_replace(
        regexp_replace(masked_wkt, rf"(?i)\b{COLLECTION}{_TAG}\(", "["), r"\s++", ""
    )

    def update_depth(depth: Column, token: Column) -> Column:
        return when(token == "[", depth + 1).when(
            depth > 0, depth - (token == ")").cast("int")
        )

    is_balanced = (
        aggregate(regexp_extract_all(tokens, lit("."), 0), lit(0), update_depth) == 0
    )
    has_members = tokens.rlike(r"^\[++#\)*+(?:,\[*+#\)*+)*+\z") & is_balanced
    return ~wkt.rlike(r"[#\[]") & ((tokens == "#") | has_members)


def geometry_type(wkt: Column) -> Column:
    """Return the GeoJSON type of a WKT string, ignoring case and extra whitespace, or null if the syntax is invalid."""
    type_name = lookup(
        _extract_keyword(wkt), {name.upper(): name for name in NESTING_DEPTHS}
    )
    return when(wkt.rlike(rf"(?i)^\s*+(?:{_GEOMETRY})\s*+\z"), type_name).when(
        _is_collection(wkt), COLLECTION
    )


def coordinates(wkt: Column, include_z: bool = True) -> Column:
    """Parse WKT into a four-level coordinate array. Only valid where :func:`geometry_type` is in ``NESTING_DEPTHS``.

    M values are dropped because GeoJSON does not support them. If ``include_z`` is false, every position is 2D.
    """
    keyword = _extract_keyword(wkt)
    body = regexp_extract(wkt, rf"(?is)^\s*+[A-Z]++{_TAG}(.*+)", 1)
    # Parse ordinates as JSON strings, because WKT allows number formats such as .5 and +1 that JSON does not.
    first_num = r"([-+.\d][^\s,()]*+)"
    next_num = r"\s++([^\s,()]++)"
    rest = r"[^,()]*+"
    positions = regexp_replace(body, first_num + next_num + rest, '["$1","$2"]')
    if include_z:
        has_z = body.rlike(rf"^[^-+.\d]*+{first_num}{next_num * 2}") & ~wkt.rlike(
            r"(?i)^\s*+[A-Z]++\s++M\b"
        )
        positions_3d = regexp_replace(
            body, first_num + next_num * 2 + rest, '["$1","$2","$3"]'
        )
        positions = when(has_z, positions_3d).otherwise(positions)
    # Parentheses around individual points are optional in WKT, so point types are nested by the padding alone.
    is_point_type = keyword.endswith("POINT")
    nested = replace(upper(positions), lit("("), when(is_point_type, "").otherwise("["))
    nested = replace(nested, lit(")"), when(is_point_type, "").otherwise("]"))
    nested = replace(nested, lit("EMPTY"), lit("[]"))
    padding = when(is_point_type, 3).otherwise(
        lookup(keyword, {name.upper(): 4 - n for name, n in NESTING_DEPTHS.items()})
    )
    padded = concat(repeat(lit("["), padding), nested, repeat(lit("]"), padding))
    parsed = from_json(
        when(wkt.contains("("), padded).otherwise("[]"),
        "array<array<array<array<string>>>>",
    )
    return parsed.try_cast("array<array<array<array<double>>>>")


def polygons_to_wkt(polygons: str) -> Column:
    """Serialize a column of 2D coordinates to a WKT POLYGON, or a MULTIPOLYGON if there are several polygons."""
    points_sql = "transform(ring, point -> array_join(point, ' '))"
    rings_sql = (
        f"transform(rings, ring -> '(' || array_join({points_sql}, ', ') || ')')"
    )
    body_sql = f"array_join(transform({polygons}, rings -> '(' || array_join({rings_sql}, ', ') || ')'), ', ')"
    return expr(f"""CASE size({polygons})
        WHEN 0 THEN 'POLYGON EMPTY' WHEN 1 THEN 'POLYGON ' || {body_sql} ELSE 'MULTIPOLYGON (' || {body_sql} || ')'
    END""")


def feature_json(properties: Column, geom_type: Column, coords: Column) -> Column:
    """Serialize a GeoJSON Feature, unwrapping the coordinates to the nesting depth of the geometry type."""
    coords_json = (
        when((geom_type == "MultiPolygon") | (size(coords) == 0), to_json(coords))
        .when(geom_type.isin("Polygon", "MultiLineString"), to_json(coords[0]))
        .when(geom_type.isin("LineString", "MultiPoint"), to_json(coords[0][0]))
        .otherwise(to_json(coords[0][0][0]))
    )
    template = (
        '{"type":"Feature","properties":%s,"geometry":{"type":"%s","coordinates":%s}}'
    )
    return format_string(template, to_json_string(properties), geom_type, coords_json)
