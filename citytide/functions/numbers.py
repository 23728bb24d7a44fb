"""Floating-point helpers: finiteness checks and decimal rounding based on a double's exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_PLACES = 3
COORDINATE_PLACES = 5

# 10**11 is the largest power of ten that can be multiplied exactly by half of a double's significand.
_MAX_PLACES = 11


def is_finite(expr: str) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"abs({expr}) < double('Infinity')")


def round_half_even_sql(expr: str, places: int) -> str:
    """Build SQL that rounds ``expr`` to ``places`` decimal places, with exact ties rounded to even.

    Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they treat 3.0035 as a tie
    although the stored value is slightly smaller. This scales the value and rounds it with ``rint`` instead. Only when
    the scaled value is exactly halfway is its rounding error computed (Dekker's exact product) to break the tie.
    Nulls, NaN, infinities and values too large to have decimals are returned unchanged.
    """
    if not 0 <= places <= _MAX_PLACES:
        raise ValueError(f"places must be between 0 and {_MAX_PLACES}, not {places}")
    x, scale = f"double({expr})", f"{10**places}D"
    scaled = f"({x} * {scale})"
    split_product = f"({x} * {2**27 + 1}D)"
    high = f"({split_product} - ({split_product} - {x}))"
    error = f"(({high} * {scale} - {scaled}) + ({x} - {high}) * {scale})"
    return f"""CASE
        WHEN abs({scaled}) >= {2**53}D THEN {x}
        WHEN abs({scaled} - rint({scaled})) = 0.5D AND {error} != 0D THEN ({scaled} + signum({error}) * 0.5D) / {scale}
        ELSE rint({scaled}) / {scale}
    END"""


def round_half_even(expr: str, places: int = METRIC_PLACES) -> Column:
    """Round the column or SQL expression ``expr``, matching Python's ``round``."""
    return F.expr(round_half_even_sql(expr, places))


def round_coordinates(coordinates: str, places: int = COORDINATE_PLACES) -> Column:
    """Round every value in a nested polygons / rings / points / ordinates array, preserving its structure."""
    return F.expr(f"""
        transform({coordinates}, polygon -> transform(polygon, ring -> transform(ring, point ->
            transform(point, ordinate -> {round_half_even_sql("ordinate", places)}))))
    """)
