"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column | str) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, multiplying the cost of
    string parsing or array aggregation. It does not inline through a generator, so ``explode`` acts as a barrier.
    """
    return explode(array(F.expr(expr) if isinstance(expr, str) else expr))
