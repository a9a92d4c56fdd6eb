"""Shares, percentages and range bands as exact column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parse import _col


def percent_half_up(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``digits`` decimals, exactly.

    Both inputs are non-negative counts. The rounding is done in integer
    arithmetic, ``floor((2 * part * 100 * 10^d + whole) / (2 * whole))``, so no
    binary fraction or decimal-division scale can move a value across a
    rounding boundary (23 of 160 gives 14.38), for groups of up to 10^14 rows.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    scale = 10 ** digits
    units = F.call_function("div", part * (2 * 100 * scale) + whole, F.nullif(whole, F.lit(0)) * 2)
    return F.when(whole > 0, units / F.lit(float(scale)))


def ratio_percent(part: Column | str, whole: Column | str) -> Column:
    """Unrounded ``part / whole * 100`` as a double."""
    return F.when(_col(whole) != 0, _col(part) / _col(whole) * 100.0)


# Victim age bands: lower edges of young adult, adult and senior, and their labels.
AGE_EDGES = (18, 25, 65)
AGE_LABELS = ("child", "young_adult", "adult", "senior")


def band(value: Column | str, edges: Sequence[int] = AGE_EDGES,
         labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label a number by ordered lower edges: below ``edges[0]`` is ``labels[0]``,
    from ``edges[i-1]`` up to ``edges[i]`` is ``labels[i]``, and so on.
    NULL gives NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
