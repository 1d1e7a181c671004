"""Rectangle-rule integration over an even grid.

Index ``i`` (1-based) maps to ``x = (i - 1) * (hi - lo) / (points - 1) + lo``
and adds a rectangle of area ``step / x`` with ``step = (hi - lo) / (points - 1)``.
Indices outside 1..points are not rejected.  ``x = 0`` gives +Infinity
explicitly, because ANSI mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_point(i: str | Column, lo: float = 1.0, hi: float = 10.0, points: int = 10000) -> Column:
    """The grid abscissa of index ``i`` in double precision."""
    return (_col(i).cast("double") - 1.0) * (hi - lo) / float(points - 1) + lo


def reciprocal(x: Column) -> Column:
    """``1 / x`` in double precision; +Infinity at ``x = 0`` (ANSI mode would raise)."""
    return F.when(x == 0.0, F.lit(float("inf"))).otherwise(F.lit(1.0) / x)


def rectangle_area(x: str | Column, step: float, f=None) -> Column:
    """The area ``f(x) * step`` of one rectangle; ``f`` is a Column -> Column function.

    Without ``f`` the integrand is 1/x, computed as ``step / x`` and
    +Infinity at ``x = 0``.
    """
    col = _col(x)
    if f is not None:
        return f(col) * F.lit(step)
    return F.when(col == 0.0, F.lit(float("inf"))).otherwise(F.lit(step) / col)
