"""Fixed-width bins and log-scaled star bars.

Bins use integer division truncated toward zero, so with width 20 and
origin 1 every key from -18 to 20 lands in bin 0 and -19 in bin -1.  The
arithmetic is done in DECIMAL(20,0) so that keys at the ends of the 64-bit
range cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(k: str | Column, width: int = 20, origin: int = 1) -> Column:
    """``(k - origin) / width`` truncated toward zero, as BIGINT."""
    shifted = _col(k).cast("decimal(20,0)") - F.lit(origin)
    return F.call_function("div", shifted, F.lit(width)).cast("long")


def range_label(b: str | Column, width: int = 20, origin: int = 1) -> Column:
    """Inclusive range of bin ``b``: bin 0 is ``1-20``, bin -1 is ``-19-0``."""
    wide = _col(b).cast("decimal(20,0)")
    lo = wide * width + origin
    hi = (wide + 1) * width + (origin - 1)
    return F.concat_ws("-", lo.cast("string"), hi.cast("string"))


def log_level(total: str | Column, factor: int = 4) -> Column:
    """``round(factor * log10(total + 1))``, halves up; 0 for totals of 0 or less."""
    t = F.greatest(_col(total), F.lit(0)).cast("double")
    return F.round(F.lit(float(factor)) * F.log10(t + 1.0)).cast("int")


def bar(level: str | Column, mark: str = "*") -> Column:
    """A run of ``level`` marks; empty for zero."""
    return F.repeat(F.lit(mark), _col(level))
