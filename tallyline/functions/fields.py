"""Comma-separated fields and the patent record rules.

Fields are split at every separator with no regard for quotes, and
trailing empty fields are dropped: ``a,b,,`` has 2 fields, ``,`` has 0 and
the empty string has 1.  Spark's ``split`` keeps trailing empty strings, so
the trailing separators are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str = ",", limit: int = -1) -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    With ``limit`` > 0 the array holds at most ``limit`` entries and the last
    one is the unsplit remainder; counts below ``limit`` and the leading
    entries are unchanged, which is enough to test a minimum field count
    without splitting a long tail.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    col = _col(c)
    trimmed = F.rtrim(col, F.lit(sep))
    empty = F.array().cast("array<string>")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, re.escape(sep), limit))
    )


def field_count(c: str | Column, sep: str = ",") -> Column:
    """Number of fields under :func:`split_fields`, without building the array."""
    col = _col(c)
    trimmed = F.rtrim(col, F.lit(sep))
    n_sep = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))
    return F.when(col == "", F.lit(1)).when(trimmed == "", F.lit(0)).otherwise(n_sep + 1)


def before_first(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep`` (all of it when there is none)."""
    return F.get(F.split(_col(c), re.escape(sep), 2), 0)


def after_first(c: str | Column, sep: str) -> Column:
    """Text after the first ``sep`` (empty when there is none)."""
    return F.coalesce(F.get(F.split(_col(c), re.escape(sep), 2), 1), F.lit(""))


def join_fields(fields: Column, positions: tuple[int, ...]) -> Column:
    """Join the fields at ``positions`` (0-based) with no separator."""
    return F.concat(*[F.get(fields, p) for p in positions])
