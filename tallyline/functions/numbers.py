"""Strict integer parsing.

An integer field is an optional ``+`` or ``-`` followed by ASCII digits,
leading zeros allowed, fitting in 64 bits.  Anything else (blank, padded,
decimal, non-ASCII digits, out of range) fails the whole job, because a
silently dropped or NULL count would give a wrong total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long_or_null(c: str | Column, signed: bool = True) -> Column:
    """The 64-bit value of a strict integer field, or NULL if it is not one."""
    col = _col(c)
    pattern = SIGNED_DIGITS if signed else r"\A[0-9]+\z"
    return F.when(col.rlike(pattern), col.try_cast("long"))


def parse_long(c: str | Column, what: str = "integer") -> Column:
    """The 64-bit value of a strict integer field; raises on anything else."""
    col = _col(c)
    value = parse_long_or_null(col)
    message = F.concat(F.lit(f"not a 64-bit {what}: '"), F.coalesce(col, F.lit("NULL")), F.lit("'"))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message))
