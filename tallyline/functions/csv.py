"""Quoted CSV lines: the grammar as Java patterns.

A line is split at commas outside double quotes.  A field that starts with a
quote is quoted: it must end with a quote before the next comma, its outer
quotes are removed, and a doubled quote inside stands for one.  A field that
does not start with a quote is taken as it is, with any quotes in it; a comma
between those does not split either.  A quote left open makes the whole line
malformed.

Lines are checked against anchored patterns (well-formedness, or a whole
typed record with field count and integer ranges); lines that pass can then
be parsed by Spark's own CSV parser, once :func:`standard_quoting` has quoted
fields that only hold quotes.
:func:`raw_fields` splits any well-formed line for diagnostics.  Every
pattern uses possessive loops over character classes, so long fields never
make the Java regex engine recurse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"](?:[^,"]++|"[^"]*+")*+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})?"
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf",({_QUOTED}|{_PLAIN}|)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return (a plain suffix test, no regex)."""
    col = _col(c)
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def is_well_formed(c: str | Column) -> Column:
    """True when the line follows the quoting rules above."""
    return _col(c).rlike(WELL_FORMED)


def raw_fields(c: str | Column) -> Column:
    """The fields of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_FIELD_AFTER_COMMA), 1)


def standard_quoting(c: str | Column) -> Column:
    """A well-formed line with every field that holds quotes, but does not start with one, quoted as a whole."""
    quoted = F.transform(
        raw_fields(c),
        lambda x: F.when(x.startswith('"') | ~x.contains('"'), x).otherwise(F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))),
    )
    return F.when(_col(c).rlike('(?:^|,)[^,"]+"'), F.array_join(quoted, ",")).otherwise(_col(c))


def _at_most(bound: int) -> str:
    """Digits (leading zeros already consumed) of a value from 0 to ``bound``.

    Built from the decimal digits of the bound: every shorter number, then for
    each position a smaller digit after the bound's prefix, then the bound.
    """
    digits = str(bound)
    n = len(digits)
    parts = []
    if n > 1:
        parts.append(f"[1-9][0-9]{{0,{n - 2}}}")
    for i, ch in enumerate(digits):
        lo = 1 if i == 0 else 0
        d = int(ch)
        if d > lo:
            rest = n - i - 1
            tail = f"[0-9]{{{rest}}}" if rest else ""
            parts.append(f"{digits[:i]}[{lo}-{d - 1}]{tail}")
    parts.append(digits)
    return "(?:" + "|".join(parts) + ")"


def integer_pattern(bits: int) -> str:
    """A signed decimal integer (leading zeros allowed) that fits in ``bits`` bits."""
    top = 2 ** (bits - 1)
    return rf"(?:-(?=[0-9])0*+{_at_most(top)}?|\+?(?=[0-9])0*+{_at_most(top - 1)}?)"


def record_pattern(columns, required=()) -> str:
    """One anchored pattern for a whole valid record.

    ``columns`` is a sequence of ``(name, kind)`` with kind ``bigint``,
    ``int`` or ``string``.  Integer fields may be quoted, must be empty or an
    in-range integer, and must be non-empty when their name is in
    ``required``.  The pattern checks quoting, the exact field count, types
    and ranges in one pass, so a filter on it stays inside generated code.
    One trailing carriage return is allowed.
    """
    fields = []
    for name, kind in columns:
        if kind == "string":
            fields.append(_FIELD)
            continue
        number = integer_pattern(64 if kind == "bigint" else 32)
        body = f'(?:{number}|"{number}")'
        fields.append(body if name in required else f'(?:{body}|""|)')
    return r"\A" + ",".join(fields) + r"\r?\z"
