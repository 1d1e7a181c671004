"""Plain text lines in and out.

Lines are read with Spark's text source (one row per line, blank lines kept,
LF, CR and CRLF all end a line).  Key/value lines are cut at the first
separator only; a line without one is all key with an empty value.  Output
is unquoted ``key<TAB>value`` text, never CSV, because the CSV writer would
add quotes and escapes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_break: str | None = None) -> DataFrame:
    """One ``value`` row per line of a file, folder or glob.

    With ``line_break`` only that text ends a line.  Give LF for files that
    :func:`write_lines` wrote, whose lines may end in a CR of their own.
    """
    return spark.read.text(path, lineSep=line_break)


def read_lines_in_order(spark: SparkSession, path: str, line_break: str | None = None) -> DataFrame:
    """The lines of :func:`read_lines` in the order of part files and of their place in them.

    Spark reads large files first and long files in parts, so rows of a plain
    read come in another order.
    """
    placed = read_lines(spark, path, line_break).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
    )
    return placed.orderBy("file", "block", "row").select("value")


def split_key_value(
    df: DataFrame,
    col: str = "value",
    sep: str = "\t",
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Cut ``col`` at the first ``sep`` into ``key`` and ``value`` columns.

    The other columns of ``df`` are kept, so ``source`` and ``line_no``
    travel with each record.
    """
    parts = F.split(F.col(col), re.escape(sep), 2)
    k = F.get(parts, 0)
    v = F.coalesce(F.get(parts, 1), F.lit(""))
    keep = [c for c in df.columns if c not in (col, key, value)]
    return df.select(*keep, k.alias(key), v.alias(value))


def read_key_value(spark: SparkSession, path: str, sep: str = "\t", line_break: str | None = None) -> DataFrame:
    """Read text lines and cut each at its first ``sep`` into ``key, value``."""
    return split_key_value(read_lines(spark, path, line_break), sep=sep)


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def write_lines(df: DataFrame, cols: list[str | Column], path: str, sep: str = "\t") -> None:
    """Write ``cols`` joined by ``sep`` as text lines.

    NULL is written as an empty field.  The write fails if ``path`` exists,
    so an earlier result is never overwritten.  Row order is kept: a sorted
    DataFrame is written as range-ordered part files.
    """
    line = F.concat_ws(sep, *[_text(c) for c in cols]).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, key: str | Column, value: str | Column, path: str) -> None:
    """Write unquoted ``key<TAB>value`` lines; fails if ``path`` exists."""
    write_lines(df, [key, value], path)
