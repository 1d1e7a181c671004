"""Grouped counts, lists and sums; sorts; ranked top-n.

Counts and sums are planned by Catalyst as a partial aggregate before the
shuffle and a final one after it, so a hot key costs one row per task in
the exchange, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | list[str], out: str = "n") -> DataFrame:
    """Rows per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def shard_of(c: str | Column, shards: int) -> Column:
    """A shard number in ``0 .. shards-1`` that depends on the value alone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(col), F.lit(shards)).cast("int")


def collect_by_key(
    df: DataFrame, key: str, col: str, out: str = "ids", shards: int | None = None
) -> DataFrame:
    """Each key's values, duplicates kept, sorted bytewise and comma-joined.

    With ``shards`` the values of one key are spread over up to ``shards``
    rows by a hash of the value, so no single list holds a hot key's values.
    """
    keys = [key]
    src = df
    if shards:
        src = df.withColumn("shard", shard_of(col, shards))
        keys.append("shard")
    return src.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list(col)), ",").alias(out))


def sum_list_lengths(df: DataFrame, key: str, col: str, out: str = "n", sep: str = ",") -> DataFrame:
    """Sum over each key's rows of the number of ``sep``-separated items in ``col``.

    Items are counted with trailing empty items dropped, so an empty list
    counts 1 and a list of only separators counts 0.
    """
    from tallyline.functions.fields import field_count

    return df.groupBy(key).agg(F.sum(field_count(col, sep)).cast("long").alias(out))


def sum_by_key(df: DataFrame, key: str, col: str, out: str = "total") -> DataFrame:
    """64-bit sum of ``col`` per key; keys without rows are absent."""
    return df.groupBy(key).agg(F.sum(F.col(col).cast("long")).alias(out))


def order_free_sum(col: str | Column) -> Column:
    """The sum of a double column, the same to the last bit however its rows are split and ordered.

    Doubles round at every addition, decimals do not.  Each value is taken to
    20 decimal places; values from 10^15 on, infinities and NaN are added as
    doubles.  NULLs are skipped, and a sum over nothing is NULL.
    """
    value = F.col(col) if isinstance(col, str) else col
    usual = F.abs(value) < 1e15
    exact = F.sum(F.when(usual, value).cast("decimal(38,20)")).cast("double")
    rest = F.sum(F.when(~usual, value))
    return F.when(exact.isNull(), rest).when(rest.isNull(), exact).otherwise(exact + rest)


def labelled_total(df: DataFrame, col: str, label: str = "Riemann Sum:") -> DataFrame:
    """One ``label, total`` row summing ``col`` in any order; no row at all for empty input."""
    return df.groupBy(F.lit(label).alias("label")).agg(order_free_sum(col).alias("total"))


def sort_by_count(df: DataFrame, count_col: str = "n", tie_col: str = "word") -> DataFrame:
    """Ascending by count, ties by the second column bytewise; keeps every row."""
    return df.orderBy(F.col(count_col).asc(), F.col(tie_col).asc())


def sort_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Ascending by key: bytewise for text, numeric for numbers."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based, gap-free ``rank``.

    The limit runs as a per-partition top-n followed by one small merge, so
    only ``n`` rows per partition ever leave their task; the rank window
    then sees at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns]).orderBy(rank_col)
