"""Weighted fixed-width histograms with log-scaled star bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import histogram as hx


def with_bucket(df: DataFrame, col: str = "k", width: int = 20, origin: int = 1, out: str = "bucket") -> DataFrame:
    """Add the fixed-width bin of ``col``, truncated toward zero."""
    return df.withColumn(out, hx.bucket(col, width, origin))


def with_range_label(df: DataFrame, col: str = "bucket", width: int = 20, origin: int = 1, out: str = "label") -> DataFrame:
    """Add the inclusive ``lo-hi`` label of bin ``col``."""
    return df.withColumn(out, hx.range_label(col, width, origin))


def with_log_scale(df: DataFrame, col: str = "total", factor: int = 4, out: str = "level") -> DataFrame:
    """Add ``round(factor * log10(col + 1))``, 0 for totals of 0 or less."""
    return df.withColumn(out, hx.log_level(col, factor))


def with_bar(df: DataFrame, col: str = "level", mark: str = "*", out: str = "bar") -> DataFrame:
    """Add a run of ``col`` marks."""
    return df.withColumn(out, hx.bar(col, mark))


def log_histogram(
    df: DataFrame, key: str = "k", weight: str | None = "weight", width: int = 20, factor: int = 4
) -> DataFrame:
    """``bucket, label, total, bar`` for a table of keys and weights.

    ``total`` is the 64-bit sum of the weights in each bin (the row count
    when ``weight`` is None).  Empty bins are absent; rows are ordered by bin
    number, not by label.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    binned = df.select(hx.bucket(key, width).alias("bucket"), w.alias("_w"))
    totals = binned.groupBy("bucket").agg(F.sum("_w").alias("total"))
    return totals.select(
        "bucket",
        hx.range_label("bucket", width).alias("label"),
        "total",
        hx.bar(hx.log_level("total", factor)).alias("bar"),
    ).orderBy("bucket")
