"""Grid points and rectangle areas for rectangle-rule sums."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.functions import integrate as ix


def with_grid_point(
    df: DataFrame, col: str = "i", lo: float = 1.0, hi: float = 10.0, points: int = 10000, out: str = "x"
) -> DataFrame:
    """Add the grid abscissa of 1-based index ``col``."""
    return df.withColumn(out, ix.grid_point(col, lo, hi, points))


def with_rectangle_area(
    df: DataFrame, col: str = "x", step: float = 9.0 / 9999, f=None, out: str = "area"
) -> DataFrame:
    """Add the area of one rectangle under ``f`` (default 1/x) at abscissa ``col``."""
    return df.withColumn(out, ix.rectangle_area(col, step, f))
