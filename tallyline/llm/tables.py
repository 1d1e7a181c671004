"""Reading the document tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own values, equal for repeated rows.

    It stands in for an id where ids may be null or shared by different rows.
    """
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def carried(df: DataFrame, *produced: str) -> list[Column]:
    """The columns of ``df`` that pass through: all but those an operator produces under the same name."""
    taken = {name.lower() for name in produced}
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]
