"""Parquet tables that grow by one partition per delivered file or streamed batch.

Writing a partition again replaces it, so work that is repeated after a stop
changes nothing, and no other partition is read or written.  What the table
shows as a whole (totals, latest rows) is put together when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.session import exists


def write_parts(rows: DataFrame, table: str, part: str) -> None:
    """Write ``rows``, replacing exactly the partitions of column ``part`` that they hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table)


def read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from all partitions of ``table``; no rows if it was never written."""
    if not exists(table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(StructType.fromDDL(schema).names)
