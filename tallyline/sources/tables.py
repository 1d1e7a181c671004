"""Delivered line tables stored as Parquet.

Each table holds one row per delivered text line with the columns
``source`` (the delivered file), ``line_no`` (1-based), ``value`` (the line
without its break) and ``loaded_at`` (when the file was loaded).  Exact
repeats exist when a chunk was loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The line tables this library reads, one Parquet dataset each.
LINE_TABLES = (
    "patent_lines",
    "citation_lines",
    "corpus_lines",
    "count_lines",
    "index_lines",
    "tally_lines",
    "sample_lines",
)

LINE_SCHEMA = "source STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"


def read_table(spark: SparkSession, tables_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir/name.parquet``.

    Only the columns a plan uses are read, and filters on them are pushed
    into the Parquet scan by Catalyst.  A caller that parses few large files
    may ask for ``min_partitions``: the rows are then dealt out evenly.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(min_partitions) if min_partitions else df
