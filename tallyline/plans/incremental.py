"""Incremental jobs: stored tables kept current as files are delivered.

A stored table holds what each delivered file (``source``) contributes, one
partition per file.  A run finds the files that have no partition yet and
adds theirs in one job, however many there are.  A file is therefore counted
once, whether a run is repeated or was stopped halfway.  Totals are summed
over the files when the table is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import patent_table, patents, words
from tallyline.session import new_folder
from tallyline.sources import read_table
from tallyline.sources.parts import read_parts, write_parts

PATENT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in patent_table.PATENT_COLUMNS) + ", line_no BIGINT, loaded_at TIMESTAMP, source STRING"


def pending_files(lines: DataFrame, stored: DataFrame, max_files: int | None = None) -> DataFrame:
    """``source`` of delivered files that the stored table lacks; with ``max_files`` only that many, oldest load first."""
    files = lines.groupBy("source").agg(F.max("loaded_at").alias("loaded_at"))
    todo = files.join(stored.select("source").distinct(), "source", "left_anti")
    return (todo if max_files is None else todo.orderBy("loaded_at", "source").limit(max_files)).select("source")


def merge_files(
    spark: SparkSession, lines: DataFrame, store: str, schema: str, contribution: Callable[[DataFrame], DataFrame], max_files: int | None = None
) -> DataFrame:
    """Add the contributions of pending files to the stored table and return all of it.

    ``contribution`` maps lines to rows of ``schema``, which holds their
    ``source``.  A row with nothing but the source marks each file as merged,
    also one that contributes nothing.
    """
    todo = pending_files(lines, read_parts(spark, store, schema), max_files)
    rows = contribution(lines.join(todo, "source", "left_semi"))
    write_parts(rows.unionByName(todo, allowMissingColumns=True).repartition("source"), store, "source")
    return read_parts(spark, store, schema)


def upsert_group_sizes(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None) -> DataFrame:
    """Keep ``group_key, n`` current by merging the counts of new patent files."""

    def counts(new: DataFrame) -> DataFrame:
        return patents.keyed_patents(new, keep=("source",)).groupBy("group_key", "source").agg(F.count(F.lit(1)).alias("n"))

    stored = merge_files(spark, lines, store, "group_key STRING, n BIGINT, source STRING", counts, max_files)
    return stored.where("n is not null").groupBy("group_key").agg(F.sum("n").alias("n"))


def upsert_word_counts(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None) -> DataFrame:
    """Keep total ``word, n`` current by merging the word counts of new corpus files."""
    stored = merge_files(spark, lines, store, "word STRING, n BIGINT, source STRING", words.word_frequencies_by_source, max_files)
    return stored.where("n is not null").groupBy("word").agg(F.sum("n").alias("n"))


def upsert_patent_table(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None) -> DataFrame:
    """Keep the current patent table by adding the typed rows of new patent files.

    The latest version of a patent wins whatever the order in which files are merged.
    """
    stored = merge_files(spark, lines, store, PATENT_SCHEMA, patent_table.typed_patent_records, max_files)
    latest = patent_table.latest_by_key(stored.where("patent_id is not null"), "patent_id", patent_table.latest_first())
    return latest.select(*patent_table.TABLE_COLUMNS)


def rare_words_view(word_totals: DataFrame, limit: int = words.RARE_LIMIT) -> DataFrame:
    """The rare-word table derived from stored totals: words with n below ``limit``."""
    return word_totals.where(F.col("n") < limit)


def upsert_group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every patent file into a fresh stored table."""
    return upsert_group_sizes(spark, read_table(spark, tables_dir, patents.PATENTS), new_folder(spark, "group-sizes"))


def upsert_word_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every corpus file into a fresh stored table."""
    return upsert_word_counts(spark, read_table(spark, tables_dir, words.CORPUS), new_folder(spark, "word-counts"))


def restartable_group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the group count, stop after its first file, then resume to the end."""
    lines = read_table(spark, tables_dir, patents.PATENTS)
    store = new_folder(spark, "restartable-group-sizes")
    upsert_group_sizes(spark, lines, store, max_files=1)
    return upsert_group_sizes(spark, lines, store)


def restartable_word_frequencies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word count, stop after its first file, resume, then keep rare words."""
    lines = read_table(spark, tables_dir, words.CORPUS)
    store = new_folder(spark, "restartable-word-counts")
    upsert_word_counts(spark, lines, store, max_files=1)
    return rare_words_view(upsert_word_counts(spark, lines, store))
