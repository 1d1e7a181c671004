"""From raw documents to packed training sequences.

Each stage takes a session, the documents and the folder of the delivered
tables, and works on all documents that the stage before it kept.  Every
stage but the last returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import jaccard_join, line_dedup, packing, personal_data, quality
from tallyline.llm.tables import read
from tallyline.session import new_folder, written


def _batches_of(spark: SparkSession, rows: int) -> None:
    """Hand documents to Python so many at a time.

    Documents have no greatest length, so small batches keep the memory of
    Python workers low.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def _resized(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought up to date, where they have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    _batches_of(spark, 1_000)
    return quality.score_quality(docs).where("is_good").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of all but the first of them.

    Copies of which nothing is left are left out: another document has their lines.
    """
    _batches_of(spark, 1_000)
    cleaned = line_dedup.drop_shared_lines(docs, keep_first=True)
    left = cleaned.where((F.col("n_dropped") == 0) | F.col("clean_text").rlike(r"\S"))
    return _resized(left.withColumn("text", F.col("clean_text")).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _batches_of(spark, 1_000)
    return jaccard_join.distinct_documents(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    _batches_of(spark, 1_000)
    return _resized(personal_data.redact(docs).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokens of all documents into sequences of equal length."""
    _batches_of(spark, 1_000)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), new_folder(spark, "corpus"))
    return STAGES[-1][1](spark, docs, sf_dir)
