"""Single operators applied to the delivered tables.

Each function runs one operator of :mod:`tallyline.operators` or
:mod:`tallyline.sources` over a real table, the way the jobs use it, so any
step of a job can be inspected on the data it sees.  Together they follow
the jobs' step order: read and split lines, cut and check fields, re-key,
tokenize and clean words, count, collect and sum by key, sort, bin and draw
histograms, and place grid samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import fields as fx
from tallyline.operators import aggregate, histogram, integrate, records, text
from tallyline.plans import patents, tallies, words
from tallyline.session import new_folder
from tallyline.sources import read_key_value, read_lines, read_lines_in_order, read_table, split_key_value, write_key_value, write_lines


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Scans and sinks ------------------------------------------------------------

def read_lines_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines written out as text files, then read back one row per line."""
    path = new_folder(spark, "lines") + "/corpus"
    write_lines(_table(spark, tables_dir, words.CORPUS), ["value"], path)
    return read_lines(spark, path)


def read_key_value_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count lines written out as text, then read back cut at the first tab."""
    path = new_folder(spark, "key-value") + "/counts"
    write_lines(_table(spark, tables_dir, words.COUNTS), ["value"], path)
    return read_key_value(spark, path)


def write_key_value_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group sizes written as ``group_key<TAB>n`` text, read back as lines in order."""
    path = new_folder(spark, "written") + "/group-sizes"
    write_key_value(patents.group_sizes(_table(spark, tables_dir, patents.PATENTS)).orderBy("group_key"), "group_key", "n", path)
    return read_lines_in_order(spark, path, "\n")


# Projections, generators and filters ---------------------------------------

def _patent_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_key_value(_table(spark, tables_dir, patents.PATENTS).select("value"), sep=",")


def split_fields_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patent lines cut at the first comma, the rest split into fields."""
    return records.split_fields(_patent_kv(spark, tables_dir), "value", "fields").select("key", "fields")


def require_fields_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patent records with at least five fields after the id."""
    return records.require_fields(split_fields_from(spark, tables_dir), "fields", patents.MIN_FIELDS)


def rekey_by_fields_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted patent records re-keyed by their 5th and 6th line fields."""
    return records.rekey_by_fields(require_fields_from(spark, tables_dir), "key", "fields", patents.KEY_POSITIONS)


def cast_integers_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally lines cut into k and weight, both strict 64-bit integers."""
    kv = split_key_value(_table(spark, tables_dir, tallies.TALLIES).select("value"), key="k", value="weight")
    return records.cast_integers(kv, ["k", "weight"])


def tokenize_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per corpus token."""
    return text.tokenize(_table(spark, tables_dir, words.CORPUS), "value", "token")


def strip_punctuation_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus tokens with their cleaned word."""
    return text.strip_punctuation(tokenize_from(spark, tables_dir), "token", "word")


def drop_empty_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned corpus words, punctuation-only tokens dropped."""
    return text.drop_empty(strip_punctuation_from(spark, tables_dir), "word")


def drop_digit_codes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned corpus words without 8-digit codes."""
    return text.drop_digit_codes(drop_empty_from(spark, tables_dir), "word")


def keep_counts_below_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word totals kept below 1000."""
    return text.keep_counts_below(count_by_key_from(spark, tables_dir), "n", words.RARE_LIMIT)


def swap_count_pairs_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count lines as ``n, word``."""
    return text.swap_count_pairs(_table(spark, tables_dir, words.COUNTS))


# Aggregations and sorts -----------------------------------------------------

def count_by_key_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned corpus word."""
    return aggregate.count_by_key(drop_digit_codes_from(spark, tables_dir).select("word"), "word")


def collect_by_key_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patent ids per group key, sorted and comma-joined."""
    return aggregate.collect_by_key(rekey_by_fields_from(spark, tables_dir), "group_key", "id", "ids")


def sum_list_lengths_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total item count of stored id lists per key."""
    kv = split_key_value(_table(spark, tables_dir, patents.INDEX).select("value"), key="group_key", value="ids")
    return aggregate.sum_list_lengths(kv, "group_key", "ids", "n")


def sum_by_key_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally weights summed per width-20 bucket."""
    binned = histogram.with_bucket(cast_integers_from(spark, tables_dir), "k")
    return aggregate.sum_by_key(binned, "bucket", "weight", "total")


def labelled_total_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled rectangle-area total over the sample table."""
    return aggregate.labelled_total(with_rectangle_area_from(spark, tables_dir), "area")


def sort_by_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count pairs ordered by count, then word."""
    return aggregate.sort_by_count(swap_count_pairs_from(spark, tables_dir), "n", "word")


def sort_by_key_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group sizes in key order."""
    return aggregate.sort_by_key(patents.group_sizes(_table(spark, tables_dir, patents.PATENTS)), "group_key")


# Derived columns -------------------------------------------------------------

def with_bucket_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally rows with their width-20 bucket."""
    return histogram.with_bucket(cast_integers_from(spark, tables_dir), "k")


def with_range_label_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket totals with their ``lo-hi`` label."""
    return histogram.with_range_label(sum_by_key_from(spark, tables_dir), "bucket")


def with_log_scale_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled bucket totals with their log-scaled bar length."""
    return histogram.with_log_scale(with_range_label_from(spark, tables_dir), "total")


def with_bar_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled bucket totals with their star bar, ordered by bucket."""
    return histogram.with_bar(with_log_scale_from(spark, tables_dir), "level").orderBy("bucket")


def with_grid_point_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample indices with their grid abscissa."""
    kv = _table(spark, tables_dir, tallies.SAMPLES).select(fx.before_first("value", "\t").alias("i"))
    return integrate.with_grid_point(records.cast_integers(kv, ["i"], "sample index"), "i")


def with_rectangle_area_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample indices with abscissa and rectangle area."""
    return integrate.with_rectangle_area(with_grid_point_from(spark, tables_dir), "x")
