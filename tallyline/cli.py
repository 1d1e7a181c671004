"""Run a job from the command line, text files or line tables in, text lines out.

    spark-submit --py-files tallyline.zip tallyline/cli.py JOB INPUT OUTPUT [--parquet]
    python -m tallyline.cli JOB INPUT OUTPUT [--parquet]

INPUT is a file, folder or glob of text lines (or, with ``--parquet``, a
Parquet line table with ``source, line_no, value, loaded_at``).  OUTPUT must
not exist yet; the job writes unquoted tab-separated text lines there, in
the order the job defines.  ``chained_ids_and_sizes`` writes ``OUTPUT/ids``
and ``OUTPUT/sizes``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import citations, patents, tallies, words
from tallyline.sources import write_lines


def _lines(spark: SparkSession, path: str, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.parquet(path)
    return spark.read.text(path).withColumn("source", F.input_file_name())


# Each job: how to compute it from lines, and the columns of its text output.
JOBS = {
    "word_frequencies": (lambda s, d: words.word_frequencies(d).orderBy("word"), ["word", "n"]),
    "ordered_frequencies": (lambda s, d: words.ordered_frequencies(d), ["n", "word"]),
    "rarest_words": (lambda s, d: words.rarest_words(d), ["n", "word"]),
    "merged_word_counts": (lambda s, d: words.merged_word_counts(d).orderBy("word"), ["word", "n"]),
    "ids_by_group": (lambda s, d: patents.ids_by_group(d).orderBy("group_key"), ["group_key", "ids"]),
    "sharded_ids_by_group": (
        lambda s, d: patents.sharded_ids_by_group(d).orderBy("group_key", "shard"), ["group_key", "ids"]
    ),
    "group_sizes": (lambda s, d: patents.group_sizes(d).orderBy("group_key"), ["group_key", "n"]),
    "group_sizes_from_lists": (
        lambda s, d: patents.group_sizes_from_lists(d).orderBy("group_key"), ["group_key", "n"]
    ),
    "log_histogram": (lambda s, d: tallies.log_histogram(d), ["label", "bar"]),
    "merged_tallies": (lambda s, d: tallies.merged_tallies(d).orderBy("k"), ["k", "weight"]),
    "riemann_sum": (lambda s, d: tallies.riemann_sum(d).coalesce(1), ["label", "total"]),
    "ordered_group_sizes": (lambda s, d: patents.ordered_group_sizes(d), ["n", "group_key"]),
    "times_cited_frequency": (lambda s, d: citations.times_cited_frequency(d).orderBy("k"), ["k", "weight"]),
    "times_cited_histogram": (lambda s, d: citations.times_cited_histogram(d), ["label", "bar"]),
    "citing_ids_by_cited": (
        lambda s, d: citations.citing_ids_by_cited(d)
        .orderBy("cited")
        .select("cited", F.array_join(F.col("citing").cast("array<string>"), ",").alias("citing")),
        ["cited", "citing"],
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS) + ["chained_ids_and_sizes"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--parquet", action="store_true", help="INPUT is a Parquet line table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyline-{args.job}").getOrCreate()
    lines = _lines(spark, args.input, args.parquet)
    if args.job == "chained_ids_and_sizes":
        patents.chained_ids_and_sizes(spark, lines, f"{args.output}/ids", f"{args.output}/sizes")
        return
    build, cols = JOBS[args.job]
    write_lines(build(spark, lines), cols, args.output)


if __name__ == "__main__":
    main()
