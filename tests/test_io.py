"""Text line readers and writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyline.plans import patents, words
from tallyline.sources import read_key_value, read_lines, split_key_value, write_key_value, write_lines
from tests.conftest import line_table, rows


def test_key_value_split_at_first_separator(spark):
    table = line_table(spark, ["a\tb\tc", "solo", "\tlead", ""])
    got = rows(split_key_value(table), "key", "value")
    assert got == [("a", "b\tc"), ("solo", ""), ("", "lead"), ("", "")]
    comma = rows(split_key_value(line_table(spark, ["1,2,3"]), sep=","), "key", "value")
    assert comma == [("1", "2,3")]


def test_round_trip_keeps_content_and_order(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", None), ("cé", 3)], "k STRING, v BIGINT").orderBy("k")
    write_key_value(df, "k", "v", f"{scratch}/out")
    back = rows(read_key_value(spark, f"{scratch}/out"), "key", "value")
    assert back == [("a", ""), ("b", "2"), ("cé", "3")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        write_key_value(df, "k", "v", f"{scratch}/out")


def test_job_outputs_are_sorted_text(spark, scratch):
    table = line_table(spark, ["b a a", "c"])
    words.write_word_frequencies(words.word_frequencies(table), f"{scratch}/wf")
    assert [r.value for r in read_lines(spark, f"{scratch}/wf").collect()] == ["a\t2", "b\t1", "c\t1"]
    words.write_count_pairs(words.rarest_words(table), f"{scratch}/rw")
    assert [r.value for r in read_lines(spark, f"{scratch}/rw").collect()] == ["1\tb", "1\tc", "2\ta"]
    patents.write_group_lines(patents.group_sizes(line_table(spark, ["1,a,b,c,X,Y"])), "n", f"{scratch}/gs")
    assert [r.value for r in read_lines(spark, f"{scratch}/gs").collect()] == ["XY\t1"]
    assert any(name.startswith("part-") for name in os.listdir(f"{scratch}/gs"))


def test_lines_keep_blank_lines(spark, scratch):
    path = f"{scratch}/in.txt"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("one\n\nthree\r\nfour\rfive")
    assert [r.value for r in read_lines(spark, path).collect()] == ["one", "", "three", "four", "five"]
    write_lines(read_lines(spark, path), ["value"], f"{scratch}/copy")


def test_stored_tables_hold_every_row_once(spark, scratch):
    from tallyline.plans import citations, patent_table

    # Made-up patent and citation lines, some malformed.
    lines = line_table(spark, ["1,1990,1,1988,US,CA,x", "short", "", '2,1990,1,,"US","CA",,1,1,1,1,1,t'])
    patents.store_patent_records(lines, f"{scratch}/rec", f"{scratch}/rej")
    assert spark.read.parquet(f"{scratch}/rec").count() + spark.read.parquet(f"{scratch}/rej").count() == 4
    patent_table.store_typed_patents(lines, f"{scratch}/typed", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/typed").count() == 1
    assert sorted(r["value"] for r in spark.read.parquet(f"{scratch}/q").collect()) == ["1,1990,1,1988,US,CA,x", "short"]
    cites = line_table(spark, ['"CITING","CITED"', "1,2", "x"])
    citations.store_citations(cites, f"{scratch}/cit", f"{scratch}/cq")
    assert rows(spark.read.parquet(f"{scratch}/cit"), "citing", "cited") == [(1, 2)]
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/cq").collect()] == ["x"]


def test_null_lines(spark):
    from tallyline.plans import tallies

    df = spark.createDataFrame([("s", 1, None, None), ("s", 2, "a a", None)], "source STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP")
    assert rows(words.word_frequencies(df)) == [("a", 2)]
    assert patents.group_sizes(df).count() == 0
    with pytest.raises((Py4JJavaError, PySparkException)):
        tallies.riemann_sum(df).collect()


def test_histogram_tally_total_and_index_writers(spark, scratch):
    from tallyline.plans import citations, tallies

    tally = line_table(spark, ["21\t4", "1\t90", "-19\t2", "1\t9"])
    tallies.write_histogram(tallies.log_histogram(tally), f"{scratch}/h")
    assert [r.value for r in read_lines(spark, f"{scratch}/h").collect()] == ["-19-0\t**", "1-20\t********", "21-40\t***"]
    tallies.write_tallies(tallies.merged_tallies(tally), f"{scratch}/t")
    assert [r.value for r in read_lines(spark, f"{scratch}/t").collect()] == ["-19\t2", "1\t99", "21\t4"]
    tallies.write_total(tallies.riemann_sum(line_table(spark, ["1"])), f"{scratch}/s")
    total = read_lines(spark, f"{scratch}/s").first().value.split("\t")
    assert total[0] == "Riemann Sum:" and abs(float(total[1]) - 9 / 9999) < 1e-15
    citations.write_citing_index(citations.citing_ids_by_cited(line_table(spark, ["3,2", "1,2", "1,5"])), f"{scratch}/c")
    assert [r.value for r in read_lines(spark, f"{scratch}/c").collect()] == ["2\t1,3", "5\t1"]


def test_written_order_survives_many_and_split_files(spark, scratch):
    from tallyline.sources import read_lines_in_order

    numbers = spark.range(4000).select(F.format_string("%05d", "id").alias("value"), F.repeat(F.lit("x"), (F.col("id") % 7 * 9).cast("int")).alias("tail"))
    write_lines(numbers.repartitionByRange(8, "value").sortWithinPartitions("value"), ["value", "tail"], f"{scratch}/o")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = [r["value"][:5] for r in read_lines_in_order(spark, f"{scratch}/o", "\n").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [f"{i:05d}" for i in range(4000)]


def test_totals_do_not_depend_on_partitions(spark):
    from tallyline.operators.aggregate import labelled_total

    areas = spark.range(1, 20_000).select((0.1 / F.col("id")).alias("area"))
    assert len({labelled_total(areas.repartition(n), "area").first()["total"] for n in (1, 13, 200)}) == 1
    odd = spark.createDataFrame([(1e300,), (None,), (2.5,), (float("inf"),)], "area DOUBLE")
    assert labelled_total(odd, "area").first()["total"] == float("inf")
    assert labelled_total(odd.where("area is null"), "area").first()["total"] is None
    assert labelled_total(odd.limit(0), "area").count() == 0
