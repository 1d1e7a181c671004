"""Stored tables kept current file by file, with stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.plans import incremental, patents, words
from tallyline.sources.parts import read_parts, write_parts
from tests.conftest import files_table, rows

FILES = {
    "w01/a.csv": ["1,1990,1,1988,US,CA,x", "2,1990,1,1988,US,CA,x", "bad"],
    "w02/b.csv": ["3,1990,1,1988,DE,,x,", "4,1990,1,1988,US,CA,x"],
    "w03/c.csv": ["5,1990,1,1988,FR,,x", "5,1990,1,1988,FR,,x"],
}


def test_upsert_equals_batch_and_skips_merged_files(spark, scratch):
    table = files_table(spark, FILES)
    store = f"{scratch}/store"
    first = incremental.upsert_group_sizes(spark, table, store)
    assert sorted(rows(first)) == sorted(rows(patents.group_sizes(table)))
    assert incremental.pending_files(table, read_parts(spark, store, "n BIGINT, source STRING")).count() == 0
    again = incremental.upsert_group_sizes(spark, table, store)
    assert sorted(rows(again)) == sorted(rows(first))


def test_stop_and_resume_counts_every_file_once(spark, scratch):
    table = files_table(spark, FILES)
    store = f"{scratch}/store"
    first = incremental.upsert_group_sizes(spark, table, store, max_files=1)
    assert rows(first) == [("USCA", 2)]
    # a run that stopped after writing one more file
    incremental.upsert_group_sizes(spark, table.where("source = 'w03/c.csv'"), store)
    done = incremental.upsert_group_sizes(spark, table, store)
    assert sorted(rows(done)) == sorted(rows(patents.group_sizes(table)))


def test_new_delivery_is_added(spark, scratch):
    table = files_table(spark, FILES)
    store = f"{scratch}/store"
    incremental.upsert_word_counts(spark, table.where("source != 'w03/c.csv'"), store)
    totals = incremental.upsert_word_counts(spark, table, store)
    assert sorted(rows(totals)) == sorted(rows(words.word_counts(table)))
    rare = incremental.rare_words_view(totals)
    assert sorted(rows(rare)) == sorted(rows(words.word_frequencies(table)))


def test_patent_table_upserts_equal_one_pass(spark, scratch):
    from tallyline.plans import patent_table

    # Made-up deliveries: a later file re-delivers patent 1 with new claims.
    line = '{pid},1990,1,,"US","CA",,1,{claims},1,1,1,t'
    table = files_table(
        spark,
        {
            "w01/a.csv": [line.format(pid=1, claims=1), line.format(pid=2, claims=1)],
            "w02/b.csv": [line.format(pid=1, claims=5), "junk"],
        },
    )
    store = f"{scratch}/patents"
    current = incremental.upsert_patent_table(spark, table, store)
    assert sorted(rows(current)) == sorted(rows(patent_table.latest_patent_records(table)))
    assert {r["patent_id"]: r["claims"] for r in current.collect()} == {1: 5, 2: 1}
    again = incremental.upsert_patent_table(spark, table.unionByName(table), store)
    assert sorted(rows(again)) == sorted(rows(current))


def test_a_partition_written_again_replaces_only_itself(spark, scratch):
    schema = "n BIGINT, source STRING"
    assert read_parts(spark, f"{scratch}/t", schema).count() == 0
    write_parts(spark.createDataFrame([(1, "a/1"), (2, "a/1"), (3, "007")], schema), f"{scratch}/t", "source")
    write_parts(spark.createDataFrame([(4, "a/1")], schema), f"{scratch}/t", "source")
    assert sorted(rows(read_parts(spark, f"{scratch}/t", schema))) == [(3, "007"), (4, "a/1")]


def test_files_without_records_are_merged_too(spark, scratch):
    table = files_table(spark, {"w00/none.csv": ["bad", ""], **FILES})
    incremental.upsert_group_sizes(spark, table, f"{scratch}/s")
    assert incremental.pending_files(table, read_parts(spark, f"{scratch}/s", "n BIGINT, source STRING")).count() == 0
