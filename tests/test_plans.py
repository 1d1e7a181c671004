"""Plan checks: no Python evaluation, pruned scans, one exchange for counts."""

from __future__ import annotations

import pytest

from tallyline.plans import citations, patent_table, patents, tallies, words
from tests.conftest import line_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query",
    [
        words.word_frequencies_from,
        words.corpus_statistics_from,
        patents.ids_by_group_from,
        patents.group_sizes_from,
        patent_table.latest_patent_records_from,
        tallies.log_histogram_from,
        tallies.riemann_sum_from,
        citations.group_citation_flows_from,
    ],
)
def test_no_python_evaluation(spark, folder, query):
    text = plan(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_word_count_reads_only_the_text_column(spark, folder):
    text = plan(words.word_frequencies_from(spark, folder))
    assert "ReadSchema: struct<value:string>" in text


def test_group_sizes_is_one_exchange_of_partial_counts(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(patents.group_sizes_from(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text and "collect_list" not in text


def test_riemann_sum_shuffles_one_row_per_task(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(tallies.riemann_sum_from(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_sum" in text


def test_word_pairs_are_counted_and_shuffled_once(spark):
    # Frequencies and total come from the same counts.  NULL text has no pairs; a repeated line counts again.
    lines = line_table(spark, ["a b", "a b", None, "b c"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = words.word_collocations(lines)
        text = plan(pairs)
        assert sorted(map(tuple, pairs.collect())) == [("a", "b", 2, 1.5), ("b", "c", 1, 3.0)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Subquery" in text and text.count("Generate explode") == 1


def test_rank_rounds_leave_edges_in_place(spark, monkeypatch):
    from tallyline.operators import graph

    plans = []
    stored = graph._stored

    def spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(graph, "_stored", spy)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "src BIGINT, dst BIGINT")
        graph.rank_scores(edges, tolerance=float("inf"), rounds_per_check=1, partitions=4)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    round_plan = plans[-1]
    exchanges = [line for line in round_plan.splitlines() if "Exchange" in line]
    assert not any("hashpartitioning(src" in line for line in exchanges)
    assert len(exchanges) == 2
