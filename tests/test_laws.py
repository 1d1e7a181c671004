"""Laws between queries, checked on the delivered tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.plans import citation_graph, citations, patent_table, patents, tallies, words
from tallyline.sources import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return {t: read_table(spark, folder, t) for t in ("patent_lines", "citation_lines", "corpus_lines", "tally_lines")}


def test_citation_count_laws(tables):
    lines = tables["citation_lines"]
    cited = citations.times_cited(lines)
    freq = citations.times_cited_frequency(lines)
    pairs = citations.citation_pairs(lines).count()
    agg = freq.agg(F.sum("weight").alias("w"), F.sum(F.col("k") * F.col("weight")).alias("kw")).first()
    assert agg["w"] == cited.count() and agg["kw"] == pairs
    hist_total = citations.times_cited_histogram(lines).agg(F.sum("total")).first()[0]
    assert hist_total == cited.count()
    lengths = citations.citing_ids_by_cited(lines).select("cited", F.size("citing").alias("n"))
    assert lengths.exceptAll(cited).count() == 0 and cited.exceptAll(lengths).count() == 0
    made = citations.citations_made(lines)
    assert citations.citations_made_histogram(lines).agg(F.sum("total")).first()[0] == made.count()


def test_family_laws(tables):
    fam = citation_graph.citation_families(tables["citation_lines"])
    assert fam.where(F.col("family") > F.col("patent")).count() == 0
    heads = fam.where(F.col("family") == F.col("patent")).count()
    sizes = citation_graph.family_sizes(tables["citation_lines"])
    assert heads == sizes.count()
    assert sizes.agg(F.sum("n")).first()[0] == fam.count()


def test_rank_sums_to_one(tables):
    total = citation_graph.patent_rank(tables["citation_lines"]).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, rel=1e-9)


def test_patent_record_laws(tables):
    lines = tables["patent_lines"]
    sizes = patents.group_sizes(lines)
    accepted = patents.parse_patent_records(lines)
    rejected = patents.rejected_patent_lines(lines)
    assert accepted.count() + rejected.count() == lines.count()
    assert sizes.agg(F.sum("n")).first()[0] == accepted.count()
    from_index = patents.ids_by_group(lines).select("group_key", F.size(F.split("ids", ",")).alias("n"))
    assert from_index.exceptAll(sizes).count() == 0
    by_year = patents.group_sizes_by_year(lines).groupBy("group_key").agg(F.sum("n").alias("n"))
    assert by_year.exceptAll(sizes).count() == 0
    distinct = patents.distinct_group_sizes(lines).withColumnRenamed("n", "d").join(sizes, "group_key")
    assert distinct.where(F.col("d") > F.col("n")).count() == 0
    shards = patents.sharded_ids_by_group(lines)
    merged = shards.groupBy("group_key").agg(
        F.array_join(F.sort_array(F.flatten(F.collect_list(F.split("ids", ",")))), ",").alias("ids")
    )
    assert merged.exceptAll(patents.ids_by_group(lines)).count() == 0
    hist = patents.group_size_histogram(lines).agg(F.sum("total")).first()[0]
    assert hist == sizes.count()


def test_word_laws(tables):
    lines = tables["corpus_lines"]
    rare = words.word_frequencies(lines)
    common = words.frequent_words(lines)
    assert rare.join(common, "word").count() == 0
    assert rare.count() + common.count() == words.word_counts(lines).count()
    stats = words.corpus_statistics(lines).first()
    assert stats["tokens"] == stats["punctuation_only"] + stats["codes"] + stats["words"]
    assert stats["rare_words"] == rare.count()
    per_source = words.word_frequencies_by_source(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert per_source.exceptAll(words.word_counts(lines)).count() == 0
    assert words.rarest_words(lines).count() == rare.count()


def test_tally_and_table_laws(tables):
    lines = tables["tally_lines"]
    merged = tallies.merged_tallies(lines)
    from tallyline.operators.histogram import log_histogram

    assert log_histogram(merged, "k", "weight").exceptAll(tallies.log_histogram(lines)).count() == 0
    typed = patent_table.typed_patent_records(tables["patent_lines"])
    latest = patent_table.latest_patent_records(tables["patent_lines"])
    assert latest.count() == typed.select("patent_id").distinct().count()
