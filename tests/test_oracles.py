"""Each query against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from tallyline.plans import citation_measures, citations, patent_table, patents, tallies, words
from tests.oracle import connect, same_rows

# (query over the tables, DuckDB statement, whether row order is part of the result)
CASES = {
    "word_frequencies": (words.word_frequencies_from, words.WORD_FREQUENCIES_SQL, False),
    "rarest_words": (words.rarest_words_from, words.RAREST_WORDS_SQL, True),
    "frequent_words": (words.frequent_words_from, words.FREQUENT_WORDS_SQL, False),
    "digit_code_counts": (words.digit_code_counts_from, words.DIGIT_CODE_COUNTS_SQL, False),
    "top_words": (words.top_words_from, words.TOP_WORDS_SQL, True),
    "word_frequencies_by_source": (words.word_frequencies_by_source_from, words.WORD_FREQUENCIES_BY_SOURCE_SQL, False),
    "word_index": (words.word_index_from, words.WORD_INDEX_SQL, False),
    "ordered_frequencies": (words.ordered_frequencies_from, words.ORDERED_FREQUENCIES_SQL, True),
    "merged_word_counts": (words.merged_word_counts_from, words.MERGED_WORD_COUNTS_SQL, False),
    "group_sizes": (patents.group_sizes_from, patents.GROUP_SIZES_SQL, False),
    "ids_by_group": (patents.ids_by_group_from, patents.IDS_BY_GROUP_SQL, False),
    "chained_ids_and_sizes": (patents.chained_ids_and_sizes_from, patents.GROUP_SIZES_SQL, False),
    "distinct_group_sizes": (patents.distinct_group_sizes_from, patents.DISTINCT_GROUP_SIZES_SQL, False),
    "group_sizes_by_year": (patents.group_sizes_by_year_from, patents.GROUP_SIZES_BY_YEAR_SQL, False),
    "patents_by_country": (patents.patents_by_country_from, patents.PATENTS_BY_COUNTRY_SQL, False),
    "patents_by_grant_year": (patents.patents_by_grant_year_from, patents.PATENTS_BY_GRANT_YEAR_SQL, False),
    "ordered_group_sizes": (patents.ordered_group_sizes_from, patents.ORDERED_GROUP_SIZES_SQL, True),
    "largest_groups": (patents.largest_groups_from, patents.LARGEST_GROUPS_SQL, True),
    "duplicate_patent_ids": (patents.duplicate_patent_ids_from, patents.DUPLICATE_PATENT_IDS_SQL, False),
    "rejected_patent_lines": (patents.rejected_patent_lines_from, patents.REJECTED_PATENT_LINES_SQL, False),
    "group_sizes_from_lists": (patents.group_sizes_from_lists_from, patents.GROUP_SIZES_FROM_LISTS_SQL, False),
    "delivery_audit": (patents.delivery_audit_from, patents.DELIVERY_AUDIT_SQL, False),
    "typed_patent_records": (patent_table.typed_patent_records_from, patent_table.TYPED_PATENT_RECORDS_SQL, False),
    "latest_patent_records": (patent_table.latest_patent_records_from, patent_table.LATEST_PATENT_RECORDS_SQL, False),
    "patents_by_assignee": (patent_table.patents_by_assignee_from, patent_table.PATENTS_BY_ASSIGNEE_SQL, False),
    "title_word_frequencies": (patent_table.title_word_frequencies_from, patent_table.TITLE_WORD_FREQUENCIES_SQL, False),
    "log_histogram": (tallies.log_histogram_from, tallies.LOG_HISTOGRAM_SQL, True),
    "merged_tallies": (tallies.merged_tallies_from, tallies.MERGED_TALLIES_SQL, False),
    "riemann_sum": (tallies.riemann_sum_from, tallies.RIEMANN_SUM_SQL, False),
    "parse_citations": (citations.parse_citations_from, citations.PARSE_CITATIONS_SQL, False),
    "times_cited": (citations.times_cited_from, citations.TIMES_CITED_SQL, False),
    "citations_made": (citations.citations_made_from, citations.CITATIONS_MADE_SQL, False),
    "times_cited_frequency": (citations.times_cited_frequency_from, citations.TIMES_CITED_FREQUENCY_SQL, False),
    "times_cited_histogram": (citations.times_cited_histogram_from, citations.TIMES_CITED_HISTOGRAM_SQL, True),
    "citations_made_histogram": (citations.citations_made_histogram_from, citations.CITATIONS_MADE_HISTOGRAM_SQL, True),
    "citing_ids_by_cited": (citations.citing_ids_by_cited_from, citations.CITING_IDS_BY_CITED_SQL, False),
    "dangling_citations": (citations.dangling_citations_from, citations.DANGLING_CITATIONS_SQL, False),
    "times_cited_by_group": (citations.times_cited_by_group_from, citations.TIMES_CITED_BY_GROUP_SQL, False),
    "group_citation_flows": (citations.group_citation_flows_from, citations.GROUP_CITATION_FLOWS_SQL, False),
    "citation_lag": (citations.citation_lag_from, citations.CITATION_LAG_SQL, False),
    "most_cited_patents": (citations.most_cited_patents_from, citations.MOST_CITED_PATENTS_SQL, True),
    "word_collocations": (words.word_collocations_from, words.WORD_COLLOCATIONS_SQL, False),
    "class_title_words": (patent_table.class_title_words_from, patent_table.CLASS_TITLE_WORDS_SQL, False),
    "co_cited_patents": (citation_measures.co_cited_patents_from, citation_measures.CO_CITED_PATENTS_SQL, False),
    "patent_citation_measures": (citation_measures.patent_citation_measures_from, citation_measures.PATENT_CITATION_MEASURES_SQL, False),
    "relative_citation_impact": (citation_measures.relative_citation_impact_from, citation_measures.RELATIVE_CITATION_IMPACT_SQL, False),
    "times_cited_by_grant_year": (citations.times_cited_by_grant_year_from, citations.TIMES_CITED_BY_GRANT_YEAR_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, connect(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, tables, name):
    folder, con = tables
    query, sql, ordered = CASES[name]
    got = query(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert same_rows(got, want, ordered), name


@pytest.mark.parametrize("name", ["typed_patent_records", "latest_patent_records", "dangling_citations", "citation_lag"])
def test_rare_patent_lines_of_the_larger_tables(spark, data_root, name):
    """Some rare forms of patent lines occur only in the larger tables."""
    test_query_matches_duckdb(spark, (f"{data_root}/sf0.1", connect(f"{data_root}/sf0.1")), name)
