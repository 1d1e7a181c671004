"""Citation measures and word pairs on small tables with known results."""

from __future__ import annotations

from itertools import combinations

from tallyline.plans import citation_measures, patent_table, words
from tests.conftest import line_table, rows


def patents(spark, *records):
    """Patent lines from (id, year, assignee, class, category, title)."""
    return line_table(spark, [f'{i},{year},10,,"US","CA",{who},2,,{cls},{cat},,"{title}"' for i, year, who, cls, cat, title in records])


def test_pairs_of_long_reference_lists_are_whole(spark):
    lists = {1: range(100, 123), 2: range(110, 116), 3: [100], 4: [4, 100]}
    lines = line_table(spark, [f"{a},{b}" for a, cited in lists.items() for b in cited] * 2)
    want = {}
    for cited in lists.values():
        for pair in combinations(sorted(cited), 2):
            want[pair] = want.get(pair, 0) + 1
    for part in (3, 23, 500):
        got = rows(citation_measures.co_cited_patents(lines, list_part=part))
        assert {(a, b): n for a, b, n, _ in got} == want and len(got) == len(want)
    similarity = {(a, b): s for a, b, _, s in got}
    assert similarity[110, 111] == 1.0 and similarity[100, 101] == 1 / 3


def test_measures_of_one_patent(spark):
    table = patents(spark, (1, 1990, 7, "001", 1, "a"), (2, 1980, 7, "001", 1, "b"), (3, 1984, 8, "002", 1, "c"), (4, 1995, "", "", "", "d"))
    citations = line_table(spark, ["1,2", "1,3", "1,99", "1,3", "4,1", "98,1"])
    got = {r["patent_id"]: tuple(r)[1:] for r in citation_measures.patent_citation_measures(citations, table).collect()}
    assert got[1] == (3, 2, 2 / 3, 0.5, None, 8.0, 5.0, 0.5)
    assert got[2] == (0, 1, None, None, 0.0, None, 10.0, None)
    assert got[4] == (1, 0, 1.0, 0.0, None, 5.0, None, None)


def test_impact_compares_within_year_and_category(spark):
    table = patents(spark, *[(i, 1990, "", "", 1 if i < 5 else "", "t") for i in range(1, 7)])
    citations = line_table(spark, ["9,1", "8,1", "7,1", "9,2", "1,99"])
    got = {r["patent_id"]: tuple(r)[3:] for r in citation_measures.relative_citation_impact(citations, table).collect()}
    assert got[1] == (3, 1.0, 3.0, 1.0) and got[2] == (1, 1.0, 1.0, 0.75) and got[3] == got[4] == (0, 1.0, 0.0, 0.5)
    assert got[5] == got[6] == (0, 0.0, None, 1.0)


def test_words_follow_each_other_within_a_line(spark):
    lines = line_table(spark, ["a a a", "b -- 12345678 c'", "a", "", "c b"])
    got = {(a, b): (n, lift) for a, b, n, lift in rows(words.word_collocations(lines))}
    assert got == {("a", "a"): (2, 2.0), ("b", "c"): (1, 4.0), ("c", "b"): (1, 4.0)}
    assert words.word_collocations(lines.limit(0)).count() == 0


def test_a_title_word_of_every_class_weighs_nothing(spark):
    table = patents(spark, (1, 1990, "", "001", 1, "the pump pump"), (2, 1990, "", "002", 1, "the lamp"), (3, 1990, "", "", 1, "no class"), (4, 1990, "", "003", 1, "--"))
    got = {(c, w): (n, k, round(x, 6)) for c, w, n, k, x in rows(patent_table.class_title_words(table))}
    assert got == {("001", "the"): (1, 2, 0.0), ("002", "the"): (1, 2, 0.0), ("001", "pump"): (2, 1, 1.386294), ("002", "lamp"): (1, 1, 0.693147)}
