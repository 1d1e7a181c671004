"""Citation parsing, counts, joins with the patent table and graph views."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.operators import graph
from tallyline.plans import citation_graph, citations
from tests.conftest import line_table, rows

# Made-up citation lines: header, blanks, repeats, a self-citation and junk.
LINES = ['"CITING","CITED"', "1,2", "1,2", "3,2", "2,2", "", "4, 5", "x,1", "+1,2", "99999999999999999999,1", "4,3"]


def test_parse_and_quarantine(spark):
    table = line_table(spark, LINES)
    got = rows(citations.parse_citations(table), "citing", "cited")
    assert got == [(1, 2), (1, 2), (3, 2), (2, 2), (4, 3)]
    bad = [r["value"] for r in citations.quarantined_citation_lines(table).collect()]
    assert bad == ["4, 5", "x,1", "+1,2", "99999999999999999999,1"]


def test_distinct_counts_and_frequency(spark):
    table = line_table(spark, LINES)
    assert dict(rows(citations.times_cited(table))) == {2: 3, 3: 1}
    assert dict(rows(citations.citations_made(table))) == {1: 1, 2: 1, 3: 1, 4: 1}
    assert dict(rows(citations.times_cited_frequency(table))) == {3: 1, 1: 1}
    assert rows(citations.times_cited_histogram(table)) == [(0, "1-20", 2, "**")]
    assert rows(citations.citations_made_histogram(table)) == [(0, "1-20", 4, "***")]
    assert rows(citations.citing_ids_by_cited(table).orderBy("cited")) == [(2, [1, 2, 3]), (3, [4])]


def test_quantiles_close_to_exact(spark):
    rnd = random.Random(7)
    pairs = [f"{c},{d}" for d in range(300) for c in range(rnd.randint(1, 60))]
    table = line_table(spark, pairs)
    n = sorted(r["n"] for r in citations.times_cited(table).collect())
    got = dict(rows(citations.approx_times_cited_quantiles(table)))
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(n) if v == value]
        assert any(abs(r - p * len(n)) <= 0.01 * len(n) + 1 for r in ranks)


def patent_line(pid, year, country, state):
    return f'{pid},{year},1,,"{country}","{state}",,1,1,1,1,1,t'


def test_joins_with_patent_table(spark):
    pats = line_table(spark, [patent_line(1, 1990, "US", "CA"), patent_line(2, 1980, "DE", ""),
                              patent_line(3, 1985, "US", "CA")])
    cits = line_table(spark, ["1,2", "1,2", "3,2", "1,9", "2,9", "3,1", "1,1"])
    assert dict(rows(citations.dangling_citations(cits, pats))) == {9: 2}
    by_group = sorted(rows(citations.times_cited_by_group(cits, pats)), key=str)
    assert by_group == sorted([("DE", None, 1, 2), ("US", "CA", 1, 2)], key=str)
    flows = sorted(rows(citations.group_citation_flows(cits, pats)))
    assert flows == [("US", "DE", 2), ("US", "US", 2)]
    lag = dict(rows(citations.citation_lag(cits, pats)))
    assert lag == {10: 1, 5: 1, -5: 1, 0: 1}
    top = rows(citations.most_cited_patents(cits, pats, n=3))
    assert top == [(1, 1, 2, "US", "CA", 1990), (2, 2, 2, "DE", None, 1980), (3, 9, 2, None, None, None)]
    by_year = {r["grant_year"]: r for r in citations.times_cited_by_grant_year(cits, pats).collect()}
    assert by_year[1985]["cited_patents"] == 0 and by_year[1985]["mean_citations"] == 0.0
    assert by_year[1990]["citations"] == 2 and by_year[1980]["citations"] == 2


def exact_ranks(edges, damping=0.85):
    nodes = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    m = np.zeros((n, n))
    for a, targets in out.items():
        for b in targets:
            m[index[b], index[a]] = 1.0 / len(targets)
    dangling = np.array([1.0 if v not in out else 0.0 for v in nodes])
    # r = (1-d)/N + d (M r + (dangling . r)/N)  →  (I - d M - d/N 1 dangling^T) r = (1-d)/N
    a = np.eye(n) - damping * m - damping / n * np.outer(np.ones(n), dangling)
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return {v: r[index[v]] for v in nodes}


def test_patent_rank_matches_exact_solution(spark):
    rnd = random.Random(3)
    edges = {(rnd.randint(1, 40), rnd.randint(1, 40)) for _ in range(120)}
    edges |= {(100, 101), (101, 102), (102, 100), (103, 100)}
    lines = [f"{a},{b}" for a, b in edges] + ["100,101", "5,5"]
    got = dict(rows(citation_graph.patent_rank(line_table(spark, lines))))
    want = exact_ranks([(a, b) for a, b in edges if a != b])
    assert set(got) == set(want)
    assert sum(got.values()) == pytest_approx(1.0)
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-6 * r


def pytest_approx(x):
    import pytest

    return pytest.approx(x, rel=1e-9)


def union_find_families(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_citation_families_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(1, 200), rnd.randint(1, 200)) for _ in range(150)]
    pairs += [(i, i + 1) for i in range(500, 540)] + [(999, 999)]
    table = line_table(spark, [f"{a},{b}" for a, b in pairs])
    got = dict(rows(citation_graph.citation_families(table)))
    assert got == union_find_families(pairs)
    sizes = dict(rows(citation_graph.family_sizes(table)))
    assert sizes[500] == 41 and sizes[999] == 1 and sum(sizes.values()) == len(got)


def test_patent_rank_rounds_carry_only_what_still_changes(spark, monkeypatch):
    sizes = []
    stored = graph._stored

    def spy(df):
        kept = stored(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "_stored", spy)
    edges = [(1000 + i, 2000 + i) for i in range(300)] + [(i, i + 1) for i in range(1, 9)]
    got = dict(rows(citation_graph.patent_rank(line_table(spark, [f"{a},{b}" for a, b in edges]))))
    want = exact_ranks(edges)
    assert set(got) == set(want) and all(abs(got[v] - r) <= 1e-9 * r for v, r in want.items())
    # edges, weighted edges and the first wave hold every patent; later steps only the chain's rest
    assert [n for n in sizes if n > 308] == [609] and sizes[-1] == 0
    assert sum(sizes[4:]) < 100


def test_citation_families_spread_a_giant_family_over_tasks(spark, monkeypatch):
    largest, plans = [], []
    written = graph.written

    def spy(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        kept = written(df, folder)
        largest.append(kept.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] or 0)
        return kept

    monkeypatch.setattr(graph, "written", spy)
    monkeypatch.setattr(graph, "HUB_EDGES", 100, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = line_table(spark, [f"{i},1" for i in range(2, 4002)]).repartition(8)
        got = dict(rows(citation_graph.citation_families(table)))
        sizes = rows(citation_graph.family_sizes(table))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == dict.fromkeys(range(1, 4002), 1) and sizes == [(1, 4001)]
    assert max(largest) < 2000
    # the hub's minimum goes to its links, which are not gathered by their common end
    joins = [plan for plan in plans if "Join" in plan]
    assert joins and all("BroadcastHashJoin" in plan for plan in joins)
