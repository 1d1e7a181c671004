"""Patent-record jobs: field rules, indexes, shards and group counts."""

from __future__ import annotations

from tallyline.plans import patents
from tallyline.sources import read_key_value
from tests.conftest import files_table, line_table, rows

# Made-up patent lines: a header, repeats, short and trailing-empty records,
# colliding keys and a quoted comma.
RECORDS = [
    '"ID","YEAR","DAY","APP","COUNTRY","STATE","X"',
    '101,1990,1,1988,"US","TX",1',
    '102,1990,1,,"US","TX",1',
    '102,1990,1,,"US","TX",1',
    '103,1991,2,1989,"US","CA",1',
    '104,1991,2,1989,"FR","",1',
    "105,1992,3,1990,DE,,1",
    "106,1992,3,1990,DE,,",
    "107,1992,3",
    "108,1993,4,1991,AB,C",
    "109,1993,4,1991,A,BC",
    '110,1993,4,1991,"Korea, South","",1',
]
EXPECTED = [
    ('"COUNTRY""STATE"', '"ID"', 1),
    ('"FR"""', "104", 1),
    ('"Korea South"', "110", 1),
    ('"US""CA"', "103", 1),
    ('"US""TX"', "101,102,102", 3),
    ("ABC", "108,109", 2),
    ("DE", "105", 1),
]


def test_ids_by_group_and_group_sizes(spark):
    table = line_table(spark, RECORDS)
    ids = rows(patents.ids_by_group(table).orderBy("group_key"))
    sizes = dict(rows(patents.group_sizes(table)))
    assert ids == [(k, v) for k, v, _ in EXPECTED]
    assert sizes == {k: n for k, _, n in EXPECTED}


def test_rejected_lines_complement_accepted(spark):
    table = line_table(spark, RECORDS + ["", ",,,,,,", "solo"])
    rejected = sorted(rows(patents.rejected_patent_lines(table), "value", "field_count"))
    assert rejected == sorted([("", 1), ("106,1992,3,1990,DE,,", 4), ("107,1992,3", 2), (",,,,,,", 0), ("solo", 1)])
    accepted = patents.parse_patent_records(table).count()
    assert accepted + len(rejected) == table.count()
    fields = rows(patents.parse_patent_records(line_table(spark, ['7,a,b,c,"US","CA",x\r'])), "fields", "group_key")
    assert fields == [(["a", "b", "c", '"US"', '"CA"', "x\r"], '"US""CA"')]


def test_sharded_index_laws(spark):
    lines = [f"{i},1990,1,1988,US,CA,x" for i in range(300)] + [f"{i},1990,1,1988,DE,,x" for i in range(5)]
    table = line_table(spark, lines)
    shards = patents.sharded_ids_by_group(table, shards=16)
    assert shards.where("shard < 0 OR shard > 15").count() == 0
    merged = {}
    for key, _, ids in rows(shards):
        merged.setdefault(key, []).extend(ids.split(","))
    full = dict(rows(patents.ids_by_group(table)))
    assert {k: ",".join(sorted(v)) for k, v in merged.items()} == full
    # the same id lands in the same shard under every key
    per_id = {}
    for key, shard, ids in rows(shards):
        for i in ids.split(","):
            per_id.setdefault(i, set()).add(shard)
    assert all(len(s) == 1 for s in per_id.values())
    # feeding the shard rows to the list counter gives the group sizes
    as_lines = shards.selectExpr("concat(group_key, '\t', ids) AS value")
    assert dict(rows(patents.group_sizes_from_lists(as_lines))) == dict(rows(patents.group_sizes(table)))


def test_group_sizes_from_lists(spark):
    table = line_table(spark, ["A\t1,2,3", "A\t3", "B\t1,,2", "C\t1,2,,", "D\t", "E", "F\t,,", "G\t,1"])
    got = sorted(rows(patents.group_sizes_from_lists(table)))
    assert got == [("A", 4), ("B", 3), ("C", 2), ("D", 1), ("E", 1), ("F", 0), ("G", 2)]


def test_chained_job_equals_direct_count(spark, scratch):
    table = line_table(spark, RECORDS)
    result = patents.chained_ids_and_sizes(spark, table, f"{scratch}/ids", f"{scratch}/sizes")
    assert sorted(rows(result)) == sorted(rows(patents.group_sizes(table)))
    stored = sorted(rows(read_key_value(spark, f"{scratch}/ids")))
    assert stored == sorted((k, v) for k, v, _ in EXPECTED)


def test_one_field_keys(spark):
    table = line_table(spark, RECORDS + ["solo", "x,,,,"])
    assert dict(rows(patents.patents_by_country(table)))['"US"'] == 4
    years = dict(rows(patents.patents_by_grant_year(table)))
    assert years["1990"] == 3 and years[""] == 1 and '"YEAR"' in years
    assert "x" not in dict(rows(patents.patents_by_grant_year(line_table(spark, ["x,,,"]))))


def test_distinct_duplicates_and_years(spark):
    table = line_table(spark, RECORDS + ['102,1990,1,,"US","TX",2'])
    distinct = dict(rows(patents.distinct_group_sizes(table)))
    assert distinct['"US""TX"'] == 2
    dup = rows(patents.duplicate_patent_ids(table))
    assert dup == [("102", 3, 2)]
    by_year = dict(((k, y), n) for k, y, n in rows(patents.group_sizes_by_year(table)))
    assert by_year[('"US""TX"', "1990")] == 4


def test_ranked_and_ordered_views(spark):
    table = line_table(spark, RECORDS)
    top = rows(patents.largest_groups(table, n=2))
    assert top == [(1, '"US""TX"', 3), (2, "ABC", 2)]
    ordered = rows(patents.ordered_group_sizes(table))
    assert ordered[0] == (1, '"COUNTRY""STATE"') and ordered[-1] == (3, '"US""TX"')
    hist = rows(patents.group_size_histogram(table))
    assert hist == [(0, "1-20", 7, "****")]


def test_delivery_audit(spark):
    table = files_table(spark, {"a.csv": ['"PATENT_ID","X"', "", RECORDS[1]], "b.csv": [RECORDS[2]]})
    table = table.unionByName(table.where("source = 'b.csv'"))
    got = sorted(rows(patents.delivery_audit(table).drop("loaded_at")))
    assert got == [("a.csv", 3, 3, 1, 1, 1), ("b.csv", 2, 1, 2, 0, 0)]


def test_other_key_positions(spark):
    table = line_table(spark, RECORDS)
    by_year_day = dict(rows(patents.group_sizes(table, positions=(0, 1))))
    assert by_year_day["19901"] == 3 and by_year_day["19923"] == 3
    ids = dict(rows(patents.ids_by_group(table, positions=(0,))))
    assert ids["1990"] == "101,102,102"


def test_chained_job_keeps_carriage_returns_and_leaves_nothing_after_a_failure(spark, scratch, monkeypatch):
    import os

    import pytest

    # Six fields, the last ending in a carriage return that is part of the key.
    table = line_table(spark, ['1,1990,1,1988,"US","IL"\r', '2,1990,1,1988,"US","IL",x', '3,1990,1,1988,"US","IL"\r'])
    sizes = patents.chained_ids_and_sizes(spark, table, f"{scratch}/ids", f"{scratch}/sizes")
    assert sorted(rows(sizes)) == sorted(rows(patents.group_sizes(table)))
    with pytest.raises(FileExistsError):
        patents.chained_ids_and_sizes(spark, table, f"{scratch}/ids", f"{scratch}/other")
    assert os.path.exists(f"{scratch}/ids") and not os.path.exists(f"{scratch}/other")

    def fails(*_):
        raise ValueError("second stage")

    monkeypatch.setattr(patents, "group_sizes_from_lists", fails)
    with pytest.raises(ValueError, match="second stage"):
        patents.chained_ids_and_sizes(spark, table, f"{scratch}/ids2", f"{scratch}/sizes2")
    assert sorted(os.listdir(scratch)) == ["ids", "sizes"]
