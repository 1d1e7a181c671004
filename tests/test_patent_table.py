"""Typed patent table: quoting, validation, quarantine and the latest-version rule."""

from __future__ import annotations

import datetime as dt

from tallyline.plans import patent_table
from tests.conftest import files_table, line_table, rows

HEADER = '"PATENT_ID","GRANT_YEAR","GRANT_DAY","FILING_YEAR","COUNTRY","STATE","ASSIGNEE","ASSIGNEE_TYPE","CLAIMS","CLASS","CATEGORY","SUBCATEGORY","TITLE"'
# Made-up patent lines for the parser.
GOOD = '10000002,1968,3042,1967,"US","TN",,5,25,062,4,42,"a ""quoted"" title, with comma"'
SPACED = '10000003,1989,10754,1985, "US","",944151,4,3,919,4,44,"t"'
KOREA = '10000004,1990,1,,"Korea, South","",,7,11,989,6,67,"x"\r'
OPEN_QUOTE = '10000005,1990,1,,"US,"CA",,7,11,989,6,67,"x'
SHORT = "10000006,1990,1"
BIG_INT = '10000007,1990,1,,"US","CA",,7,99999999999,989,6,67,"x"'
NO_DAY = '10000008,1990,,,"US","CA",,7,1,989,6,67,"x"'
SIGNED = '+10000009,1990,1,,US,CA,-5,7,1,989,6,67,plain'


def test_typed_records_and_quarantine(spark):
    table = line_table(spark, [HEADER, GOOD, SPACED, KOREA, "", "\r", OPEN_QUOTE, SHORT, BIG_INT, NO_DAY, SIGNED])
    typed = {r["patent_id"]: r for r in patent_table.typed_patent_records(table).collect()}
    assert sorted(typed) == [10000002, 10000003, 10000004, 10000009]
    good = typed[10000002]
    assert good["title"] == 'a "quoted" title, with comma' and good["class"] == "062"
    assert good["assignee"] is None and good["state"] == "TN" and good["claims"] == 25
    assert typed[10000003]["country"] == ' "US"' and typed[10000003]["state"] is None
    assert typed[10000004]["country"] == "Korea, South" and typed[10000004]["title"] == "x"
    assert typed[10000009]["assignee"] == -5 and typed[10000009]["country"] == "US"
    bad = {r["value"]: r["reason"] for r in patent_table.quarantined_patent_lines(table).collect()}
    assert set(bad) == {OPEN_QUOTE, SHORT, BIG_INT, NO_DAY}
    assert bad[OPEN_QUOTE] == "unbalanced quotes" and bad[SHORT] == "field count 3"


def test_classified_lines_have_typed_fields_only_where_valid(spark):
    table = line_table(spark, [HEADER, GOOD, GOOD, KOREA, "", None, OPEN_QUOTE, SHORT, NO_DAY])
    classified = patent_table.classify_patent_lines(table)
    valid = classified.where("status = 'valid'").select(*patent_table.TABLE_COLUMNS)
    assert sorted(rows(valid), key=str) == sorted(rows(patent_table.typed_patent_records(table)), key=str)
    fields = [name for name, _ in patent_table.PATENT_COLUMNS]
    others = classified.where("status <> 'valid'")
    assert [r["status"] for r in others.orderBy("line_no").collect()] == ["header", "blank", *["invalid"] * 4]
    assert {tuple(r) for r in others.select(*fields).collect()} == {(None,) * len(fields)}


def test_a_classified_line_is_parsed_once_for_all_fields(spark):
    plan = patent_table.classify_patent_lines(line_table(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    # Spark shares a parse between fields only if none of them hides it behind a condition.
    assert "try_cast(from_csv(" in plan and "THEN try_cast(from_csv(" not in plan


def test_latest_version_wins_and_merges_commute(spark):
    v1 = GOOD.replace(",25,", ",1,")
    v2 = GOOD.replace(",25,", ",2,")
    table = files_table(spark, {"w01/a.csv": [v1, v1], "w03/late.csv": [v2], "w02/b.csv": [SPACED]}, step_days=10)
    latest = {r["patent_id"]: r for r in patent_table.latest_patent_records(table).collect()}
    assert latest[10000002]["claims"] == 2 and len(latest) == 2
    parts = [table.where(f"source = '{s}'") for s in ["w03/late.csv", "w01/a.csv", "w02/b.csv", "w03/late.csv"]]
    current = None
    for part in parts:
        current = patent_table.merge_latest(current, patent_table.typed_patent_records(part))
    assert sorted(rows(current)) == sorted(rows(patent_table.latest_patent_records(table)))


def test_ties_go_to_greater_source_then_line(spark):
    t = dt.datetime(2026, 3, 1)
    v1 = GOOD.replace(",25,", ",1,")
    v2 = GOOD.replace(",25,", ",2,")
    v3 = GOOD.replace(",25,", ",3,")
    df = spark.createDataFrame(
        [("a.csv", 9, v3, t), ("b.csv", 1, v1, t), ("b.csv", 2, v2, t)],
        "source STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP",
    )
    assert patent_table.latest_patent_records(df).first()["claims"] == 2


def test_patents_by_assignee(spark):
    a = '1,1970,1,,US,CA,77,1,1,1,1,1,t'
    b = '2,1980,1,,US,CA,77,1,1,1,1,1,t'
    c = '3,1990,1,,US,CA,,1,1,1,1,1,t'
    got = rows(patent_table.patents_by_assignee(line_table(spark, [a, b, c, b])))
    assert got == [(77, 2, 1970, 1980)]


def test_quotes_inside_an_unquoted_field_hide_commas(spark):
    # Made-up line: the country starts with a space, so its quotes belong to the value.
    line = '10067170,1986,9849,1982, "Korea, South","",,3,7,123,4,41,"t, u"'
    (got,) = patent_table.typed_patent_records(line_table(spark, [line])).collect()
    assert got["country"] == ' "Korea, South"' and got["state"] is None
    assert got["claims"] == 7 and got["class"] == "123" and got["title"] == "t, u"
    assert patent_table.quarantined_patent_lines(line_table(spark, [line + ' "open'])).count() == 1
