"""Histogram, tally merge and rectangle-rule sum."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyline.operators.histogram import log_histogram
from tallyline.plans import tallies
from tests.conftest import line_table, rows

TALLY = ["0\t1", "1\t90", "20\t8", "21\t4", "40\t5", "41\t1", "81\t0", "101\t999999", "121\t-5", "-19\t2",
         "141\t2000000000", "142\t2000000000"]
EXPECTED = [
    (-1, "-19-0", 2, "**"),
    (0, "1-20", 99, "********"),
    (1, "21-40", 9, "****"),
    (2, "41-60", 1, "*"),
    (4, "81-100", 0, ""),
    (5, "101-120", 999999, "************************"),
    (6, "121-140", -5, ""),
    (7, "141-160", 4000000000, "**************************************"),
]


def test_log_histogram_edges(spark):
    assert rows(tallies.log_histogram(line_table(spark, TALLY))) == EXPECTED


@pytest.mark.parametrize("bad", ["", "5", "5\t 7", "5\t7\t9", "x\t1", "1\t99999999999999999999"])
def test_unparseable_tally_fails(spark, bad):
    with pytest.raises((Py4JJavaError, PySparkException)):
        tallies.log_histogram(line_table(spark, TALLY + [bad])).collect()


def test_merged_tallies_preserve_histogram(spark):
    table = line_table(spark, TALLY + ["+007\t3", "-0\t4", "7\t1", "0\t-1"])
    merged = tallies.merged_tallies(table)
    got = dict(rows(merged))
    assert got[7] == 4 and got[0] == 4
    assert rows(log_histogram(merged, "k", "weight")) == rows(tallies.log_histogram(table))


def test_extreme_keys_do_not_overflow(spark):
    table = line_table(spark, ["-9223372036854775808\t1", "9223372036854775807\t1"])
    got = rows(tallies.log_histogram(table), "bucket", "label")
    assert got == [
        (-461168601842738790, "-9223372036854775799--9223372036854775780"),
        (461168601842738790, "9223372036854775801-9223372036854775820"),
    ]


def _total(spark, values):
    got = tallies.riemann_sum(line_table(spark, values)).collect()
    return None if not got else got[0]["total"]


def test_riemann_sum_values(spark):
    assert _total(spark, ["1", "1\tignored", "10000"]) == pytest.approx(0.001890189, abs=1e-9)
    assert _total(spark, [str(i) for i in range(1, 10001)]) == pytest.approx(2.303080209, abs=1e-9)
    assert _total(spark, [str(i) for i in range(1, 10000)]) == pytest.approx(2.302990200, abs=1e-9)
    assert _total(spark, [str(i) for i in range(2, 10001)]) == pytest.approx(2.302180119, abs=1e-9)
    assert _total(spark, ["0"]) == pytest.approx(0.000900901, abs=1e-9)
    assert _total(spark, ["-1110"]) == math.inf
    assert _total(spark, []) is None


def test_riemann_sum_independent_of_partitioning(spark):
    table = line_table(spark, [str(i) for i in range(1, 10001)])
    one = tallies.riemann_sum(table.coalesce(1)).first()["total"]
    many = tallies.riemann_sum(table.repartition(13)).first()["total"]
    assert one == pytest.approx(many, abs=1e-9)


@pytest.mark.parametrize("bad", ["", "1.5", "1 2", " 1"])
def test_unparseable_index_fails(spark, bad):
    with pytest.raises((Py4JJavaError, PySparkException)):
        tallies.riemann_sum(line_table(spark, ["1", bad])).collect()


def test_riemann_sum_with_other_integrand(spark):
    from pyspark.sql import functions as F

    table = line_table(spark, [str(i) for i in range(1, 10001)])
    got = tallies.riemann_sum(table, f=lambda x: F.lit(1.0)).first()["total"]
    assert got == pytest.approx(10000 * 9 / 9999, rel=1e-12)
    squares = tallies.riemann_sum(table, lo=0.0, hi=1.0, points=10000, f=lambda x: x * x).first()["total"]
    assert squares == pytest.approx(1 / 3, abs=1e-3)


def test_histogram_totals_add_up_to_the_weights(spark):
    table = line_table(spark, TALLY)
    hist = tallies.log_histogram(table)
    weights = sum(int(v.split("\t")[1]) for v in TALLY)
    assert sum(r["total"] for r in hist.collect()) == weights
