"""Frequency-table histograms and rectangle-rule sums.

Tally lines are ``k<TAB>weight``; sample lines are ``i`` or ``i<TAB>text``.
Every number must be an optional sign and ASCII digits fitting 64 bits,
else the job fails and returns nothing: a histogram or integral missing
rows it could not read would look complete while being wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import fields as fx
from tallyline.functions import integrate as ix
from tallyline.functions import numbers
from tallyline.operators import aggregate
from tallyline.operators.histogram import log_histogram as histogram_of
from tallyline.sources import read_table, write_lines

TALLIES = "tally_lines"
SAMPLES = "sample_lines"
RIEMANN_LABEL = "Riemann Sum:"


def parse_tallies(tally_lines: DataFrame, col: str = "value") -> DataFrame:
    """``k, weight`` from ``k<TAB>weight`` lines; a malformed number fails the job."""
    k = numbers.parse_long(fx.before_first(col, "\t"), "key")
    w = numbers.parse_long(fx.after_first(col, "\t"), "weight")
    return tally_lines.select(k.alias("k"), w.alias("weight"))


def log_histogram(tally_lines: DataFrame, width: int = 20, factor: int = 4) -> DataFrame:
    """``bucket, label, total, bar``: width-20 bins of k, weights summed, log-scaled bars."""
    return histogram_of(parse_tallies(tally_lines), "k", "weight", width, factor)


def merged_tallies(tally_lines: DataFrame) -> DataFrame:
    """``k, weight``: partial frequency tables merged into one weight per numeric k."""
    return aggregate.sum_by_key(parse_tallies(tally_lines), "k", "weight", "weight")


def riemann_sum(
    sample_lines: DataFrame,
    col: str = "value",
    lo: float = 1.0,
    hi: float = 10.0,
    points: int = 10000,
    f=None,
    label: str = RIEMANN_LABEL,
) -> DataFrame:
    """``label, total``: one rectangle of width ``(hi-lo)/(points-1)`` under ``f`` per row.

    ``f`` is a Column -> Column integrand; the default is 1/x.

    The index is the text before the first tab.  Indices outside the grid
    are not rejected and an index at x = 0 makes the total +Infinity.  With
    no input rows there is no output row.  The sum is a partial sum per task
    followed by one single-row merge.
    """
    step = (hi - lo) / float(points - 1)
    i = numbers.parse_long(fx.before_first(col, "\t"), "sample index")
    area = ix.rectangle_area(ix.grid_point(i, lo, hi, points), step, f)
    return aggregate.labelled_total(sample_lines.select(area.alias("area")), "area", label)


def write_histogram(result: DataFrame, path: str) -> None:
    """Write ``label<TAB>bar`` lines ordered by bin number; fails if ``path`` exists."""
    write_lines(result.orderBy("bucket"), ["label", "bar"], path)


def write_tallies(result: DataFrame, path: str) -> None:
    """Write ``k<TAB>weight`` lines sorted by k; fails if ``path`` exists."""
    write_lines(result.orderBy("k"), ["k", "weight"], path)


def write_total(result: DataFrame, path: str) -> None:
    """Write the single ``label<TAB>total`` line; fails if ``path`` exists."""
    write_lines(result.coalesce(1), ["label", "total"], path)


def log_histogram_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_histogram(read_table(spark, tables_dir, TALLIES))


def merged_tallies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_tallies(read_table(spark, tables_dir, TALLIES))


def riemann_sum_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riemann_sum(read_table(spark, tables_dir, SAMPLES))


# DuckDB statements stating the results above over the same tables ----------

PARSED_TALLIES_SQL = r"""
SELECT CAST(split_part(value, chr(9), 1) AS BIGINT) AS k,
       CAST(CASE WHEN position(chr(9) IN value) > 0 THEN substr(value, position(chr(9) IN value) + 1) END AS BIGINT) AS weight
FROM tally_lines
"""

MERGED_TALLIES_SQL = f"""
SELECT k, CAST(sum(weight) AS BIGINT) AS weight FROM ({PARSED_TALLIES_SQL}) GROUP BY k
"""

LOG_HISTOGRAM_SQL = f"""
SELECT bucket, concat(bucket * 20 + 1, '-', (bucket + 1) * 20) AS label, total,
       repeat('*', CAST(round(4 * log10(greatest(total, 0) + 1)) AS INTEGER)) AS bar
FROM (SELECT CAST(trunc((k - 1) / 20) AS BIGINT) AS bucket, CAST(sum(weight) AS BIGINT) AS total
      FROM ({PARSED_TALLIES_SQL}) GROUP BY 1)
ORDER BY bucket
"""

RIEMANN_SUM_SQL = r"""
SELECT 'Riemann Sum:' AS label,
       sum((9.0::DOUBLE / 9999) / ((CAST(split_part(value, chr(9), 1) AS BIGINT)::DOUBLE - 1) * 9 / 9999 + 1)) AS total
FROM sample_lines HAVING count(*) > 0
"""

LOG_HISTOGRAM_LEVELS_SQL = f"""
SELECT bucket, total, label, CAST(round(4 * log10(greatest(total, 0) + 1)) AS INTEGER) AS level, bar
FROM ({LOG_HISTOGRAM_SQL}) ORDER BY bucket
"""
