"""Citation jobs: typed citation pairs, citation counts and histograms,
reverse indexes, and joins of citations with the current patent table.

A citation line is exactly ``citing,cited``: two runs of ASCII digits, each
fitting 64 bits, and nothing else.  Header lines and empty lines are
skipped; any other line is quarantined.

A few patents receive a large share of all citations.  Every join below
first reduces citations to one row per cited id (or per cited id and
country), so a heavily cited patent is a single row when it meets the
patent table, never a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import aggregate
from tallyline.operators.histogram import log_histogram
from tallyline.plans import patent_table
from tallyline.sources import read_table, write_lines

CITATIONS = "citation_lines"
PATENTS = "patent_lines"
CITATION_PATTERN = r"\A[0-9]+,[0-9]+\z"


def classify_citation_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``citing``, ``cited`` and a ``status``: citation, header, blank or invalid."""
    v = F.col("value")
    parts = F.split(v, ",", 2)
    # once the line is digits, comma, digits, a failed cast can only mean out of range
    citing = F.get(parts, 0).try_cast("long")
    cited = F.get(parts, 1).try_cast("long")
    header = F.upper(F.replace(v, F.lit('"'), F.lit(""))) == "CITING,CITED"
    ok = v.rlike(CITATION_PATTERN) & citing.isNotNull() & cited.isNotNull()
    status = (
        F.when(ok, F.lit("citation"))
        .when(v == "", F.lit("blank"))
        .when(header, F.lit("header"))
        .otherwise(F.lit("invalid"))
    )
    return lines.select(
        F.when(ok, citing).alias("citing"), F.when(ok, cited).alias("cited"), "source", "line_no", "value", status.alias("status")
    )


def parse_citations(lines: DataFrame) -> DataFrame:
    """``citing, cited, source, line_no`` for every citation line, repeats included."""
    return classify_citation_lines(lines).where(F.col("status") == "citation").select(
        "citing", "cited", "source", "line_no"
    )


def quarantined_citation_lines(lines: DataFrame) -> DataFrame:
    """``source, line_no, value`` of lines that are neither citations, headers nor blank."""
    return classify_citation_lines(lines).where(F.col("status") == "invalid").select("source", "line_no", "value")


def store_citations(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed citation table and the quarantine of malformed lines as Parquet."""
    parse_citations(lines).write.mode("errorifexists").parquet(table_path)
    quarantined_citation_lines(lines).write.mode("errorifexists").parquet(quarantine_path)


def citation_pairs(lines: DataFrame) -> DataFrame:
    """Distinct ``citing, cited`` pairs.

    The de-duplication shuffles on the whole pair, so a heavily cited
    patent is spread over many tasks by its citing ids.
    """
    return parse_citations(lines).select("citing", "cited").distinct()


def times_cited(lines: DataFrame) -> DataFrame:
    """``cited, n``: distinct citing ids per cited id."""
    return aggregate.count_by_key(citation_pairs(lines), "cited")


def citations_made(lines: DataFrame) -> DataFrame:
    """``citing, n``: distinct cited ids per citing id."""
    return aggregate.count_by_key(citation_pairs(lines), "citing")


def times_cited_frequency(lines: DataFrame) -> DataFrame:
    """``k, weight``: how many cited patents were cited exactly k times."""
    return aggregate.count_by_key(times_cited(lines).select(F.col("n").alias("k")), "k", "weight")


def times_cited_histogram(lines: DataFrame) -> DataFrame:
    """Width-20 times-cited histogram with log-scaled bars, from raw citations.

    Binning each cited patent's count directly gives the same bucket totals
    as binning the frequency table (a bucket's total is the number of cited
    patents whose count falls in it), with one aggregation fewer.
    """
    return log_histogram(times_cited(lines), "n", None)


def citations_made_histogram(lines: DataFrame) -> DataFrame:
    """Width-20 citations-made histogram with log-scaled bars, from raw citations."""
    return log_histogram(citations_made(lines), "n", None)


def citing_ids_by_cited(lines: DataFrame) -> DataFrame:
    """``cited, citing``: the ascending array of distinct citing ids of each cited id."""
    return citation_pairs(lines).groupBy("cited").agg(F.sort_array(F.collect_list("citing")).alias("citing"))


def write_citing_index(result: DataFrame, path: str) -> None:
    """Write ``cited<TAB>id,id,…`` lines; fails if ``path`` exists."""
    write_lines(result.orderBy("cited"), ["cited", F.array_join(F.col("citing").cast("array<string>"), ",")], path)


def known_patents(patent_lines: DataFrame) -> DataFrame:
    """Distinct patent ids that have a valid typed record."""
    return patent_table.typed_patent_records(patent_lines).select("patent_id").distinct()


def dangling_citations(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``cited, n``: cited ids with no patent record, with their distinct citing count."""
    known = known_patents(patent_lines)
    return times_cited(citation_lines).join(known, F.col("cited") == F.col("patent_id"), "left_anti")


def _records(patent_lines: DataFrame, *cols: str) -> DataFrame:
    return patent_table.latest_patent_records(patent_lines).select("patent_id", *cols)


def times_cited_by_group(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``country, state, patents, n``: citations received per (country, state) of the cited record."""
    per_cited = times_cited(citation_lines)
    rec = _records(patent_lines, "country", "state")
    joined = per_cited.join(rec, per_cited["cited"] == rec["patent_id"])
    return joined.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("patents"), F.sum("n").alias("n")
    )


def group_citation_flows(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``citing_country, cited_country, n``: citation pairs between countries.

    Pairs meet the citing records first and are then combined per
    (citing country, cited id), so the join with the cited records sees at
    most one row per country for each heavily cited patent.
    """
    pairs = citation_pairs(citation_lines)
    rec = _records(patent_lines, "country")
    by_citing = pairs.join(rec.withColumnsRenamed({"patent_id": "citing", "country": "citing_country"}), "citing")
    combined = by_citing.groupBy("citing_country", "cited").agg(F.count(F.lit(1)).alias("pairs"))
    both = combined.join(rec.withColumnsRenamed({"patent_id": "cited", "country": "cited_country"}), "cited")
    return both.groupBy("citing_country", "cited_country").agg(F.sum("pairs").alias("n"))


def citation_lag(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``lag, n``: citing grant year minus cited grant year over pairs with both records."""
    pairs = citation_pairs(citation_lines)
    rec = _records(patent_lines, "grant_year")
    by_citing = pairs.join(rec.withColumnsRenamed({"patent_id": "citing", "grant_year": "citing_year"}), "citing")
    combined = by_citing.groupBy("citing_year", "cited").agg(F.count(F.lit(1)).alias("pairs"))
    both = combined.join(rec.withColumnsRenamed({"patent_id": "cited", "grant_year": "cited_year"}), "cited")
    lag = (F.col("citing_year") - F.col("cited_year")).cast("int").alias("lag")
    return both.groupBy(lag).agg(F.sum("pairs").alias("n"))


def most_cited_patents(citation_lines: DataFrame, patent_lines: DataFrame, n: int = 100) -> DataFrame:
    """``rank, cited, n, country, state, grant_year`` for the ``n`` most cited patents.

    The top ``n`` rows are taken before the join, so only ``n`` ids are
    broadcast to meet the patent table (an inner join, which may build on
    the small side); the at most ``n`` matches then join back to the top
    rows to keep those without a record.
    """
    top = aggregate.top_n(times_cited(citation_lines), [F.col("n").desc(), F.col("cited").asc()], n)
    rec = _records(patent_lines, "country", "state", "grant_year")
    ids = F.broadcast(top.select(F.col("cited").alias("patent_id")))
    matched = rec.join(ids, "patent_id").withColumnRenamed("patent_id", "cited")
    joined = top.join(matched, "cited", "left")
    return joined.select("rank", "cited", "n", "country", "state", "grant_year").orderBy("rank")


def times_cited_by_grant_year(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``grant_year, patents, cited_patents, citations, mean_citations`` per grant year."""
    rec = _records(patent_lines, "grant_year")
    cited = times_cited(citation_lines)
    joined = rec.join(cited, rec["patent_id"] == cited["cited"], "left")
    return joined.groupBy("grant_year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.count("n").alias("cited_patents"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("citations"),
    ).withColumn("mean_citations", F.col("citations") / F.col("patents"))


def approx_times_cited_quantiles(
    lines: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """``p, value``: approximate quantiles of times-cited counts.

    Greenwald-Khanna summaries are built per task and merged; with
    ``accuracy`` 10000 a returned value's rank is within N/10000 of p·N.
    """
    q = times_cited(lines).agg(F.percentile_approx("n", list(probabilities), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long"),
    )


# Jobs over the delivered tables --------------------------------------------

def parse_citations_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_citations(read_table(spark, tables_dir, CITATIONS))


def times_cited_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times_cited(read_table(spark, tables_dir, CITATIONS))


def citations_made_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations_made(read_table(spark, tables_dir, CITATIONS))


def times_cited_frequency_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times_cited_frequency(read_table(spark, tables_dir, CITATIONS))


def times_cited_histogram_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times_cited_histogram(read_table(spark, tables_dir, CITATIONS))


def citations_made_histogram_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations_made_histogram(read_table(spark, tables_dir, CITATIONS))


def citing_ids_by_cited_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citing_ids_by_cited(read_table(spark, tables_dir, CITATIONS))


def quarantined_citation_lines_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_citation_lines(read_table(spark, tables_dir, CITATIONS))


def approx_times_cited_quantiles_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_times_cited_quantiles(read_table(spark, tables_dir, CITATIONS))


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, CITATIONS), read_table(spark, tables_dir, PATENTS)


def dangling_citations_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_citations(*_both(spark, tables_dir))


def times_cited_by_group_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times_cited_by_group(*_both(spark, tables_dir))


def group_citation_flows_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_citation_flows(*_both(spark, tables_dir))


def citation_lag_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citation_lag(*_both(spark, tables_dir))


def most_cited_patents_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_cited_patents(*_both(spark, tables_dir))


def times_cited_by_grant_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times_cited_by_grant_year(*_both(spark, tables_dir))


# DuckDB statements stating the results above over the same tables ----------

CITATIONS_SQL = r"""
SELECT CAST(split_part(value, ',', 1) AS BIGINT) AS citing, CAST(split_part(value, ',', 2) AS BIGINT) AS cited,
       source, line_no
FROM citation_lines WHERE regexp_full_match(value, '[0-9]+,[0-9]+')
"""

PARSE_CITATIONS_SQL = CITATIONS_SQL

TIMES_CITED_SQL = f"""
SELECT cited, count(DISTINCT citing) AS n FROM ({CITATIONS_SQL}) GROUP BY cited
"""

CITATIONS_MADE_SQL = f"""
SELECT citing, count(DISTINCT cited) AS n FROM ({CITATIONS_SQL}) GROUP BY citing
"""

TIMES_CITED_FREQUENCY_SQL = f"""
SELECT n AS k, count(*) AS weight FROM ({TIMES_CITED_SQL}) GROUP BY n
"""

TIMES_CITED_HISTOGRAM_SQL = f"""
SELECT bucket, concat(bucket * 20 + 1, '-', (bucket + 1) * 20) AS label, total,
       repeat('*', CAST(round(4 * log10(total + 1)) AS INTEGER)) AS bar
FROM (SELECT (k - 1) // 20 AS bucket, CAST(sum(weight) AS BIGINT) AS total
      FROM ({TIMES_CITED_FREQUENCY_SQL}) GROUP BY 1)
ORDER BY bucket
"""

CITATIONS_MADE_HISTOGRAM_SQL = f"""
SELECT bucket, concat(bucket * 20 + 1, '-', (bucket + 1) * 20) AS label, total,
       repeat('*', CAST(round(4 * log10(total + 1)) AS INTEGER)) AS bar
FROM (SELECT (n - 1) // 20 AS bucket, count(*) AS total FROM ({CITATIONS_MADE_SQL}) GROUP BY 1)
ORDER BY bucket
"""

CITING_IDS_BY_CITED_SQL = f"""
SELECT cited, list_sort(list(DISTINCT citing)) AS citing FROM ({CITATIONS_SQL}) GROUP BY cited
"""

_PAIRS_SQL = f"SELECT DISTINCT citing, cited FROM ({CITATIONS_SQL})"


def _joined_sql() -> dict[str, str]:
    from tallyline.plans.patent_table import LATEST_PATENT_RECORDS_SQL as latest
    from tallyline.plans.patent_table import TYPED_PATENT_RECORDS_SQL as typed

    return {
        "dangling_citations": f"""
SELECT cited, n FROM ({TIMES_CITED_SQL})
WHERE cited NOT IN (SELECT patent_id FROM ({typed}))""",
        "times_cited_by_group": f"""
SELECT r.country, r.state, count(DISTINCT p.cited) AS patents, count(*) AS n
FROM ({_PAIRS_SQL}) p JOIN ({latest}) r ON p.cited = r.patent_id GROUP BY r.country, r.state""",
        "group_citation_flows": f"""
SELECT a.country AS citing_country, b.country AS cited_country, count(*) AS n
FROM ({_PAIRS_SQL}) p JOIN ({latest}) a ON p.citing = a.patent_id JOIN ({latest}) b ON p.cited = b.patent_id
GROUP BY 1, 2""",
        "citation_lag": f"""
SELECT CAST(a.grant_year - b.grant_year AS INTEGER) AS lag, count(*) AS n
FROM ({_PAIRS_SQL}) p JOIN ({latest}) a ON p.citing = a.patent_id JOIN ({latest}) b ON p.cited = b.patent_id
GROUP BY 1""",
        "most_cited_patents": f"""
SELECT CAST(t.rank AS INTEGER) AS rank, t.cited, t.n, r.country, r.state, r.grant_year
FROM (SELECT row_number() OVER (ORDER BY n DESC, cited) AS rank, cited, n FROM ({TIMES_CITED_SQL})
      ORDER BY n DESC, cited LIMIT 100) t
LEFT JOIN ({latest}) r ON r.patent_id = t.cited ORDER BY rank""",
        "times_cited_by_grant_year": f"""
SELECT r.grant_year, count(*) AS patents, count(t.n) AS cited_patents,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS citations,
       coalesce(sum(t.n), 0) / count(*) AS mean_citations
FROM ({latest}) r LEFT JOIN ({TIMES_CITED_SQL}) t ON t.cited = r.patent_id GROUP BY r.grant_year""",
    }


JOINED_SQL = _joined_sql()
DANGLING_CITATIONS_SQL = JOINED_SQL["dangling_citations"]
TIMES_CITED_BY_GROUP_SQL = JOINED_SQL["times_cited_by_group"]
GROUP_CITATION_FLOWS_SQL = JOINED_SQL["group_citation_flows"]
CITATION_LAG_SQL = JOINED_SQL["citation_lag"]
MOST_CITED_PATENTS_SQL = JOINED_SQL["most_cited_patents"]
TIMES_CITED_BY_GRANT_YEAR_SQL = JOINED_SQL["times_cited_by_grant_year"]
