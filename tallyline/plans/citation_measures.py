"""Measures of patents from their citations: related patents, breadth, age and relative impact.

All measures rest on the distinct (citing, cited) pairs and on the current
patent table.  Counts are combined in two steps, first by patent and class
(or cohort and count) and then by patent, so that neither a heavily cited
patent nor a large cohort is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.citations import CITATIONS, CITATIONS_SQL, PATENTS, TIMES_CITED_SQL, citation_pairs, times_cited
from tallyline.plans.patent_table import LATEST_PATENT_RECORDS_SQL, latest_patent_records
from tallyline.sources import read_table

# Longer reference lists are cut into parts of this size, which meet each other in separate tasks.
LIST_PART = 500


def _ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` in double precision, NULL when there is nothing to count over."""
    return F.when(whole > 0, part.cast("double") / whole)


def co_cited_patents(citation_lines: DataFrame, list_part: int = LIST_PART) -> DataFrame:
    """``patent_a, patent_b, n, similarity``: patents that are cited together.

    ``n`` patents cite both, and ``similarity`` is their share among the
    patents that cite at least one.  Each citing patent's references form one
    sorted list, from which its pairs are read.  The pairs of a long list grow
    with the square of its length, so the parts of long lists are dealt out
    over all tasks, two at a time, before their pairs are formed.  Pairs are
    counted per task before they move.
    """
    pairs = citation_pairs(citation_lines)
    cited = pairs.join(times_cited(citation_lines).withColumnRenamed("n", "citing_ids"), "cited")
    reference = F.struct("cited", "citing_ids")
    lists = cited.groupBy("citing").agg(F.sort_array(F.collect_list(reference)).alias("refs"))

    def part(number: Column) -> Column:
        return F.slice("refs", number * list_part + 1, F.lit(list_part))

    length = F.size("refs")
    short = lists.where((length > 1) & (length <= list_part)).select(F.col("refs").alias("low"), F.lit(None).cast("array<struct<cited: bigint, citing_ids: bigint>>").alias("high"))
    last = F.floor((length - 1) / list_part).cast("int")
    firsts = lists.where(length > list_part).select("citing", "refs", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    both = firsts.select("citing", "refs", "i", F.explode(F.sequence("i", "last")).alias("j"))
    parts = both.select("citing", "i", "j", part(F.col("i")).alias("low"), F.when(F.col("i") < F.col("j"), part(F.col("j"))).alias("high"))
    # A fixed number of tasks: by the size of its input this step would seem to need only one.
    long = parts.repartition(int(citation_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "citing", "i", "j").select("low", "high")

    # Lists are sorted: within a part a partner stands behind, in another part all are greater.
    placed = short.unionByName(long).select("low", "high", F.posexplode("low").alias("place", "a"))
    partners = F.coalesce("high", F.slice("low", F.col("place") + 2, F.size("low")))
    met = placed.select("a", F.explode(partners).alias("b"))
    counted = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    either = F.col("a.citing_ids") + F.col("b.citing_ids") - F.col("n")
    return counted.select(F.col("a.cited").alias("patent_a"), F.col("b.cited").alias("patent_b"), "n", (F.col("n") / either).alias("similarity"))


def _with_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """The pairs with year, class and assignee of both patents, NULL where a patent has no record."""
    for end in ("citing", "cited"):
        named = records.select(F.col("patent_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("grant_year", "class", "assignee")])
        pairs = pairs.join(named, end, "left")
    return pairs


def _other_patents(pairs: DataFrame, own: str, other: str) -> DataFrame:
    """Per patent ``own``: its pairs and, over the ``other`` patents with a record, sums for the measures.

    Pairs are first counted by patent and class of the other patent.
    """
    year = F.col(f"{other}_grant_year")
    assignees = F.col(f"{own}_assignee"), F.col(f"{other}_assignee")
    by_class = pairs.groupBy(own, f"{other}_class").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(year).alias("known"),
        F.sum(year.cast("long")).alias("years"),
        F.count(F.when(assignees[0].isNotNull() & assignees[1].isNotNull(), 1)).alias("assigned"),
        F.count(F.when(assignees[0] == assignees[1], 1)).alias("same"),
    )
    classed = F.when(F.col(f"{other}_class").isNotNull(), F.col("known")).cast("double")
    sums = by_class.groupBy(F.col(own).alias("patent_id")).agg(
        *[F.sum(c).alias(c) for c in ("pairs", "known", "years", "assigned", "same")],
        F.sum(classed).alias("classed"),
        F.sum(classed * classed).alias("squares"),
    )
    return sums.withColumn("breadth", 1 - F.col("squares") / (F.col("classed") * F.col("classed")))


def patent_citation_measures(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """One row per patent of the current table with its citation measures.

    ``made`` and ``received`` count its pairs.  All else looks only at pairs
    whose other patent has a record: ``known_share`` is their share of
    ``made``; ``originality`` (over cited patents) and ``generality`` (over
    citing ones) are one minus the sum of squared class shares;
    ``backward_lag`` and ``forward_lag`` are mean gaps in grant years; and
    ``self_share`` is the share of cited patents with the same assignee,
    among those where both are known.  A measure with nothing to count over
    is NULL.
    """
    records = latest_patent_records(patent_lines).select("patent_id", "grant_year", "class", "assignee")
    pairs = _with_records(citation_pairs(citation_lines), records)
    made, received = _other_patents(pairs, "citing", "cited").alias("m"), _other_patents(pairs, "cited", "citing").alias("r")
    joined = records.select("patent_id", "grant_year").join(made, "patent_id", "left").join(received, "patent_id", "left")
    year = F.col("grant_year")
    return joined.select(
        "patent_id",
        F.coalesce("m.pairs", F.lit(0)).cast("long").alias("made"),
        F.coalesce("r.pairs", F.lit(0)).cast("long").alias("received"),
        _ratio(F.col("m.known"), F.col("m.pairs")).alias("known_share"),
        F.col("m.breadth").alias("originality"),
        F.col("r.breadth").alias("generality"),
        _ratio(year * F.col("m.known") - F.col("m.years"), F.col("m.known")).alias("backward_lag"),
        _ratio(F.col("r.years") - year * F.col("r.known"), F.col("r.known")).alias("forward_lag"),
        _ratio(F.col("m.same"), F.col("m.assigned")).alias("self_share"),
    )


def relative_citation_impact(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """``patent_id, grant_year, category, n, cohort_mean, impact, percentile`` for every current patent.

    A cohort is all patents of one grant year and category; NULL is a
    category of its own.  ``impact`` is times cited over the cohort's mean,
    and ``percentile`` the share of the cohort cited at most as often, so
    ties are equal.  The cohort is never sorted: its patents are counted by
    times cited, and only those counts, few however large the cohort, are
    added up in order.
    """
    records = latest_patent_records(patent_lines).select("patent_id", "grant_year", "category")
    cited = times_cited(citation_lines).withColumnRenamed("cited", "patent_id")
    patents = records.join(cited, "patent_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    counts = patents.groupBy("grant_year", "category", "n").agg(F.count(F.lit(1)).alias("patents"))
    cohort = Window.partitionBy("grant_year", "category")
    up_to = cohort.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.sum("patents").over(cohort)
    levels = counts.select(
        *[F.col(c).alias(f"of_{c}") for c in ("grant_year", "category", "n")],
        (F.sum(F.col("n") * F.col("patents")).over(cohort) / size).alias("cohort_mean"),
        (F.sum("patents").over(up_to) / size).alias("percentile"),
    )
    same = (F.col("grant_year") == F.col("of_grant_year")) & F.col("category").eqNullSafe(F.col("of_category")) & (F.col("n") == F.col("of_n"))
    impact = F.when(F.col("cohort_mean") > 0, F.col("n") / F.col("cohort_mean"))
    return patents.join(levels, same).select("patent_id", "grant_year", "category", "n", "cohort_mean", impact.alias("impact"), "percentile")


# Jobs over the delivered tables --------------------------------------------

def co_cited_patents_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_cited_patents(read_table(spark, tables_dir, CITATIONS))


def patent_citation_measures_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_citation_measures(read_table(spark, tables_dir, CITATIONS), read_table(spark, tables_dir, PATENTS))


def relative_citation_impact_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relative_citation_impact(read_table(spark, tables_dir, CITATIONS), read_table(spark, tables_dir, PATENTS))


# DuckDB statements stating the results above over the same tables ----------

CO_CITED_PATENTS_SQL = f"""
WITH p AS (SELECT DISTINCT citing, cited FROM ({CITATIONS_SQL})), t AS ({TIMES_CITED_SQL}),
both_cited AS (SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS n
               FROM p a JOIN p b ON a.citing = b.citing AND a.cited < b.cited GROUP BY 1, 2)
SELECT patent_a, patent_b, c.n, c.n / (a.n + b.n - c.n) AS similarity
FROM both_cited c JOIN t a ON a.cited = patent_a JOIN t b ON b.cited = patent_b
"""

PATENT_CITATION_MEASURES_SQL = f"""
WITH r AS (SELECT patent_id, grant_year, class, assignee FROM ({LATEST_PATENT_RECORDS_SQL})),
p AS (SELECT DISTINCT citing, cited FROM ({CITATIONS_SQL})),
m AS (SELECT p.citing AS id, count(*) AS made, count(o.patent_id) / count(*) AS known_share, avg(own.grant_year - o.grant_year) AS lag,
             count(*) FILTER (own.assignee = o.assignee) / nullif(count(*) FILTER (own.assignee IS NOT NULL AND o.assignee IS NOT NULL), 0) AS self_share
      FROM p LEFT JOIN r o ON o.patent_id = p.cited LEFT JOIN r own ON own.patent_id = p.citing GROUP BY 1),
c AS (SELECT p.cited AS id, count(*) AS received, avg(o.grant_year - own.grant_year) AS lag
      FROM p LEFT JOIN r o ON o.patent_id = p.citing LEFT JOIN r own ON own.patent_id = p.cited GROUP BY 1),
originality AS (SELECT id, 1 - sum(n * n) / (sum(n) * sum(n)) AS v FROM (
      SELECT p.citing AS id, r.class, count(*) AS n FROM p JOIN r ON r.patent_id = p.cited WHERE r.class IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
generality AS (SELECT id, 1 - sum(n * n) / (sum(n) * sum(n)) AS v FROM (
      SELECT p.cited AS id, r.class, count(*) AS n FROM p JOIN r ON r.patent_id = p.citing WHERE r.class IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT r.patent_id, coalesce(m.made, 0) AS made, coalesce(c.received, 0) AS received, m.known_share, originality.v AS originality,
       generality.v AS generality, m.lag AS backward_lag, c.lag AS forward_lag, m.self_share
FROM r LEFT JOIN m ON m.id = r.patent_id LEFT JOIN c ON c.id = r.patent_id
       LEFT JOIN originality ON originality.id = r.patent_id LEFT JOIN generality ON generality.id = r.patent_id
"""

RELATIVE_CITATION_IMPACT_SQL = f"""
WITH p AS (SELECT r.patent_id, r.grant_year, r.category, coalesce(t.n, 0) AS n
           FROM ({LATEST_PATENT_RECORDS_SQL}) r LEFT JOIN ({TIMES_CITED_SQL}) t ON t.cited = r.patent_id)
SELECT *, n / nullif(cohort_mean, 0) AS impact,
       cume_dist() OVER (PARTITION BY grant_year, category ORDER BY n) AS percentile
FROM (SELECT *, avg(n) OVER (PARTITION BY grant_year, category) AS cohort_mean FROM p)
"""
