"""Graph views of the citation table: patent importance and citation families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import aggregate, graph
from tallyline.plans.citations import CITATIONS, citation_pairs, parse_citations
from tallyline.sources import read_table


def patent_rank(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """``patent, rank``: PageRank over distinct citation pairs, self-citations removed."""
    pairs = citation_pairs(lines).where(F.col("citing") != F.col("cited"))
    ranks = graph.rank_scores(pairs, "citing", "cited", damping=damping)
    return ranks.select(F.col("vertex").alias("patent"), "rank")


def citation_families(lines: DataFrame) -> DataFrame:
    """``patent, family``: patents linked by citations in either direction, named by the smallest id."""
    pairs = parse_citations(lines).select("citing", "cited").distinct()
    comps = graph.connected_components(pairs, "citing", "cited")
    return comps.select(F.col("vertex").alias("patent"), F.col("component").alias("family"))


def family_sizes(lines: DataFrame) -> DataFrame:
    """``family, n``: number of patents in each citation family."""
    return aggregate.count_by_key(citation_families(lines), "family")


def patent_rank_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_rank(read_table(spark, tables_dir, CITATIONS))


def citation_families_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citation_families(read_table(spark, tables_dir, CITATIONS))


def family_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family_sizes(read_table(spark, tables_dir, CITATIONS))
