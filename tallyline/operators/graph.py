"""Iterative graph algorithms on edge DataFrames.

The state of every round is written to the folder named by
``spark.checkpoint.dir``: without that cut the plan would grow with each
round.  The stored state also lets a round resume after executors are lost.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import discard, new_folder, shared_root, written

# A vertex with more edges than this is not joined by moving its edges to one task.
HUB_EDGES = 200_000


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint and return the stored copy.

    The rows are cached while they are written: a reliable checkpoint saves
    its data in a second job, which would otherwise recompute the round.
    """
    shared_root(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def rank_scores(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """``vertex, rank``: PageRank with uniform teleport and dangling mass spread evenly.

    Ranks solve ``r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + D/N)``
    where D is the rank held by vertices without out-edges; they sum to 1.
    Because the teleport and dangling terms are the same for every vertex,
    ``r`` is proportional to ``y = 1 + d * A y`` (A the out-degree-weighted
    adjacency), so the rounds iterate ``y`` and normalize once at the end.
    On an acyclic graph ``y`` is exact after as many rounds as the longest
    path.

    Only changes travel.  ``y`` is the sum of waves: the first is 1 at every
    vertex, and each round carries the last wave over the edges.  A vertex that
    one wave misses is missed by all later ones, so its out-edges are dropped
    for good; this is done whenever the wave has halved.  On a citation graph
    the rounds soon work on a small rest of the edges.

    The weighted edges are stored hash-partitioned by source and the waves by
    vertex, into the same ``partitions`` (default: the session's shuffle
    partitions; fewer as the edges dwindle), so a round joins edges with the
    wave without moving either.  Only the per-target contributions are
    shuffled, after they are summed per task, so a heavily cited vertex
    receives one row per task.  ``rounds_per_check`` rounds run as one plan
    before their sum is stored; rounds stop when it moved no value by more than
    ``tolerance``, which also bounds the relative change, as every value is at
    least 1.  Vertices are all ends of ``edges``; repeated edges and self-loops
    should be removed by the caller.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = _stored(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")))
    out_degree = e.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    live = _stored(
        e.join(out_degree, "src")
        .select("src", "dst", (F.lit(damping) / F.col("out")).alias("w"))
        .repartition(parts, "src")
        .sortWithinPartitions("src")
    )
    ends = e.select(F.col("src").alias("vertex")).union(e.select("dst")).distinct()
    wave = _stored(ends.repartition(parts, "vertex").withColumn("y", F.lit(1.0)))
    vertices = reached = wave.count()
    waves, waiting, width = [wave], 0, parts

    def carried(state: DataFrame) -> DataFrame:
        """What the edges bring to each vertex: ``gain`` from the waves so far, ``y`` from the latest alone."""
        moving = live.join(state.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), (F.col("w") * F.col("gain")).alias("gain"), (F.col("w") * F.col("y")).alias("y")
        )
        return moving.groupBy("vertex").agg(F.sum("gain").alias("gain"), F.sum("y").alias("y")).repartition(width, "vertex")

    while True:
        gained = carried(wave.withColumn("gain", F.col("y")))
        for _ in range(rounds_per_check - 1):
            first = wave.withColumnRenamed("y", "first")
            gained = carried(
                first.join(gained, "vertex", "left").select(
                    "vertex", (F.col("first") + F.coalesce("gain", F.lit(0.0))).alias("gain"), F.coalesce("y", F.lit(0.0)).alias("y")
                )
            )
        gained = _stored(gained)
        n, rows, most = gained.agg(F.count_if(F.col("y") > 0), F.count(F.lit(1)), F.max("gain")).first()
        waves.append(gained.select("vertex", F.col("gain").alias("y")))
        if n == 0 or most <= tolerance:
            break
        wave = gained.where("y > 0").select("vertex", "y")
        waiting += rows
        if waiting > 4 * vertices:  # long cycles: keep the stored waves in proportion to the vertices
            waves, waiting = [_stored(_summed(waves))], 0
        if 2 * n <= reached:
            reached, width = n, max(1, math.ceil(parts * n / vertices))
            live = _stored(
                live.join(wave.select(F.col("vertex").alias("src")), "src", "left_semi")
                .repartition(width, "src")
                .sortWithinPartitions("src")
            )
    y = _summed(waves)
    total = y.select(F.sum("y")).scalar()
    return y.select("vertex", (F.col("y") / total).alias("rank"))


def _summed(waves: list[DataFrame]) -> DataFrame:
    """``vertex, y``: the sum of all waves at each vertex."""
    return functools.reduce(DataFrame.union, waves).groupBy("vertex").agg(F.sum("y").alias("y"))


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``vertex, component``: undirected connected components, each named by its smallest vertex.

    The edges are rewritten until every component is a star around its
    smallest vertex.  A round has two steps.  The first links every larger
    neighbour of a vertex to the smallest vertex among the vertex and its
    neighbours.  The second links every smaller neighbour of a vertex, and
    the vertex itself, to its smallest neighbour.  Both keep components
    intact, never add edges in number, and need about log(n) rounds whatever
    the shape of the graph; they stop when a round leaves the edges as they are.

    Minimums are combined per task before they move, and those of vertices
    with very many edges are sent to the edges instead of the edges to them, so
    neither a hub nor a giant component is gathered in one task.  A vertex
    that occurs only in a self-loop is a component of its own; null ends are
    ignored.
    """
    spark, folders = edges.sparkSession, []

    def keep(df: DataFrame) -> DataFrame:
        folders.append(new_folder(spark, "components"))
        return written(df, folders[-1])

    pairs = keep(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna())
    e = keep(pairs.where("u != v").select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).distinct())
    before = None
    while (now := _fingerprint(e)) != before:
        before = now
        ends = e.select(F.col("lo").alias("at"), F.col("hi").alias("near")).union(e.select("hi", "lo"))
        nearest = ends.groupBy("at").agg(F.min("near").alias("near"), F.count(F.lit(1)).alias("n"))
        nearest = nearest.select(F.col("at").alias("lo"), F.least("at", "near").alias("m"), "n")
        up = keep(_with_minimum(e, nearest, "lo").select("hi", F.col("m").alias("lo")))
        least = up.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
        moved = _with_minimum(up, least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        e = keep(moved.union(least.select("hi", "m")).distinct())
        for _ in range(2):  # the edges of the round before, and the half-way ones
            discard(folders.pop(1))
    vertices = pairs.select(F.col("u").alias("hi")).union(pairs.select("v")).distinct()
    return vertices.join(e, "hi", "left").select(F.col("hi").alias("vertex"), F.coalesce("lo", "hi").alias("component"))


def _with_minimum(edges: DataFrame, minimums: DataFrame, end: str) -> DataFrame:
    """``edges`` with the minimum ``m`` of their vertex ``end``; ``minimums`` also holds its number of edges ``n``.

    Vertices with more than ``HUB_EDGES`` edges are few, so their minimums are
    broadcast and their edges stay spread over the tasks that read them.
    """
    hubs = minimums.where(F.col("n") > HUB_EDGES).select(end, F.col("m").alias("hub_m"))
    marked = edges.join(F.broadcast(hubs), end, "left")
    others = marked.where("hub_m IS NULL").join(minimums.where(F.col("n") <= HUB_EDGES), end)
    return marked.where("hub_m IS NOT NULL").select("hi", "lo", F.col("hub_m").alias("m")).union(others.select("hi", "lo", "m"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge set, to tell whether a round changed it."""
    checksum = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())
