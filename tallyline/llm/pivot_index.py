"""Nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of distance.  Vectors
that see the pivots in a similar order are close.  The index rows are dealt
into blocks, and each block keeps one inverted file per pivot, with the pivot's
place in the order of each vector.  A query adds up, over the files of its own
pivots, how far the places differ (the footrule distance), and the
closest share of each block is ranked again by true distance.  The neighbours
found so far set a reach.  By the triangle inequality, a row whose distance to
a pivot differs from the query's by more than that is no neighbour; all other
rows are compared with the reach, so that none is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read

PIVOTS = 256
PLACES = 48  # pivots that represent a vector
RERANKED = 0.2  # share of a block whose true distance is taken first
BOUNDS = 8  # nearest pivots that may rule out the other rows
ROUNDING = 1e-5  # error of distances to pivots, as a share of the longest vector
BLOCK_ROWS = 10_000
BLOCK_QUERIES = 1_000


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` vectors of ``id, vector``, all of one length, that lie well apart.

    They come from a sample of ``4 * count`` rows, taken by the order of
    their hashes.  Of near copies only one becomes a pivot, since the others
    would tell nothing new.
    """
    sample = vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(4 * count).select("vector").toPandas()["vector"]
    rows = np.array([*sample], dtype=np.float64)
    apart = np.median(np.linalg.norm(rows - rows.mean(axis=0), axis=1)) / 2
    chosen = rows[:1]
    for row in rows[1:]:
        if len(chosen) < count and np.linalg.norm(chosen - row, axis=1).min() > apart:
            chosen = np.vstack([chosen, row])
    return chosen


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row per vector: its distance to each pivot."""
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def true_distance(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - query) ** 2).sum(axis=1))


def distinct_rows(rows: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows, and for each where its ids start in a list of ids and how many it has: the ``most`` smallest."""
    different, which = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.ravel()))
    which = which.ravel()[order]
    first = np.arange(len(which)) - np.searchsorted(which, which) < most
    return different, np.searchsorted(which[first], np.arange(len(different) + 1)), ids[order][first]


def search_block(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest rows."""
    # Copies have one entry: a group of them, however large, takes no places from other rows.
    rows, id_starts, ids = distinct_rows(rows, ids, k + 1)
    to_pivots = pivot_distances(rows, pivots)
    orders = np.argsort(to_pivots, axis=1)[:, :PLACES]
    to_pivots = np.ascontiguousarray(to_pivots.T)
    width = orders.shape[1]
    # One file per pivot: how many places each row has left from that pivot on, 0 if the pivot is not among the row's nearest.
    files = np.zeros((len(pivots), len(rows)), dtype=np.int16)
    left_from = np.repeat(np.arange(width, 0, -1, dtype=np.int16)[:, None], len(rows), axis=1)
    files[orders.T, np.arange(len(rows))] = left_from
    squares = (rows**2).sum(axis=1)
    wanted = min(len(rows), max(k + 1, int(np.ceil(RERANKED * len(rows)))))
    slack = ROUNDING * np.sqrt(max((x**2).sum(axis=1).max() for x in (rows, queries, pivots)))

    def nearest(some: np.ndarray, distance: np.ndarray, me: int) -> tuple[np.ndarray, np.ndarray]:
        if len(some) > k + 1:  # so many rows have k ids besides the query's own; more rows only if they tie
            close = distance <= np.partition(distance, k)[k]
            some, distance = some[close], distance[close]
        found = np.concatenate([ids[id_starts[i] : id_starts[i + 1]] for i in some])
        distance = np.repeat(distance, id_starts[some + 1] - id_starts[some])
        found, distance = found[found != me], distance[found != me]
        best = np.lexsort((found, distance))[:k]
        return found[best], distance[best]

    for query, from_pivots, me in zip(queries, pivot_distances(queries, pivots), own, strict=True):
        order = np.argsort(from_pivots)[:PLACES]
        # Half of what shared pivots take off the footrule distance.  A pivot that only one of the two has counts as if it came right after the last place.
        gain = np.zeros(len(rows), dtype=np.int16)
        for place, pivot in enumerate(order.tolist()):
            gain += np.minimum(files[pivot], left_from[place])
        near = np.argpartition(-gain, wanted - 1)[:wanted]
        distance = true_distance(rows[near], query)
        found, score = nearest(near, distance, me)
        # A row within reach of the query is about as far from every pivot as the query is.
        reach = score[-1] + slack if len(found) == k else np.inf
        left = np.ones(len(rows), dtype=bool)
        left[near] = False
        for pivot in order[:BOUNDS]:
            left &= np.abs(to_pivots[pivot] - from_pivots[pivot]) <= reach
        more = np.flatnonzero(left)
        # Lengths and products give squared distances but for rounding, at less cost, and leave few rows to measure exactly.
        # Copying more than about a quarter of the rows takes longer than the product of all.
        products = (rows @ query)[more] if 4 * len(more) > len(rows) else rows[more] @ query
        more = more[~(squares[more] - 2 * products + query @ query > reach**2)]
        if len(more):
            found, score = nearest(np.r_[near, more], np.r_[distance, true_distance(rows[more], query)], me)
        yield found, score


def rows_by_length(vectors: DataFrame) -> DataFrame:
    """``length, count`` of the different rows of ``id, vector``.

    Hashes stand in for the vectors, which are too long to be shuffled for a count.
    """
    return vectors.select(F.size("vector").alias("length"), "id", F.xxhash64("vector")).distinct().groupBy("length").count()


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest other vectors by Euclidean distance.

    Ties go to the smaller id.  Only vectors of a query's own length are
    compared with it: each length has an index of its own.  Vectors that are
    null, zero or hold null or non-finite components take no part, nor do rows
    without an id.  A repeated row counts once.  With fewer than ``k`` others a
    query gets them all.  Without vectors or queries the result is empty.
    """

    def usable(df: DataFrame) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        real = F.forall(value, lambda x: F.abs(x) < F.lit(float("inf"))) & F.exists(value, lambda x: x != 0)
        return df.where(real & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"))

    index, asked = usable(vectors), usable(queries)
    rows, asking = (dict(rows_by_length(df).collect()) for df in (index, asked))
    index, asked = index.dropDuplicates(), asked.dropDuplicates()
    found = [
        search_length(*(df.where(F.size("vector") == length) for df in (index, asked)), 1 + rows[length] // BLOCK_ROWS, 1 + asking[length] // BLOCK_QUERIES, k)
        for length in sorted(rows.keys() & asking.keys())
    ]
    return reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def search_length(index: DataFrame, asked: DataFrame, row_blocks: int, query_blocks: int, k: int) -> DataFrame:
    """:func:`nearest_neighbours` for ``id, vector`` of one length, in so many blocks of rows and of queries."""
    pivots = choose_pivots(index)

    def block(df: DataFrame, own: int, other: int, names: list[str], asks: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.select(F.expr(f"cast(pmod(xxhash64(id), {own}) as int)").alias(names[0]), every.alias(names[1]), F.lit(asks).alias("asks"), "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, pivots.shape[1])
        found = []
        if not asks.all():
            found = list(search_block(matrix[asks], matrix[~asks], ids[~asks], ids[asks], pivots, k))
        counts = [len(x) for x, _ in found]
        asked_by = np.repeat(ids[asks][: len(found)], np.array(counts, dtype=np.int64))
        near, score = (np.concatenate([np.empty(0, kind), *column]) for kind, column in zip((np.int64, np.float64), zip(*found, strict=True) if found else ((), ()), strict=True))
        return pa.table({"query_id": asked_by, "vec_id": near, "score": score})

    both = block(index, row_blocks, query_blocks, ["rows", "queries"], False).unionByName(block(asked, query_blocks, row_blocks, ["queries", "rows"], True))
    found = both.groupBy("rows", "queries").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
