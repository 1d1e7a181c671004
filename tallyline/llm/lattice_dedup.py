"""Groups of near-duplicate vectors by lattice hashing.

Every vector is scaled to length one and projected to eight dimensions, where
it falls into the cell of its nearest point of the E8 lattice.  The larger the
table, the more such projections make up one cell, so that cells multiply with
the vectors and chance meetings stay rare.  Several tables with projections of
their own, and in each the neighbouring cells whose points come next, keep near
vectors from missing each other.  Vectors of one label that share a cell in any
table are compared by their cosine.  Equal vectors count as one, very full cells
are compared in pairs of blocks, and a pair that shares several cells is
counted in one of them only.  Blocks return numbers of links and a spanning
forest of them, never all pairs.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.shingles import mixed
from tallyline.llm.tables import read
from tallyline.operators.graph import connected_components
from tallyline.session import new_folder, written

CELLS = 300  # about so many cells hold random vectors of one projection
TABLES = 6  # with one projection to a cell
MORE_TABLES = 1.6  # times as many for each further projection: a pair just near enough is then missed once in 100,000 times
SPACING = 8**0.5  # of the lattice, in distances between projected vectors just near enough
BLOCK = 2000  # vectors of a cell that are compared at once


@lru_cache(maxsize=8)
def projections(length: int, joined: int) -> np.ndarray:
    """For each table and each of its ``joined`` projections an orthonormal basis of a random space of eight dimensions."""
    normal = np.random.default_rng(length).normal(size=(ceil(TABLES * MORE_TABLES ** (joined - 1)), joined, length, 8))
    basis = np.zeros(normal.shape)
    for place in np.ndindex(normal.shape[:2]):
        q, _ = np.linalg.qr(normal[place])
        basis[place][:, : q.shape[1]] = q
    return basis


def even_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a next point with whole coordinates of even sum."""
    nearest = np.rint(x)
    rest, row = x - nearest, np.arange(len(x))
    step, far = np.where(rest >= 0, 1.0, -1.0), np.argsort(-np.abs(rest), axis=1)
    odd = nearest.sum(axis=1) % 2 != 0
    first, second = nearest.copy(), nearest.copy()
    first[row[odd], far[odd, 0]] += step[row[odd], far[odd, 0]]
    second[row, far[:, 1]] += step[row, far[:, 1]]
    second[row[~odd], far[~odd, 0]] += step[row[~odd], far[~odd, 0]]
    return first, second


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Hashes of the nearest and the next lattice point of each row."""
    places = np.uint64(2) ** np.arange(0, 64, 8, dtype=np.uint64)
    points = np.stack([*even_points(x), *(p + 0.5 for p in even_points(x - 0.5))])
    order = np.argsort(((points - x) ** 2).sum(axis=2), axis=0, kind="stable")[:2]
    nearest = np.take_along_axis(points, order[:, :, None], axis=0)
    return mixed(((2 * nearest).astype(np.int64).astype(np.uint64) * places).sum(axis=2, dtype=np.uint64))


def lattice_cells(units: np.ndarray, labels: np.ndarray, joined: int, min_cosine: float) -> np.ndarray:
    """Hashes of the cells of each vector, by table: its own, and one for each projection's next point."""
    length = units.shape[1]
    spacing = SPACING * np.sqrt(max(2 - 2 * min_cosine, 1e-6) * min(1, 8 / length))
    bases = projections(length, joined)
    cells = np.empty((len(units), len(bases), joined + 1), dtype=np.uint64)
    for table, spaces in enumerate(bases):
        points = [nearest_points(units @ basis / spacing) for basis in spaces]
        for moved in range(joined + 1):
            cell = labels.astype(np.int64).astype(np.uint64) * np.uint64(len(bases)) + np.uint64(table)
            for i, (nearest, following) in enumerate(points, 1):
                cell = mixed(cell) + (following if i == moved else nearest)
            cells[:, table, moved] = mixed(cell)
    return cells


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the most common length scaled to length one, and their positions; rows without a direction are left out."""
    rows = [np.array(v, dtype=np.float64) if v else np.empty(0) for v in column.to_pylist()]
    sizes = np.array([len(r) for r in rows])
    kept = np.flatnonzero(sizes == np.bincount(sizes[sizes > 0]).argmax()) if sizes.any() else np.empty(0, dtype=np.int64)
    matrix = np.array([rows[i] for i in kept]).reshape(len(kept), -1)
    largest = np.abs(matrix).max(axis=1, initial=0)
    real = np.isfinite(largest) & (largest > 0)
    matrix = matrix[real] / largest[real, None]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), kept[real]


def cell_rows(vectors: DataFrame, joined: int, min_cosine: float) -> DataFrame:
    """``cell, node`` for every cell of every vector of ``node, vector, label``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) if v else 0 for v in batch.column("vector")])
            for size in np.unique(sizes[sizes > 0]).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                units, kept = unit_vectors(part.column("vector"))
                cells = lattice_cells(units, part.column("label").to_numpy()[kept], joined, min_cosine).reshape(len(kept), -1).astype(np.int64)
                nodes = np.repeat(part.column("node").to_numpy()[kept], cells.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), pa.array(nodes)], ["cell", "node"])

    return vectors.select("node", "vector", "label").mapInArrow(hashed, "cell long, node long")


def linked_nodes(cells: DataFrame, vectors: DataFrame, joined: int, min_cosine: float) -> DataFrame:
    """``node, other, links``: links of ``node`` (with ``other`` = ``node``), and a forest of links (with 0)."""
    held = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    full = cells.join(held, "cell").withColumn("parts", F.ceil(F.col("members") / BLOCK))
    bins = max(1, int(held.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]) // (10 * BLOCK))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    dealt = full.withColumn("part", F.expr("pmod(xxhash64(node), parts)")).select(
        "cell", "node", "parts", "part", other, F.expr(f"if(parts = 1, pmod(cell, {bins}), cell)").alias("bin")
    )
    keys = ["bin", "parts", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def compare(table: pa.Table) -> pa.Table:
        # Vectors of another length have other cells, so those of one cell can be compared.
        out = [np.empty((0, 3), dtype=np.int64)]
        sizes = np.array([len(v) for v in table["vector"]])
        for size in np.unique(sizes).tolist():
            part = table.filter(pa.array(sizes == size)).sort_by("cell").combine_chunks()
            out.append(compare_cells(part, joined, min_cosine))
        node, other, links = np.concatenate(out).T
        return pa.table({"node": node, "other": other, "links": links})

    return dealt.join(vectors, "node").groupBy(*keys).applyInArrow(compare, "node long, other long, links long")


def compare_cells(table: pa.Table, joined: int, min_cosine: float) -> np.ndarray:
    """Rows of node, other and links for the vectors of one block, sorted by cell."""
    units, _ = unit_vectors(table["vector"].combine_chunks())
    here, nodes, part = (table[c].to_numpy() for c in ("cell", "node", "part"))
    cells = lattice_cells(units, table["label"].to_numpy(), joined, min_cosine).astype(np.int64)
    across = table["parts"][0].as_py() > 1 and part.min() != part.max()  # two blocks: pairs within one are compared elsewhere
    found, distance = [np.empty((2, 0), dtype=np.int64)], 1
    while len(left := np.flatnonzero(here[distance:] == here[:-distance])):
        right = left + distance
        if across:
            left, right = left[part[left] != part[right]], right[part[left] != part[right]]
        for i, j in np.ndindex(joined + 1, joined + 1):  # leave pairs that share an earlier cell to that cell
            same = cells[left, :, i]
            first = ~((same == cells[right, :, j]) & (same < here[left, None])).any(axis=1)
            left, right = left[first], right[first]
        close = np.einsum("ij,ij->i", units[left], units[right]) >= min_cosine
        found.append(np.stack([left[close], right[close]]))
        distance += 1
    names, place = np.unique(nodes, return_inverse=True)
    a, b = place[np.concatenate(found, axis=1)]
    root = np.arange(len(names))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    copies = np.zeros(len(names), dtype=np.int64)
    copies[place] = table["copies"].to_numpy()
    links = np.bincount(np.concatenate([a, b]), weights=copies[np.concatenate([b, a])], minlength=len(names)).astype(np.int64)
    return np.concatenate([np.stack([names, names, links], axis=1)[links > 0], np.stack([names, names[root], 0 * root], axis=1)[names[root] != names]])


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors link when their labels are equal and not null and their
    cosine is at least ``min_cosine``.  Groups are connected by links and
    named by their smallest id, whose vector is kept.  Vectors that are null,
    zero, or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  A repeated row is the same vector and adds
    no link.  Ids are whole numbers; a null id is never a group's name unless
    the vector is alone.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return written(df, new_folder(spark, "near-vectors"))

    value = F.col(vector_col).cast("array<double>")
    real = F.forall(value, lambda x: F.abs(x) < F.lit(float("inf"))) & F.exists(value, lambda x: x != 0)
    node = F.when(F.col(label_col).isNotNull() & real, F.xxhash64(F.col(label_col), value))
    rows = vectors.select(F.col(id_col).alias("id"), node.alias("node"), F.col(vector_col).alias("vector"), F.xxhash64(label_col).alias("label"))
    distinct = stored(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count_distinct("id").alias("copies"), F.min("id").alias("id"))
    )
    joined = max(1, ceil(log(max(1, distinct.count()), CELLS)))
    found = stored(linked_nodes(stored(cell_rows(distinct, joined, min_cosine)), distinct, joined, min_cosine))
    links = found.where("node = other").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != other"), "node", "other").withColumnRenamed("vertex", "node")
    grouped = stored(distinct.select("node", "copies", "id").join(links, "node", "left").join(groups, "node", "left").fillna({"links": 0}))
    names = grouped.groupBy(F.coalesce("component", "node").alias("group")).agg(F.min("id").alias("component_id"))
    named = grouped.withColumn("group", F.coalesce("component", "node")).join(names, "group").select("node", "copies", "links", "component_id")
    result = rows.select("id", "node").join(named, "node", "left")
    return result.select(
        "id",
        F.coalesce(F.col("links") + F.greatest(F.col("copies") - 1, F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col("id") == F.col("component_id"))


def near_duplicate_vectors_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector its number of near-duplicates, the smallest id of its group, and whether it is the one to keep."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
