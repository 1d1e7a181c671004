"""Removal of lines that many documents share.

Every line is reduced to a 128-bit hash of its key: the line stripped of
ASCII white space at both ends, with A-Z in lower case.  The hashes are
range-partitioned and sorted by key, document and position, so that one pass
over a partition sees the documents of each key in a row.  A very common key
simply spans several partitions; the few keys at partition edges get their
totals from a small aggregate.  The pass returns a compressed bitmap per
document, and only then are the texts read again to drop the lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import carried, read, row_key
from tallyline.session import shared_root

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """``h1, h2, doc, pos``: one row per line of ``doc, text`` whose key has ``min_length`` code points."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, positions, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                before = len(positions)
                for i, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip(WHITE_SPACE).lower()  # bytes: only A-Z change
                    if len(key) >= min_length and (min_length <= 1 or len(key.decode()) >= min_length):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        positions.append(i)
                counts.append(len(positions) - before)
            pair = np.frombuffer(b"".join(hashes), dtype=">i8").astype(np.int64).reshape(-1, 2)
            docs = np.repeat(batch.column("doc").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(docs), pa.array(positions, pa.int32())],
                ["h1", "h2", "doc", "pos"],
            )

    return documents.select("doc", "text").mapInArrow(split, "h1 long, h2 long, doc long, pos int")


def shared_lines(lines: DataFrame, min_documents: int, keep_first: bool = False) -> DataFrame:
    """``doc, pos`` of the lines to drop: those whose key is in at least ``min_documents`` documents.

    With ``keep_first`` the first document of each such key keeps all its
    lines of that key, so that a text whose lines repeat stays whole.
    """
    shared_root(lines.sparkSession)
    key = ["h1", "h2"]
    dealt = lines.repartitionByRange(*key, "doc").sortWithinPartitions(*key, "doc", "pos").checkpoint()
    # A key that goes on in another partition is the first or the last of its partition: two keys a partition at most.
    edges = (
        dealt.groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min(F.struct(*key)).alias("first"), F.max(F.struct(*key)).alias("last"))
        .select(F.explode(F.array("first", "last")).alias("edge"))
        .select("edge.*")
        .distinct()
    )
    totals = (
        dealt.join(F.broadcast(edges), key)
        .select(*key, "doc")
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("doc0"))
    )

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last key's lines, until its number of documents is known
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if not table.num_rows:
                continue
            h1, h2 = (table[c].to_numpy() for c in key)
            tail = int(np.argmax((h1 == h1[-1]) & (h2 == h2[-1]))) if table["docs"][-1].as_py() is None else len(h1)
            yield dropped(table.slice(0, tail))
            held = table.slice(tail) if tail < len(h1) else None
        if held is not None:
            yield dropped(held)

    def dropped(table: pa.Table) -> pa.RecordBatch:
        h1, h2, doc, pos = (table[c].to_numpy() for c in (*key, "doc", "pos"))
        new_key = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])][: len(h1)]
        new_doc = new_key | np.r_[True, doc[1:] != doc[:-1]][: len(h1)]
        run = np.cumsum(new_key) - 1
        edge = table["docs"].is_null().to_numpy()
        docs = np.where(edge, np.bincount(run[new_doc], minlength=run[-1] + 1)[run] if len(run) else 0, table["docs"].fill_null(0).to_numpy())
        gone = docs >= min_documents
        if keep_first:
            gone &= doc != np.where(edge, doc[new_key][run], table["doc0"].fill_null(0).to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(doc[gone]), pa.array(pos[gone])], ["doc", "pos"])

    return dealt.join(F.broadcast(totals), key, "left").mapInArrow(stream, "doc long, pos int")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``doc, keep``: a compressed bitmap per document with dropped lines; lines past its end are kept."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for gone in batch.column("gone"):
                positions = gone.values.to_numpy()
                keep = np.ones(positions.max() + 1, dtype=bool)
                keep[positions] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes() + bytes([-len(keep) % 8])))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(maps, pa.binary())], ["doc", "keep"])

    return dropped.groupBy("doc").agg(F.collect_list("pos").alias("gone")).mapInArrow(pack, "doc long, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its number of lines, and how many were dropped."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    *bits, spare = zlib.decompress(keep)
    flags = np.unpackbits(np.array(bits, dtype=np.uint8))[: 8 * len(bits) - spare]
    gone = set(np.flatnonzero(flags == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)


def drop_shared_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``documents`` with ``clean_text``, ``n_lines`` and ``n_dropped``; all other columns stay.

    A line goes when its key occurs in at least ``min_documents`` documents.
    A null or empty text is one empty line; empty keys are never shared.
    Repeated rows (same id and text) are one document, and rows whose ids are
    null or repeated are told apart by their texts.  An empty table gives an
    empty result.
    """
    keyed = documents.withColumn("_line_doc", row_key(id_col, text_col))
    lines = line_hashes(keyed.select(F.col("_line_doc").alias("doc"), F.col(text_col).alias("text")), min_length)
    bitmaps = keep_bitmaps(shared_lines(lines, min_documents, keep_first)).withColumnsRenamed({"doc": "_line_doc", "keep": "_line_keep"})

    @F.pandas_udf("clean_text string, n_lines long, n_dropped long")
    def clean(text, keep):
        import pandas as pd

        return pd.DataFrame(map(kept_lines, text, keep), columns=["clean_text", "n_lines", "n_dropped"])

    clean = clean.asNondeterministic()  # else a filter on the result would clean each text twice
    joined = keyed.join(bitmaps, "_line_doc", "left").withColumn("_line_clean", clean(F.col(text_col), F.col("_line_keep")))
    return joined.select(*carried(documents, "clean_text", "n_lines", "n_dropped"), "_line_clean.*")


def shared_lines_removed_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it loses because ten documents or more share them, and the hash of the rest."""
    cleaned = drop_shared_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("clean_text").cast("binary"), 256).alias("kept_sha256"))
