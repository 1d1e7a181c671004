"""Packing of documents into training sequences by concatenating and cutting.

All documents form one long row of tokens that is cut into windows of equal
length.  The documents are tokenized once and stored in the shared folder.
A first pass adds up the tokens of every partition, and a running sum over
those totals (one row per partition) gives each partition its place in the
long row.  A second pass walks through each partition from that place and
cuts documents at the window borders.  A window that spans two partitions
gets pieces from both.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import SPLIT_PATTERN, rank_file
from tallyline.llm.tables import read
from tallyline.session import shared_root

PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The library encoder of a rank file, made once in each worker."""
    table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def tokenize(documents: DataFrame, end_id: int = 1, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id, ids, n`` from ``id, text``: each document's token ids, then ``end_id``, and their number.

    Ids take two bytes each where the vocabulary allows it and four otherwise.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value, pattern)
        kind = id_type(encoder.max_token_value)
        for batch in batches:
            rows = [encoder.encode_to_numpy(x or "", disallowed_special=()) for x in batch.column("text").to_pylist()]
            ids = [np.append(x, end_id).astype(kind).tobytes() for x in rows]
            counts = pa.array([len(x) + 1 for x in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary()), counts], ["id", "ids", "n"])

    schema = documents.select("id", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("n")).schema
    return documents.select("id", "text").mapInArrow(encode, schema)


def id_type(largest: int) -> str:
    return "<u2" if largest < 1 << 16 else "<u4"


def pack_documents(
    documents: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
) -> DataFrame:
    """Pieces of documents placed in sequences of ``window`` tokens; only the last sequence may be shorter.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Every
    document ends with ``end_id``, so a null or empty text is one token.
    Repeated rows and null ids are packed like any other row.  An empty table
    gives no pieces.  The order of documents is that of the input partitions.
    """
    shared_root(documents.sparkSession)
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    stored = tokenize(source, end_id, ranks_path).checkpoint().withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum("n").alias("total"))  # a row per partition
    places = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("base")[0].as_py() if place is None else place
            rows, pieces = [], []
            for row, (data, n) in enumerate(zip(batch.column("ids"), batch.column("n").to_pylist(), strict=True)):
                data = data.as_buffer()
                ids = np.frombuffer(data, dtype=f"<u{len(data) // n}").astype("<u4")
                start = 0
                while start < n:
                    length = min(n - start, window - place % window)
                    rows.append(row)
                    pieces.append((start, length, ids[start : start + length].tobytes(), n, place // window, place % window))
                    start, place = start + length, place + length
            columns = [pa.array(c) for c in zip(*pieces, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *columns], names)

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = documents.select(F.col(id_col), *[F.lit(None).cast(t).alias(n) for n, t in map(str.split, PIECE_COLUMNS.split(", "))]).schema
    return stored.join(F.broadcast(places), "part").select("id", "ids", "n", "base").mapInArrow(cut, schema)


def packed_documents_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
