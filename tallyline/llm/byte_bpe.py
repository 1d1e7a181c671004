"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by a split pattern and each piece is encoded on its own.  New
pieces of a batch are grouped by length into padded matrices of token ids.
In each round every row merges its leftmost pair of lowest rank, found
through a hashed table of pairs, and finished rows leave the matrix.  Pieces
seen before come from a bounded per-worker memory of earlier results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import carried, read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.iinfo(np.int32).max
CELLS = 1 << 20  # most ids in one matrix
WIDE = 512  # pieces of more bytes are merged one at a time, many equal pairs a round
REMEMBERED = 300_000  # pieces a worker remembers before it starts afresh
CHARACTERS = 1 << 20  # texts are cut into pieces in groups of about this size


class PairTable:
    """Rank of the merged token for a pair of ids, as an open-addressed hash table."""

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(10, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys, ranks = np.array([*pairs], dtype=np.int64), np.array([*pairs.values()], dtype=np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            placed = np.zeros(len(keys), dtype=bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_PAIR)
        for _ in range(self.probes - 1):
            slots = (slots + 1) & (len(self.keys) - 1)
            found = np.where(self.keys[slots] == keys, self.ranks[slots], found)
        return np.where((left < 0) | (right < 0), NO_PAIR, found)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(pattern).findall
        self.pair = PairTable(
            {
                self.ranks[t[:i]] << 32 | self.ranks[t[i:]]: r
                for t, r in self.ranks.items()
                for i in range(1, len(t))
                if t[:i] in self.ranks and t[i:] in self.ranks
            }
        )
        self.known: dict[str, bytes] = {}

    def merge_rows(self, ids: np.ndarray) -> list[bytes]:
        """The final ids of every row of a matrix padded with -1."""
        out: list[bytes] = [b""] * len(ids)
        row = np.arange(len(ids))
        ranks = self.pair(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), dtype=np.int64)
            lowest = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NO_PAIR)
            over = lowest == NO_PAIR
            for i in np.flatnonzero(over):
                out[row[i]] = ids[i][ids[i] >= 0].astype("<u4").tobytes()
            ids, ranks, at, lowest, row = ids[~over], ranks[~over], at[~over], lowest[~over], row[~over]
            if not len(ids):
                break
            here, place = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
            ids[here, at] = lowest
            ids = np.take_along_axis(ids, place + (place > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] > at[:, None]), axis=1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < ranks.shape[1])
                ranks[here[ok], side[ok]] = self.pair(ids[here[ok], side[ok]], ids[here[ok], side[ok] + 1])
        return out

    def merge_long(self, ids: np.ndarray) -> bytes:
        """As :meth:`merge_rows` for one long row; equal pairs merge together while none of them makes a lower rank."""
        ranks = self.pair(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == lowest)
            starts = np.r_[True, np.diff(at) > 1]
            nth = np.arange(len(at)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
            at = at[nth % 2 == 0]  # of overlapping pairs the left one
            merged = np.full(len(at), lowest, dtype=np.int32)
            before = np.where(np.r_[False, np.diff(at) == 2], lowest, np.where(at > 0, ids[at - 1], -1))
            after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            lower = np.minimum(self.pair(before, merged), self.pair(merged, after)) < lowest
            if lower.any():
                at = at[: int(lower.argmax()) + 1]
            keep = np.ones(len(ids), dtype=bool)
            ids[at], keep[at + 1] = lowest, False
            ids, new = ids[keep], at - np.arange(len(at))
            ranks = np.append(ranks, NO_PAIR)[keep][: len(ids) - 1]
            near = np.concatenate([new - 1, new])
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.pair(ids[near], ids[near + 1])
        return ids.astype("<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces and remember their ids."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if (whole := self.ranks.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > WIDE:
                self.known[piece] = self.merge_long(self.single[np.frombuffer(data, dtype=np.uint8)])
            else:
                by_width.setdefault(-(-len(data) // 4) * 4, []).append((piece, data))
        for width, group in by_width.items():
            for i in range(0, len(group), CELLS // width):
                part = group[i : i + CELLS // width]
                padded = np.frombuffer(b"".join(data.ljust(width, b"\0") for _, data in part), dtype=np.uint8).reshape(-1, width)
                lengths = np.array([len(data) for _, data in part])
                ids = np.where(np.arange(width) < lengths[:, None], self.single[padded], -1).astype(np.int32)
                self.known.update(zip((piece for piece, _ in part), self.merge_rows(ids), strict=True))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({piece for pieces in cut for piece in pieces}.difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder of a rank file, made once in each worker."""
    return ByteBpe(ranks, pattern)


def rank_file(path: str | None = None) -> bytes:
    """The rank file's contents, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.

    The Spark driver reads it and the tasks get a copy, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts (null: empty) in groups of bounded length."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _with_column(batch: pa.RecordBatch, column: pa.Array, name: str, drop: str) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != drop]
    return pa.RecordBatch.from_arrays([*map(batch.column, kept), column], [*kept, name])


def encode_texts(documents: DataFrame, text_col: str = "text", ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` with ``ids`` (little-endian unsigned 32-bit integers) in place of the text column.

    Null and empty texts have no ids.  Strings of special tokens are ordinary
    text.  Every row is encoded by itself, so repeated rows and null ids need
    no care; an input column called ``ids`` is replaced.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file(ranks_path))
    source = documents.select(*[c for c in carried(documents, text_col, "ids")], F.col(text_col).cast("string").alias("_bpe_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value, pattern)
        for batch in batches:
            ids = [x for group in groups(batch.column("_bpe_text").to_pylist()) for x in bpe.encode(group)]
            yield _with_column(batch, pa.array(ids, pa.binary()), "ids", "_bpe_text")

    return source.mapInArrow(encode, source.drop("_bpe_text").withColumn("ids", F.lit(b"")).schema)


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, output_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for, in ``output_col``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            texts = [bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield _with_column(batch, pa.array(texts, pa.binary()), output_col, output_col)

    source = encoded.select(*carried(encoded, output_col))
    return source.mapInArrow(decode, source.withColumn(output_col, F.lit(b"")).schema)


def encoded_documents_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens, the hash of their ids and the hash of the text decoded from them."""
    both = decode_ids(encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text")))
    return both.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
