"""Phrases whose words stand together much more often than chance would have it.

All phrases of up to five words are counted exactly.  Each text is read once
and stored as numbers; words below the wanted frequency become breaks, since
no frequent phrase holds them.  Then phrases are counted by length, the
shortest first.  Each block of texts gives one *counting filter*: the numbers
of a phrase are mixed by an invertible step, which leaves a quotient, dealt
evenly whatever the words, and the full remainder.  A filter keeps its
remainders sorted by quotient with their counts, so nothing is lost and equal
phrases of all blocks meet in one range of quotients, where the sorted
filters are merged.  Every block gets back one bit per phrase, frequent or
not, and drops what no longer phrase can use.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read
from tallyline.session import new_folder, shared_root, written

# A-Z become lower case, tabs spaces, and characters between pieces full stops.
PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 8 << 20  # texts of a block; a longer text is a block of its own
RANGE_PHRASES = 2 << 20  # phrases that one range of quotients holds at most, on average
FILTER = "range int, block long, quotients binary, remainders binary, counts binary"


def encode_texts(documents: DataFrame, lang_col: str, text_col: str, unknown: str) -> DataFrame:
    """``block, lang, words, counts, codes``: texts of one language as numbers, with the words they stand for.

    ``codes`` are unsigned 32-bit integers: 0 ends a piece, i stands for the i-th word.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang in batch.column("lang").unique().to_pylist():
                held, size = [], 0
                rows = np.flatnonzero(np.array(batch.column("lang").to_pylist(), dtype=object) == lang)
                for i, row in enumerate(rows.tolist()):
                    text = texts[row].as_py() or b""
                    held.append(text)
                    size += len(text)
                    if size >= BLOCK_BYTES or i == len(rows) - 1:
                        yield block(lang, held)
                        held, size = [], 0

    def block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        tokens = b"\n".join(texts).translate(PIECES).replace(b".", b" . ").split()
        coded = pa.array([b".", *tokens], pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()[1:].astype("<u4")  # the full stop comes first and is 0
        words = coded.dictionary.slice(1).cast(pa.string())
        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), x) for x in (words, pa.array(counts, pa.int64()))]
        return pa.RecordBatch.from_arrays([pa.array([lang]), *lists, pa.array([codes.tobytes()])], ["lang", "words", "counts", "codes"])

    source = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(unknown)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    encoded = source.mapInArrow(encode, "lang string, words array<string>, counts array<long>, codes binary")
    return encoded.select(F.monotonically_increasing_id().alias("block"), "*")


def numbered(words: DataFrame) -> DataFrame:
    """``words`` with ``number``, from 1 without gaps: places within partitions after the totals of those before."""
    stored = words.checkpoint().withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word"))
    return stored.withColumn("place", place).join(F.broadcast(bases), "part").select(*words.columns, (F.col("base") + F.col("place")).alias("number"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit numbers."""
    x = numbers * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(17)


def permute(phrases: np.ndarray, bits: int, back: bool = False) -> np.ndarray:
    """Mix the word numbers of phrases (one in each column) without loss: the first becomes the quotient, the others the remainder.

    Each step changes one number by a function of all others, so the same
    steps in reverse order undo it.
    """
    out, size = phrases.copy(), phrases.shape[0]
    steps = [i % size for i in range(2 * size + 1)]
    for i in reversed(steps) if back else steps:
        seen = np.zeros(phrases.shape[1], np.uint64)
        for j in range(size):
            if j != i:
                seen = _mixed(seen + out[j] + np.uint64(j + 1))
        out[i] ^= seen & np.uint64((1 << bits) - 1)
    return out


def merged(mixed: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct mixed phrases in ascending order, the sums of their counts, and each phrase's place among them."""
    lanes, held = [], 64 // bits  # as many numbers side by side as a 64-bit lane holds
    for start in range(0, len(mixed), held):
        lane = mixed[start].copy()
        for row in mixed[start + 1 : start + held]:
            lane = lane << np.uint64(bits) | row
        lanes.append(lane)
    order = np.lexsort(lanes[::-1]) if len(lanes) > 1 else np.argsort(lanes[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for lane in lanes:
        ordered = lane[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    places = np.empty(len(order), np.int64)
    places[order] = np.cumsum(new) - 1
    sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return mixed[:, order[first]], sums, places


def phrases_in(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words between breaks (one in each column), and where they start."""
    if len(codes) < size:
        return np.zeros((size, 0), np.uint64), np.zeros(0, np.int64)
    whole = np.ones(len(codes) - size + 1, bool)
    for i in range(size):
        whole &= codes[i : len(whole) + i] != 0
    starts = np.flatnonzero(whole)
    return np.stack([codes[starts + i] for i in range(size)]).astype(np.uint64), starts


def block_filter(codes: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct mixed phrases in order, their counts, and for each phrase its place there and its start."""
    phrases, starts = phrases_in(codes, size)
    mixed, counts, places = merged(permute(phrases, bits), np.ones(len(starts), np.int64), bits)
    return mixed, counts, places, starts


def _bounds(quotients: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Where each range of quotients starts among sorted ones, and where the last ends."""
    firsts = np.array([-(-(i << bits) // ranges) for i in range(ranges + 1)], np.uint64)
    return np.searchsorted(quotients, firsts)


def _packed(values: np.ndarray) -> bytes:
    """Numbers in as few whole bytes each as the largest needs, least significant bytes first, after their width."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").reshape(-1).view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return out.reshape(-1).view("<u8").astype(np.uint64)


def write_filters(blocks: DataFrame, size: int, bits: int, ranges: int) -> DataFrame:
    """The counting filter of each block, cut into ranges of quotients (see :data:`FILTER`)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["codes"], strict=True):
                mixed, counts, _, _ = block_filter(np.frombuffer(data.as_buffer(), "<u4"), size, bits)
                bounds, rows = _bounds(mixed[0], ranges, bits), []
                for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if a < b:  # quotients as steps, which are small
                        rows.append((number, block, _packed(np.diff(mixed[0, a:b], prepend=np.uint64(0))), _packed(mixed[1:, a:b]), _packed(counts[a:b])))
                if rows:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["range", "block", "quotients", "remainders", "counts"]), pa.schema([("range", pa.int32()), ("block", pa.int64()), ("quotients", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())]))

    return blocks.select("block", "codes").mapInArrow(write, FILTER)


def merge_filters(filters: DataFrame, size: int, bits: int, min_count: int) -> DataFrame:
    """``range, block, frequent, phrase, n``: bits for each block that tell its frequent phrases; the phrases themselves have no block."""

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        parts = []
        for quotients, remainders in zip(group["quotients"].to_pylist(), group["remainders"].to_pylist(), strict=True):
            quotient = np.cumsum(_unpacked(quotients), dtype=np.uint64)
            parts.append(np.vstack([quotient, _unpacked(remainders).reshape(size - 1, -1)]))
        counts = np.concatenate([_unpacked(c) for c in group["counts"].to_pylist()]).astype(np.int64)
        mixed, sums, places = merged(np.concatenate(parts, axis=1), counts, bits)
        frequent, at = sums >= min_count, 0
        flags = []
        for part in parts:
            flags.append(zlib.compress(np.packbits(frequent[places[at : at + part.shape[1]]]).tobytes(), 1))
            at += part.shape[1]
        words = permute(mixed[:, frequent], bits, back=True).T.astype(np.int64)
        found, blocks = len(words), len(flags)
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(found + 1) * size, pa.int32()), pa.array(words.reshape(-1)))
        return pa.table(
            {
                "range": pa.array([key[0].as_py()] * (blocks + found), pa.int32()),
                "block": pa.array(group["block"].to_pylist() + [None] * found, pa.int64()),
                "frequent": pa.array(flags + [None] * found, pa.binary()),
                "phrase": pa.concat_arrays([pa.nulls(blocks, phrases.type), phrases]),
                "n": pa.concat_arrays([pa.nulls(blocks, pa.int64()), pa.array(sums[frequent])]),
            }
        )

    return filters.groupBy("range").applyInArrow(merge, "range int, block long, frequent binary, phrase array<long>, n long")


def shortened(blocks: DataFrame, replies: DataFrame, size: int, bits: int, ranges: int) -> DataFrame:
    """``block, codes`` with breaks in place of words outside all frequent phrases of ``size`` words."""
    told = replies.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("range", "frequent")).alias("told"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, told in zip(batch["block"], batch["codes"], batch["told"].to_pylist(), strict=True):
                codes = np.frombuffer(data.as_buffer(), "<u4")
                mixed, _, places, starts = block_filter(codes, size, bits)
                bounds, frequent = _bounds(mixed[0], ranges, bits), np.zeros(mixed.shape[1], bool)
                for part in told:
                    a, b = bounds[part["range"]], bounds[part["range"] + 1]
                    frequent[a:b] = np.unpackbits(np.frombuffer(zlib.decompress(part["frequent"]), np.uint8), count=b - a)
                inside = np.zeros(len(codes) + 1, np.int64)
                starts = starts[frequent[places]]
                np.add.at(inside, starts, 1)
                np.add.at(inside, starts + size, -1)
                left = without_breaks(np.where(np.cumsum(inside[:-1]) > 0, codes, 0), size + 1)
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([left.tobytes()])], ["block", "codes"])

    return blocks.join(told, "block").select("block", "codes", "told").mapInArrow(shorten, "block long, codes binary")


def without_breaks(codes: np.ndarray, least: int) -> np.ndarray:
    """The codes with one break after each run of at least ``least`` words, and nothing else."""
    ended = np.append(codes, np.uint32(0)).astype("<u4")
    stops = np.flatnonzero(ended == 0)
    lengths = np.diff(stops, prepend=-1)  # with the break
    return ended[np.repeat(lengths > least, lengths)]


def count_phrases(documents: DataFrame, longest: int, min_count: int, lang_col: str, text_col: str, unknown: str) -> tuple[DataFrame, DataFrame]:
    """All words with ``lang, word, n, number``, and ``phrase, n``: the word numbers and count of each frequent phrase, single words included."""
    spark = documents.sparkSession
    encoded = written(encode_texts(documents, lang_col, text_col, unknown), new_folder(spark, "phrase-texts"))
    listed = encoded.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = listed.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = numbered(totals.where(F.col("n") >= min_count)).checkpoint()
    most, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = max(2, most.bit_length())
    if bits > 32:
        raise ValueError("more than 2^32 frequent words")

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, known in zip(batch["block"], batch["codes"], batch["known"], strict=True):
                codes, pairs = np.frombuffer(data.as_buffer(), "<u4"), known.values
                numbers = np.zeros(int(codes.max(initial=0)) + 1, "<u4")
                numbers[pairs.field(0).to_numpy() + 1] = pairs.field(1).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([without_breaks(numbers[codes], 2).tobytes()])], ["block", "codes"])

    # One row for each word of a block, also for those without a number, which the lists then leave out.
    in_blocks = encoded.select("block", "lang", F.posexplode("words").alias("place", "word")).join(words.select("lang", "word", "number"), ["lang", "word"], "left")
    known = in_blocks.groupBy("block").agg(F.collect_list(F.when(F.col("number").isNotNull(), F.struct("place", "number"))).alias("known"))
    blocks = encoded.select("block", "codes").join(known, "block").select("block", "codes", "known").mapInArrow(renumber, "block long, codes binary")
    counted = words.select(F.array("number").alias("phrase"), "n")
    for size in range(2, longest + 1):
        blocks = written(blocks, new_folder(spark, "phrase-blocks"))
        left = blocks.agg(F.coalesce(F.sum(F.length("codes")), F.lit(0))).first()[0] // 4
        ranges = min(1 << bits, left // RANGE_PHRASES + 1)
        replies = written(merge_filters(write_filters(blocks, size, bits, ranges), size, bits, min_count), new_folder(spark, "phrase-counts"))
        counted = counted.unionByName(replies.where("block is null").select("phrase", "n"))
        blocks = shortened(blocks, replies, size, bits, ranges)
    return totals.groupBy("lang").agg(F.sum("n").alias("total")).join(words, "lang"), counted


def collocations(
    documents: DataFrame,
    longest: int = 5,
    min_count: int = 100,
    most: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    unknown: str = "und",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` highest-scoring phrases of each language.

    Words are runs without spaces and tabs, A-Z in lower case, within pieces
    that end at punctuation marks and line breaks.  A phrase has 2 to
    ``longest`` words and occurs ``a`` times, at least ``min_count``.  Cut in
    two it scores 1000 * a * n / (l * r), rounded down, where ``l`` and ``r``
    count its parts and ``n`` all words of the language; the cut with the
    lowest score counts, of equal ones the first.  A phrase that only occurs
    inside one longer phrase is left out.  Ties in score go to the higher
    ``a``, then to the first phrase in byte order.

    A null language is ``unknown``; null and empty texts have no words;
    repeated rows count again; an empty table gives no rows.  Other columns
    are not read.
    """
    shared_root(documents.sparkSession)
    words, counted = count_phrases(documents, longest, min_count, lang_col, text_col, unknown)
    counted = counted.checkpoint()
    size = F.size("phrase")
    phrases = counted.where(size > 1)
    # A phrase inside a longer one that is as frequent is also inside one with a single word more.
    inner = F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("n"))).select("phrase", F.col("n").alias("a"))

    cuts = kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("*", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    lefts, rights = counted.select(F.col("phrase").alias("left"), F.col("n").alias("l")), counted.select(F.col("phrase").alias("right"), F.col("n").alias("r"))
    langs = words.select(F.col("number").alias("first"), "lang", "total")
    scored = parts.join(lefts, "left").join(rights, "right").withColumn("first", F.get("phrase", 0)).join(langs, "first")
    wide = "decimal(38,0)"
    score = F.call_function("div", (F.lit(1000).cast("decimal(4,0)") * F.col("a")).cast(wide) * F.col("total"), F.col("l").cast("decimal(19,0)") * F.col("r"))
    lowest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(lowest).select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    reached = best.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= most).drop("rank")
    spelled = reached.select("phrase", F.posexplode("phrase").alias("place", "number")).join(words.select("number", "word"), "number")
    texts = spelled.groupBy("phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " ").alias("text"))
    ranked = reached.join(texts, "phrase").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "text")))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def collocations_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most telling phrases of each language of the documents."""
    return collocations(read(spark, tables_dir, "documents"))
