"""Grouping of spelling variants: words one edit apart, led to the most common form.

Words are compared by grams of variable length.  A word is read as a ring
with one marker between its end and its beginning.  From every place of the
ring a gram is read that is extended until it is rare; a dictionary of
frequent grams, of bounded size, says when to go on.  An edit changes only
grams that read the edited place, so each word has its own bound on the grams
that one edit can affect.  Two near words therefore share a gram among the
rarest ones of each, one more than that bound, at almost the same place.
Merging only those lists gives all candidates, whose distance is then
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read
from tallyline.session import shared_root

LETTERS = "a-zÀ-ÿ"
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z only
MARKER = "$"
SHORTEST_GRAM = 2


def count_words(documents: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z in lower case, with at least ``min_length`` letters and ``min_count`` occurrences."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).cast(pa.binary()):
                found.update(run.findall((text.as_py() or b"").translate(LOWER_CASE).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, longest: int, most: int) -> dict[str, int]:
    """At most ``most`` grams of up to ``longest`` characters with their counts: all that occur often enough.

    A gram's beginning is at least as frequent as the gram, so it is here too.
    """
    places = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    often = max(2, -(-places * (longest - SHORTEST_GRAM + 1) // most))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for word in batch.column(0).to_pylist():
                ring = MARKER + word
                ring += ring[: longest - 1]
                for size in range(SHORTEST_GRAM, longest + 1):
                    found.update([ring[p : p + size] for p in range(len(word) + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") >= often).collect()}


def telling_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The rarest grams of a word with their places: one more than a single edit can affect."""
    size = len(word) + 1
    ring = MARKER + word
    ring += ring[: longest - 1]
    grams, affected = [], [0] * size
    for place in range(size):
        end = place + SHORTEST_GRAM
        while end < place + longest and ring[place:end] in frequent:
            end += 1
        grams.append((ring[place:end], place))
        for i in range(place, end):
            affected[i % size] += 1
    bound = max(affected[1:])  # the marker is never edited
    grams.sort(key=lambda g: (frequent.get(g[0], 0), -len(g[0]), g))
    return grams[: bound + 1]


def near_words(words: DataFrame, longest: int = 6, dictionary_size: int = 200_000) -> DataFrame:
    """``word, near, near_n``: both directions of all pairs of ``word, n`` that differ by one inserted, deleted or replaced letter.

    Words are distinct and have at least ``longest`` letters.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest, dictionary_size))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, places = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for gram, place in telling_grams(word, frequent.value, longest):
                    rows.append(row)
                    grams.append(gram)
                    places.append(place)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int64())) for c in batch.columns), pa.array(grams, pa.string()), pa.array(places, pa.int32())],
                ["word", "n", "gram", "place"],
            )

    posted = words.select("word", "n").mapInArrow(decompose, "word string, n long, gram string, place int")
    size = F.length("word")

    def key(longer: int, later: int):
        return F.xxhash64("gram", F.col("place") + later, size + longer)

    # A letter more moves the grams behind it by one place.
    asked = posted.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.array(key(0, 0), key(1, 0), key(1, 1))).alias("key"))
    lists = posted.select(F.col("word").alias("b"), F.col("n").alias("b_n"), key(0, 0).alias("key"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = asked.join(lists, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    both = F.array(F.struct("a", "b", "b_n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    return pairs.select(F.explode(both).alias("p")).select(F.col("p.a").alias("word"), F.col("p.b").alias("near"), F.col("p.b_n").alias("near_n"))


def follow(links: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last word that a chain of forms leads to.

    Every round doubles the length of the steps.  Forms grow in frequency
    along a chain, so chains are short and have no circles.
    """
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = stepped.select("word", "root")
        if not stepped.where("moved").take(1):
            return links


def spelling_variants(
    documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts of ``documents``.

    Words are those of :func:`count_words`.  A word's ``form`` is the most
    frequent word one edit away (of equally frequent ones the first in code
    point order), if it occurs at least ``ratio`` times as often; otherwise
    ``form`` and ``form_n`` are null.  ``root`` is where the chain of forms
    ends, the word itself without a form.  ``n_near`` counts all words one
    edit away.  Null and empty texts have no words, repeated rows count again,
    and an empty table gives no rows.  Only the text column is read.
    """
    if min_length < SHORTEST_GRAM or ratio < 2:
        raise ValueError(f"min_length must be at least {SHORTEST_GRAM} and ratio at least 2")
    shared_root(documents.sparkSession)
    words = count_words(documents, min_length, min_count, text_col).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, longest=min(6, min_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    table = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = follow(table.where(F.col("form").isNotNull()))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents with its more common spelling."""
    return spelling_variants(read(spark, tables_dir, "documents"))
