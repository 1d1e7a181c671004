"""A text quality classifier that learns from overlapping rules of thumb.

Several heuristic labellers look at each document and vote good, bad or
neither.  How often each combination of votes occurs is counted over all
documents, and expectation-maximisation estimates from these counts how far
each labeller can be trusted.  The resulting posterior labels train a linear
scorer over hashed word shapes, which then scores every document.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import carried, read

BUCKETS = 1024  # hashed word shapes
SAMPLE = 5_000  # documents that train the scorer; votes are counted over all
BAD, NEITHER, GOOD = 0, 1, 2

# What makes a word's shape: patterns and what stands for them.
SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{Lt}\p{Lm}\p{M}]+", "a"), (r"\p{Lu}{2,}", "AA"), (r"\p{Lu}", "A"), (r"\p{N}+", "9"))
PIECE = 64  # longer words count as several
ROWS = 500  # texts looked at together
PLAIN_MARKS = frozenset("aA9.,;:'’-")

# Each labeller's measure, and the values below and above which it votes; None: it never votes so.
# A measure is a share of the document's words, or as its name says.
LABELLERS = {
    "capitals": {"good": (None, 0.1), "bad": (0.3, None)},
    "symbols": {"good": (None, 0.02), "bad": (0.15, None)},
    "wordless": {"good": (None, 0.02), "bad": (0.15, None)},
    "stacked": {"good": (None, 0.02), "bad": (0.1, None)},
    "length": {"good": (2.0, 12.0), "bad": (25.0, None)},
    "repeats": {"good": (None, 0.05), "bad": (0.2, None)},
    "variety": {"good": (0.3, None), "bad": (None, 0.15)},
}

# How good and bad documents are taken to draw votes (bad, neither, good), before any are counted,
# and the weight of that belief against the documents.
BELIEF = {"bad": (0.35, 0.2, 0.45), "good": (0.02, 0.1, 0.88)}
BELIEF_WEIGHT = 0.2


class Words:
    """The words of some texts: the document, identity, length and shape of each.

    ``shapes`` lists the different shapes: small letters as one "a", a
    capital as "A", several as "AA", digits as "9", and other marks kept.
    Long words, such as text without white space, are cut into pieces that
    count as words of their own.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        if (pc.max(pc.utf8_length(words.dictionary)).as_py() or 0) > PIECE:
            lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, f"([^ \\t-\\r]{{{PIECE}}})", r"\1 "))
            words = lists.flatten().dictionary_encode()
        lengths, shapes = pc.utf8_length(words.dictionary), words.dictionary
        for pattern, sign in SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, sign)
        shapes = shapes.dictionary_encode()
        self.texts, self.shapes = len(texts), shapes.dictionary.to_pylist()
        codes = words.indices.to_numpy()
        real = lengths.to_numpy()[codes] > 0
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        self.owner, self.word = owner[real], codes[real]
        self.length, self.shape = lengths.to_numpy()[self.word], shapes.indices.to_numpy()[self.word]
        self.count = np.bincount(self.owner, minlength=len(texts))
        self.repeated = np.r_[False, (self.word[1:] == self.word[:-1]) & (self.owner[1:] == self.owner[:-1])][: len(self.word)]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """The mean over the words of each text."""
        return np.bincount(self.owner, weights=values, minlength=self.texts) / np.maximum(self.count, 1)


@lru_cache(maxsize=100_000)
def shape_traits(shape: str) -> tuple[bool, ...]:
    """Whether words of a shape are in capitals, hold symbols, have no letter or digit, and end in stacked marks."""
    return (
        "AA" in shape and "a" not in shape,
        not PLAIN_MARKS.issuperset(shape),
        not any(c in shape for c in "aA9"),
        len(shape) > 1 and shape[-1] == shape[-2] and shape[-1] not in "aA9",
    )


@lru_cache(maxsize=100_000)
def shape_bucket(shape: str) -> int:
    return xxhash.xxh3_64_intdigest(shape.encode()) % (BUCKETS - 1)


def vote_patterns(words: Words) -> np.ndarray:
    """The labellers' votes on each text, as the digits of a number to base three; -1 without words."""
    traits = np.array([shape_traits(x) for x in words.shapes], dtype=float).reshape(-1, 4)
    different = np.unique(words.owner * (words.word.max(initial=0) + 1) + words.word) // (words.word.max(initial=0) + 1)
    # Long texts repeat words anyway: variety counts different words against those of a text of up to 500.
    variety = np.bincount(different, minlength=words.texts) / np.clip(words.count, 1, 500)
    measures = [*(words.mean(traits[words.shape, i]) for i in range(4)), words.mean(words.length), words.mean(words.repeated), variety]
    pattern = np.zeros(words.texts, dtype=np.int64)
    for value, ranges in zip(measures, LABELLERS.values(), strict=True):
        good, bad = (within(value, *ranges[side]) for side in ("good", "bad"))
        pattern = 3 * pattern + np.where(bad, BAD, np.where(good, GOOD, NEITHER))
    return np.where(words.count > 0, pattern, -1)


def within(value: np.ndarray, low: float | None, high: float | None) -> np.ndarray:
    return (value >= (-np.inf if low is None else low)) & (value <= (np.inf if high is None else high))


def votes_of(patterns: np.ndarray) -> np.ndarray:
    """One row of votes for each pattern."""
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3


def posterior_labels(patterns: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    Given the true class, labellers are taken to vote independently.
    """
    votes = votes_of(patterns)
    belief = np.array([BELIEF["bad"], BELIEF["good"]])
    says = belief[:, None, :].repeat(votes.shape[1], axis=1)  # by class, labeller and vote
    prior = np.array([0.2, 0.8])
    for _ in range(rounds):
        likely = np.log(prior)[:, None] + np.log(says[:, np.arange(votes.shape[1]), votes]).sum(axis=2)
        share = np.exp(likely - np.logaddexp(*likely))
        weight = share * times
        prior = (weight.sum(axis=1) + 1) / (times.sum() + 2)
        for vote in range(3):
            says[:, :, vote] = weight @ (votes == vote) + (1 + BELIEF_WEIGHT * times.sum()) * belief[:, vote, None]
        says /= says.sum(axis=2, keepdims=True)
    return share[1]


def word_buckets(words: Words) -> np.ndarray:
    """The hashed shape of each word.  A repeated word has a bucket of its own, the last."""
    buckets = np.array([shape_bucket(x) for x in words.shapes], dtype=np.int64)
    return np.where(words.repeated, BUCKETS - 1, buckets[words.shape])


def shape_shares(words: Words) -> np.ndarray:
    """The share of each bucket among the words of each text."""
    table = np.bincount(words.owner * BUCKETS + word_buckets(words), minlength=words.texts * BUCKETS).reshape(-1, BUCKETS)
    return table / np.maximum(words.count, 1)[:, None]


def in_parts(texts: pa.Array) -> Iterator[Words]:
    """The words of the texts, some rows at a time, so that memory does not follow the batch."""
    return (Words(texts.slice(i, ROWS)) for i in range(0, len(texts), ROWS))


def fit_scorer(shares: np.ndarray, labels: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by gradient steps with momentum."""
    used = np.flatnonzero(shares.any(axis=0))
    shares = shares[:, used].astype(np.float64)
    weights, bias, speed, bias_speed = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    for _ in range(rounds):
        error = labels - 1 / (1 + np.exp(-(shares @ weights + bias)))
        speed = 0.9 * speed + shares.T @ error / len(labels) - 1e-5 * weights
        bias_speed = 0.9 * bias_speed + error.mean()
        weights, bias = weights + 5 * speed, bias + 0.5 * bias_speed
    full = np.zeros(BUCKETS)
    full[used] = weights
    return full, bias


def sample_of(texts: DataFrame, share: float) -> DataFrame:
    """About a ``share`` of the rows of ``text``, chosen by hash."""
    return texts.where(F.xxhash64("text") < F.lit(int(share * 2**64) - 2**63)) if share < 1 else texts


def train_scorer(documents: DataFrame, text_col: str = "text") -> tuple[np.ndarray, float]:
    """Weights and bias of the scorer for a collection of documents."""

    @F.arrow_udf("long")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *map(vote_patterns, in_parts(texts))]))

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    counts = texts.groupBy(voted("text").alias("pattern")).count().where("pattern >= 0").toPandas()  # at most 3 ** labellers rows
    if counts.empty:
        return np.zeros(BUCKETS), 0.0
    good = pd.Series(posterior_labels(counts["pattern"].to_numpy(), counts["count"].to_numpy()), index=counts["pattern"])
    share = SAMPLE / int(counts["count"].sum())

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = Words(batch.column("text").slice(i, 500))
                shares = shape_shares(part).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(vote_patterns(part)), pa.array([x.tobytes() for x in shares], pa.binary())], ["pattern", "shares"])

    def sample(share: float) -> pd.DataFrame:
        return sample_of(texts, share).mapInArrow(sampled, "pattern long, shares binary").where("pattern >= 0").limit(2 * SAMPLE).toPandas()

    rows = sample(share)
    while rows.empty and share < 1:  # few different texts, each in many copies
        share *= 16
        rows = sample(share)
    if rows.empty:
        raise RuntimeError("no document with words is left to train on: the documents changed while they were read")
    shares = np.frombuffer(b"".join(rows["shares"]), dtype=np.float32).reshape(-1, BUCKETS)
    return fit_scorer(shares, good[rows["pattern"]].to_numpy())


def score_quality(documents: DataFrame, text_col: str = "text", least: float = 0.35) -> DataFrame:
    """``documents`` with ``quality`` (0 to 1) and ``is_good`` (at least ``least``); other columns stay.

    The model is trained on the documents themselves, without labels.  A null
    or empty text has quality 0.  Repeated rows are scored alike; an empty
    table gives an empty result.
    """
    weights, bias = train_scorer(documents, text_col)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for words in in_parts(texts):
            worth = words.mean(weights[word_buckets(words)]) + bias
            scores.append(np.where(words.count > 0, 1 / (1 + np.exp(-worth)), 0.0))
        return pa.array(np.concatenate(scores))

    found = documents.select(*carried(documents, "quality", "is_good"), scored(F.col(text_col).cast("string")).alias("quality"))
    return found.withColumn("is_good", F.col("quality") >= least)


def document_quality_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its quality from 0 to 1, and whether to keep it."""
    scored = score_quality(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", F.col("is_good").alias("kept"))
