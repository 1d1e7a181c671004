"""Word-count jobs over a corpus of text lines and over stored word counts.

Cleaning rules (shared by every job here): tokens are maximal runs of
characters other than space, tab, LF, CR and form feed; a word is a token
with all ASCII punctuation deleted; empty words and words of exactly eight
ASCII digits are dropped; case and non-ASCII characters are kept and words
compare as bytes.  Every input row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import text as tx
from tallyline.operators import aggregate, text
from tallyline.sources import read_table, write_lines

CORPUS = "corpus_lines"
COUNTS = "count_lines"
RARE_LIMIT = 1000


def word_counts(lines: DataFrame, col: str = "value", code_length: int = 8) -> DataFrame:
    """``word, n``: total occurrences of every cleaned word, no threshold."""
    return aggregate.count_by_key(text.words(lines, col, code_length=code_length), "word")


def word_frequencies(lines: DataFrame, col: str = "value", limit: int = RARE_LIMIT, code_length: int = 8) -> DataFrame:
    """``word, n`` for cleaned words seen fewer than ``limit`` times in total.

    The threshold applies to final totals only, after the shuffle, so the
    result does not depend on how lines are spread over files or tasks.
    """
    return text.keep_counts_below(word_counts(lines, col, code_length), "n", limit)


def rarest_words(lines: DataFrame, col: str = "value", limit: int = RARE_LIMIT) -> DataFrame:
    """``n, word`` of :func:`word_frequencies`, rarest first, ties bytewise."""
    return aggregate.sort_by_count(word_frequencies(lines, col, limit).select("n", "word"), "n", "word")


def frequent_words(lines: DataFrame, col: str = "value", limit: int = RARE_LIMIT) -> DataFrame:
    """``word, n`` for cleaned words seen ``limit`` times or more."""
    return word_counts(lines, col).where(F.col("n") >= limit)


def digit_code_counts(lines: DataFrame, col: str = "value", length: int = 8) -> DataFrame:
    """``code, n``: cleaned words of exactly ``length`` ASCII digits and their counts."""
    w = text.words(lines, col, out="code", code_length=None)
    return aggregate.count_by_key(w.where(tx.is_digit_code("code", length)), "code")


def top_words(lines: DataFrame, n: int = 50, col: str = "value") -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent cleaned words, ties bytewise."""
    return aggregate.top_n(word_counts(lines, col), [F.col("n").desc(), F.col("word").asc()], n)


def word_frequencies_by_source(lines: DataFrame, col: str = "value") -> DataFrame:
    """``source, word, n``: word counts per delivered file, no threshold."""
    w = text.words(lines, col, keep=("source",))
    return aggregate.count_by_key(w, ["source", "word"])


def word_index(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, sources, n_sources, n``: the files each word occurs in, and its total.

    Counts are first combined per (word, source), so each list is built from
    one row per file rather than one per occurrence.
    """
    per_source = word_frequencies_by_source(lines, col)
    return per_source.groupBy("word").agg(
        F.sort_array(F.collect_list("source")).alias("sources"),
        F.count(F.lit(1)).alias("n_sources"),
        F.sum("n").alias("n"),
    )


def corpus_statistics(lines: DataFrame, col: str = "value", limit: int = RARE_LIMIT) -> DataFrame:
    """One-row profile: lines, empty lines, tokens, punctuation-only tokens,
    digit codes, words, vocabulary and rare-word count.

    The corpus is tokenized once, into one count per cleaned token; all
    figures about tokens and words are sums over those counts.  The line
    figures come from a plain scan.
    """
    per_line = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(tx.is_blank_text(col), 1)).alias("empty_lines"),
    )
    pieces = lines.select(F.explode(tx.token_pieces(col)).alias("token")).where(F.col("token") != "")
    counts = pieces.groupBy(tx.strip_punctuation("token").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    empty, code = F.col("w") == "", tx.is_digit_code("w")
    word = ~empty & ~code

    def total(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0)).cast("long")

    per_token = counts.agg(
        total(F.lit(True)).alias("tokens"),
        total(empty).alias("punctuation_only"),
        total(code).alias("codes"),
        total(word).alias("words"),
        F.count(F.when(word, 1)).alias("vocabulary"),
        F.count(F.when(word & (F.col("n") < limit), 1)).alias("rare_words"),
    )
    return per_line.join(F.broadcast(per_token))


def word_collocations(lines: DataFrame, col: str = "value") -> DataFrame:
    """``first_word, second_word, n, lift``: which cleaned words follow each other within a line.

    Dropped tokens are passed over, so the words around them follow each
    other; overlapping pairs all count.  ``lift`` is how much more often the
    pair occurs than its words' frequencies as first and second word suggest.
    Both frequencies and the number of all pairs are sums over the counted
    pairs, so the lines are read and cut into words once.
    """
    kept = F.filter(tx.word_pieces(col), lambda w: (w != "") & ~tx.is_digit_code(w))
    in_order = lines.select(kept.alias("w")).where(F.size("w") > 1)
    followed = in_order.select(F.explode(F.arrays_zip(F.col("w").alias("first"), F.slice("w", 2, F.size("w")).alias("second"))).alias("p"))
    pairs = followed.select(F.col("p.first").alias("first_word"), F.col("p.second").alias("second_word"))
    # The joins below need both words.  Asking for both here leaves every use of the counts with the same plan, which Spark runs once.
    pairs = pairs.where("first_word is not null and second_word is not null")
    counts = aggregate.count_by_key(pairs, ["first_word", "second_word"])
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("f"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("s"))
    total = firsts.select(F.sum("f").cast("double")).scalar()
    lift = F.col("n") * total / (F.col("f").cast("double") * F.col("s").cast("double"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "n", lift.alias("lift"))


def approx_distinct_words(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """``estimate``: HyperLogLog++ estimate of the number of distinct cleaned words.

    One pass, no shuffle of words: each task keeps a fixed-size sketch and
    only the sketches are merged.  ``rsd`` 0.01 keeps the error near 1%.
    """
    w = text.words(lines, col)
    return w.agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def approx_frequent_words(
    lines: DataFrame, share: float = 0.001, col: str = "value"
) -> DataFrame:
    """``word, estimate``: words making up at least ``share`` of all word occurrences.

    One pass with a frequent-items sketch (``approx_top_k``): each task keeps
    at most ``100 / share`` counters, only the sketches are merged, and the
    total W is counted exactly in the same aggregation.  With that
    many an estimate is within about 0.035·share·W of the true count, so
    reporting words whose estimate reaches ``0.95·share·W`` includes every
    word of at least ``share·W``, excludes every word under ``0.9·share·W``,
    and keeps every estimate within ``0.1·share·W``.  Spark allows a million
    counters, hence no share below 0.0001.
    """
    counters = round(100 / share)
    if counters > 1_000_000:
        raise ValueError(f"share {share} is below 0.0001")
    most = int(1.0 / (0.95 * share)) + 1
    w = text.words(lines, col)
    sketch = w.agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(counters)).alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.95 * share) * F.col("total")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("estimate")
    )


def ordered_frequencies(count_lines: DataFrame, col: str = "value") -> DataFrame:
    """``n, word`` for every word-count line, ordered by n then word.

    Repeated words are not merged.  A line without two tokens, or whose
    second token is not a signed 64-bit integer, fails the job.
    """
    return aggregate.sort_by_count(text.swap_count_pairs(count_lines, col), "n", "word")


def merged_word_counts(count_lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, n, lines``: word-count lines from many runs merged per word.

    Parsing is as in :func:`ordered_frequencies`; a malformed line fails the job.
    """
    pairs = text.swap_count_pairs(count_lines, col)
    return pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("lines"))


# Text outputs --------------------------------------------------------------

def write_word_frequencies(result: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` lines sorted bytewise by word; fails if ``path`` exists."""
    write_lines(result.orderBy("word"), ["word", "n"], path)


def write_count_pairs(result: DataFrame, path: str, first: str = "n", second: str = "word") -> None:
    """Write ``n<TAB>word`` lines in the result's order; fails if ``path`` exists."""
    write_lines(result, [first, second], path)


# Jobs over the delivered tables --------------------------------------------

def word_frequencies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_frequencies(read_table(spark, tables_dir, CORPUS))


def rarest_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rarest_words(read_table(spark, tables_dir, CORPUS))


def frequent_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_words(read_table(spark, tables_dir, CORPUS))


def digit_code_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digit_code_counts(read_table(spark, tables_dir, CORPUS))


def top_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(read_table(spark, tables_dir, CORPUS))


def word_frequencies_by_source_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_frequencies_by_source(read_table(spark, tables_dir, CORPUS))


def word_index_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_index(read_table(spark, tables_dir, CORPUS))


def corpus_statistics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_statistics(read_table(spark, tables_dir, CORPUS))


def word_collocations_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_collocations(read_table(spark, tables_dir, CORPUS))


def approx_distinct_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, tables_dir, CORPUS))


def approx_frequent_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_frequent_words(read_table(spark, tables_dir, CORPUS))


def ordered_frequencies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_frequencies(read_table(spark, tables_dir, COUNTS))


def merged_word_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_word_counts(read_table(spark, tables_dir, COUNTS))


# DuckDB statements stating the results above over the same tables ----------

# Cleaned words of the corpus, one row per occurrence.
CLEANED_WORDS_SQL = r"""
SELECT source, word FROM (
  SELECT source, regexp_replace(token, '[!-/:-@\[-`{-~]', '', 'g') AS word
  FROM (SELECT source, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS token FROM corpus_lines))
WHERE word <> ''
"""

WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS n FROM ({CLEANED_WORDS_SQL})
WHERE NOT regexp_full_match(word, '[0-9]{{8}}')
GROUP BY word HAVING count(*) < 1000
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM ({CLEANED_WORDS_SQL})
WHERE NOT regexp_full_match(word, '[0-9]{{8}}') GROUP BY word
"""

RAREST_WORDS_SQL = f"""
SELECT n, word FROM ({WORD_FREQUENCIES_SQL}) ORDER BY n, word
"""

FREQUENT_WORDS_SQL = f"""
SELECT word, count(*) AS n FROM ({CLEANED_WORDS_SQL})
WHERE NOT regexp_full_match(word, '[0-9]{{8}}')
GROUP BY word HAVING count(*) >= 1000
"""

DIGIT_CODE_COUNTS_SQL = f"""
SELECT word AS code, count(*) AS n FROM ({CLEANED_WORDS_SQL})
WHERE regexp_full_match(word, '[0-9]{{8}}') GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, count(*) AS n FROM ({CLEANED_WORDS_SQL})
  WHERE NOT regexp_full_match(word, '[0-9]{{8}}') GROUP BY word)
ORDER BY n DESC, word LIMIT 50
"""

WORD_FREQUENCIES_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS n FROM ({CLEANED_WORDS_SQL})
WHERE NOT regexp_full_match(word, '[0-9]{{8}}') GROUP BY source, word
"""

WORD_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT source)) AS sources, count(DISTINCT source) AS n_sources,
       count(*) AS n
FROM ({CLEANED_WORDS_SQL}) WHERE NOT regexp_full_match(word, '[0-9]{{8}}') GROUP BY word
"""

WORD_COLLOCATIONS_SQL = r"""
WITH l AS (SELECT list_filter(list_transform(regexp_extract_all(value, '[^ \t\n\r\f]+'), lambda t: regexp_replace(t, '[!-/:-@\[-`{-~]', '', 'g')),
                              lambda w: w <> '' AND NOT regexp_full_match(w, '[0-9]{8}')) AS w FROM corpus_lines),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM l WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY ALL)
SELECT *, n * (sum(n) OVER ())::DOUBLE / ((sum(n) OVER (PARTITION BY first_word))::DOUBLE * sum(n) OVER (PARTITION BY second_word)) AS lift FROM c
"""

# Parsed word-count lines: first and second whitespace-separated tokens.
COUNT_PAIRS_SQL = r"""
SELECT CAST(toks[2] AS BIGINT) AS n, toks[1] AS word
FROM (SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM count_lines)
"""

ORDERED_FREQUENCIES_SQL = f"""
SELECT n, word FROM ({COUNT_PAIRS_SQL}) ORDER BY n, word
"""

MERGED_WORD_COUNTS_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS n, count(*) AS lines FROM ({COUNT_PAIRS_SQL}) GROUP BY word
"""
