"""Tokenizing, cleaning and filtering words; word-count line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import numbers, text


def tokenize(df: DataFrame, col: str = "value", out: str = "token", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``col``; NULL or blank text yields no rows."""
    return df.select(*keep, F.explode(text.tokens(col)).alias(out))


def strip_punctuation(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Add ``out``: ``col`` with every ASCII punctuation character deleted."""
    return df.withColumn(out, text.strip_punctuation(col))


def drop_empty(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` is the empty string (or NULL)."""
    return df.where(F.col(col) != "")


def drop_digit_codes(df: DataFrame, col: str = "word", length: int = 8) -> DataFrame:
    """Drop words made of exactly ``length`` ASCII digits."""
    return df.where(~text.is_digit_code(col, length))


def keep_counts_below(df: DataFrame, col: str = "n", limit: int = 1000) -> DataFrame:
    """Keep rows whose final count is below ``limit`` (999 stays, 1000 goes)."""
    return df.where(F.col(col) < limit)


def words(
    df: DataFrame,
    col: str = "value",
    out: str = "word",
    code_length: int | None = 8,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per cleaned, non-empty word, digit codes dropped.

    Equivalent to ``tokenize`` → ``strip_punctuation`` → ``drop_empty`` →
    ``drop_digit_codes`` but cleans each line once, with character mapping
    and a one-character split instead of regular expressions.
    """
    pieces = df.select(*keep, F.explode(text.word_pieces(col)).alias(out))
    out_df = pieces.where(F.col(out) != "")
    if code_length is not None:
        out_df = drop_digit_codes(out_df, out, code_length)
    return out_df


def swap_count_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse ``word<whitespace>count`` lines into ``n, word``.

    word is the first token and n the second, read as a strict signed 64-bit
    integer; further tokens are ignored.  A line with fewer than two tokens
    or a malformed count fails the job.
    """
    toks = text.tokens(col)
    short = F.concat(F.lit("fewer than two tokens: '"), F.coalesce(F.col(col), F.lit("NULL")), F.lit("'"))
    n = F.when(F.size(toks) >= 2, numbers.parse_long(F.get(toks, 1), "count")).otherwise(F.raise_error(short))
    return df.select(n.alias("n"), F.get(toks, 0).alias("word"))
