"""Tokens and cleaned words.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed.  Vertical tab, no-break space and other Unicode spaces do not
split.  A cleaned word is a token with every ASCII punctuation character
deleted; case and all other characters stay.  Patterns are anchored with
``\\A`` and ``\\z`` because Java's ``$`` also matches before a final line
terminator such as U+2028.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# The token delimiters other than space: tab, LF, CR, form feed.
OTHER_DELIMITERS = "\t\n\r\f"
# The 32 ASCII punctuation characters, in code point order; cleaning deletes them.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: str | Column) -> Column:
    """The array of tokens of a text column (empty for blank text, NULL for NULL)."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strip_punctuation(c: str | Column) -> Column:
    """Delete every ASCII punctuation character: ``don't`` becomes ``dont``.

    ``translate`` maps characters one by one, with no regex.
    """
    return F.translate(_col(c), ASCII_PUNCTUATION, "")


def word_pieces(c: str | Column) -> Column:
    """The text with punctuation deleted, split at every single delimiter.

    The non-empty pieces are exactly the cleaned words: no punctuation
    character is a delimiter, so deleting punctuation before splitting
    changes no token boundary.  Delimiters are first mapped to a space so the
    split is on one literal character.  Runs of delimiters give empty pieces,
    which callers drop.
    """
    spaced = F.translate(_col(c), OTHER_DELIMITERS + ASCII_PUNCTUATION, " " * len(OTHER_DELIMITERS))
    return F.split(spaced, " ")


def token_pieces(c: str | Column) -> Column:
    """The text split at every single delimiter; the non-empty pieces are the tokens."""
    return F.split(F.translate(_col(c), OTHER_DELIMITERS, " " * len(OTHER_DELIMITERS)), " ")


def is_blank_text(c: str | Column) -> Column:
    """True when the text holds no token (empty or only delimiters)."""
    return F.translate(_col(c), " " + OTHER_DELIMITERS, "") == ""


def is_digit_code(c: str | Column, length: int = 8) -> Column:
    """True for a word of exactly ``length`` ASCII digits (the regex runs only on words of that length)."""
    col = _col(c)
    return (F.length(col) == length) & col.rlike(rf"\A[0-9]{{{length}}}\z")
