"""Column expressions against brute-force models."""

from __future__ import annotations

import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions import csv, fields, text


def java_split(s: str, sep: str = ",") -> list[str]:
    """Split at every separator, then drop trailing empty strings; the empty string has one field."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=300, deadline=None)
@given(st.integers(min_value=-(2**70), max_value=2**70), st.sampled_from(["", "+", "00", "+00"]))
def test_integer_pattern_matches_the_range(value, prefix):
    for bits in (32, 64):
        pattern = re.compile(r"\A" + csv.integer_pattern(bits).replace("*+", "*").replace("?+", "?") + r"\Z")
        body = str(abs(value))
        sign = "-" if value < 0 else ""
        texts = [sign + body] if value < 0 else [prefix + body]
        for t in texts:
            fits = -(2 ** (bits - 1)) <= int(t) <= 2 ** (bits - 1) - 1
            assert bool(pattern.match(t)) == fits, (bits, t)


def test_field_split_matches_the_model(spark):
    alphabet = ["", ",", "a", "b,", ",,", "c", "\r"]
    samples = sorted({"".join(p) for p in itertools.product(alphabet, repeat=3)})
    df = spark.createDataFrame([(s,) for s in samples], "v STRING")
    got = df.select("v", fields.split_fields("v").alias("f"), fields.field_count("v").alias("n")).collect()
    for row in got:
        assert row.f == java_split(row.v), row.v
        assert row.n == len(java_split(row.v)), row.v
    limited = df.select("v", fields.split_fields("v", limit=3).alias("f")).collect()
    for row in limited:
        full = java_split(row.v)
        assert len(row.f) == min(len(full), 3) and row.f[:2] == full[:2], row.v


def test_cleaned_words_match_token_then_strip(spark):
    # Made-up lines mixing every delimiter, punctuation and non-delimiting spaces.
    lines = ["a.b  c!\t\td", "\f,,\r\n x\x0by ", "«q» ’r’ 1234-5678", "", "!!! ..."]
    df = spark.createDataFrame([(s,) for s in lines], "v STRING")
    for row in df.select("v", text.tokens("v").alias("t"), text.word_pieces("v").alias("w")).collect():
        model = [re.sub(r"[!-/:-@\[-`{-~]", "", t) for t in re.findall(r"[^ \t\n\r\f]+", row.v)]
        assert row.t == re.findall(r"[^ \t\n\r\f]+", row.v)
        assert [w for w in row.w if w] == [m for m in model if m]
    blank = df.select(text.is_blank_text("v").alias("b")).collect()
    assert [r.b for r in blank] == [False, False, False, True, False]
