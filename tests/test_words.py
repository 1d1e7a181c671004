"""Word-count jobs: tokens, punctuation, digit codes, threshold and ordering."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyline.plans import words
from tests.conftest import files_table, line_table, rows

# Made-up corpus lines covering delimiters, punctuation, codes and non-ASCII text.
CORPUS = ["Red fox, red fox!", "don't\tre-use --- snake_case", "", "12:345:678 2024-01-15 1234567 123456789", "«café» a\u000bb $5+"]
EXPECTED = [
    ("1234567", 1), ("123456789", 1), ("5", 1), ("Red", 1), ("a\u000bb", 1), ("dont", 1),
    ("fox", 2), ("red", 1), ("reuse", 1), ("snakecase", 1), ("«café»", 1),
]


def test_word_frequencies_cleaning_rules(spark):
    got = words.word_frequencies(line_table(spark, CORPUS)).orderBy("word")
    assert rows(got, "word", "n") == EXPECTED


def test_threshold_applies_to_final_totals_only(spark):
    table = files_table(
        spark,
        {
            "a.txt": ["low " * 999, "edge " * 1000, "hot " * 1200],
            "b.txt": ["hot " * 5],
        },
    )
    assert rows(words.word_frequencies(table), "word", "n") == [("low", 999)]
    assert sorted(rows(words.frequent_words(table), "word", "n")) == [("edge", 1000), ("hot", 1205)]


def test_result_does_not_depend_on_partitioning(spark):
    table = line_table(spark, CORPUS * 50)
    one = sorted(rows(words.word_frequencies(table.coalesce(1))))
    many = sorted(rows(words.word_frequencies(table.repartition(7))))
    assert one == many


def test_unicode_spaces_do_not_split_and_anchors_are_strict(spark):
    # A no-break space does not split; U+2028 after eight digits keeps the word from being a code.
    table = line_table(spark, ["a\u00a0b 12345678\u2028 x\u000by 12345678"])
    got = dict(rows(words.word_frequencies(table), "word", "n"))
    assert got == {"a\u00a0b": 1, "12345678\u2028": 1, "x\u000by": 1}


def test_rarest_words_order(spark):
    got = rows(words.rarest_words(line_table(spark, ["b a a c c c B"])), "n", "word")
    assert got == [(1, "B"), (1, "b"), (2, "a"), (3, "c")]


def test_digit_codes_and_statistics(spark):
    table = line_table(spark, CORPUS)
    codes = sorted(rows(words.digit_code_counts(table), "code", "n"))
    assert codes == [("12345678", 1), ("20240115", 1)]
    stats = words.corpus_statistics(table).first().asDict()
    assert stats == {
        "lines": 5, "empty_lines": 1, "tokens": 15, "punctuation_only": 1, "codes": 2,
        "words": 12, "vocabulary": 11, "rare_words": 11,
    }
    assert stats["tokens"] == stats["punctuation_only"] + stats["codes"] + stats["words"]


def test_top_words_ranks_ties_bytewise(spark):
    got = rows(words.top_words(line_table(spark, ["x y y z z b b"]), n=3))
    assert got == [(1, "b", 2), (2, "y", 2), (3, "z", 2)]


def test_word_index_and_per_source_counts(spark):
    table = files_table(spark, {"s2": ["a b"], "s1": ["a a"]})
    idx = {r["word"]: (r["sources"], r["n_sources"], r["n"]) for r in words.word_index(table).collect()}
    assert idx == {"a": (["s1", "s2"], 2, 3), "b": (["s2"], 1, 1)}
    per = sorted(rows(words.word_frequencies_by_source(table)))
    assert per == [("s1", "a", 2), ("s2", "a", 1), ("s2", "b", 1)]


# Made-up word-count lines: padded, signed and zero-padded counts.
COUNT_LINES = ["pear\t10", "fig\t2", "  date  2 extra", "fig\t2", "lime\t-1", "plum\t+007"]


def test_ordered_frequencies_keeps_every_line_in_order(spark):
    got = rows(words.ordered_frequencies(line_table(spark, COUNT_LINES)))
    assert got == [(-1, "lime"), (2, "date"), (2, "fig"), (2, "fig"), (7, "plum"), (10, "pear")]


@pytest.mark.parametrize("bad", ["", "lonely", "fig\tmany", "fig\t2.0", "big\t9223372036854775808", "x\t١"])
def test_malformed_count_line_fails_the_job(spark, bad):
    with pytest.raises((Py4JJavaError, PySparkException)):
        words.ordered_frequencies(line_table(spark, COUNT_LINES + [bad])).collect()
    with pytest.raises((Py4JJavaError, PySparkException)):
        words.merged_word_counts(line_table(spark, [bad])).collect()


def test_merged_word_counts(spark):
    got = sorted(rows(words.merged_word_counts(line_table(spark, COUNT_LINES))))
    assert got == [("date", 2, 1), ("fig", 4, 2), ("lime", -1, 1), ("pear", 10, 1), ("plum", 7, 1)]


def test_approximate_word_queries_are_close(spark):
    vocab = [f"w{i}" for i in range(3000)]
    text = [" ".join(vocab[i : i + 30]) for i in range(0, 3000, 30)] + ["hot " * 200]
    table = line_table(spark, text)
    est = words.approx_distinct_words(table).first()["estimate"]
    assert abs(est - 3001) <= 0.05 * 3001
    heavy = rows(words.approx_frequent_words(table), "word", "estimate")
    assert heavy == [("hot", 200.0)]
