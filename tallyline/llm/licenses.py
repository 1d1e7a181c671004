"""License scan by diagonal voting, with Spark's own functions only.

Texts and license templates are cut into runs of neighbouring words: pairs for
names and openings of notices, runs of four for whole license texts.  Every
run of a text is joined with the places where it stands in a template, and
a match votes for the diagonal "place in the text minus place in the
template".  Neighbouring diagonals, as a few changed words leave them, are
merged, and a span counts when it holds enough of its template.  The words
of each match are compared as text, so that hashes only find candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.license_texts import TEXTS
from tallyline.llm.tables import carried, read

# Short names that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Openings of public license notices, found also with small changes, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl-notice",
    "you may not use this file except in compliance with the license": "apache-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOTICE_SHARE = 0.7  # of a notice's pairs in a span
TEXT_SHARE = 0.5  # of a license text's runs of four words; one changed word spoils four of them
NEAR = 2  # diagonals that far apart belong to one span
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_runs(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the ``words`` of a text and hashes of its runs of two and of four words, by their first word.

    The last runs are cut short by the end of the text.
    """
    split = df.withColumn("words", F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), ""))
    hashed = split.withColumn("run1", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    two = hashed.withColumn("run2", F.zip_with("run1", F.slice("run1", 2, F.size("run1")), lambda a, b: F.xxhash64(a, b))).drop("run1")
    return two.withColumn("run4", F.zip_with("run2", F.slice("run2", 3, F.size("run2")), lambda a, b: F.xxhash64(a, b)))


def said(at: Column, length: Column | int) -> Column:
    """The run of ``words`` that starts at ``at``, with A-Z in lower case."""
    return F.translate(F.array_join(F.slice("words", at + 1, length), " "), UPPER, LOWER)


def template_runs(spark: SparkSession) -> DataFrame:
    """``run, template, label, exact, least, needed, length, place, told``: each run of each template.

    One more row with the run 0 and no template meets every text once.
    """
    kinds = [(PHRASES, True, 1.0, 2), (NOTICES, False, NOTICE_SHARE, 2), ({t: label for label, t in TEXTS.items()}, False, TEXT_SHARE, 4)]
    rows = [(t, label, exact, least, length) for names, exact, least, length in kinds for t, label in names.items()]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, text string, label string, exact boolean, least double, length int")
    full = with_runs(table, "text").withColumn("needed", F.size("words") - F.col("length") + 1)
    runs = F.slice(F.when(F.col("length") == 2, F.col("run2")).otherwise(F.col("run4")), F.lit(1), F.col("needed"))
    placed = full.select("template", "label", "exact", "least", "needed", "length", "words", F.posexplode(runs).alias("place", "run"))
    known = placed.select("run", "template", "label", "exact", "least", "needed", "length", "place", said(F.col("place"), F.col("length")).alias("told"))
    return known.union(spark.sql("select 0L, null, null, false, 0D, 0, 0, 0, null"))


def license_spans(documents: DataFrame) -> DataFrame:
    """``row, kept, n_words, label, exact, start, share`` from ``row, kept, text``: all license spans.

    Each text also has one row without a label, the only one with ``kept``.
    """
    templates = template_runs(documents.sparkSession)
    known = templates.select("run", "length").distinct().collect()  # as many as the templates above have words

    def matched(length: int) -> Column:
        """Runs that a template holds.  Each brings its own words, so that the text itself is not copied for each of them."""
        listed = [r["run"] for r in known if r["length"] == length]
        places = F.transform(f"run{length}", lambda h, i: F.when(h.isin(listed), F.struct(i.alias("at"), h.alias("run"))))
        return F.transform(F.filter(places, lambda p: p.isNotNull()), lambda p: F.struct(p["at"], p["run"], said(p["at"], length).alias("said")))

    none = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("run"), F.lit(None).cast("string").alias("said"))
    found = with_runs(documents, "text").select(
        "row", "kept", F.size("words").cast("long").alias("n_words"), F.explode(F.concat(F.array(none), matched(2), matched(4))).alias("p")
    )
    matches = found.select("row", "kept", "n_words", "p.*").join(F.broadcast(templates), "run")
    true = F.when(F.col("label").isNull(), F.col("said").isNull()).otherwise(F.col("said") == F.col("told"))
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    keys = ["row", "template", "label", "exact", "least", "needed"]
    kept = F.when(F.col("label").isNull(), F.col("kept")).alias("kept")
    votes = matches.where(true).select(*keys, "n_words", diagonal, "place", kept)
    voted = votes.groupBy(*keys, "n_words", "diagonal").agg(F.collect_set("place").alias("places"), F.first("kept").alias("kept"))

    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR)
    merged = voted.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = merged.groupBy(*keys, "n_words", "span").agg(
        F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.first("kept").alias("kept")
    )
    share = F.when(F.col("label").isNull(), F.lit(0.0)).otherwise(F.size("places") / F.col("needed"))
    return spans.where(F.col("label").isNull() | (share >= F.col("least"))).select("row", "kept", "n_words", "label", "exact", F.col("start").cast("long").alias("start"), share.alias("share"))


def scan_licenses(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without their text, with what the scan found in each.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    (number, smallest and largest start of exact phrases, in words from 0);
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined, with and
    without the notices and texts); ``score`` (the largest share of a template found, 0
    without any).  Null and empty texts have no words.  Every row, repeated
    ones too, gives one row; input columns of the same names are replaced.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = F.struct(*carried(documents, text_col, *new), F.lit(0).alias("_row"))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), kept.alias("kept"), F.col(text_col).cast("string").alias("text"))
    start, label = F.when(F.col("exact"), F.col("start")), F.when(F.col("exact"), F.col("label"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = license_spans(rows).groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"),
        F.first("n_words").alias("n_words"),
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        joined(label).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    return found.select("kept.*", *new).drop("_row")


def license_labels_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of words, the places of license phrases, and the licenses it names."""
    return scan_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
