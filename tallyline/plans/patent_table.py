"""The typed patent table: quoted CSV lines loaded into columns, and the
current table keeping the latest delivered version of each patent.

Parsing honours CSV quoting (see :mod:`tallyline.functions.csv`).  Blank
lines and header lines (first field ``PATENT_ID``) are skipped; every other
line that is malformed, does not have exactly 13 fields, carries a
non-integer or out-of-range value in an integer column, or lacks a patent
id, grant year or grant day is quarantined with its source and line number.
Empty fields become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions import csv
from tallyline.operators import aggregate, text
from tallyline.plans import words
from tallyline.sources import read_table

PATENTS = "patent_lines"

# The patent file's columns in header order, with their types.
PATENT_COLUMNS = (
    ("patent_id", "bigint"),
    ("grant_year", "int"),
    ("grant_day", "int"),
    ("filing_year", "int"),
    ("country", "string"),
    ("state", "string"),
    ("assignee", "bigint"),
    ("assignee_type", "int"),
    ("claims", "int"),
    ("class", "string"),
    ("category", "int"),
    ("subcategory", "int"),
    ("title", "string"),
)
REQUIRED = ("patent_id", "grant_year", "grant_day")
HEADER_FIRST_FIELD = "PATENT_ID"
LINE_COLUMNS = ("source", "line_no", "loaded_at")
TABLE_COLUMNS = tuple(name for name, _ in PATENT_COLUMNS) + LINE_COLUMNS


VALID_RECORD = csv.record_pattern(PATENT_COLUMNS, REQUIRED)


# Spark's CSV parser with the double quote as both quote and escape character.
CSV_OPTIONS = {"quote": '"', "escape": '"'}
_TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name, _ in PATENT_COLUMNS)


def _typed_columns(line: str | Column = "_line") -> list:
    """The 13 typed columns of a valid line; empty fields become NULL, and so do all fields of a NULL line.

    Only lines accepted by :data:`VALID_RECORD` reach this step, and on those
    Spark's CSV parser splits and unquotes exactly as the grammar says, so
    the fields are parsed natively and then cast.
    """
    rec = F.from_csv(csv.standard_quoting(line), _TEXT_SCHEMA, CSV_OPTIONS)
    out = []
    for name, kind in PATENT_COLUMNS:
        field = rec.getField(name)
        if kind == "string":
            out.append(F.when(field != "", field).alias(name))
        else:
            out.append(field.try_cast(kind).alias(name))
    return out


def is_valid_record(line) -> "F.Column":
    """True for a line that loads: 13 well-quoted fields, typed values in range, required ones present."""
    return line.rlike(VALID_RECORD)


def classify_patent_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed columns and a ``status``.

    ``status`` is ``valid``, ``blank``, ``header`` or ``invalid``; ``reason``
    says why a line is invalid.  Validity is one anchored pattern over the
    whole line (quoting, field count, integer syntax and range), so it stays
    inside generated code.  Valid lines are then parsed into typed columns;
    the field split used for headers and reasons runs only on other lines.
    """
    line = csv.strip_one_cr("value")
    parsed = lines.select(*LINE_COLUMNS, "value", line.alias("_line"))
    raw = csv.raw_fields("_line")
    first = F.replace(F.get(raw, 0), F.lit('"'), F.lit(""))
    n_fields = F.size(raw)
    valid = is_valid_record(F.col("value"))
    status = (
        F.when(F.col("_line") == "", F.lit("blank"))
        .when(valid, F.lit("valid"))
        .when(csv.is_well_formed("_line") & (first == HEADER_FIRST_FIELD), F.lit("header"))
        .otherwise(F.lit("invalid"))
    )
    reason = (
        F.when(~csv.is_well_formed("_line"), F.lit("unbalanced quotes"))
        .when(n_fields != len(PATENT_COLUMNS), F.concat(F.lit("field count "), n_fields.cast("string")))
        .otherwise(F.lit("bad or missing value"))
    )
    classified = parsed.select(*LINE_COLUMNS, "value", "_line", status.alias("status"))
    # Parsing NULL gives NULL fields.  With the condition on the line instead of on each field, Spark parses a line once for all of them.
    return classified.select(
        *_typed_columns(F.when(F.col("status") == "valid", F.col("_line"))),
        *LINE_COLUMNS,
        "value",
        "status",
        F.when(F.col("status") == "invalid", reason).alias("reason"),
    )


def typed_patent_records(lines: DataFrame) -> DataFrame:
    """The valid lines as typed patent rows, repeats included."""
    line = csv.strip_one_cr("value")
    valid = lines.select(*LINE_COLUMNS, "value").where(is_valid_record(F.col("value")))
    return valid.select(line.alias("_line"), *LINE_COLUMNS).select(*_typed_columns(), *LINE_COLUMNS)


def quarantined_patent_lines(lines: DataFrame) -> DataFrame:
    """``source, line_no, value, reason`` for non-blank, non-header lines that do not fit."""
    return classify_patent_lines(lines).where(F.col("status") == "invalid").select(
        "source", "line_no", "value", "reason"
    )


def latest_by_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (a list of sort Columns).

    Planned as one shuffle on the key with a per-key top-1; Spark pushes a
    partial per-key limit below the shuffle, so repeated deliveries shrink
    before they are exchanged.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_first() -> list:
    """Winner among versions of a patent: latest load, then greater source, then line."""
    return [F.col("loaded_at").desc(), F.col("source").desc(), F.col("line_no").desc()]


def latest_patent_records(lines: DataFrame) -> DataFrame:
    """The current patent table: one row per patent_id, latest delivered version winning.

    The rule is a total order on versions, so merging deliveries file by
    file with the same rule, in any order, gives this table too.
    """
    return latest_by_key(typed_patent_records(lines), "patent_id", latest_first())


def merge_latest(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery's typed rows into a current table by patent_id.

    Re-applying a delivery changes nothing, because the winner of a key
    depends only on the set of versions seen.
    """
    both = delivery if current is None else current.unionByName(delivery)
    return latest_by_key(both, "patent_id", latest_first())


def patents_by_assignee(lines: DataFrame) -> DataFrame:
    """``assignee, patents, first_year, last_year`` over the current patent table."""
    latest = latest_patent_records(lines).where(F.col("assignee").isNotNull())
    return latest.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("patents"),
        F.min("grant_year").alias("first_year"),
        F.max("grant_year").alias("last_year"),
    )


def store_typed_patents(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed patent table and the quarantine of invalid lines as Parquet."""
    typed_patent_records(lines).write.mode("errorifexists").parquet(table_path)
    quarantined_patent_lines(lines).write.mode("errorifexists").parquet(quarantine_path)


def title_word_frequencies(lines: DataFrame, limit: int = words.RARE_LIMIT) -> DataFrame:
    """``word, n``: the rare-word count applied to the titles of the valid typed records.

    Repeated rows count again and NULL titles contribute nothing.
    """
    titles = typed_patent_records(lines).select(F.col("title").alias("value"))
    return words.word_frequencies(titles, "value", limit)


def class_title_words(lines: DataFrame) -> DataFrame:
    """``class, word, n, n_classes, weight``: words that set the titles of one class apart.

    Titles are those of the current table.  ``n`` occurrences weigh
    ``ln(N / n_classes)`` each, N being the number of classes with a word, so
    a word of every class weighs nothing.  Titles are cut into words once;
    the number of classes comes from the counts, which hold one row per
    class for the most common word.
    """
    titles = latest_patent_records(lines).where(F.col("class").isNotNull())
    counts = aggregate.count_by_key(text.words(titles, "title", keep=("class",)), ["class", "word"])
    classes = counts.select(F.count_distinct("class")).scalar()
    counted = counts.withColumn("n_classes", F.count(F.lit(1)).over(Window.partitionBy("word")))
    return counted.withColumn("weight", F.col("n") * F.log(classes / F.col("n_classes")))


def class_title_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_title_words(read_table(spark, tables_dir, PATENTS))


def title_word_frequencies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_word_frequencies(read_table(spark, tables_dir, PATENTS))


def typed_patent_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_patent_records(read_table(spark, tables_dir, PATENTS))


def quarantined_patent_lines_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_patent_lines(read_table(spark, tables_dir, PATENTS))


def latest_patent_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_patent_records(read_table(spark, tables_dir, PATENTS))


def patents_by_assignee_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patents_by_assignee(read_table(spark, tables_dir, PATENTS))


# DuckDB statements stating the results above over the same tables ----------

_INT_CHECK = "(f[{i}] = '' OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL))"
_TYPED_COLUMNS = ",\n       ".join(
    (f"TRY_CAST(nullif(f[{i + 1}], '') AS {'BIGINT' if k == 'bigint' else 'INTEGER'}) AS {n}" if k != "string" else f"nullif(f[{i + 1}], '') AS {n}")
    for i, (n, k) in enumerate(PATENT_COLUMNS)
)
_TYPE_CHECKS = " AND ".join(
    _INT_CHECK.format(i=i + 1, t="BIGINT" if k == "bigint" else "INTEGER") for i, (n, k) in enumerate(PATENT_COLUMNS) if k != "string"
)

TYPED_PATENT_RECORDS_SQL = f"""
WITH l AS (SELECT source, line_no, loaded_at, regexp_replace(value, '\\r$', '') AS line FROM patent_lines),
p AS (SELECT source, line_no, loaded_at, line,
             regexp_full_match(line, '(?:"[^"]*(?:""[^"]*)*"|[^,"](?:[^,"]|"[^"]*")*)?(?:,(?:"[^"]*(?:""[^"]*)*"|[^,"](?:[^,"]|"[^"]*")*)?)*') AS ok,
             list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,"](?:[^,"]|"[^"]*")*|)', 1),
                            lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM l)
SELECT {_TYPED_COLUMNS},
       source, line_no, loaded_at
FROM p
WHERE line <> '' AND ok AND f[1] <> 'PATENT_ID' AND len(f) = 13
  AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND {_TYPE_CHECKS}
"""

LATEST_PATENT_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY loaded_at DESC, source DESC, line_no DESC) AS rn
  FROM ({TYPED_PATENT_RECORDS_SQL}))
WHERE rn = 1
"""

PATENTS_BY_ASSIGNEE_SQL = f"""
SELECT assignee, count(*) AS patents, min(grant_year) AS first_year, max(grant_year) AS last_year
FROM ({LATEST_PATENT_RECORDS_SQL}) WHERE assignee IS NOT NULL GROUP BY assignee
"""

TITLE_WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(token, '[!-/:-@\\[-`{{-~]', '', 'g') AS word
  FROM (SELECT unnest(regexp_extract_all(title, '[^ \\t\\n\\r\\f]+')) AS token FROM ({TYPED_PATENT_RECORDS_SQL})))
WHERE word <> '' AND NOT regexp_full_match(word, '[0-9]{{8}}')
GROUP BY word HAVING count(*) < 1000
"""

CLASS_TITLE_WORDS_SQL = f"""
WITH w AS (
  SELECT class, regexp_replace(token, '[!-/:-@\\[-`{{-~]', '', 'g') AS word
  FROM (SELECT class, unnest(regexp_extract_all(title, '[^ \\t\\n\\r\\f]+')) AS token FROM ({LATEST_PATENT_RECORDS_SQL}) WHERE class IS NOT NULL)),
c AS (SELECT class, word, count(*) AS n FROM w WHERE word <> '' AND NOT regexp_full_match(word, '[0-9]{{8}}') GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY word) AS n_classes,
       n * ln((SELECT count(DISTINCT class) FROM c) / count(*) OVER (PARTITION BY word)) AS weight FROM c
"""
