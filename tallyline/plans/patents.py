"""Patent-record jobs: inverted indexes and group counts over raw lines.

Record rules (shared by every job here): ``id`` is the text before the
first comma (the whole line if none) and the rest is split at every comma,
quotes ignored, trailing empty fields dropped.  A line is accepted when the
rest has at least five fields; its ``group_key`` is the line's 5th and 6th
fields joined with no separator, quotes, spaces and case kept, so
``"US""CA"``, ``USCA`` and ``"us""CA"`` are different keys and header lines
form the key ``"COUNTRY""STATE"``.  Repeated rows count again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import fields as fx
from tallyline.operators import aggregate, records
from tallyline.operators.histogram import log_histogram
from tallyline.sources import read_key_value, read_lines, read_table, split_key_value, write_key_value, write_lines
from tallyline.session import discard, exists, move, new_folder

PATENTS = "patent_lines"
INDEX = "index_lines"
KEY_POSITIONS = (3, 4)
MIN_FIELDS = max(KEY_POSITIONS) + 1


def patent_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line with ``id``, full ``fields`` and ``field_count`` added."""
    rest = fx.after_first(col, ",")
    return lines.withColumns(
        {"id": fx.before_first(col, ","), "fields": fx.split_fields(rest)}
    ).withColumn("field_count", F.size("fields"))


def parse_patent_records(lines: DataFrame) -> DataFrame:
    """``source, line_no, id, fields, group_key`` for every accepted line."""
    parsed = records.require_fields(patent_fields(lines), "fields", MIN_FIELDS)
    return parsed.select(
        "source", "line_no", "id", "fields", fx.join_fields(F.col("fields"), KEY_POSITIONS).alias("group_key")
    )


def rejected_patent_lines(lines: DataFrame) -> DataFrame:
    """``source, line_no, value, field_count`` for every line the record rules drop."""
    n = fx.field_count(fx.after_first("value", ","))
    return lines.select("source", "line_no", "value", n.cast("int").alias("field_count")).where(
        F.col("field_count") < MIN_FIELDS
    )


def keyed_patents(
    lines: DataFrame, keep: tuple[str, ...] = (), positions: tuple[int, ...] = KEY_POSITIONS
) -> DataFrame:
    """Accepted lines as ``*keep, id, group_key``.

    ``positions`` are 0-based fields after the id; the default (3, 4) is the
    line's 5th and 6th field, country and state.  A line needs
    ``max(positions) + 1`` fields after its id.
    """
    return records.keyed_records(lines, "value", positions, keep)


def group_sizes(lines: DataFrame, positions: tuple[int, ...] = KEY_POSITIONS) -> DataFrame:
    """``group_key, n``: accepted records per key, one shuffle of partial counts.

    Counting directly gives the same numbers as building the id lists and
    counting their items, without materializing any list.
    """
    return aggregate.count_by_key(keyed_patents(lines, positions=positions), "group_key")


def ids_by_group(lines: DataFrame, positions: tuple[int, ...] = KEY_POSITIONS) -> DataFrame:
    """``group_key, ids``: every accepted id of each key, sorted bytewise, comma-joined.

    Each key is one row, as the index format requires; for keys too large
    for one row use :func:`sharded_ids_by_group`.
    """
    return aggregate.collect_by_key(keyed_patents(lines, positions=positions), "group_key", "id", "ids")


def sharded_ids_by_group(lines: DataFrame, shards: int = 16) -> DataFrame:
    """``group_key, shard, ids``: the index with each key's ids hashed into ``shards`` lists.

    The shard depends on the id string alone (xxhash64), so one id always
    lands in the same shard under every key, and a hot key's list is cut
    into up to ``shards`` rows built by as many tasks.
    """
    return aggregate.collect_by_key(keyed_patents(lines), "group_key", "id", "ids", shards=shards).select(
        "group_key", "shard", "ids"
    )


def group_sizes_from_lists(index_lines: DataFrame, col: str = "value") -> DataFrame:
    """``group_key, n``: total item count of stored ``key<TAB>id,id,…`` lines per key.

    The key is the text before the first tab; an empty list counts 1, a list
    of only commas 0, and items are neither checked nor de-duplicated.
    """
    kv = split_key_value(index_lines.select(col), col=col, key="group_key", value="ids")
    return aggregate.sum_list_lengths(kv, "group_key", "ids", "n")


def distinct_group_sizes(lines: DataFrame) -> DataFrame:
    """``group_key, n``: distinct id strings per key.

    (key, id) pairs are de-duplicated first, which spreads a hot key over
    many tasks by id, and then counted with partial aggregation.
    """
    pairs = keyed_patents(lines).select("group_key", "id").distinct()
    return aggregate.count_by_key(pairs, "group_key")


def approx_distinct_group_sizes(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``group_key, estimate``: HyperLogLog++ estimate of distinct ids per key.

    Each task keeps one fixed-size sketch per key, so a hot key costs a
    sketch per task in the shuffle instead of its ids.
    """
    return keyed_patents(lines).groupBy("group_key").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("estimate")
    )


def group_sizes_by_year(lines: DataFrame) -> DataFrame:
    """``group_key, grant_year, n``: accepted records per key and raw grant-year field."""
    rest = fx.after_first("value", ",")
    head = fx.split_fields(rest, limit=MIN_FIELDS + 1)
    keyed = lines.select(
        fx.join_fields(head, KEY_POSITIONS).alias("group_key"),
        F.get(head, 0).alias("grant_year"),
        F.size(head).alias("_n"),
    ).where(F.col("_n") >= MIN_FIELDS)
    return aggregate.count_by_key(keyed, ["group_key", "grant_year"])


def _count_by_field(lines: DataFrame, position: int, out: str) -> DataFrame:
    rest = fx.after_first("value", ",")
    head = fx.split_fields(rest, limit=position + 2)
    picked = lines.select(F.get(head, position).alias(out), F.size(head).alias("_n")).where(
        F.col("_n") >= position + 1
    )
    return aggregate.count_by_key(picked, out)


def patents_by_country(lines: DataFrame) -> DataFrame:
    """``country, n``: accepted records (at least four fields after the id) per raw 5th field."""
    return _count_by_field(lines, 3, "country")


def patents_by_grant_year(lines: DataFrame) -> DataFrame:
    """``grant_year, n``: records with at least one field after the id, per raw 2nd field."""
    return _count_by_field(lines, 0, "grant_year")


def largest_groups(lines: DataFrame, n: int = 20) -> DataFrame:
    """``rank, group_key, n``: the ``n`` keys with the most records, ties bytewise."""
    return aggregate.top_n(group_sizes(lines), [F.col("n").desc(), F.col("group_key").asc()], n)


def ordered_group_sizes(lines: DataFrame) -> DataFrame:
    """``n, group_key`` ordered by n, then key bytewise."""
    return aggregate.sort_by_count(group_sizes(lines).select("n", "group_key"), "n", "group_key")


def group_size_histogram(lines: DataFrame, width: int = 20) -> DataFrame:
    """How many keys have 1-20, 21-40, … records, with log-scaled star bars."""
    return log_histogram(group_sizes(lines), key="n", weight=None, width=width)


def duplicate_patent_ids(lines: DataFrame) -> DataFrame:
    """``id, n_rows, n_versions`` for ids on two or more accepted rows.

    Rows are first combined per (id, value), so the distinct count of line
    versions needs no second pass over the rows.
    """
    versions = aggregate.count_by_key(keyed_patents(lines, keep=("value",)), ["id", "value"], "rows")
    per_id = versions.groupBy("id").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct line numbers, accepted, header and blank rows, load time.

    Rows that share source and line_no are copies, so they are first
    combined per (source, line_no); a file's rows then reduce to one row per
    line before the per-file totals.
    """
    accepted = fx.field_count(fx.after_first("value", ",")) >= MIN_FIELDS
    per_line = lines.groupBy("source", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(accepted.cast("int")).alias("accepted"),
        F.max(F.col("value").startswith('"PATENT_ID"').cast("int")).alias("header"),
        F.max((F.col("value") == "").cast("int")).alias("blank"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return per_line.groupBy("source").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("copies") * F.col("accepted")).cast("long").alias("accepted"),
        F.sum(F.col("copies") * F.col("header")).cast("long").alias("headers"),
        F.sum(F.col("copies") * F.col("blank")).cast("long").alias("blank"),
        F.max("loaded_at").alias("loaded_at"),
    )


def chained_ids_and_sizes(spark: SparkSession, lines: DataFrame, lists_path: str, sizes_path: str | None = None) -> DataFrame:
    """The two-stage job: store the id lists per key, then count items per key from them.

    Stage one writes :func:`ids_by_group` as ``group_key<TAB>ids`` lines;
    stage two reads those lines back, counts list items per key with
    :func:`group_sizes_from_lists` and writes ``group_key<TAB>n`` when
    ``sizes_path`` is given.  Both work in folders of their own beside the
    outputs, which get their names when all is done.  If a stage fails,
    those folders are deleted and the error is raised.  An output that
    exists already is an error and stays as it is.
    """
    targets = [path for path in (lists_path, sizes_path) if path]
    for path in targets:
        if exists(path):
            raise FileExistsError(path)
    staged = [f"{path.rstrip('/')}.partial-{uuid.uuid4().hex}" for path in targets]
    try:
        write_key_value(ids_by_group(lines).orderBy("group_key"), "group_key", "ids", staged[0])
        if sizes_path:
            write_key_value(_sizes_of_lists(spark, staged[0]).orderBy("group_key"), "group_key", "n", staged[1])
        for folder, path in zip(staged, targets):
            move(folder, path)
    except BaseException:
        for folder in staged:
            discard(folder)
        raise
    if not sizes_path:
        return _sizes_of_lists(spark, lists_path)
    sizes = read_key_value(spark, sizes_path, line_break="\n")
    return sizes.select(F.col("key").alias("group_key"), F.col("value").cast("long").alias("n"))


def _sizes_of_lists(spark: SparkSession, lists_path: str) -> DataFrame:
    return group_sizes_from_lists(read_lines(spark, lists_path, "\n"))


def store_patent_records(lines: DataFrame, records_path: str, rejected_path: str) -> None:
    """Write accepted records and the quarantine of rejected lines as Parquet tables.

    Both writes fail if their folder exists; together they hold every input
    row exactly once.
    """
    parse_patent_records(lines).write.mode("errorifexists").parquet(records_path)
    rejected_patent_lines(lines).write.mode("errorifexists").parquet(rejected_path)


def write_group_lines(result: DataFrame, value: str, path: str) -> None:
    """Write ``group_key<TAB>value`` lines sorted bytewise by key."""
    write_lines(result.orderBy("group_key"), ["group_key", value], path)


# Jobs over the delivered tables --------------------------------------------

def parse_patent_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_patent_records(read_table(spark, tables_dir, PATENTS))


def rejected_patent_lines_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_patent_lines(read_table(spark, tables_dir, PATENTS))


def ids_by_group_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ids_by_group(read_table(spark, tables_dir, PATENTS))


def sharded_ids_by_group_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharded_ids_by_group(read_table(spark, tables_dir, PATENTS))


def group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_sizes(read_table(spark, tables_dir, PATENTS))


def group_sizes_from_lists_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_sizes_from_lists(read_table(spark, tables_dir, INDEX))


def chained_ids_and_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "chained-ids-and-sizes")
    return chained_ids_and_sizes(spark, read_table(spark, tables_dir, PATENTS), f"{out}/ids", f"{out}/sizes")


def distinct_group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_group_sizes(read_table(spark, tables_dir, PATENTS))


def approx_distinct_group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_group_sizes(read_table(spark, tables_dir, PATENTS))


def group_sizes_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_sizes_by_year(read_table(spark, tables_dir, PATENTS))


def patents_by_country_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patents_by_country(read_table(spark, tables_dir, PATENTS))


def patents_by_grant_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patents_by_grant_year(read_table(spark, tables_dir, PATENTS))


def largest_groups_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_groups(read_table(spark, tables_dir, PATENTS))


def ordered_group_sizes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_group_sizes(read_table(spark, tables_dir, PATENTS))


def group_size_histogram_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_size_histogram(read_table(spark, tables_dir, PATENTS))


def duplicate_patent_ids_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_patent_ids(read_table(spark, tables_dir, PATENTS))


def delivery_audit_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_audit(read_table(spark, tables_dir, PATENTS))


# DuckDB statements stating the results above over the same tables ----------

# Java-style field split: trailing empty fields dropped, "" has one field.
PATENT_FIELDS_SQL = r"""
SELECT source, line_no, value, loaded_at, id,
       CASE WHEN rest = '' THEN [''] WHEN rtrim(rest, ',') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(rest, ','), ',') END AS fields
FROM (SELECT source, line_no, value, loaded_at,
             split_part(value, ',', 1) AS id,
             CASE WHEN position(',' IN value) > 0 THEN substr(value, position(',' IN value) + 1) ELSE '' END AS rest
      FROM patent_lines)
"""

ACCEPTED_PATENTS_SQL = f"""
SELECT source, line_no, value, loaded_at, id, fields, fields[4] || fields[5] AS group_key
FROM ({PATENT_FIELDS_SQL}) WHERE len(fields) >= 5
"""

GROUP_SIZES_SQL = f"""
SELECT group_key, count(*) AS n FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY group_key
"""

IDS_BY_GROUP_SQL = f"""
SELECT group_key, string_agg(id, ',' ORDER BY id) AS ids
FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY group_key
"""

DISTINCT_GROUP_SIZES_SQL = f"""
SELECT group_key, count(DISTINCT id) AS n FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY group_key
"""

GROUP_SIZES_BY_YEAR_SQL = f"""
SELECT group_key, fields[1] AS grant_year, count(*) AS n FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY ALL
"""

PATENTS_BY_COUNTRY_SQL = f"""
SELECT fields[4] AS country, count(*) AS n FROM ({PATENT_FIELDS_SQL}) WHERE len(fields) >= 4 GROUP BY 1
"""

PATENTS_BY_GRANT_YEAR_SQL = f"""
SELECT fields[1] AS grant_year, count(*) AS n FROM ({PATENT_FIELDS_SQL}) WHERE len(fields) >= 1 GROUP BY 1
"""

ORDERED_GROUP_SIZES_SQL = f"""
SELECT n, group_key FROM ({GROUP_SIZES_SQL}) ORDER BY n, group_key
"""

LARGEST_GROUPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, group_key) AS INTEGER) AS rank, group_key, n
FROM ({GROUP_SIZES_SQL}) ORDER BY n DESC, group_key LIMIT 20
"""

DUPLICATE_PATENT_IDS_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT value) AS n_versions
FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY id HAVING count(*) >= 2
"""

REJECTED_PATENT_LINES_SQL = f"""
SELECT source, line_no, value, CAST(len(fields) AS INTEGER) AS field_count
FROM ({PATENT_FIELDS_SQL}) WHERE len(fields) < 5
"""

GROUP_SIZES_FROM_LISTS_SQL = r"""
SELECT group_key, CAST(sum(CASE WHEN ids = '' THEN 1 WHEN rtrim(ids, ',') = '' THEN 0
                           ELSE len(string_split(rtrim(ids, ','), ',')) END) AS BIGINT) AS n
FROM (SELECT split_part(value, chr(9), 1) AS group_key,
             CASE WHEN position(chr(9) IN value) > 0 THEN substr(value, position(chr(9) IN value) + 1) ELSE '' END AS ids
      FROM index_lines)
GROUP BY group_key
"""

DELIVERY_AUDIT_SQL = f"""
SELECT source, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE len(fields) >= 5) AS accepted,
       count(*) FILTER (WHERE starts_with(value, '"PATENT_ID"')) AS headers,
       count(*) FILTER (WHERE value = '') AS blank,
       max(loaded_at) AS loaded_at
FROM ({PATENT_FIELDS_SQL}) GROUP BY source
"""

DAILY_GROUP_LOADS_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, group_key, count(*) AS n
FROM ({ACCEPTED_PATENTS_SQL}) GROUP BY 1, 2
"""

SORTED_GROUP_SIZES_SQL = f"""
SELECT group_key, n FROM ({GROUP_SIZES_SQL}) ORDER BY group_key
"""
