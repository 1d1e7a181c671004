"""Delimited records: field splitting, minimum field counts, re-keying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import fields as fx
from tallyline.functions import numbers


def split_fields(df: DataFrame, col: str = "value", out: str = "fields", sep: str = ",") -> DataFrame:
    """Add ``out``: ``col`` split at every ``sep``, quotes ignored, trailing empties dropped."""
    return df.withColumn(out, fx.split_fields(col, sep))


def require_fields(df: DataFrame, col: str = "fields", minimum: int = 5) -> DataFrame:
    """Keep records with at least ``minimum`` fields; NULL records are dropped."""
    return df.where(F.size(col) >= minimum)


def rekey_by_fields(
    df: DataFrame, id_col: str = "id", col: str = "fields", positions: tuple[int, ...] = (3, 4)
) -> DataFrame:
    """``group_key, id``: the fields at ``positions`` joined with no separator."""
    return df.select(fx.join_fields(F.col(col), positions).alias("group_key"), F.col(id_col).alias("id"))


def cast_integers(df: DataFrame, cols: list[str], what: str = "integer") -> DataFrame:
    """Replace text ``cols`` with strict 64-bit integers; a malformed value fails the job."""
    return df.withColumns({c: numbers.parse_long(c, f"{what} in column {c}") for c in cols})


def id_and_fields(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id`` (text before the first comma) and ``fields`` (the rest, split)."""
    rest = fx.after_first(col, ",")
    return df.select(*keep, fx.before_first(col, ",").alias("id"), fx.split_fields(rest).alias("fields"))


def keyed_records(
    df: DataFrame,
    col: str = "value",
    positions: tuple[int, ...] = (3, 4),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted records as ``*keep, id, group_key``.

    A record is accepted when the text after its id has at least
    ``max(positions) + 1`` fields.  Only ``max(positions) + 2`` leading
    fields are split off, so a long trailing title is never cut into pieces.
    """
    minimum = max(positions) + 1
    rest = fx.after_first(col, ",")
    head = fx.split_fields(rest, limit=minimum + 1)
    return df.select(
        *keep,
        fx.before_first(col, ",").alias("id"),
        fx.join_fields(head, positions).alias("group_key"),
        F.size(head).alias("_n"),
    ).where(F.col("_n") >= minimum).drop("_n")
