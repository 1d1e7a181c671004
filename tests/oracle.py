"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("patent_lines", "citation_lines", "corpus_lines", "count_lines", "index_lines", "tally_lines", "sample_lines")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in frame.itertuples(index=False)]


def same_rows(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False) -> bool:
    g, w = normalized(got), normalized(want)
    if not ordered:
        g, w = sorted(g, key=repr), sorted(w, key=repr)
    return g == w
