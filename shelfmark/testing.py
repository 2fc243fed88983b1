"""Comparing a Spark result with the same result computed by DuckDB SQL over the input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "providers", "xml_pages", "json_pages", "deliveries", "push_feed", "grid_lines", "ipeds_rows",
    "triples", "responses", "commit_log", "customer",
]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every input table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df`` restricted to ``columns`` as comparable, sorted tuples."""
    out = [tuple(_canon(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_canon(r[c]) for c in cols) for r in df.collect()]
    return cols, sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))


def differences(df: DataFrame, root: str, sql: str) -> tuple[list[tuple], list[tuple]]:
    """(rows only Spark returned, rows only SQL returned) over the Spark result's columns."""
    cols, mine = spark_rows(df)
    theirs = rows(duckdb_result(root, sql), cols)
    from collections import Counter

    a, b = Counter(mine), Counter(theirs)
    return sorted((a - b).elements(), key=str), sorted((b - a).elements(), key=str)
