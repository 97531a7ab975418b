"""Shared helpers of the tests: DuckDB views over the tables and multiset comparison."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = [
    "profile_messages",
    "profile_docs",
    "subject_requests",
    "profile_corrections",
    "consent_events",
    "column_policy",
]


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def spark_rows(df, columns=None) -> collections.Counter:
    columns = columns or df.columns
    return collections.Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns) -> collections.Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(a: collections.Counter, b: collections.Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only left ({sum((a - b).values())}): {only_a}\nonly right ({sum((b - a).values())}): {only_b}"
