"""Result comparison between Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, tuple) else (False, "tuple", str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def json_canon(text):
    """Parsed JSON with numbers as floats, for order-free comparison."""
    if text is None:
        return None
    def conv(v):
        if isinstance(v, dict):
            return tuple(sorted((k, conv(x)) for k, x in v.items()))
        if isinstance(v, list):
            return tuple(conv(x) for x in v)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return round(float(v), 6)
        return v
    return conv(json.loads(text))


def assert_same_rows(left, right, tol=1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, tol), f"rows differ:\n  {a}\n  {b}"
