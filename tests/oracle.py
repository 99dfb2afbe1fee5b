"""Comparing a Spark result with the same question asked of DuckDB.

Values are normalised so that engine-specific spellings do not matter:
NULL and NaN are equal, floats compare with a relative tolerance of 1e-9
(summation order differs between engines), and arrays compare element-wise.
Rows compare as multisets unless ``ordered`` is set.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x))
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def compare(df, con, sql, ordered: bool = False, columns=None):
    """Return (ok, message) comparing a Spark DataFrame with a DuckDB query."""
    cols = columns or df.columns
    a, b = spark_rows(df, cols), duck_rows(con, sql, cols)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return True, f"{len(a)} rows agree"
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}"
