"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in sorted(v.asDict().items())}
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, (list, dict)) else str(v)) for v in row)


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-9, ignore: tuple[str, ...] = ()):
    """Same columns in the same order, same row count and values equal up to ``rel``."""
    con = duckdb_over(data_dir)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = _rows(res.fetchall())
    assert df.columns == expected_cols, (df.columns, expected_cols)
    actual = _rows(tuple(r) for r in df.collect())
    assert len(actual) == len(expected), (len(actual), len(expected))
    keep = [i for i, c in enumerate(expected_cols) if c not in ignore]
    actual = sorted([tuple(r[i] for i in keep) for r in actual], key=_sort_key)
    expected = sorted([tuple(r[i] for i in keep) for r in expected], key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), (a, e)
