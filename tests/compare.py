"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist()) if v.ndim else _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "date") and type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    if type(v).__name__ == "NaTType":
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as dt
        if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime):
            return a.date() == b
        if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime):
            return b.date() == a
        return a == b
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), repr(x) if not isinstance(x, (int, float)) else "", x if isinstance(x, (int, float)) else 0) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-9, abs_tol=1e-9):
    """Same columns, same row count and matching values (floats within tolerance)."""
    got_pd = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    assert len(got_pd) == len(expected), f"row count {len(got_pd)} vs expected {len(expected)}"
    order = key or columns
    got = sorted(rows_of(got_pd, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in order]))
    exp = sorted(rows_of(expected, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in order]))
    bad = []
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, a, b, g[: len(order)]))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"{len(bad)}+ mismatching rows, first: {bad[:5]}"
