"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["bars", "tickers", "sectors", "fundamentals", "news", "headline_logits", "headline_labels", "second_labels", "forecasts", "horizon_forecasts"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=_sort_key)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Same columns, same number of rows, and equal rows after sorting (floats within tolerance)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    bad = []
    for a, b in zip(rows_of(got), rows_of(expected)):
        for c, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"
