"""Figures of one ticker's bars as arrays: each ticker's rows, in order of date, go through numpy once.

Spark deals the rows out by ticker, and a ticker has one bar a day, so a group stays small however large the table is. A sliding window in
Spark visits every row of its frame again for every bar; here a frame costs a few array operations. The definitions are those of
:mod:`tickpanel.operators.windows`; NaN stands for NULL.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_series(df: DataFrame, reads: list[str], adds: list[str], compute: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]],
               key: str = "mack", order: tuple[str, ...] = ("date",), keep: Callable[[dict[str, np.ndarray]], np.ndarray] | None = None) -> DataFrame:
    """``df`` with the double columns ``adds``, which ``compute`` makes for each key from the columns ``reads`` in ``order``; a column of the same name is replaced.

    ``keep`` gives the places of the rows that remain, and ``compute`` their values; by default all rows do.
    """
    kept = [f for f in df.schema.fields if f.name not in adds]
    schema = T.StructType(kept + [T.StructField(name, T.DoubleType()) for name in adds])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in order], null_placement="at_start")
        values = {c: rows.column(c).to_numpy().astype(float) for c in reads}
        if keep:
            rows = rows.take(keep(values))
        with np.errstate(all="ignore"):
            found = compute(values) if len(rows) else {c: np.empty(0) for c in adds}
        return pa.table([rows.column(f.name) for f in kept] + [pa.array(found[c], pa.float64(), from_pandas=True) for c in adds], names=schema.names)

    return df.groupBy(key).applyInArrow(run, schema)


def shifted(x: np.ndarray, k: int = 1) -> np.ndarray:
    """The value ``k`` rows earlier."""
    return np.concatenate([np.full(min(k, len(x)), np.nan), x[:-k]])


def ahead(x: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` rows later."""
    return np.concatenate([x[k:], np.full(min(k, len(x)), np.nan)])


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, missing where b is 0."""
    return np.where(b == 0, np.nan, a / b)


def _frames(x: np.ndarray, size: int) -> np.ndarray:
    """One row for each full frame of ``size`` values."""
    return np.lib.stride_tricks.sliding_window_view(x, size) if len(x) >= size else np.empty((0, size))


def rolling_mean(x: np.ndarray, size: int) -> np.ndarray:
    """Mean of the ``size`` rows before each row, missing unless all of them exist and have a value."""
    total = sum(_frames(x, size).T)  # in order of the rows, as an average in Spark
    return shifted(np.concatenate([np.full(min(size - 1, len(x)), np.nan), total / size]))


def rolling_std(x: np.ndarray, size: int) -> np.ndarray:
    """Sample deviation of the ``size`` rows before each row; exactly 0 if they are equal."""
    frames = _frames(x, size)
    return shifted(np.concatenate([np.full(min(size - 1, len(x)), np.nan), (frames - frames[:, :1]).std(axis=1, ddof=1)]))


def ema(x: np.ndarray, span: float) -> np.ndarray:
    """Recursive exponential mean up to the row before, seeded by the first value; missing values leave it as it is."""
    return shifted(pd.Series(x).ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy())


def rsi(x: np.ndarray, size: int = 14) -> np.ndarray:
    """Relative strength index of the ``size`` changes before each row: 100 without a loss, missing without any change."""
    change = x - shifted(x)
    gain, loss = rolling_mean(np.maximum(change, 0), size), rolling_mean(np.maximum(-change, 0), size)
    return np.where(loss == 0, np.where(gain == 0, np.nan, np.where(np.isnan(gain), np.nan, 100.0)), 100 - 100 / (1 + gain / loss))


def carried(x: np.ndarray, limit: int) -> np.ndarray:
    """The latest value at or before each row, at most ``limit`` rows back."""
    rows = np.arange(len(x))
    last = np.maximum.accumulate(np.where(np.isnan(x), -1, rows))
    return np.where((last >= 0) & (rows - last <= limit), x[last], np.nan)
