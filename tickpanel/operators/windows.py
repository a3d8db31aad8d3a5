"""Per-ticker window operators over an ordered panel (one row per key and day).

Every operator takes the key and order columns as parameters and works on
rows, not calendar days: "k rows earlier" is the k-th earlier row of the same
key.  Leak-free features use frames that end one row before the current one
(``lag=1``); the unshifted variants end at the current row (``lag=0``).

All windows here share ``partitionBy(key).orderBy(order)``, so a panel that
is hash-partitioned by the key (as the bar cleaning leaves it) is computed
without another exchange; Catalyst merges window expressions of the same spec
into one Window operator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickpanel.functions.exprs import safe_div


def ordered(key: str = "mack", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def _frame(w: WindowSpec, size: int, lag: int) -> WindowSpec:
    """Frame of ``size`` rows ending ``lag`` rows before the current one."""
    return w.rowsBetween(-(size - 1) - lag, -lag)


def rolling(agg, value: str | Column, size: int, lag: int = 1, key: str = "mack", order: str = "date") -> Column:
    """Aggregate over a full frame of ``size`` rows, NULL unless all of them exist and are non-null."""
    v = F.col(value) if isinstance(value, str) else value
    f = _frame(ordered(key, order), size, lag)
    return F.when(F.count(v).over(f) == size, agg(v).over(f))


def sma(value: str | Column, size: int, lag: int = 1, key: str = "mack", order: str = "date") -> Column:
    """Simple moving average of ``size`` rows (pandas rolling(size).mean(), shifted by ``lag``)."""
    return rolling(F.avg, value, size, lag, key, order)


def rolling_std(value: str | Column, size: int, lag: int = 1, key: str = "mack", order: str = "date") -> Column:
    """Sample standard deviation (divisor size-1) of ``size`` rows."""
    return rolling(F.stddev_samp, value, size, lag, key, order)


def lag_ratio_return(value: str, k: int, lag: int = 1, key: str = "mack", order: str = "date") -> Column:
    """value[t-lag] / value[t-lag-k] - 1 (NULL if either row is missing or NULL; no padding)."""
    w = ordered(key, order)
    now = F.lag(value, lag).over(w) if lag else F.col(value)
    return safe_div(now, F.lag(value, lag + k).over(w)) - 1


def forward_ratio(value: str, h: int, key: str = "mack", order: str = "date") -> Column:
    """value[t+h] / value[t] (NULL when row t+h does not exist or a value is NULL)."""
    return safe_div(F.lead(value, h).over(ordered(key, order)), F.col(value))


def forward_return(value: str, h: int, log: bool = False, key: str = "mack", order: str = "date") -> Column:
    """Simple (ratio - 1) or log return from row t to row t+h of the same key; a log return needs two positive values."""
    ratio = forward_ratio(value, h, key, order)
    return F.when(F.col(value) > 0, F.ln(ratio)) if log else ratio - 1


def _gain_loss(value: str = "close", size: int = 14, lag: int = 1, key: str = "mack", order: str = "date"):
    """Gain and loss columns of the one-row deltas (NULL where the delta is NULL)."""
    w = ordered(key, order)
    delta = F.col(value) - F.lag(value, 1).over(w)
    gain = F.when(delta.isNull(), None).otherwise(F.greatest(delta, F.lit(0.0)))
    loss = F.when(delta.isNull(), None).otherwise(F.greatest(-delta, F.lit(0.0)))
    return (gain, loss)


def add_rsi(df: DataFrame, value: str = "close", size: int = 14, lag: int = 1, out: str = "rsi",
            key: str = "mack", order: str = "date") -> DataFrame:
    """Relative strength index from simple means of gains and losses over ``size`` deltas.

    100 when the mean loss is 0 and the mean gain positive; NULL when both are
    0 or any delta in the frame is missing.
    """
    gain, loss = _gain_loss(value, size, lag, key, order)
    df = df.withColumns({"_gain": gain, "_loss": loss})
    g = rolling(F.avg, "_gain", size, lag, key, order)
    lo = rolling(F.avg, "_loss", size, lag, key, order)
    df = df.withColumns({"_g": g, "_l": lo})
    value_rsi = (
        F.when(F.col("_g").isNull() | F.col("_l").isNull(), None)
        .when((F.col("_l") == 0) & (F.col("_g") == 0), None)
        .when(F.col("_l") == 0, F.lit(100.0))
        .otherwise(100.0 - 100.0 / (1.0 + F.col("_g") / F.col("_l")))
    )
    return df.withColumn(out, value_rsi).drop("_gain", "_loss", "_g", "_l")


def forward_fill(value: str | Column, limit: int | None = None, key: str = "mack", order: str = "date") -> Column:
    """Latest non-null value at or before the row, looking back at most ``limit`` rows (rows, not days)."""
    v = F.col(value) if isinstance(value, str) else value
    w = ordered(key, order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0) if limit is None else w.rowsBetween(-limit, 0)
    return F.last(v, ignorenulls=True).over(frame)


# ---------------------------------------------------------------------------
# Exponential moving average, recursive form (pandas ewm(span, adjust=False)).
#
#   e_1 = x_1,  e_k = (1 - a) e_(k-1) + a x_k   over the non-null values x_k.
#
# Closed form: e_k = sum_i c_i r^(k-i) with r = 1 - a, c_1 = x_1, c_i = a x_i.
# The rows of each key are cut into blocks of B non-null values.  Inside a block
# the sum is a running window sum of c_i r^-(offset_i), rescaled by r^offset_k;
# offsets stay below B, so r^-offset never overflows.  Between blocks the value
# carries as e = local + r^(offset+1) E_prev, where E_prev (the EMA at the end
# of the previous block) is the recursion E_b = r^B E_(b-1) + L_b folded over
# the short list of earlier block-end values.  The result is exact up to float
# rounding, runs as window expressions on the key partitioning (no Python, no
# per-ticker collection of rows) and handles NULL values by carrying e.
# ---------------------------------------------------------------------------

EMA_BLOCK = 256


def add_ema(
    df: DataFrame,
    value: str,
    spans: dict[str, float],
    lag: int = 1,
    key: str = "mack",
    order: str = "date",
    block: int = EMA_BLOCK,
) -> DataFrame:
    """Add one column per ``{out_name: span}``: recursive EMA of ``value`` seeded by its first non-null value.

    A NULL value carries the previous EMA unchanged; rows before the first
    non-null value are NULL.  With ``lag=1`` the column at row t holds the EMA
    after row t-1 (NULL on each key's first row).
    """
    w = ordered(key, order)
    x = F.col(value)
    k = F.count(x).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_ema_k", k)
    df = df.withColumns(
        {
            "_ema_b": F.floor((F.col("_ema_k") - 1) / block).cast("long"),
            "_ema_o": F.pmod(F.col("_ema_k") - 1, F.lit(block)).cast("int"),
        }
    )
    wb = Window.partitionBy(key, "_ema_b").orderBy(order)
    wb_run = wb.rowsBetween(Window.unboundedPreceding, 0)
    prev_rows = w.rowsBetween(Window.unboundedPreceding, -1)
    last_of_block = (F.col("_ema_o") == block - 1) & x.isNotNull()
    outs = {}
    tmp = []
    for name, span in spans.items():
        a = 2.0 / (span + 1.0)
        r = 1.0 - a
        if r <= 0.0:
            outs[name] = x
            continue
        c = F.when(F.col("_ema_k") == 1, x).otherwise(x * a)
        s_col, l_col = f"_ema_s_{name}", f"_ema_l_{name}"
        tmp += [s_col, l_col]
        df = df.withColumn(s_col, F.sum(c * F.pow(F.lit(r), -F.col("_ema_o").cast("double"))).over(wb_run))
        df = df.withColumn(l_col, F.when(x.isNotNull(), F.col(s_col) * F.pow(F.lit(r), F.col("_ema_o").cast("double"))))
        ends = F.collect_list(F.when(last_of_block, F.col(l_col))).over(prev_rows)
        big_r = math.pow(r, block)
        e_prev = F.aggregate(ends, F.lit(0.0), lambda acc, v: acc * F.lit(big_r) + v)
        outs[name] = F.when(
            x.isNotNull(), F.col(l_col) + F.pow(F.lit(r), F.col("_ema_o").cast("double") + 1.0) * e_prev
        )
    df = df.withColumns({f"_ema_e_{n}": e for n, e in outs.items()})
    filled = {n: F.last(F.col(f"_ema_e_{n}"), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
              for n in spans}
    df = df.withColumns({f"_ema_f_{n}": e for n, e in filled.items()})
    final = {n: (F.lag(f"_ema_f_{n}", lag).over(w) if lag else F.col(f"_ema_f_{n}")) for n in spans}
    df = df.withColumns(final)
    drop = ["_ema_k", "_ema_b", "_ema_o", *tmp, *[f"_ema_e_{n}" for n in spans], *[f"_ema_f_{n}" for n in spans]]
    return df.drop(*drop)


def add_macd(df: DataFrame, value: str = "close", fast: float = 12, slow: float = 26, signal: float = 9,
             key: str = "mack", order: str = "date") -> DataFrame:
    """MACD line from lagged EMAs, its signal EMA lagged one further row, and the histogram."""
    df = add_ema(df, value, {"_ema_fast": fast, "_ema_slow": slow}, lag=1, key=key, order=order)
    df = df.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow")).drop("_ema_fast", "_ema_slow")
    df = add_ema(df, "macd", {"macd_signal": signal}, lag=1, key=key, order=order)
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
