"""Technical indicator jobs over clean bars, one row per (mack, date).

All of them run on one hash exchange by ``mack`` (the bar cleaning) and one
sort by (mack, date); the window expressions of each job share that spec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.functions.exprs import safe_div
from tickpanel.operators import windows as W
from tickpanel.plans.common import CLEAN_BARS_SQL, bars

SMA_WINDOWS = (5, 10, 20, 50)
EMA_SPANS = (5, 10, 20, 50)
LAG_RETURN_ROWS = (1, 3, 5, 10)


def add_sma(df: DataFrame, sizes=SMA_WINDOWS, lag: int = 1) -> DataFrame:
    return df.withColumns({f"sma_{w}": W.sma("close", w, lag) for w in sizes})


def add_lagged_returns(df: DataFrame, ks=LAG_RETURN_ROWS) -> DataFrame:
    return df.withColumns({f"ret_{k}d": W.lag_ratio_return("close", k, lag=1) for k in ks})


def add_bollinger(df: DataFrame, size: int = 20, width: float = 2.0) -> DataFrame:
    df = df.withColumns({"bb_mid": W.sma("close", size, 1), "bb_std": W.rolling_std("close", size, 1)})
    return df.withColumns(
        {"bb_upper": F.col("bb_mid") + width * F.col("bb_std"), "bb_lower": F.col("bb_mid") - width * F.col("bb_std")}
    )


def add_volume_ratio(df: DataFrame, size: int = 20) -> DataFrame:
    """Today's volume over the mean volume of the previous ``size`` rows."""
    df = df.withColumn("vol_ma_20", W.sma("volume", size, 1))
    return df.withColumn("volume_ratio", safe_div("volume", "vol_ma_20"))


def add_volatility(df: DataFrame, size: int = 20) -> DataFrame:
    df = df.withColumn("_r1", W.lag_ratio_return("close", 1, lag=0))
    return df.withColumn("volatility_20d", W.rolling_std("_r1", size, 1)).drop("_r1")


def sma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free SMA 5/10/20/50: mean of the w closes before each row."""
    return add_sma(bars(spark, data_dir)).select("mack", "date", *[f"sma_{w}" for w in SMA_WINDOWS])


def sma_unshifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA 5/10/20/50 over the w rows ending today (today's close included)."""
    return add_sma(bars(spark, data_dir), lag=0).select("mack", "date", *[f"sma_{w}" for w in SMA_WINDOWS])


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free recursive EMA 5/10/20/50 seeded by the first close, taken one row earlier."""
    df = W.add_ema(bars(spark, data_dir), "close", {f"ema_{s}": s for s in EMA_SPANS}, lag=1)
    return df.select("mack", "date", *[f"ema_{s}" for s in EMA_SPANS])


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free 14-row RSI from simple means of gains and losses over the 14 deltas ending yesterday."""
    return W.add_rsi(bars(spark, data_dir), "close", 14, lag=1).select("mack", "date", "rsi")


def macd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD = EMA12 - EMA26 (both lagged), signal = EMA9 of MACD lagged again, histogram."""
    return W.add_macd(bars(spark, data_dir)).select("mack", "date", "macd", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free 20-row Bollinger bands at two sample deviations."""
    return add_bollinger(bars(spark, data_dir)).select("mack", "date", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume over its 20-row moving average of the previous rows."""
    return add_volume_ratio(bars(spark, data_dir)).select("mack", "date", "vol_ma_20", "volume_ratio")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past simple returns over 1, 3, 5, 10 rows ending yesterday."""
    return add_lagged_returns(bars(spark, data_dir)).select("mack", "date", *[f"ret_{k}d" for k in LAG_RETURN_ROWS])


def volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the 20 daily returns up to yesterday."""
    return add_volatility(bars(spark, data_dir)).select("mack", "date", "volatility_20d")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshifted one-row simple and log return."""
    df = bars(spark, data_dir)
    w = W.ordered()
    ratio = safe_div(F.col("close"), F.lag("close", 1).over(w))
    return df.select("mack", "date", (ratio - 1).alias("daily_return"), F.ln(ratio).alias("log_return"))


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------


def _sma_sql(lag: int) -> str:
    lo, hi = ("{n} PRECEDING", "1 PRECEDING") if lag else ("{m} PRECEDING", "CURRENT ROW")
    parts = []
    for w in SMA_WINDOWS:
        frame = f"ROWS BETWEEN {lo.format(n=w, m=w - 1)} AND {hi}"
        parts.append(
            f"CASE WHEN count(close) OVER (PARTITION BY mack ORDER BY date {frame}) = {w} "
            f"THEN avg(close) OVER (PARTITION BY mack ORDER BY date {frame}) END AS sma_{w}"
        )
    return "WITH " + CLEAN_BARS_SQL + " SELECT mack, date, " + ", ".join(parts) + " FROM clean_bars"


SMA_FEATURES_SQL = _sma_sql(1)
SMA_UNSHIFTED_SQL = _sma_sql(0)

LAGGED_RETURNS_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """
SELECT mack, date,
  lag(close, 1) OVER w / lag(close, 2) OVER w - 1 AS ret_1d,
  lag(close, 1) OVER w / lag(close, 4) OVER w - 1 AS ret_3d,
  lag(close, 1) OVER w / lag(close, 6) OVER w - 1 AS ret_5d,
  lag(close, 1) OVER w / lag(close, 11) OVER w - 1 AS ret_10d
FROM clean_bars WINDOW w AS (PARTITION BY mack ORDER BY date)"""
)

DAILY_RETURN_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """
SELECT mack, date, close / lag(close) OVER w - 1 AS daily_return, ln(close / lag(close) OVER w) AS log_return
FROM clean_bars WINDOW w AS (PARTITION BY mack ORDER BY date)"""
)

BOLLINGER_BANDS_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
b AS (
  SELECT mack, date,
    CASE WHEN count(close) OVER f = 20 THEN avg(close) OVER f END AS bb_mid,
    CASE WHEN count(close) OVER f = 20 THEN stddev_samp(close) OVER f END AS bb_std
  FROM clean_bars WINDOW f AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT mack, date, bb_mid, bb_std, bb_mid + 2 * bb_std AS bb_upper, bb_mid - 2 * bb_std AS bb_lower FROM b"""
)

VOLUME_RATIO_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
v AS (
  SELECT mack, date, volume,
    CASE WHEN count(volume) OVER f = 20 THEN avg(volume) OVER f END AS vol_ma_20
  FROM clean_bars WINDOW f AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT mack, date, vol_ma_20, CASE WHEN vol_ma_20 <> 0 THEN volume / vol_ma_20 END AS volume_ratio FROM v"""
)

VOLATILITY_20D_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
r AS (SELECT mack, date, close / lag(close) OVER (PARTITION BY mack ORDER BY date) - 1 AS r1 FROM clean_bars)
SELECT mack, date,
  CASE WHEN count(r1) OVER f = 20 THEN stddev_samp(r1) OVER f END AS volatility_20d
FROM r WINDOW f AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""
)

RSI_14_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
d AS (SELECT mack, date, close - lag(close) OVER (PARTITION BY mack ORDER BY date) AS delta FROM clean_bars),
g AS (
  SELECT mack, date,
    CASE WHEN count(delta) OVER f = 14 THEN avg(greatest(delta, 0)) OVER f END AS g,
    CASE WHEN count(delta) OVER f = 14 THEN avg(greatest(-delta, 0)) OVER f END AS l
  FROM d WINDOW f AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT mack, date,
  CASE WHEN g IS NULL OR l IS NULL THEN NULL WHEN g = 0 AND l = 0 THEN NULL WHEN l = 0 THEN 100.0
       ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi
FROM g"""
)


def ema_sql_expr(value: str, span: float, w: str) -> str:
    a = 2.0 / (span + 1.0)
    return (
        f"list_reduce(list({value}) FILTER (WHERE {value} IS NOT NULL) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"lambda acc, x: acc * {1 - a!r} + x * {a!r})"
    )


EMA_FEATURES_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", e AS (SELECT mack, date, "
    + ", ".join(
        f"CASE WHEN count(close) OVER (PARTITION BY mack ORDER BY date) > 0 THEN "
        f"{ema_sql_expr('close', s, 'PARTITION BY mack ORDER BY date')} END AS e{s}"
        for s in EMA_SPANS
    )
    + " FROM clean_bars) SELECT mack, date, "
    + ", ".join(f"lag(e{s}) OVER (PARTITION BY mack ORDER BY date) AS ema_{s}" for s in EMA_SPANS)
    + " FROM e"
)

MACD_FEATURES_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", e AS (SELECT mack, date, "
    + ", ".join(
        f"CASE WHEN count(close) OVER (PARTITION BY mack ORDER BY date) > 0 THEN "
        f"{ema_sql_expr('close', s, 'PARTITION BY mack ORDER BY date')} END AS e{s}"
        for s in (12, 26)
    )
    + " FROM clean_bars), "
    + "m AS (SELECT mack, date, lag(e12) OVER (PARTITION BY mack ORDER BY date) - "
    + "lag(e26) OVER (PARTITION BY mack ORDER BY date) AS macd FROM e), "
    + "s AS (SELECT mack, date, macd, CASE WHEN count(macd) OVER (PARTITION BY mack ORDER BY date) > 0 THEN "
    + ema_sql_expr("macd", 9, "PARTITION BY mack ORDER BY date")
    + " END AS s9 FROM m) "
    + "SELECT mack, date, macd, lag(s9) OVER (PARTITION BY mack ORDER BY date) AS macd_signal, "
    + "macd - lag(s9) OVER (PARTITION BY mack ORDER BY date) AS macd_hist FROM s"
)
