"""Regression and classification targets over clean bars.

Targets are computed on the full ordered panel of each ticker first and rows
are dropped afterwards, so "the next row" is always the next trading row of
the same ticker, never the next surviving row after a filter.  Panel-wide
quantile cut points come from :func:`exact_quantiles` (distributed) and are
applied as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.functions.exprs import three_class
from tickpanel.operators import windows as W
from tickpanel.operators.quantiles import exact_quantiles
from tickpanel.plans.common import CLEAN_BARS_SQL, bars

HORIZONS = (1, 5, 10)


def add_forward_returns(df: DataFrame, horizons=HORIZONS, log: bool = True) -> DataFrame:
    cols = {f"fwd_ret_{h}": W.forward_return("close", h) for h in horizons}
    if log:
        cols.update({f"fwd_logret_{h}": W.forward_return("close", h, log=True) for h in horizons})
    return df.withColumns(cols)


def future_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward simple and log returns over 1, 5 and 10 rows."""
    df = add_forward_returns(bars(spark, data_dir))
    return df.select(
        "mack", "date", *[f"fwd_ret_{h}" for h in HORIZONS], *[f"fwd_logret_{h}" for h in HORIZONS]
    )


def next_close_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-mode target: the next row's close; rows without one (or without a close) dropped."""
    df = bars(spark, data_dir).withColumn("target_price", F.lead("close", 1).over(W.ordered()))
    return df.filter(F.col("close").isNotNull() & F.col("target_price").isNotNull()).select(
        "mack", "date", "close", "target_price"
    )


def direction_target(spark: SparkSession, data_dir: str, band: float = 1e-6) -> DataFrame:
    """-1 / 0 / 1 from the next-row simple return with a flat band; rows without a next value dropped."""
    df = bars(spark, data_dir).withColumn("fwd_ret_1", W.forward_return("close", 1))
    return df.filter(F.col("fwd_ret_1").isNotNull()).select(
        "mack", "date", "fwd_ret_1", three_class("fwd_ret_1", band).alias("direction")
    )


def binary_target(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """1 if the 5-row forward return exceeds ``threshold``, else 0."""
    df = bars(spark, data_dir).withColumn("fwd_ret_5", W.forward_return("close", 5))
    return df.filter(F.col("fwd_ret_5").isNotNull()).select(
        "mack", "date", "fwd_ret_5", F.when(F.col("fwd_ret_5") > threshold, 1).otherwise(0).alias("target")
    )


def fixed_pct_target(spark: SparkSession, data_dir: str, band: float = 0.01) -> DataFrame:
    """1 above +band, 0 below -band on the 5-row forward return; the band itself is dropped."""
    df = bars(spark, data_dir).withColumn("fwd_ret_5", W.forward_return("close", 5))
    f = F.col("fwd_ret_5")
    return df.filter((f > band) | (f < -band)).select(
        "mack", "date", "fwd_ret_5", F.when(f > band, 1).otherwise(0).alias("target")
    )


def deadzone_target(spark: SparkSession, data_dir: str, band: float = 0.005) -> DataFrame:
    """Next-row label with a dead zone: 1 above +band, 0 below -band (strict), the rest dropped."""
    df = bars(spark, data_dir).withColumn("fwd_ret_1", W.forward_return("close", 1))
    f = F.col("fwd_ret_1")
    return df.filter((f > band) | (f < -band)).select(
        "mack", "date", "fwd_ret_1", F.when(f > band, 1).otherwise(0).alias("target")
    )


def updown_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 if the next row's close is higher than today's, else 0; rows without both closes dropped."""
    df = bars(spark, data_dir).withColumn("next_close", F.lead("close", 1).over(W.ordered()))
    return df.filter(F.col("close").isNotNull() & F.col("next_close").isNotNull()).select(
        "mack", "date", "next_close", F.when(F.col("next_close") > F.col("close"), 1).otherwise(0).alias("target")
    )


def _fwd5(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(spark, data_dir).withColumn("fwd_ret_5", W.forward_return("close", 5)).filter(
        F.col("fwd_ret_5").isNotNull()
    )


def _panel_cuts(df: DataFrame, qs: list[float]) -> list[float]:
    rows = exact_quantiles(df, "fwd_ret_5", qs).collect()
    by_q = {r["q"]: r["value"] for r in rows}
    return [F.lit(by_q.get(float(q))).cast("double") for q in qs]


def quantile_target(spark: SparkSession, data_dir: str, low: float = 0.3, high: float = 0.7) -> DataFrame:
    """1 at or above the panel's 70% quantile of the 5-row return, 0 at or below its 30%; middle dropped."""
    df = _fwd5(spark, data_dir)
    q_lo, q_hi = _panel_cuts(df, [low, high])
    f = F.col("fwd_ret_5")
    return df.filter((f >= q_hi) | (f <= q_lo)).select(
        "mack",
        "date",
        "fwd_ret_5",
        F.when(f >= q_hi, 1).otherwise(0).alias("target"),
        q_lo.alias("q30"),
        q_hi.alias("q70"),
    )


def tails_target(spark: SparkSession, data_dir: str, low: float = 0.4, high: float = 0.6) -> DataFrame:
    """Only the tails of the 5-row return (<= 40% or >= 60% quantile), labelled by sign."""
    df = _fwd5(spark, data_dir)
    q_lo, q_hi = _panel_cuts(df, [low, high])
    f = F.col("fwd_ret_5")
    return df.filter((f <= q_lo) | (f >= q_hi)).select(
        "mack", "date", "fwd_ret_5", F.when(f > 0, 1).otherwise(0).alias("target")
    )


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

_FWD = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
fw AS (
  SELECT mack, date, close,
    lead(close, 1) OVER w AS c1, lead(close, 5) OVER w AS c5, lead(close, 10) OVER w AS c10
  FROM clean_bars WINDOW w AS (PARTITION BY mack ORDER BY date)),
f AS (SELECT *, c1 / close - 1 AS fwd_ret_1, c5 / close - 1 AS fwd_ret_5, c10 / close - 1 AS fwd_ret_10 FROM fw)
"""
)

FUTURE_RETURNS_SQL = (
    _FWD
    + """SELECT mack, date, fwd_ret_1, fwd_ret_5, fwd_ret_10,
  ln(c1 / close) AS fwd_logret_1, ln(c5 / close) AS fwd_logret_5, ln(c10 / close) AS fwd_logret_10 FROM f"""
)

NEXT_CLOSE_TARGET_SQL = _FWD + "SELECT mack, date, close, c1 AS target_price FROM f WHERE close IS NOT NULL AND c1 IS NOT NULL"

DIRECTION_TARGET_SQL = (
    _FWD
    + """SELECT mack, date, fwd_ret_1,
  CAST(CASE WHEN fwd_ret_1 > 0.000001 THEN 1 WHEN fwd_ret_1 < -0.000001 THEN -1 ELSE 0 END AS INTEGER) AS direction
FROM f WHERE fwd_ret_1 IS NOT NULL"""
)

BINARY_TARGET_SQL = (
    _FWD
    + "SELECT mack, date, fwd_ret_5, CAST(CASE WHEN fwd_ret_5 > 0.01 THEN 1 ELSE 0 END AS INTEGER) AS target "
    + "FROM f WHERE fwd_ret_5 IS NOT NULL"
)

FIXED_PCT_TARGET_SQL = (
    _FWD
    + "SELECT mack, date, fwd_ret_5, CAST(CASE WHEN fwd_ret_5 > 0.01 THEN 1 ELSE 0 END AS INTEGER) AS target "
    + "FROM f WHERE fwd_ret_5 > 0.01 OR fwd_ret_5 < -0.01"
)

DEADZONE_TARGET_SQL = (
    _FWD
    + "SELECT mack, date, fwd_ret_1, CAST(CASE WHEN fwd_ret_1 > 0.005 THEN 1 ELSE 0 END AS INTEGER) AS target "
    + "FROM f WHERE fwd_ret_1 > 0.005 OR fwd_ret_1 < -0.005"
)

UPDOWN_TARGET_SQL = (
    _FWD
    + "SELECT mack, date, c1 AS next_close, CAST(CASE WHEN c1 > close THEN 1 ELSE 0 END AS INTEGER) AS target "
    + "FROM f WHERE close IS NOT NULL AND c1 IS NOT NULL"
)

QUANTILE_TARGET_SQL = (
    _FWD
    + """, qq AS (SELECT quantile_cont(fwd_ret_5, 0.3) AS q30, quantile_cont(fwd_ret_5, 0.7) AS q70 FROM f)
SELECT mack, date, fwd_ret_5, CAST(CASE WHEN fwd_ret_5 >= q70 THEN 1 ELSE 0 END AS INTEGER) AS target, q30, q70
FROM f, qq WHERE fwd_ret_5 >= q70 OR fwd_ret_5 <= q30"""
)

TAILS_TARGET_SQL = (
    _FWD
    + """, qq AS (SELECT quantile_cont(fwd_ret_5, 0.4) AS q40, quantile_cont(fwd_ret_5, 0.6) AS q60 FROM f)
SELECT mack, date, fwd_ret_5, CAST(CASE WHEN fwd_ret_5 > 0 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM f, qq WHERE fwd_ret_5 <= q40 OR fwd_ret_5 >= q60"""
)
