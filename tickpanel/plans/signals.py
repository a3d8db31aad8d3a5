"""Further panel signals and forecast reports: sentiment momentum, ATR / ADX, decile portfolios.

All are window or grouped jobs on the existing partitionings: per-ticker
windows on ``mack`` (rows bounded by the calendar), per-day cross sections on
(model, date) (rows bounded by the ticker universe), and sector-day means
that are partially aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import safe_div
from tickpanel.operators import windows as W
from tickpanel.plans.common import CLEAN_BARS_SQL, EVAL_ROWS_SQL, bars
from tickpanel.plans.evaluation import eval_rows
from tickpanel.plans.indicators import ema_sql_expr
from tickpanel.plans.panel import CRITICAL, build_panel

SENTIMENT_LAGS = (1, 3, 5)
SENTIMENT_MEANS = (5, 20)
WILDER = 14
DECILES = 10


def sentiment_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: lagged and rolling means of the daily sentiment score, the sector's same-day
    mean score, and the ticker-by-sector interaction.

    Lags and means use rows up to yesterday (leak-free).  The sector-day mean
    is a group-by on (sector, date) - partial aggregation map side - joined
    back on (sector, date), one row per sector and day.
    """
    p = build_panel(spark, data_dir, drop_critical=False).select("mack", "date", "sector", "sent_score_mean", "news_count", *CRITICAL)
    s = F.col("sent_score_mean")
    cols = {f"sent_score_lag_{k}": F.lag(s, k).over(W.ordered()) for k in SENTIMENT_LAGS}
    cols |= {f"sent_score_ma_{n}": W.sma("sent_score_mean", n, lag=1) for n in SENTIMENT_MEANS}
    cols["news_count_ma_5"] = W.sma("news_count", 5, lag=1)
    p = p.withColumns(cols).dropna(subset=CRITICAL)  # after the windows, which run over all trading rows
    sector_day = p.groupBy("sector", "date").agg(
        F.avg("sent_score_mean").alias("sector_sent_mean"), F.count(F.lit(1)).cast("bigint").alias("sector_tickers")
    )
    p = p.join(sector_day, ["sector", "date"], "left")
    return p.withColumn("sent_x_sector", F.col("sent_score_mean") * F.col("sector_sent_mean")).select(
        "mack", "date", "sector", "sent_score_mean", *cols, "sector_sent_mean", "sector_tickers", "sent_x_sector"
    )


def atr_adx(spark: SparkSession, data_dir: str, n: int = WILDER) -> DataFrame:
    """Average true range and average directional index (Wilder smoothing over ``n`` rows), known before each day.

    True range = max(high - low, |high - previous close|, |low - previous
    close|); directional moves from the change of highs and lows.  Wilder's
    smoothing is the recursive EMA with weight 1/n (span 2n - 1), seeded by
    the first value; every output is taken one row earlier, so a day's value
    uses only earlier bars.
    """
    w = W.ordered()
    b = bars(spark, data_dir).select("mack", "date", "high", "low", "close")
    pc = F.lag("close", 1).over(w)
    up = F.col("high") - F.lag("high", 1).over(w)
    down = F.lag("low", 1).over(w) - F.col("low")
    b = b.withColumns(
        {
            "_tr": F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)),
            "_pdm": F.when((up > down) & (up > 0), up).when(up.isNotNull() & down.isNotNull(), F.lit(0.0)),
            "_mdm": F.when((down > up) & (down > 0), down).when(up.isNotNull() & down.isNotNull(), F.lit(0.0)),
        }
    )
    # greatest() skips nulls: a true range needs all three inputs
    b = b.withColumn("_tr", F.when(F.col("high").isNotNull() & F.col("low").isNotNull() & pc.isNotNull(), F.col("_tr")))
    span = 2 * n - 1
    b = W.add_ema(b, "_tr", {"_atr": span}, lag=0)
    b = W.add_ema(b, "_pdm", {"_spdm": span}, lag=0)
    b = W.add_ema(b, "_mdm", {"_smdm": span}, lag=0)
    pdi = 100.0 * safe_div(F.col("_spdm"), F.col("_atr"))
    mdi = 100.0 * safe_div(F.col("_smdm"), F.col("_atr"))
    b = b.withColumns({"_pdi": pdi, "_mdi": mdi})
    b = b.withColumn("_dx", 100.0 * safe_div(F.abs(F.col("_pdi") - F.col("_mdi")), F.col("_pdi") + F.col("_mdi")))
    b = W.add_ema(b, "_dx", {"_adx": span}, lag=0)
    return b.select(
        "mack", "date",
        F.lag("_atr", 1).over(w).alias(f"atr_{n}"),
        F.lag("_pdi", 1).over(w).alias(f"plus_di_{n}"),
        F.lag("_mdi", 1).over(w).alias(f"minus_di_{n}"),
        F.lag("_adx", 1).over(w).alias(f"adx_{n}"),
    )


def decile_returns(spark: SparkSession, data_dir: str, deciles: int = DECILES) -> DataFrame:
    """Mean realised log return of each model's forecast deciles, and the top-minus-bottom spread.

    Every day, the tickers a model forecasts are ranked by predicted return
    into ``deciles`` groups (a window over the day's cross-section of one
    model); the realised returns are averaged per day and decile, then over
    days.  One row per (model, decile) plus a decile 0 row holding the mean
    daily spread of the top over the bottom decile.
    """
    ev = eval_rows(spark, data_dir).select("model", "date", "mack", "yhat", "y")
    cross = Window.partitionBy("model", "date").orderBy("yhat", "mack")
    ev = ev.withColumn("decile", F.ntile(deciles).over(cross))
    daily = ev.groupBy("model", "date", "decile").agg(F.avg("y").alias("r"), F.count(F.lit(1)).alias("n"))
    per = daily.groupBy("model", "decile").agg(
        F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("std_return"),
        F.count(F.lit(1)).cast("bigint").alias("days"), F.sum("n").cast("bigint").alias("rows"),
    )
    spread_day = daily.groupBy("model", "date").agg(
        (F.max(F.when(F.col("decile") == deciles, F.col("r"))) - F.max(F.when(F.col("decile") == 1, F.col("r"))))
        .alias("s")
    ).filter(F.col("s").isNotNull())
    spread = spread_day.groupBy("model").agg(
        F.lit(0).alias("decile"), F.avg("s").alias("mean_return"), F.stddev_samp("s").alias("std_return"),
        F.count(F.lit(1)).cast("bigint").alias("days"), F.lit(None).cast("bigint").alias("rows"),
    )
    return per.unionByName(spread).withColumn("decile", F.col("decile").cast("int"))


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

def _atr_adx_sql(n: int = WILDER) -> str:
    span = 2 * n - 1
    w = "PARTITION BY mack ORDER BY date"

    def ema(col: str) -> str:
        return f"CASE WHEN count({col}) OVER ({w}) > 0 THEN {ema_sql_expr(col, span, w)} END"

    return (
        "WITH " + CLEAN_BARS_SQL + f""",
b AS (
  SELECT mack, date, high, low, close, lag(close) OVER ({w}) AS pc,
         high - lag(high) OVER ({w}) AS up, lag(low) OVER ({w}) - low AS dn
  FROM clean_bars),
t AS (
  SELECT mack, date,
    CASE WHEN high IS NOT NULL AND low IS NOT NULL AND pc IS NOT NULL
         THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
    CASE WHEN up > dn AND up > 0 THEN up WHEN up IS NOT NULL AND dn IS NOT NULL THEN 0.0 END AS pdm,
    CASE WHEN dn > up AND dn > 0 THEN dn WHEN up IS NOT NULL AND dn IS NOT NULL THEN 0.0 END AS mdm
  FROM b),
s AS (SELECT mack, date, {ema('tr')} AS atr, {ema('pdm')} AS spdm, {ema('mdm')} AS smdm FROM t),
d AS (SELECT *, 100.0 * spdm / NULLIF(atr, 0) AS pdi, 100.0 * smdm / NULLIF(atr, 0) AS mdi FROM s),
x AS (SELECT *, 100.0 * abs(pdi - mdi) / NULLIF(pdi + mdi, 0) AS dx FROM d),
y AS (SELECT *, {ema('dx')} AS adx FROM x)
SELECT mack, date, lag(atr) OVER ({w}) AS atr_{n}, lag(pdi) OVER ({w}) AS plus_di_{n},
       lag(mdi) OVER ({w}) AS minus_di_{n}, lag(adx) OVER ({w}) AS adx_{n}
FROM y"""
    )


ATR_ADX_SQL = _atr_adx_sql()

DECILE_RETURNS_SQL = EVAL_ROWS_SQL + f""",
dec AS (SELECT model, date, y, ntile({DECILES}) OVER (PARTITION BY model, date ORDER BY yhat, mack) AS decile FROM ev),
daily AS (SELECT model, date, decile, avg(y) AS r, count(*) AS n FROM dec GROUP BY model, date, decile),
per AS (
  SELECT model, decile, avg(r) AS mean_return, stddev_samp(r) AS std_return, count(*) AS days, sum(n) AS rows
  FROM daily GROUP BY model, decile),
sp AS (
  SELECT model, date, max(CASE WHEN decile = {DECILES} THEN r END) - max(CASE WHEN decile = 1 THEN r END) AS s
  FROM daily GROUP BY model, date)
SELECT model, decile, mean_return, std_return, days, CAST(rows AS BIGINT) AS rows FROM per
UNION ALL
SELECT model, 0, avg(s), stddev_samp(s), count(*), NULL FROM sp WHERE s IS NOT NULL GROUP BY model"""
