"""Studies that join forecasts, news, fundamentals and prices: what a model earns, what news does, what the panel knew too early."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import normal_cdf, quarter_end
from tickpanel.operators import windows as W
from tickpanel.operators.metrics import regression_metrics
from tickpanel.plans.common import CLEAN_BARS_SQL, SCORED_ITEMS_SQL, SPLIT_DATE, bars, items
from tickpanel.plans.evaluation import TRADING_DAYS, with_truth
from tickpanel.plans.models import REG_LABEL, best_model
from tickpanel.plans.panel import CRITICAL, FEATURE_GROUPS, build_panel, group_rows
from tickpanel.session import ensure_checkpoint_dir, scratch_path
from tickpanel.sources.news import score_logits
from tickpanel.sources.tables import read_table

EVENT_HORIZONS = (1, 5, 10)
SCORED_NEWS = "news_id bigint, mack string, date timestamp, title string, sent_pos double, sent_neu double, sent_neg double, sent_score double, sentiment_label int"


def forecast_rae_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and relative absolute error of the archived forecasts several rows ahead, per model and horizon."""
    ev = with_truth(read_table(spark, data_dir, "horizon_forecasts"), bars(spark, data_dir))
    return regression_metrics(ev.filter("yhat is not null and y is not null"), ["model", "horizon"]).select("model", "horizon", "n", "mae", "rae")


def fundamentals_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: ticker-days whose latest ended quarter was not yet published, and by how many days at most.

    Quarters and days of a ticker are one stream in date order, as in the panel itself.
    """
    known = read_table(spark, data_dir, "fundamentals").filter("quy between 1 and 4 and nam is not null")
    known = known.groupBy("mack", quarter_end("nam", "quy").alias("date")).agg(F.min("published_on").alias("published"))
    days = read_table(spark, data_dir, "bars").select("mack", "date").distinct()
    stream = known.select("mack", "date", F.struct("published").alias("quarter")).unionByName(days, allowMissingColumns=True)
    w = Window.partitionBy("mack").orderBy("date", F.col("quarter").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    used = stream.withColumn("used", F.last("quarter", ignorenulls=True).over(w)).filter("quarter is null")
    early = F.when(F.col("date") < F.col("used.published"), F.date_diff("used.published", "date"))
    out = used.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("ticker_days"), F.count("used").alias("covered"),
        F.count(F.when(F.col("used").isNotNull() & F.col("used.published").isNull(), 1)).alias("undated"),
        F.count(early).alias("early"), F.max(early).alias("max_days_early"),
    )
    return out.select("year", "ticker_days", "covered", "undated", "early", F.try_divide("early", "covered").alias("early_share"), "max_days_early")


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return after positive, neutral and negative headlines, also against the mean of all tickers on that day.

    Headlines are counted per ticker, day and label first, so a ticker with a large share of the news stays small; each
    count then finds the ticker's first bar on or after its day.
    """
    counts = items(spark, data_dir).filter("mack is not null").groupBy("mack", F.col("day").alias("date"), "sentiment_label").agg(F.count(F.lit(1)).alias("k"))
    priced = bars(spark, data_dir).select("mack", "date", F.when(F.col("close") > 0, F.col("close")).alias("close"))
    priced = priced.withColumns({f"y{h}": W.forward_return("close", h, log=True) for h in EVENT_HORIZONS}).drop("close")
    market = priced.groupBy("date").agg(*[F.avg(f"y{h}").alias(f"m{h}") for h in EVENT_HORIZONS])
    bar = F.struct("date", *[f"y{h}" for h in EVENT_HORIZONS])
    stream = counts.unionByName(priced.select("mack", "date", bar.alias("bar")), allowMissingColumns=True)
    later = Window.partitionBy("mack").orderBy(F.desc("date"), F.col("bar").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    hit = stream.withColumn("hit", F.last("bar", ignorenulls=True).over(later)).filter("k is not null and hit is not null")
    hit = hit.select("sentiment_label", "k", "hit.*").join(market, "date")
    by_horizon = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"y{h}").alias("y"), F.col(f"m{h}").alias("m")) for h in EVENT_HORIZONS]))
    n = F.sum("k")
    return hit.select("sentiment_label", "k", by_horizon.alias("r")).select("sentiment_label", "k", "r.*").filter("y is not null").groupBy("sentiment_label", "horizon").agg(
        n.alias("items"), (F.sum(F.col("k") * F.col("y")) / n).alias("mean_return"), (F.sum(F.col("k") * (F.col("y") - F.col("m"))) / n).alias("mean_excess"),
        (F.sum(F.when(F.col("y") > 0, F.col("k")).otherwise(0)) / n).alias("up_share"),
    )


def scored_news_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored headlines as CSV with a header and read the files back.

    Every cell is quoted, so texts keep their line breaks, blanks and quotes. A null title is the empty string, an empty ticker null.
    """
    path = out_dir or scratch_path(spark, "scored_news_csv")
    news = read_table(spark, data_dir, "news").select("news_id", "mack", "date", F.coalesce("title", F.lit("")).alias("title")).dropDuplicates(["news_id"])
    scored = news.join(score_logits(read_table(spark, data_dir, "headline_logits")), "news_id")
    options = {"header": True, "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    scored.write.options(quoteAll=True, **options).csv(path)
    back = spark.read.schema(SCORED_NEWS).options(multiLine=True, enforceSchema=False, mode="FAILFAST", **options).csv(path)
    return back.withColumns({"mack": F.nullif("mack", F.lit("")), "title": F.coalesce("title", F.lit(""))})


def _best_model_rows(spark: SparkSession, data_dir: str, split_date: str) -> tuple[str, DataFrame, DataFrame]:
    """The best feature group, its complete rows before the split date, and those after it with ``yhat``; of all tickers."""
    ensure_checkpoint_dir(spark)
    panel = build_panel(spark, data_dir, drop_critical=False, mapped_only=False).checkpoint()  # the model learns from a part of it
    group, nets = best_model(spark, data_dir, split_date, panel.where(F.col("sector").isNotNull()).dropna(subset=CRITICAL))
    rows = group_rows(panel.withColumn("lagged", F.col("ret_1d")), ["mack", "date", "lagged"], REG_LABEL, {group: FEATURE_GROUPS[group]})
    before = F.col("date") < F.lit(split_date).cast("date")
    return group, rows.filter(before), nets.transform(rows.filter(~before))


def _paths(rows: DataFrame, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """For each ``{value: (total, drawdown)}`` the running sum over (date, mack) and its fall from the highest sum so far.

    Each date is summed on its own; what earlier dates carry over comes from a table of one row per date.
    """
    today = Window.partitionBy("date").orderBy("mack").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_sum_{v}": F.sum(v).over(today) for v in paths}).withColumns({f"_top_{v}": F.max(f"_sum_{v}").over(today) for v in paths})
    days = rows.groupBy("date").agg(*[F.sum(v).alias(f"_day_{v}") for v in paths], *[F.max(f"_sum_{v}").alias(f"_high_{v}") for v in paths])
    days = days.withColumns({f"_before_{v}": F.coalesce(F.sum(f"_day_{v}").over(earlier), F.lit(0.0)) for v in paths})
    days = days.select("date", *[f"_before_{v}" for v in paths], *[F.max(F.col(f"_before_{v}") + F.col(f"_high_{v}")).over(earlier).alias(f"_peak_{v}") for v in paths])
    found = {}
    for v, (total, drawdown) in paths.items():
        running = F.col(f"_before_{v}") + F.col(f"_sum_{v}")
        found |= {total: running, drawdown: F.exp(running - F.greatest(f"_peak_{v}", F.col(f"_before_{v}") + F.col(f"_top_{v}"))) - 1}
    return rows.join(days, "date").withColumns(found).drop(*[f"_{part}_{v}" for part in ("sum", "top", "before", "peak") for v in paths])


def best_model_backtest(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Long-or-flat trading on the best model's test predictions, row by row, next to buy and hold.

    A one-row summary (cumulative return, Sharpe ratio and largest drawdown of both) is written to the shared scratch folder.
    """
    group, _, test = _best_model_rows(spark, data_dir, split_date)
    rows = test.select("mack", "date", F.lit(group).alias("feature_group"), "y", "yhat", F.when(F.col("yhat") > 0, F.col("y")).otherwise(0.0).alias("strategy_return")).checkpoint()  # read twice
    path = scratch_path(spark, "best_model_backtest")
    _paths(rows, {"strategy_return": ("cum_strategy", "drawdown"), "y": ("cum_hold", "hold_drawdown")}).write.parquet(f"{path}/rows")
    out = spark.read.parquet(f"{path}/rows")
    sharpe = lambda r: F.try_divide(F.avg(r), F.stddev_pop(r)) * math.sqrt(TRADING_DAYS)
    out.agg(
        (F.exp(F.sum("strategy_return")) - 1).alias("cum_return"), sharpe("strategy_return").alias("sharpe"), F.min("drawdown").alias("max_drawdown"),
        (F.exp(F.sum("y")) - 1).alias("hold_cum_return"), sharpe("y").alias("hold_sharpe"), F.min("hold_drawdown").alias("hold_max_drawdown"),
    ).write.parquet(f"{path}/summary")
    return out.select("mack", "date", "feature_group", "y", "yhat", "strategy_return", "cum_strategy", "drawdown", "cum_hold", "hold_drawdown")


def best_model_dm_test(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Diebold-Mariano test of the best model's squared errors against no change and an AR(1) slope on the last known return."""
    _, train, test = _best_model_rows(spark, data_dir, split_date)
    slope = train.filter("lagged is not null").agg(F.covar_samp("lagged", "y") / (F.var_pop("lagged") + 1e-12)).first()[0]
    error = lambda yhat: (F.col("y") - yhat) * (F.col("y") - yhat)
    guesses = {"random_walk": F.lit(0.0), "ar1": F.lit(slope).cast("double") * F.col("lagged")}
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("benchmark"), error(yhat).alias("b")) for name, yhat in guesses.items()]))
    rows = test.filter("lagged is not null").select(error(F.col("yhat")).alias("m"), pairs.alias("p")).select("m", "p.*").withColumn("d", F.col("m") - F.col("b"))
    out = rows.groupBy("benchmark").agg(F.count(F.lit(1)).alias("n"), F.avg("m").alias("mse_model"), F.avg("b").alias("mse_benchmark"), F.stddev_samp("d").alias("sd_diff"), F.avg("d").alias("mean_diff"))
    out = out.withColumn("dm", F.when((F.col("n") >= 2) & (F.col("sd_diff") > 0), F.col("mean_diff") / (F.col("sd_diff") / F.sqrt("n"))))
    return out.select("benchmark", "n", "mse_model", "mse_benchmark", "sd_diff", "dm", (2.0 * (1.0 - normal_cdf(F.abs("dm")))).alias("p_value"))


SENTIMENT_EVENT_STUDY_SQL = (
    "WITH " + CLEAN_BARS_SQL + "," + SCORED_ITEMS_SQL + """,
p AS (SELECT mack, date, CASE WHEN close > 0 THEN close END AS c, row_number() OVER (PARTITION BY mack ORDER BY date) AS i FROM clean_bars),
r AS (SELECT a.mack, a.date, h.h, ln(b.c / a.c) AS y FROM p a CROSS JOIN (VALUES (1), (5), (10)) h(h) JOIN p b ON b.mack = a.mack AND b.i = a.i + h.h),
m AS (SELECT date, h, avg(y) AS m FROM r GROUP BY ALL),
e AS (SELECT sentiment_label, mack, (SELECT min(date) FROM p WHERE p.mack = items.mack AND p.date >= items.day) AS date FROM items WHERE mack IS NOT NULL)
SELECT sentiment_label, r.h AS horizon, count(*) AS items, avg(y) AS mean_return, avg(y - m) AS mean_excess, avg((y > 0)::INT) AS up_share
FROM e JOIN r USING (mack, date) JOIN m USING (date, h) WHERE y IS NOT NULL GROUP BY ALL"""
)

FUNDAMENTALS_LOOKAHEAD_AUDIT_SQL = """
WITH q AS (SELECT mack, last_day(make_date(nam, quy * 3, 1)) AS ended, min(published_on) AS published FROM fundamentals WHERE quy BETWEEN 1 AND 4 GROUP BY ALL),
d AS (SELECT b.mack, b.date, q.ended, q.published FROM (SELECT DISTINCT mack, date FROM bars) b ASOF LEFT JOIN q ON q.mack = b.mack AND q.ended <= b.date)
SELECT year(date)::INT AS year, count(*) AS ticker_days, count(ended) AS covered, count(*) FILTER (ended IS NOT NULL AND published IS NULL) AS undated,
  count(*) FILTER (date < published) AS early, CASE WHEN count(ended) > 0 THEN count(*) FILTER (date < published) / count(ended) END AS early_share,
  (max(published - date) FILTER (date < published))::INT AS max_days_early
FROM d GROUP BY ALL"""

FORECAST_RAE_BY_HORIZON_SQL = (
    "WITH " + CLEAN_BARS_SQL + """,
p AS (SELECT mack, date, close, row_number() OVER (PARTITION BY mack ORDER BY date) AS i FROM clean_bars),
e AS (SELECT f.model, f.horizon, f.yhat, ln(b.close / a.close) AS y FROM horizon_forecasts f JOIN p a USING (mack, date) JOIN p b ON b.mack = a.mack AND b.i = a.i + f.horizon
      WHERE f.yhat IS NOT NULL AND NOT isnan(f.yhat) AND a.close > 0 AND b.close > 0),
m AS (SELECT *, avg(y) OVER (PARTITION BY model, horizon) AS m FROM e)
SELECT model, horizon, count(*) AS n, avg(abs(y - yhat)) AS mae, sum(abs(y - yhat)) / nullif(sum(abs(y - m)), 0) AS rae FROM m GROUP BY ALL"""
)
