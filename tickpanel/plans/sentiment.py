"""Headline scores and their daily, sector and label aggregates.

The hot ticker (named by a large share of all items) is never a grouping key
on its own: every aggregate groups by (mack, day) or by a small dimension and
is partially aggregated map side, so no task receives a hot ticker's raw rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.functions.exprs import utc_date
from tickpanel.operators import windows as W
from tickpanel.plans.common import CLEAN_BARS_SQL, SCORED_ITEMS_SQL, SECTOR_MAP_SQL, bars, items, sectors_of
from tickpanel.session import ensure_checkpoint_dir, scratch_path
from tickpanel.sources import news as N
from tickpanel.sources.tables import read_table

SENT_COLS = ["sent_pos", "sent_neu", "sent_neg", "sent_score"]
FILL_ROWS = 7
# What a day without news in reach counts as: a third for each column of the positive and negative share, 0 for the others.
NEUTRAL = {
    "sent_pos_mean": 0.33, "sent_pos_std": 0.33, "sent_pos_max": 0.33,
    "sent_neg_mean": 0.33, "sent_neg_std": 0.33, "sent_neg_max": 0.33,
    "sent_neu_mean": 0.0,
    "sent_score_mean": 0.0, "sent_score_std": 0.0, "sent_score_min": 0.0, "sent_score_max": 0.0,
}
ON_BARS = ["sent_pos_mean", "sent_pos_std", "sent_neu_mean", "sent_score_mean", "sent_score_std"]


def headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, score and label for every headline with logits."""
    ids = read_table(spark, data_dir, "news").select("news_id").distinct()
    logits = read_table(spark, data_dir, "headline_logits").join(ids, "news_id", "left_semi")
    return N.score_logits(logits)


def daily_stats(scored: DataFrame) -> DataFrame:
    return scored.groupBy("mack", "day").agg(
        F.avg("sent_pos").alias("sent_pos_mean"),
        F.stddev_samp("sent_pos").alias("sent_pos_std"),
        F.max("sent_pos").alias("sent_pos_max"),
        F.avg("sent_neu").alias("sent_neu_mean"),
        F.avg("sent_neg").alias("sent_neg_mean"),
        F.stddev_samp("sent_neg").alias("sent_neg_std"),
        F.max("sent_neg").alias("sent_neg_max"),
        F.avg("sent_score").alias("sent_score_mean"),
        F.stddev_samp("sent_score").alias("sent_score_std"),
        F.min("sent_score").alias("sent_score_min"),
        F.max("sent_score").alias("sent_score_max"),
        F.count(F.lit(1)).cast("bigint").alias("news_count"),
    )


def daily_sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, news day): means, sample deviations and extremes of the scores, and the item count."""
    return daily_stats(items(spark, data_dir))


def daily_sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(spark, data_dir).groupBy("mack", "day").agg(
        *[F.avg(c).alias(c) for c in SENT_COLS], F.count(F.lit(1)).cast("bigint").alias("news_count")
    )


def attach_sentiment(clean: DataFrame, daily: DataFrame, fill_rows: int = FILL_ROWS) -> DataFrame:
    """Daily sentiment on trading days: exact-day join, forward fill up to ``fill_rows`` rows, then neutral constants.

    The daily table is joined on (mack, date); the fill is a window on the
    bar partitioning by mack.  news_count is never carried.
    """
    d = daily.select(
        "mack", F.col("day").alias("date"),
        "sent_pos_mean", "sent_pos_std", "sent_neu_mean", "sent_score_mean", "sent_score_std", "news_count",
    )
    j = clean.select("mack", "date").join(d, ["mack", "date"], "left")
    filled = {c: W.forward_fill(c, fill_rows) for c in ON_BARS}
    j = j.withColumns(filled)
    return j.select(
        "mack", "date",
        *[F.coalesce(F.col(c), F.lit(NEUTRAL[c])).alias(c) for c in ON_BARS],
        F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
    )


def sentiment_on_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_sentiment(bars(spark, data_dir), daily_stats(items(spark, data_dir)))


def sector_sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score, items and distinct tickers per sector.

    Items are first reduced to one row per ticker (a partial aggregate), so
    the sector join and group see one row per ticker, not per headline.
    """
    per_ticker = items(spark, data_dir).groupBy("mack").agg(
        F.sum("sent_score").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    j = per_ticker.join(sectors_of(spark, data_dir), "mack")
    return j.groupBy("sector").agg(
        (F.sum("_s") / F.sum("_n")).alias("mean_score"),
        F.sum("_n").cast("bigint").alias("items"),
        F.count(F.lit(1)).cast("bigint").alias("tickers"),
    )


def sentiment_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each label over all scored items (items without a ticker included)."""
    s = items(spark, data_dir, keep_null_mack=True)
    per = s.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.avg("sent_score").alias("mean_score"),
        F.stddev_samp("sent_score").alias("std_score"),
    )
    total = per.agg(F.sum("items").alias("_t"))
    return per.crossJoin(total).select(
        "sentiment_label", "items", (F.col("items") / F.col("_t")).alias("share"), "mean_score", "std_score"
    )


def news_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items by source and year with the year share and counts of missing titles / tickers and late fetches."""
    n = N.distinct_items(read_table(spark, data_dir, "news"))
    title = F.regexp_replace(F.coalesce("title", F.lit("")), r"^\s+|\s+$", "")
    late = F.unix_micros("fetched_at") - F.unix_micros("date") > F.lit(86_400_000_000)
    per = n.groupBy("source", F.year(utc_date("date")).alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum(F.when(title == "", 1).otherwise(0)).cast("bigint").alias("no_title"),
        F.sum(F.when(N.normalise_ticker("mack").isNull(), 1).otherwise(0)).cast("bigint").alias("no_ticker"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
    )
    years = per.groupBy("year").agg(F.sum("items").alias("_y"))
    return per.join(F.broadcast(years), "year").select(
        "source", F.col("year").cast("int").alias("year"), "items", (F.col("items") / F.col("_y")).alias("share"),
        "no_title", "no_ticker", "late",
    )


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

HEADLINE_SCORES_SQL = (
    "WITH "
    + SCORED_ITEMS_SQL
    + "\nSELECT news_id, sent_pos, sent_neu, sent_neg, sent_score, sentiment_label FROM items"
)

_DAILY = """
SELECT mack, day, avg(sent_pos) AS sent_pos_mean, stddev_samp(sent_pos) AS sent_pos_std, max(sent_pos) AS sent_pos_max,
  avg(sent_neu) AS sent_neu_mean, avg(sent_neg) AS sent_neg_mean, stddev_samp(sent_neg) AS sent_neg_std,
  max(sent_neg) AS sent_neg_max, avg(sent_score) AS sent_score_mean, stddev_samp(sent_score) AS sent_score_std,
  min(sent_score) AS sent_score_min, max(sent_score) AS sent_score_max, count(*) AS news_count
FROM items WHERE mack IS NOT NULL GROUP BY mack, day"""

DAILY_SENTIMENT_STATS_SQL = "WITH " + SCORED_ITEMS_SQL + _DAILY

DAILY_SENTIMENT_MEAN_SQL = (
    "WITH "
    + SCORED_ITEMS_SQL
    + """
SELECT mack, day, avg(sent_pos) AS sent_pos, avg(sent_neu) AS sent_neu, avg(sent_neg) AS sent_neg,
  avg(sent_score) AS sent_score, count(*) AS news_count FROM items WHERE mack IS NOT NULL GROUP BY mack, day"""
)

SENTIMENT_ON_BARS_SQL = (
    "WITH "
    + SCORED_ITEMS_SQL
    + ", daily AS ("
    + _DAILY
    + "), "
    + CLEAN_BARS_SQL
    + """,
j AS (SELECT b.mack, b.date, d.sent_pos_mean, d.sent_pos_std, d.sent_neu_mean, d.sent_score_mean, d.sent_score_std,
        d.news_count FROM clean_bars b LEFT JOIN daily d ON d.mack = b.mack AND d.day = b.date),
f AS (SELECT mack, date,
  last_value(sent_pos_mean IGNORE NULLS) OVER w AS sent_pos_mean, last_value(sent_pos_std IGNORE NULLS) OVER w AS sent_pos_std,
  last_value(sent_neu_mean IGNORE NULLS) OVER w AS sent_neu_mean,
  last_value(sent_score_mean IGNORE NULLS) OVER w AS sent_score_mean,
  last_value(sent_score_std IGNORE NULLS) OVER w AS sent_score_std, news_count
  FROM j WINDOW w AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))
SELECT mack, date, coalesce(sent_pos_mean, 0.33) AS sent_pos_mean, coalesce(sent_pos_std, 0.33) AS sent_pos_std,
  coalesce(sent_neu_mean, 0.0) AS sent_neu_mean, coalesce(sent_score_mean, 0.0) AS sent_score_mean,
  coalesce(sent_score_std, 0.0) AS sent_score_std, coalesce(news_count, 0) AS news_count FROM f"""
)

SECTOR_SENTIMENT_MEAN_SQL = (
    "WITH "
    + SCORED_ITEMS_SQL
    + ", "
    + SECTOR_MAP_SQL
    + """
SELECT sm.sector, avg(i.sent_score) AS mean_score, count(*) AS items, count(DISTINCT i.mack) AS tickers
FROM items i JOIN sector_map sm ON sm.mack = i.mack GROUP BY sm.sector"""
)

SENTIMENT_LABEL_SHARES_SQL = (
    "WITH "
    + SCORED_ITEMS_SQL
    + """
SELECT CAST(sentiment_label AS INTEGER) AS sentiment_label, count(*) AS items, count(*) / (SELECT count(*) FROM items) AS share,
  avg(sent_score) AS mean_score, stddev_samp(sent_score) AS std_score FROM items GROUP BY sentiment_label"""
)

NEWS_SOURCE_COVERAGE_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY fetched_at) AS rn_ FROM news) WHERE rn_ = 1),
p AS (SELECT source, CAST(year(timezone('UTC', date)) AS INTEGER) AS year, count(*) AS items,
        sum(CASE WHEN title IS NULL OR regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '' THEN 1 ELSE 0 END) AS no_title,
        sum(CASE WHEN mack IS NULL OR trim(mack) = '' THEN 1 ELSE 0 END) AS no_ticker,
        sum(CASE WHEN fetched_at - date > INTERVAL 1 DAY THEN 1 ELSE 0 END) AS late
      FROM n GROUP BY source, year)
SELECT source, year, items, items / sum(items) OVER (PARTITION BY year) AS share, no_title, no_ticker, late FROM p"""


INCREMENTAL_COLUMNS = [
    "news_id", "mack", "news_day", "sent_pos", "sent_neu", "sent_neg", "sent_score", "sentiment_label",
]


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_scores(spark: SparkSession, news: DataFrame, logits: DataFrame, table_dir: str) -> int:
    """Append scores for headlines not yet in the scored table at ``table_dir``; return the rows appended.

    Unscored ids are found by an anti-join of the distinct headlines having
    logits against the news_id column of the table.  A run with nothing new
    writes nothing, so reruns are free and the table holds each news_id once.
    """
    ensure_checkpoint_dir(spark)
    items = N.distinct_items(news, ["news_id", "mack", "date"]).select(
        "news_id", N.normalise_ticker("mack").alias("mack"), utc_date("date").alias("news_day")
    )
    new = items.join(N.score_logits(logits), "news_id", "inner")
    done = _read_if_exists(spark, table_dir)
    if done is not None:
        new = new.join(done.select("news_id"), "news_id", "left_anti")
    new = new.select(*INCREMENTAL_COLUMNS).checkpoint(eager=True)
    n = new.count()
    if n:
        new.write.mode("append").parquet(table_dir)
    return n


def headline_scores_incremental(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the scored-news table at ``table_dir`` up to date with the input and return it.

    Default table: a fresh folder under the checkpoint root.  Calling it again
    on the same folder appends only headlines that arrived since.
    """
    ensure_checkpoint_dir(spark)
    table_dir = table_dir or scratch_path(spark, "scored_news")
    append_new_scores(
        spark, read_table(spark, data_dir, "news"), read_table(spark, data_dir, "headline_logits"), table_dir
    )
    return spark.read.parquet(table_dir)
