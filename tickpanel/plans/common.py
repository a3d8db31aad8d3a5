"""Inputs shared by the jobs: clean bars, quarters, scored headlines, evaluation rows.

Every job takes ``data_dir``, the folder holding ``<table>.parquet`` files.
The SQL fragments here restate the same inputs for DuckDB so that each job's
reference query can be written over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpanel.sources.bars import clean_bars
from tickpanel.sources.fundamentals import clean_quarters
from tickpanel.sources.news import scored_items
from tickpanel.sources.tables import read_table, sector_map

SPLIT_DATE = "2023-01-01"


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: one row per (mack, date), latest loaded_at wins."""
    return clean_bars(read_table(spark, data_dir, "bars"))


def quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quarters(read_table(spark, data_dir, "fundamentals"))


def items(spark: SparkSession, data_dir: str, keep_null_mack: bool = False) -> DataFrame:
    return scored_items(
        read_table(spark, data_dir, "news"), read_table(spark, data_dir, "headline_logits"), keep_null_mack
    )


def sectors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_map(spark, data_dir)


# DuckDB: clean bars (NaN read as NULL), with the row number of each bar in its ticker.
CLEAN_BARS_SQL = """
clean_bars AS (
  SELECT mack, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY mack, date ORDER BY loaded_at DESC) AS rn_ FROM bars)
  WHERE rn_ = 1
)"""

# DuckDB: one row per quarter (latest published_on, NULL oldest; then larger eps), NaN read as NULL.
QUARTERS_SQL = """
quarters AS (
  SELECT mack, nam, quy, last_day(make_date(nam, quy * 3, 1)) AS quarter_end,
    eps, roe, roa, pb, pe, lnst_yoy, nophaitra_vcsh, vonhoa_tts, published_on
  FROM (
    SELECT mack, nam, quy,
      CASE WHEN isnan(eps) THEN NULL ELSE eps END AS eps,
      CASE WHEN isnan(roe) THEN NULL ELSE roe END AS roe,
      CASE WHEN isnan(roa) THEN NULL ELSE roa END AS roa,
      CASE WHEN isnan(pb) THEN NULL ELSE pb END AS pb,
      CASE WHEN isnan(pe) THEN NULL ELSE pe END AS pe,
      CASE WHEN isnan(lnst_yoy) THEN NULL ELSE lnst_yoy END AS lnst_yoy,
      CASE WHEN isnan(nophaitra_vcsh) THEN NULL ELSE nophaitra_vcsh END AS nophaitra_vcsh,
      CASE WHEN isnan(vonhoa_tts) THEN NULL ELSE vonhoa_tts END AS vonhoa_tts,
      published_on,
      row_number() OVER (PARTITION BY mack, nam, quy
        ORDER BY published_on DESC NULLS LAST,
                 CASE WHEN isnan(eps) THEN NULL ELSE eps END DESC NULLS LAST) AS rn_
    FROM fundamentals WHERE quy BETWEEN 1 AND 4 AND nam IS NOT NULL)
  WHERE rn_ = 1
)"""

# DuckDB: mack -> sector for tickers with a known sector.
SECTOR_MAP_SQL = """
sector_map AS (
  SELECT t.mack, s.sector FROM tickers t JOIN sectors s ON t.sector_id = s.sector_id
)"""

# DuckDB: distinct scored headlines with a ticker.
SCORED_ITEMS_SQL = """
news_one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY fetched_at) AS rn_ FROM news) WHERE rn_ = 1
),
scored AS (
  SELECT n.news_id,
         CASE WHEN upper(trim(n.mack)) = '' THEN NULL ELSE upper(trim(n.mack)) END AS mack,
         CAST(timezone('UTC', n.date) AS DATE) AS day,
         exp(l.logit_pos::DOUBLE) / (exp(l.logit_pos::DOUBLE) + exp(l.logit_neu::DOUBLE) + exp(l.logit_neg::DOUBLE)) AS sent_pos,
         exp(l.logit_neu::DOUBLE) / (exp(l.logit_pos::DOUBLE) + exp(l.logit_neu::DOUBLE) + exp(l.logit_neg::DOUBLE)) AS sent_neu,
         exp(l.logit_neg::DOUBLE) / (exp(l.logit_pos::DOUBLE) + exp(l.logit_neu::DOUBLE) + exp(l.logit_neg::DOUBLE)) AS sent_neg
  FROM news_one n JOIN headline_logits l ON n.news_id = l.news_id
),
items AS (
  SELECT *, sent_pos - sent_neg AS sent_score,
         CASE WHEN sent_pos >= sent_neu AND sent_pos >= sent_neg THEN 1 WHEN sent_neu >= sent_neg THEN 0 ELSE -1 END
           AS sentiment_label
  FROM scored
)"""

# DuckDB: evaluation rows of the archived forecasts (clean bar on the origin, realised log return).
EVAL_ROWS_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY mack ORDER BY date) AS i FROM clean_bars),
truth AS (
  SELECT f.model, f.mack, f.date, f.horizon, f.yhat, f.prob_up,
         CASE WHEN b0.close > 0 AND b1.close > 0 THEN ln(b1.close / b0.close) END AS y
  FROM forecasts f
  JOIN numbered b0 ON b0.mack = f.mack AND b0.date = f.date
  LEFT JOIN numbered b1 ON b1.mack = f.mack AND b1.i = b0.i + f.horizon
),
ev AS (SELECT * FROM truth WHERE yhat IS NOT NULL AND prob_up IS NOT NULL AND y IS NOT NULL)"""
)
