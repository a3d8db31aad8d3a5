"""Ingest and data-quality jobs: clean tables with quarantines, profiles and row accounting.

The ingest jobs write their tables under a folder given by the caller, or by
default under a fresh folder of the shared checkpoint root
(``spark.checkpoint.dir``), and return the written table read back, so a
rerun reads exactly what a consumer would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.operators import windows as W
from tickpanel.plans.common import CLEAN_BARS_SQL, QUARTERS_SQL, SECTOR_MAP_SQL, bars, sectors_of
from tickpanel.session import scratch_path
from tickpanel.sources import bars as B
from tickpanel.sources import fundamentals as FU
from tickpanel.sources import news as N
from tickpanel.sources.schemas import MEASURES, REQUIRED, SCHEMAS
from tickpanel.sources.tables import read_raw, read_table, trim_columns

NEWS_OUT = ["news_id", "mack", "date", "news_day", "text", "source", "fetched_at"]


def bars_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bar table (latest correction per key, versions counted), written by year, plus a quarantine."""
    out_dir = out_dir or scratch_path(spark, "bars_ingest")
    paths = B.ingest_bars(read_table(spark, data_dir, "bars"), out_dir)
    return B.read_clean(spark, paths["clean"])


def bars_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.quality_profile(read_table(spark, data_dir, "bars"))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_keys(read_table(spark, data_dir, "bars"))


def fundamentals_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean quarterly table (latest restatement per quarter), written by year, plus a quarantine."""
    out_dir = out_dir or scratch_path(spark, "fundamentals_ingest")
    paths = FU.ingest_fundamentals(read_table(spark, data_dir, "fundamentals"), out_dir)
    return spark.read.parquet(paths["clean"]).select(
        *FU.QUARTER_KEY, "quarter_end", *MEASURES, "published_on", "restated"
    )


def news_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean news table (one row per id, normalised ticker, prepared text), items without ticker quarantined."""
    out_dir = out_dir or scratch_path(spark, "news_ingest")
    paths = N.ingest_news(read_table(spark, data_dir, "news"), out_dir)
    return spark.read.parquet(paths["clean"]).select(*NEWS_OUT)


def news_text_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    news = N.distinct_items(read_table(spark, data_dir, "news"), ["news_id", "title"])
    t = N.prep_text("title")
    return news.select("news_id", t.alias("text"), (t == "").alias("is_empty"))


def unmapped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with bars but no sector, with the reason and their distinct bar days."""
    days = read_table(spark, data_dir, "bars").groupBy("mack").agg(
        F.countDistinct("date").cast("bigint").alias("bar_days")
    )
    tickers = read_table(spark, data_dir, "tickers").select("mack", "sector_id", F.lit(True).alias("_listed"))
    sectors = read_table(spark, data_dir, "sectors").select("sector_id", F.lit(True).alias("_known"))
    j = days.join(tickers, "mack", "left").join(F.broadcast(sectors), "sector_id", "left")
    reason = (
        F.when(F.col("_listed").isNull(), "not_listed")
        .when(F.col("sector_id").isNull(), "no_sector")
        .when(F.col("_known").isNull(), "unknown_sector")
    )
    return j.select("mack", reason.alias("reason"), "bar_days").filter(F.col("reason").isNotNull())


def schema_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """One row per required column: present and readable as the declared type.

    Only file footers are read.  With ``fail`` the job raises when a required
    column is missing, so nothing downstream runs on a broken input.
    """
    from pyspark.sql import types as T

    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

    def readable(got, want) -> bool:
        if isinstance(want, (T.DoubleType, T.FloatType)):
            return isinstance(got, numeric)
        if isinstance(want, (T.IntegerType, T.LongType)):
            return isinstance(got, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        if isinstance(want, T.TimestampType):
            return isinstance(got, (T.TimestampType, T.TimestampNTZType))
        if isinstance(want, T.DateType):
            return isinstance(got, (T.DateType, T.TimestampType, T.TimestampNTZType))
        return type(got) is type(want)

    rows, missing = [], []
    for table, cols in REQUIRED.items():
        fields = {f.name: f.dataType for f in trim_columns(read_raw(spark, data_dir, table)).schema.fields}
        for c in cols:
            present = c in fields
            rows.append((table, c, present, present and readable(fields[c], SCHEMAS[table][c].dataType)))
            if not present:
                missing.append(f"{table}.{c}")
    if fail and missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, type_ok boolean")


def panel_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: raw rows, clean rows, rows with a close, rows with all critical features, sector mapped."""
    raw = read_table(spark, data_dir, "bars").groupBy("mack").agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    b = W.add_rsi(bars(spark, data_dir), "close", 14, lag=1).withColumn("_sma20", W.sma("close", 20, 1))
    ok = F.col("close").isNotNull() & F.col("_sma20").isNotNull() & F.col("rsi").isNotNull()
    clean = b.groupBy("mack").agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.count("close").cast("bigint").alias("with_close"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("critical_ok"),
    )
    mapped = sectors_of(spark, data_dir).select("mack", F.lit(True).alias("_m"))
    return raw.join(clean, "mack").join(mapped, "mack", "left").select(
        "mack", "raw_rows", "clean_rows", "with_close", "critical_ok",
        F.coalesce("_m", F.lit(False)).alias("mapped"),
    )


def sector_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector (NULL for unmapped tickers): tickers, clean rows, date range, rows from 2023 on."""
    b = bars(spark, data_dir).join(sectors_of(spark, data_dir), "mack", "left")
    return b.groupBy("sector").agg(
        F.countDistinct("mack").cast("bigint").alias("tickers"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(F.when(F.col("date") >= F.lit("2023-01-01").cast("date"), 1).otherwise(0)).cast("bigint").alias("rows_2023_on"),
    )


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

BARS_INGEST_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """, v AS (SELECT mack, date, count(DISTINCT loaded_at) AS versions FROM bars GROUP BY mack, date)
SELECT c.mack, c.date, c.open, c.high, c.low, c.close, c.volume, c.loaded_at, v.versions
FROM clean_bars c JOIN v USING (mack, date)"""
)

BARS_QUALITY_PROFILE_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
r AS (SELECT mack, count(*) AS raw_rows, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
        sum(CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) > date + 1 THEN 1 ELSE 0 END) AS late_rows
      FROM bars GROUP BY mack),
d AS (SELECT mack, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bars) GROUP BY mack),
k AS (SELECT mack, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS corrected_days
      FROM (SELECT mack, date, count(*) AS n FROM (SELECT DISTINCT * FROM bars) GROUP BY mack, date) GROUP BY mack),
c AS (SELECT mack, sum(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS null_close,
        sum(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) AS null_volume,
        sum(CASE WHEN volume = 0 THEN 1 ELSE 0 END) AS zero_volume FROM clean_bars GROUP BY mack)
SELECT mack, raw_rows, raw_rows - distinct_rows AS repeated_rows, days, corrected_days, null_close, null_volume,
  zero_volume, late_rows, first_date, last_date
FROM r JOIN d USING (mack) JOIN k USING (mack) JOIN c USING (mack)"""
)

DUPLICATE_BAR_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bars)
SELECT mack, date, count(*) AS versions, arg_min(close, loaded_at) AS first_close, arg_max(close, loaded_at) AS last_close,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM d GROUP BY mack, date HAVING count(*) >= 2"""

FUNDAMENTALS_INGEST_SQL = (
    "WITH "
    + QUARTERS_SQL
    + """, r AS (SELECT mack, nam, quy, count(*) > 1 AS restated FROM (SELECT DISTINCT * FROM fundamentals)
          WHERE quy BETWEEN 1 AND 4 GROUP BY mack, nam, quy)
SELECT q.mack, q.nam, q.quy, q.quarter_end, q.eps, q.roe, q.roa, q.pb, q.pe, q.lnst_yoy, q.nophaitra_vcsh, q.vonhoa_tts,
  q.published_on, r.restated FROM quarters q JOIN r USING (mack, nam, quy)"""
)

_NEWS_ONE = """
news_one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY fetched_at) AS rn_ FROM news) WHERE rn_ = 1)"""

_TEXT = "regexp_replace(regexp_replace(coalesce(title, ''), '\\n', ' ', 'g'), '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')"

NEWS_INGEST_SQL = (
    "WITH "
    + _NEWS_ONE
    + f"""
SELECT news_id, upper(trim(mack)) AS mack, date, CAST(timezone('UTC', date) AS DATE) AS news_day, {_TEXT} AS text,
  source, fetched_at
FROM news_one WHERE mack IS NOT NULL AND trim(mack) <> ''"""
)

NEWS_TEXT_PREP_SQL = (
    "WITH " + _NEWS_ONE + f"\nSELECT news_id, {_TEXT} AS text, {_TEXT} = '' AS is_empty FROM news_one"
)

UNMAPPED_TICKERS_SQL = """
WITH d AS (SELECT mack, count(DISTINCT date) AS bar_days FROM bars GROUP BY mack),
j AS (SELECT d.mack, d.bar_days,
        CASE WHEN t.mack IS NULL THEN 'not_listed' WHEN t.sector_id IS NULL THEN 'no_sector'
             WHEN s.sector_id IS NULL THEN 'unknown_sector' END AS reason
      FROM d LEFT JOIN tickers t ON t.mack = d.mack LEFT JOIN sectors s ON s.sector_id = t.sector_id)
SELECT mack, reason, bar_days FROM j WHERE reason IS NOT NULL"""

PANEL_ROW_ACCOUNTING_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", "
    + SECTOR_MAP_SQL
    + """,
d AS (SELECT mack, date, close, close - lag(close) OVER (PARTITION BY mack ORDER BY date) AS delta FROM clean_bars),
f AS (SELECT mack, date, close,
    CASE WHEN count(close) OVER s20 = 20 THEN avg(close) OVER s20 END AS sma20,
    CASE WHEN count(delta) OVER s14 = 14 THEN avg(greatest(delta, 0)) OVER s14 END AS g,
    CASE WHEN count(delta) OVER s14 = 14 THEN avg(greatest(-delta, 0)) OVER s14 END AS l
  FROM d WINDOW s20 AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
               s14 AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
c AS (SELECT mack, count(*) AS clean_rows, count(close) AS with_close,
    sum(CASE WHEN close IS NOT NULL AND sma20 IS NOT NULL AND g IS NOT NULL AND l IS NOT NULL AND NOT (g = 0 AND l = 0)
        THEN 1 ELSE 0 END) AS critical_ok FROM f GROUP BY mack),
r AS (SELECT mack, count(*) AS raw_rows FROM bars GROUP BY mack)
SELECT r.mack, raw_rows, clean_rows, with_close, critical_ok, sm.mack IS NOT NULL AS mapped
FROM r JOIN c USING (mack) LEFT JOIN sector_map sm ON sm.mack = r.mack"""
)

SECTOR_PANEL_COUNTS_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", "
    + SECTOR_MAP_SQL
    + """
SELECT sm.sector, count(DISTINCT b.mack) AS tickers, count(*) AS rows, min(b.date) AS first_date, max(b.date) AS last_date,
  count(*) FILTER (WHERE b.date >= DATE '2023-01-01') AS rows_2023_on
FROM clean_bars b LEFT JOIN sector_map sm ON sm.mack = b.mack GROUP BY sm.sector"""
)
