"""Quarterly fundamentals carried to daily rows.

The as-of join is a union, not a range join: quarter rows (dated at their
quarter end) and bar rows of a ticker are stacked into one stream, ordered by
date with the quarter first on ties, and each measure takes the last non-null
value seen so far.  That is one exchange on ``mack`` and one sort, however
many quarters or bars a ticker has; no pair of rows is ever generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import quarter_end
from tickpanel.plans.common import CLEAN_BARS_SQL, QUARTERS_SQL, bars, quarters
from tickpanel.sources.fundamentals import valid_quarter
from tickpanel.sources.schemas import MEASURES
from tickpanel.sources.tables import read_table


def asof_measures(clean: DataFrame, q: DataFrame, measures=MEASURES) -> DataFrame:
    """For each bar row: each measure of the latest quarter ending on or before the bar with that measure non-null."""
    qrows = q.select(
        "mack", F.col("quarter_end").alias("date"), F.lit(0).alias("_kind"), *[F.col(m) for m in measures]
    )
    brows = clean.select("mack", "date", F.lit(1).alias("_kind"), *[F.lit(None).cast("double").alias(m) for m in measures])
    w = Window.partitionBy("mack").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    s = qrows.unionByName(brows).withColumns({m: F.last(m, ignorenulls=True).over(w) for m in measures})
    return s.filter(F.col("_kind") == 1).drop("_kind")


def fundamentals_asof_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the eight measures as of the quarter end, carried without limit, measure by measure."""
    return asof_measures(bars(spark, data_dir), quarters(spark, data_dir)).select("mack", "date", *MEASURES)


def fundamentals_daily_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar day from each quarter end up to the day before the next; the last quarter gives one day.

    Each quarter expands to at most the length of the gap to its successor,
    so the output is generated inside the task that holds the quarter.
    """
    q = quarters(spark, data_dir)
    w = Window.partitionBy("mack").orderBy("quarter_end")
    nxt = F.lead("quarter_end").over(w)
    last_day = F.coalesce(F.date_sub(nxt, 1), F.col("quarter_end"))
    q = q.withColumn("_to", last_day)
    return q.select(
        "mack", F.explode(F.sequence("quarter_end", "_to")).alias("day"), "nam", "quy", *MEASURES
    )


def known_measures(raw: DataFrame) -> DataFrame:
    """What was known of each ticker from each day on which something new came out: mack, date, quarter_end, published_on and the measures.

    A figure counts from its quarter's end or its release, whichever is later, until the quarter is restated. Each measure comes from the latest quarter
    that has it. A ticker has four quarters a year, so comparing its release days with its quarters stays small.
    """
    v = valid_quarter(raw).filter(F.col("published_on").isNotNull()).withColumn("quarter_end", quarter_end("nam", "quy"))
    order = Window.partitionBy("mack", "quarter_end", "published_on").orderBy(*[F.col(m).desc_nulls_last() for m in MEASURES])
    v = v.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1").withColumn("known", F.greatest("quarter_end", "published_on"))
    v = v.withColumn("until", F.lead("known").over(Window.partitionBy("mack", "quarter_end").orderBy("published_on")))
    days = v.select("mack", F.col("known").alias("date")).distinct()
    valid = days.join(v, "mack").filter((F.col("known") <= F.col("date")) & (F.col("until").isNull() | (F.col("date") < F.col("until"))))
    latest = [F.max(F.when(F.col(m).isNotNull(), F.struct("quarter_end", m)))[m].alias(m) for m in MEASURES]
    return valid.groupBy("mack", "date").agg(F.max(F.struct("quarter_end", "published_on")).alias("_q"), *latest).select("mack", "date", "_q.*", *MEASURES)


def fundamentals_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the measures that had been published by its date, restatements from their own release on."""
    state = known_measures(read_table(spark, data_dir, "fundamentals"))
    cols = ["quarter_end", "published_on", *MEASURES]
    clean = bars(spark, data_dir).select("mack", "date", F.lit(1).alias("_kind"), F.lit(None).alias("_state"))
    rows = state.select("mack", "date", F.lit(0).alias("_kind"), F.struct(*cols).alias("_state")).unionByName(clean)
    w = Window.partitionBy("mack").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_state", F.last("_state", ignorenulls=True).over(w)).filter("_kind = 1").select("mack", "date", "_state.*")


FUNDAMENTALS_POINT_IN_TIME_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", v AS (SELECT mack, last_day(make_date(nam, quy * 3, 1)) AS quarter_end, published_on, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
    + """ FROM fundamentals WHERE quy BETWEEN 1 AND 4 AND published_on IS NOT NULL),
k AS (
  SELECT b.mack, b.date, v.* EXCLUDE (mack), row_number() OVER (PARTITION BY b.mack, b.date, v.quarter_end ORDER BY v.published_on DESC, """
    + ", ".join(f"v.{m} DESC NULLS LAST" for m in MEASURES)
    + """) AS rn_
  FROM clean_bars b JOIN v ON v.mack = b.mack AND v.quarter_end <= b.date AND v.published_on <= b.date),
g AS (SELECT mack, date, max(quarter_end) AS quarter_end, arg_max(published_on, quarter_end) AS published_on, """
    + ", ".join(f"arg_max({m}, quarter_end) FILTER ({m} IS NOT NULL) AS {m}" for m in MEASURES)
    + " FROM k WHERE rn_ = 1 GROUP BY mack, date) SELECT b.mack, b.date, g.* EXCLUDE (mack, date) FROM clean_bars b LEFT JOIN g USING (mack, date)"
)

FUNDAMENTALS_ASOF_DAILY_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", "
    + QUARTERS_SQL
    + ", "
    + """
s AS (
  SELECT mack, quarter_end AS date, 0 AS kind, eps, roe, roa, pb, pe, lnst_yoy, nophaitra_vcsh, vonhoa_tts FROM quarters
  UNION ALL
  SELECT mack, date, 1 AS kind, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM clean_bars),
f AS (SELECT mack, date, kind, """
    + ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in MEASURES)
    + """ FROM s WINDOW w AS (PARTITION BY mack ORDER BY date, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT mack, date, """
    + ", ".join(MEASURES)
    + " FROM f WHERE kind = 1"
)

FUNDAMENTALS_DAILY_DENSE_SQL = (
    "WITH "
    + QUARTERS_SQL
    + """,
r AS (SELECT *, coalesce(lead(quarter_end) OVER (PARTITION BY mack ORDER BY quarter_end) - 1, quarter_end) AS to_ FROM quarters)
SELECT mack, CAST(unnest(generate_series(quarter_end, to_, INTERVAL 1 DAY)) AS DATE) AS day, nam, quy, """
    + ", ".join(MEASURES)
    + " FROM r"
)
