"""Reports for people who trade or review: the ledger of trades, a sample of bars per sector, and how far labellers agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.operators.sampling import sample_per_group
from tickpanel.plans.common import CLEAN_BARS_SQL, SECTOR_MAP_SQL, bars, sectors_of
from tickpanel.session import scratch_path
from tickpanel.sources.tables import read_table


def trade_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every trade of every archived model: bought when its forecast turns positive, sold on the first bar when it no longer is.

    A trade is a run of a ticker's bars with positive one-day forecasts. It ends on the bar after the run; without one it is still open and has no
    return. The ledger and a summary per model (trades, share won, mean return, mean bars held) are written under ``out_dir`` (default: a fresh folder
    under the checkpoint root).
    """
    out_dir = out_dir or scratch_path(spark, "trade_ledger")
    order = Window.partitionBy("mack").orderBy("date")
    own = bars(spark, data_dir).select("mack", "date", "close", F.row_number().over(order).alias("i"), F.lead("date").over(order).alias("next_date"), F.lead("close").over(order).alias("next_close"))
    long = read_table(spark, data_dir, "forecasts").filter("horizon = 1 and yhat > 0").select("model", "mack", "date")
    runs = own.join(long, ["mack", "date"]).withColumn("run", F.col("i") - F.row_number().over(Window.partitionBy("model", "mack").orderBy("date")))
    trades = runs.groupBy("model", "mack", "run").agg(F.min("date").alias("entry_date"), F.max_by("next_date", "i").alias("exit_date"), F.count(F.lit(1)).alias("bars_held"),
                                                      F.min_by("close", "i").alias("bought"), F.max_by("next_close", "i").alias("sold"))
    result = F.when((F.col("bought") > 0) & (F.col("sold") > 0), F.log(F.col("sold") / F.col("bought")))
    trades.select("model", "mack", "entry_date", "exit_date", "bars_held", result.alias("log_return")).write.parquet(f"{out_dir}/trades")
    ledger = spark.read.parquet(f"{out_dir}/trades")
    won = F.avg((F.col("log_return") > 0).cast("double"))
    ledger.groupBy("model").agg(F.count(F.lit(1)).alias("trades"), won.alias("share_won"), F.avg("log_return").alias("mean_return"), F.avg("bars_held").alias("mean_bars_held")).write.json(f"{out_dir}/summary")
    return ledger


def sector_bar_sample(spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42) -> DataFrame:
    """Up to ``size`` random clean bars of each sector, the same in every run, with the number of bars they stand for."""
    own = bars(spark, data_dir).select("mack", "date", "close", "volume").join(sectors_of(spark, data_dir), "mack")
    counts = own.groupBy("sector").agg(F.count(F.lit(1)).alias("sector_rows"))
    return sample_per_group(own, "sector", ["mack", "date"], size, seed).join(counts, "sector").select("sector", "mack", "date", "close", "volume", "sector_rows")


def label_agreement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often two people label a headline alike: one row per annotator, and one with a null annotator over all pairs.

    Agreement is also given beyond chance (kappa), and bias is the mean difference to the other person. Headlines with unequal labels are written to
    ``out_dir`` (default: a fresh folder under the checkpoint root) for review.
    """
    out_dir = out_dir or scratch_path(spark, "label_agreement")
    side = lambda table, n: read_table(spark, data_dir, table).filter("label is not null").select("news_id", F.col("label").alias(f"label_{n}"), F.col("annotator").alias(f"annotator_{n}"))
    pairs = side("headline_labels", 1).join(side("second_labels", 2), "news_id").filter("annotator_1 <> annotator_2")
    pairs.filter("label_1 <> label_2").write.parquet(f"{out_dir}/disputed")
    views = F.array(F.struct(F.col("annotator_1").alias("annotator"), F.col("label_1").alias("own"), F.col("label_2").alias("other")),
                    F.struct(F.col("annotator_2").alias("annotator"), F.col("label_2").alias("own"), F.col("label_1").alias("other")),
                    F.struct(F.lit(None).cast("string").alias("annotator"), F.col("label_1").alias("own"), F.col("label_2").alias("other")))
    chance = sum(F.avg((F.col("own") == k).cast("double")) * F.avg((F.col("other") == k).cast("double")) for k in (-1, 0, 1))
    out = pairs.select(F.explode(views).alias("v")).select("v.*").groupBy("annotator").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("own") == F.col("other")).alias("agree"), F.count_if(F.col("own") * F.col("other") == -1).alias("opposite"),
        chance.alias("e"), F.avg(F.col("own") - F.col("other")).alias("bias"))
    agreement = F.col("agree") / F.col("pairs")
    return out.select("annotator", "pairs", "agree", "opposite", agreement.alias("agreement"), F.when(F.col("e") < 1, (agreement - F.col("e")) / (1 - F.col("e"))).alias("kappa"), "bias")


TRADE_LEDGER_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
b AS (SELECT mack, date, close, row_number() OVER (PARTITION BY mack ORDER BY date) AS i FROM clean_bars),
m AS (SELECT DISTINCT model FROM forecasts),
s AS (SELECT m.model, b.*, coalesce(f.yhat > 0 AND NOT isnan(f.yhat), false) AS long
      FROM b CROSS JOIN m LEFT JOIN forecasts f ON f.model = m.model AND f.mack = b.mack AND f.date = b.date AND f.horizon = 1),
r AS (SELECT *, sum(CASE WHEN long THEN 0 ELSE 1 END) OVER (PARTITION BY model, mack ORDER BY i) AS run FROM s),
t AS (SELECT model, mack, min(i) AS first_i, max(i) AS last_i FROM r WHERE long GROUP BY model, mack, run)
SELECT t.model, t.mack, a.date AS entry_date, z.date AS exit_date, last_i - first_i + 1 AS bars_held,
       CASE WHEN a.close > 0 AND z.close > 0 THEN ln(z.close / a.close) END AS log_return
FROM t JOIN b a ON a.mack = t.mack AND a.i = first_i LEFT JOIN b z ON z.mack = t.mack AND z.i = last_i + 1"""
)

SECTOR_BAR_SAMPLE_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ", "
    + SECTOR_MAP_SQL
    + " SELECT s.sector, b.mack, b.date, b.close, b.volume, count(*) OVER (PARTITION BY s.sector) AS sector_rows FROM clean_bars b JOIN sector_map s ON s.mack = b.mack"
)

LABEL_AGREEMENT_SQL = """
WITH p AS (SELECT a.annotator AS who_a, b.annotator AS who_b, a.label AS a, b.label AS b FROM headline_labels a JOIN second_labels b USING (news_id)
           WHERE a.label IS NOT NULL AND b.label IS NOT NULL AND a.annotator <> b.annotator),
v AS (SELECT who_a AS annotator, a AS own, b AS other FROM p UNION ALL SELECT who_b, b, a FROM p UNION ALL SELECT NULL, a, b FROM p),
g AS (SELECT annotator, count(*) AS pairs, count(*) FILTER (own = other) AS agree, count(*) FILTER (abs(own - other) = 2) AS opposite, avg(own - other) AS bias,
      (count(*) FILTER (own = 1) * count(*) FILTER (other = 1) + count(*) FILTER (own = 0) * count(*) FILTER (other = 0)
       + count(*) FILTER (own = -1) * count(*) FILTER (other = -1)) / (count(*) * count(*))::DOUBLE AS e FROM v GROUP BY annotator)
SELECT annotator, pairs, agree, opposite, agree / pairs AS agreement, CASE WHEN e < 1 THEN (agree / pairs - e) / (1 - e) END AS kappa, bias FROM g"""
