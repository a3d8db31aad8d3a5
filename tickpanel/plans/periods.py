"""Return distributions of any period, answered from one stored summary per day and sector instead of the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.plans.common import bars, sectors_of
from tickpanel.session import scratch_path

#: Size of a quantile summary; the rank of a reported quantile is off by some 0.4% of the rows at most.
QUANTILE_SIZE = 800
#: Binary logarithm of the size of a ticker summary: 16,384 tickers are counted exactly, more of them within 3%.
TICKER_BITS = 14
PERIODS = ("month", "quarter", "year")


def summarise_days(returns: DataFrame) -> DataFrame:
    """One row per sector and date of ``returns`` (sector, mack, date, r): their number and mergeable summaries of returns and tickers."""
    return returns.groupBy("sector", "date").agg(
        F.count("r").alias("n"),
        F.kll_sketch_agg_double("r", QUANTILE_SIZE).alias("returns"),
        F.theta_sketch_agg("mack", TICKER_BITS).alias("tickers"),
    )


def merge_days(days: DataFrame, *keys: str) -> DataFrame:
    """Summaries of all days that share ``keys``, in the form of a day's."""
    return days.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("returns", QUANTILE_SIZE).alias("returns"),
        F.theta_union_agg("tickers", TICKER_BITS).alias("tickers"),
    )


def described(summaries: DataFrame, *keys: str) -> DataFrame:
    """What summaries tell: n, tickers, p05, p50 and p95 next to ``keys``."""
    quantile = {name: F.kll_sketch_get_quantile_double("returns", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))}
    return summaries.select(*keys, "n", F.theta_sketch_estimate("tickers").alias("tickers"), *quantile.values())


def distribution_between(days: DataFrame, first: str, last: str) -> DataFrame:
    """Distribution per sector from ``first`` to ``last``, both included."""
    return described(merge_days(days.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), "sector"), "sector")


def tickers_in_both(days: DataFrame, one: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """Per sector the tickers with returns in both of two date ranges (first and last day)."""
    def within(dates: tuple[str, str]) -> DataFrame:
        first, last = (F.lit(d).cast("date") for d in dates)
        return days.where(F.col("date").between(first, last)).groupBy("sector").agg(F.theta_union_agg("tickers", TICKER_BITS).alias("tickers"))

    both = within(one).union(within(other)).groupBy("sector").agg(F.theta_intersection_agg("tickers").alias("tickers"), F.count(F.lit(1)).alias("ranges"))
    return both.select("sector", F.when(F.col("ranges") == 2, F.theta_sketch_estimate("tickers")).otherwise(0).alias("tickers"))


def return_distribution_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantiles of the 5-row forward return and traded tickers per sector for each month, quarter and year.

    Tickers without a sector share the null sector. The summaries of all days are written to ``days`` under ``out_dir`` (default: a fresh
    folder under the checkpoint root) and answer all else; ``periods`` there also tells how many tickers of a period were traded in the one before.
    """
    out_dir = out_dir or scratch_path(spark, "return_distribution_by_period")
    later = F.lead("close", 5).over(Window.partitionBy("mack").orderBy("date"))
    known = bars(spark, data_dir).select("mack", "date", F.when((F.col("close") > 0) & (later > 0), later / F.col("close") - 1).alias("r")).where("r is not null")
    summarise_days(known.join(sectors_of(spark, data_dir), "mack", "left")).write.parquet(f"{out_dir}/days")

    days = spark.read.parquet(f"{out_dir}/days")
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in PERIODS]))
    merged = merge_days(days.withColumn("p", period).select("sector", "p.*", "n", "returns", "tickers"), "sector", "period", "period_start")
    before = F.lag("tickers").over(Window.partitionBy("sector", "period").orderBy("period_start"))
    merged = merged.withColumn("before", before).withColumn("also_before", F.theta_sketch_estimate(F.theta_intersection("tickers", "before")))
    described(merged, "sector", "period", "period_start", "also_before").write.parquet(f"{out_dir}/periods")
    return spark.read.parquet(f"{out_dir}/periods").drop("also_before")
