"""Tell whether the model features still look as they did when the models were trained."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.operators.metrics import count_below
from tickpanel.plans import fundamentals, indicators, sentiment
from tickpanel.plans.common import CLEAN_BARS_SQL, SPLIT_DATE, bars
from tickpanel.session import ensure_checkpoint_dir, scratch_path

#: Jobs whose columns are the features, one row per clean bar each, and their reference queries.
FEATURE_JOBS = (
    (indicators.sma_features, indicators.SMA_FEATURES_SQL),
    (indicators.ema_features, indicators.EMA_FEATURES_SQL),
    (indicators.rsi_14, indicators.RSI_14_SQL),
    (indicators.macd_features, indicators.MACD_FEATURES_SQL),
    (indicators.bollinger_bands, indicators.BOLLINGER_BANDS_SQL),
    (indicators.volume_ratio, indicators.VOLUME_RATIO_SQL),
    (indicators.lagged_returns, indicators.LAGGED_RETURNS_SQL),
    (indicators.volatility_20d, indicators.VOLATILITY_20D_SQL),
    (fundamentals.fundamentals_asof_daily, fundamentals.FUNDAMENTALS_ASOF_DAILY_SQL),
    (sentiment.sentiment_on_bars, sentiment.SENTIMENT_ON_BARS_SQL),
)

#: Slices that the values of a feature are cut into.
SLICES = 1024


def distribution_shift(values: DataFrame) -> DataFrame:
    """Compare two samples of each feature: rows (feature, value, before), ``before`` 1 for the first sample and 0 for the second.

    Returns feature, the sizes and means of both samples and ks, the largest distance between their distribution functions. Values that
    are null or NaN don't count; a feature without values has no row, and ks is null if one sample is empty.

    The values of a feature are cut into slices of about equal size. The counts of the slices give the distance at their ends and bound it inside;
    only slices that can hold a larger distance than any end are sorted, so ks is exact. ``values`` is read three times.
    """
    ensure_checkpoint_dir(values.sparkSession)
    values = values.where("value is not null and not isnan(value)")
    train, test = F.count_if(F.col("before") == 1), F.count_if(F.col("before") == 0)
    mean = lambda sample: F.avg(F.when(F.col("before") == sample, F.col("value")))
    borders = F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 4 * SLICES).alias("borders")
    whole = values.groupBy("feature").agg(train.alias("train_rows"), test.alias("test_rows"), mean(1).alias("train_mean"), mean(0).alias("test_mean"), borders).checkpoint()
    sliced = count_below(values.join(F.broadcast(whole.select("feature", "borders")), "feature"), "borders", SLICES - 1, "value", "slice").drop("borders")

    share = lambda rows, of: rows / F.nullif(F.col(of), F.lit(0))
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("feature", "slice").agg(train.alias("a"), test.alias("b")).join(F.broadcast(whole.select("feature", "train_rows", "test_rows")), "feature")
    slices = slices.withColumns({f"{c}_below": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("a", "b")})
    a, b = F.col("a_below"), F.col("b_below")
    slices = slices.withColumns({
        "at_end": F.abs(share(a + F.col("a"), "train_rows") - share(b + F.col("b"), "test_rows")),
        "at_most": F.greatest(share(a + F.col("a"), "train_rows") - share(b, "test_rows"), share(b + F.col("b"), "test_rows") - share(a, "train_rows")),
    }).withColumn("reached", F.max("at_end").over(Window.partitionBy("feature"))).checkpoint()

    near = slices.where("at_most > reached").select("feature", "slice", "a_below", "b_below", "train_rows", "test_rows")
    steps = sliced.join(F.broadcast(near.select("feature", "slice")), ["feature", "slice"]).groupBy("feature", "slice", "value").agg(train.alias("a"), test.alias("b"))
    upto = Window.partitionBy("feature", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({"a": F.sum("a").over(upto), "b": F.sum("b").over(upto)}).join(F.broadcast(near), ["feature", "slice"])
    inside = steps.select("feature", F.abs(share(a + F.col("a"), "train_rows") - share(b + F.col("b"), "test_rows")).alias("distance"))
    ks = inside.union(slices.select("feature", "at_end")).groupBy("feature").agg(F.max("distance").alias("ks"))
    return whole.drop("borders").join(ks, "feature").select("feature", "train_rows", "test_rows", "train_mean", "test_mean", "ks")


def feature_drift(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Distribution of every model feature before ``split`` (train) and from it on (test), one row per feature.

    The features are computed once and their stacked values written to the shared scratch folder, from which they are compared.
    """
    before = (F.col("date") < F.lit(split).cast("date")).cast("int")
    names, stacked = [], []
    for job, _ in FEATURE_JOBS:
        table = job(spark, data_dir)
        own = [c for c in table.columns if c not in ("mack", "date")]
        names += own
        stacked.append(table.select(before.alias("before"), *[F.col(c).cast("double").alias(c) for c in own]).unpivot(["before"], own, "feature", "value"))
    path = scratch_path(spark, "feature_drift")
    reduce(DataFrame.union, stacked).where("value is not null and not isnan(value)").write.parquet(path)
    shift = distribution_shift(spark.read.parquet(path))
    n_train, n_test = bars(spark, data_dir).agg(F.count_if(before == 1), F.count_if(before == 0)).first()

    def null_share(rows: str, n: int):
        return (F.lit(1.0) - F.col(rows) / F.lit(n) if n else F.lit(None).cast("double")).alias(rows.replace("rows", "null_share"))

    every = spark.createDataFrame([(name,) for name in names], "feature string").join(shift, "feature", "left").fillna(0, ["train_rows", "test_rows"])
    return every.select("feature", "train_rows", "test_rows", null_share("train_rows", n_train), null_share("test_rows", n_test), "train_mean", "test_mean", "ks")


FEATURE_DRIFT_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + ",\nstacked AS ("
    + "\nUNION ALL\n".join(
        f"SELECT date, feature, CAST(value AS DOUBLE) AS value FROM ({sql}) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (mack, date))))"
        for _, sql in FEATURE_JOBS
    )
    + f"""),
counted AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
         count(*) FILTER (date < DATE '{SPLIT_DATE}') AS a, count(*) FILTER (date >= DATE '{SPLIT_DATE}') AS b
  FROM stacked GROUP BY ALL
),
summed AS (
  SELECT *, sum(a) OVER below AS a_below, sum(b) OVER below AS b_below, sum(a) OVER own AS a_all, sum(b) OVER own AS b_all
  FROM counted WHERE v IS NOT NULL
  WINDOW below AS (PARTITION BY feature ORDER BY v), own AS (PARTITION BY feature)
),
total AS (SELECT count(*) FILTER (date < DATE '{SPLIT_DATE}') AS n_train, count(*) FILTER (date >= DATE '{SPLIT_DATE}') AS n_test FROM clean_bars),
shift AS (
  SELECT feature, sum(a)::BIGINT AS train_rows, sum(b)::BIGINT AS test_rows, sum(v * a) / nullif(sum(a), 0) AS train_mean,
         sum(v * b) / nullif(sum(b), 0) AS test_mean, max(abs(a_below / nullif(a_all, 0) - b_below / nullif(b_all, 0))) AS ks
  FROM summed GROUP BY feature
)
SELECT f.feature, coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows,
       1 - coalesce(train_rows, 0) / nullif(n_train, 0) AS train_null_share, 1 - coalesce(test_rows, 0) / nullif(n_test, 0) AS test_null_share,
       train_mean, test_mean, ks
FROM (SELECT DISTINCT feature FROM stacked) f LEFT JOIN shift USING (feature) CROSS JOIN total"""
)
