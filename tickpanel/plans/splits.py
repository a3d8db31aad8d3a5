"""Temporal splits, expanding time-series folds and feature scaling fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.operators import windows as W
from tickpanel.operators.quantiles import exact_quantiles
from tickpanel.plans.common import CLEAN_BARS_SQL, SPLIT_DATE, bars
from tickpanel.plans.indicators import LAG_RETURN_ROWS, add_lagged_returns

FEATURES = [f"ret_{k}d" for k in LAG_RETURN_ROWS]


def panel_positions(df: DataFrame, date: str = "date", key: str = "mack") -> DataFrame:
    """Add ``position``: 0-based row index of the panel ordered by (date, key), computed distributed.

    Rows per date are counted (map-side), the per-date counts - one row per
    trading day, bounded by the calendar, not by the data - get running
    offsets, and each row adds its rank within its date.
    """
    per_date = df.groupBy(date).agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_date.select(
        date, (F.sum("_c").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(date).orderBy(key)))
    return ranked.join(F.broadcast(offsets), date).withColumn(
        "position", (F.col("_off") + F.col("_r") - 1).cast("bigint")
    ).drop("_off", "_r")


def fold_of(position: str, n: int, folds: int = 5):
    """Test fold (1..folds) of an expanding-window split of n ordered rows; NULL if never tested.

    The test block size is t = n // (folds + 1); fold k tests positions
    n-(folds+1-k)t .. n-(folds-k)t-1 and trains on everything before.
    """
    t = n // (folds + 1)
    if t == 0:
        return F.lit(None).cast("int")
    d = F.lit(n) - F.col(position)
    return F.when(F.col(position) >= n - folds * t, (F.lit(folds + 1) - F.ceil(d / t)).cast("int"))


def fold_starts(n: int, folds: int = 5) -> dict[int, int]:
    t = n // (folds + 1)
    return {k: n - (folds + 1 - k) * t for k in range(1, folds + 1)}


def fixed_date_split(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Per ticker: rows before ``split_date`` (train) and from it on (test), with the boundary dates."""
    b = bars(spark, data_dir)
    train = F.col("date") < F.lit(split_date).cast("date")
    return b.groupBy("mack").agg(
        F.sum(F.when(train, 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(train, 0).otherwise(1)).cast("bigint").alias("test_rows"),
        F.max(F.when(train, F.col("date"))).alias("train_last"),
        F.min(F.when(~train, F.col("date"))).alias("test_first"),
    )


def distinct_date_split(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Split date at ``share`` of the sorted distinct trading dates (index floor(share*n), clamped to [1, n-1])."""
    b = bars(spark, data_dir)
    per_date = b.groupBy("date").agg(F.count(F.lit(1)).alias("c"))
    # one row per trading day: bounded by the calendar
    ranked = per_date.withColumns(
        {"i": F.row_number().over(Window.orderBy("date")) - 1, "n": F.count(F.lit(1)).over(Window.partitionBy())}
    )
    k = F.least(F.greatest(F.floor(F.col("n") * share), F.lit(1)), F.col("n") - 1)
    split = ranked.filter(F.col("i") == k).select(F.col("date").alias("split_date"), "n")
    return (
        ranked.join(F.broadcast(split.select("split_date")), how="inner", on=F.lit(True))
        .groupBy("split_date")
        .agg(
            F.first("n").cast("bigint").alias("n_dates"),
            F.sum(F.when(F.col("date") < F.col("split_date"), F.col("c")).otherwise(0)).cast("bigint").alias("train_rows"),
            F.sum(F.when(F.col("date") >= F.col("split_date"), F.col("c")).otherwise(0)).cast("bigint").alias("test_rows"),
        )
    )


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Rows with a next-row log return, ordered by (date, mack), assigned to expanding test folds."""
    b = bars(spark, data_dir).withColumn("y", W.forward_return("close", 1, log=True)).filter(F.col("y").isNotNull())
    pos = panel_positions(b.select("mack", "date"))
    n = pos.count()
    return pos.select("mack", "date", "position", fold_of("position", n, folds).alias("test_fold"))


def _features(spark, data_dir):
    return add_lagged_returns(bars(spark, data_dir)).select("mack", "date", *FEATURES)


def _long_train(df: DataFrame, split_date: str) -> DataFrame:
    train = df.filter(F.col("date") < F.lit(split_date).cast("date"))
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in FEATURES])
    return train.select(F.explode(arr).alias("p")).select("p.feature", "p.x").filter(F.col("x").isNotNull())


def robust_scaling(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """(x - train median) / train IQR per lagged-return feature; IQR 0 becomes 1; NULL stays NULL, and all are NULL without training values."""
    df = _features(spark, data_dir)
    q = exact_quantiles(_long_train(df, split_date), "x", [0.25, 0.5, 0.75], keys=["feature"]).collect()
    fig = {}
    for r in q:
        fig.setdefault(r["feature"], {})[r["q"]] = r["value"]
    cols = {}
    for f in FEATURES:
        if f not in fig:
            cols[f] = F.lit(None).cast("double")
            continue
        iqr = fig[f][0.75] - fig[f][0.25]
        cols[f] = (F.col(f) - F.lit(fig[f][0.5])) / F.lit(iqr if iqr != 0 else 1.0)
    return df.withColumns(cols)


def standard_scaling(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """(x - train mean) / train population deviation per feature; deviation 0 becomes 1; NULL without training values."""
    df = _features(spark, data_dir)
    st = _long_train(df, split_date).groupBy("feature").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    fig = {r["feature"]: (r["m"], r["s"]) for r in st.collect()}
    cols = {}
    for f in FEATURES:
        m, s = fig.get(f, (None, None))
        cols[f] = F.lit(None).cast("double") if m is None else (F.col(f) - F.lit(m)) / F.lit(s if s != 0 else 1.0)
    return df.withColumns(cols)


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

FIXED_DATE_SPLIT_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """
SELECT mack,
  count(*) FILTER (WHERE date < DATE '2023-01-01') AS train_rows,
  count(*) FILTER (WHERE date >= DATE '2023-01-01') AS test_rows,
  max(date) FILTER (WHERE date < DATE '2023-01-01') AS train_last,
  min(date) FILTER (WHERE date >= DATE '2023-01-01') AS test_first
FROM clean_bars GROUP BY mack"""
)

DISTINCT_DATE_SPLIT_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
d AS (SELECT DISTINCT date FROM clean_bars),
r AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM d),
s AS (SELECT date AS split_date, n FROM r WHERE i = least(greatest(CAST(floor(n * 0.8) AS BIGINT), 1), n - 1))
SELECT s.split_date, s.n AS n_dates,
  count(*) FILTER (WHERE b.date < s.split_date) AS train_rows,
  count(*) FILTER (WHERE b.date >= s.split_date) AS test_rows
FROM s, clean_bars b GROUP BY s.split_date, s.n"""
)

EXPANDING_FOLDS_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
y AS (SELECT mack, date, ln(lead(close) OVER (PARTITION BY mack ORDER BY date) / close) AS y FROM clean_bars),
p AS (SELECT mack, date, row_number() OVER (ORDER BY date, mack) - 1 AS position, count(*) OVER () AS n
      FROM y WHERE y IS NOT NULL),
t AS (SELECT *, n // 6 AS t FROM p)
SELECT mack, date, position,
  CAST(CASE WHEN t > 0 AND position >= n - 5 * t THEN 6 - CAST(ceil((n - position) / t) AS INTEGER) END AS INTEGER)
    AS test_fold
FROM t"""
)


def _scaling_sql(robust: bool) -> str:
    lr = (
        "WITH "
        + CLEAN_BARS_SQL
        + ", f AS (SELECT mack, date, "
        + ", ".join(
            f"lag(close, 1) OVER w / lag(close, {k + 1}) OVER w - 1 AS ret_{k}d" for k in LAG_RETURN_ROWS
        )
        + " FROM clean_bars WINDOW w AS (PARTITION BY mack ORDER BY date)), "
    )
    stats = []
    for f in FEATURES:
        if robust:
            stats.append(
                f"quantile_cont({f}, 0.5) FILTER (WHERE date < DATE '2023-01-01') AS m_{f}, "
                f"quantile_cont({f}, 0.75) FILTER (WHERE date < DATE '2023-01-01') - "
                f"quantile_cont({f}, 0.25) FILTER (WHERE date < DATE '2023-01-01') AS s_{f}"
            )
        else:
            stats.append(
                f"avg({f}) FILTER (WHERE date < DATE '2023-01-01') AS m_{f}, "
                f"stddev_pop({f}) FILTER (WHERE date < DATE '2023-01-01') AS s_{f}"
            )
    sel = ", ".join(
        f"({f} - m_{f}) / CASE WHEN s_{f} = 0 THEN 1 ELSE s_{f} END AS {f}" for f in FEATURES
    )
    return lr + "st AS (SELECT " + ", ".join(stats) + " FROM f) SELECT mack, date, " + sel + " FROM f, st"


ROBUST_SCALING_SQL = _scaling_sql(True)
STANDARD_SCALING_SQL = _scaling_sql(False)
