"""Naive baselines and fold-wise comparisons.

The AR(1)-style baseline regresses the next-row log return on the lagged
one-row simple return without intercept: phi = covar_samp(x, y) / (var_pop(x)
+ 1e-12) on training rows.  Fitting is one aggregate per group; scoring is a
broadcast of the fitted coefficients (one per group: sector, horizon or fold)
back onto the rows.

Expanding folds are computed in one pass: rows get a block number (0 = only
ever trained on, k = tested in fold k), per-block sufficient statistics are
summed, and the training statistics of fold k are the sums over blocks < k.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import positive
from tickpanel.operators import metrics as M
from tickpanel.operators import windows as W
from tickpanel.plans.common import CLEAN_BARS_SQL, SECTOR_MAP_SQL, SPLIT_DATE, bars, sectors_of
from tickpanel.plans.evaluation import eval_rows
from tickpanel.plans.splits import fold_of, panel_positions

FOLDS = 5
EPS = 1e-12
AR_HORIZONS = (1, 5, 10)
METRIC_COLS = ["r2", "rmse", "mae", "accuracy", "precision", "recall", "f1", "auc"]


def xy_rows(spark: SparkSession, data_dir: str, horizons=(1,)) -> DataFrame:
    """Clean bars with x = lagged one-row return and y_h = log return h rows ahead."""
    b = bars(spark, data_dir).withColumn("x", W.lag_ratio_return("close", 1, lag=1))
    return b.withColumns({f"y{h}": W.forward_return("close", h, log=True) for h in horizons})


def fit_phi(train: DataFrame, keys: list[str]) -> DataFrame:
    return train.groupBy(*keys).agg(
        (F.covar_samp("x", "y") / (F.var_pop("x") + F.lit(EPS))).alias("phi"),
        F.count(F.lit(1)).cast("bigint").alias("n_train"),
    )


def test_metrics(test: DataFrame, keys: list[str]) -> DataFrame:
    """n_test and the regression, direction and AUC metrics of yhat against y per group."""
    reg = M.regression_metrics(test, keys).withColumnRenamed("n", "n_test")
    t = test.withColumn("t", positive("y"))
    cls = M.binary_scores(M.binary_counts(t, keys, F.col("t"), positive("yhat"))).select(
        *keys, "accuracy", "precision", "recall", "f1"
    )
    a = M.auc(t, keys, "t", "yhat")
    j = reg.join(cls, keys).join(a, keys) if keys else reg.crossJoin(cls).crossJoin(a)
    return j.select(*keys, "n_test", *METRIC_COLS)


def _split(df: DataFrame, split_date: str):
    is_train = F.col("date") < F.lit(split_date).cast("date")
    return df.filter(is_train), df.filter(~is_train)


def random_walk_baseline(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Predict a zero return on every test row."""
    rows = xy_rows(spark, data_dir).select("mack", "date", "x", F.col("y1").alias("y"))
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    _, test = _split(rows, split_date)
    return test_metrics(test.withColumn("yhat", F.lit(0.0)), [])


def _ar1(rows: DataFrame, keys: list[str], split_date: str) -> DataFrame:
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    train, test = _split(rows, split_date)
    phi = fit_phi(train, keys)
    # one coefficient per group (sector, horizon): a bounded side
    scored = (test.join(F.broadcast(phi), keys) if keys else test.crossJoin(F.broadcast(phi)))
    scored = scored.withColumn("yhat", F.col("phi") * F.col("x"))
    m = test_metrics(scored, keys)
    return (phi.join(m, keys) if keys else phi.crossJoin(m)).select(*keys, "phi", "n_train", "n_test", *METRIC_COLS)


def ar1_baseline(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    rows = xy_rows(spark, data_dir).select("x", F.col("y1").alias("y"), "date")
    return _ar1(rows, [], split_date)


def ar1_by_sector(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    rows = xy_rows(spark, data_dir).select("mack", "date", "x", F.col("y1").alias("y"))
    rows = rows.join(sectors_of(spark, data_dir), "mack")
    return _ar1(rows, ["sector"], split_date)


def ar1_multi_horizon(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """One AR(1)-style fit per horizon; the horizons are stacked so all fits share one pass."""
    b = xy_rows(spark, data_dir, AR_HORIZONS)
    arr = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"y{h}").alias("y")) for h in AR_HORIZONS])
    rows = b.select("date", "x", F.explode(arr).alias("p")).select("date", "x", "p.horizon", "p.y")
    return _ar1(rows, ["horizon"], split_date).withColumn("horizon", F.col("horizon").cast("int"))


def baseline_fold_r2(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """R-squared of the random walk and the AR(1)-style baseline on each expanding fold."""
    rows = xy_rows(spark, data_dir).select("mack", "date", "x", F.col("y1").alias("y"))
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    pos = panel_positions(rows)
    n = pos.count()
    pos = pos.withColumn("fold", F.coalesce(fold_of("position", n, folds), F.lit(0)))
    blk = pos.groupBy("fold").agg(
        F.count(F.lit(1)).alias("c"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    prior = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    # one row per fold block: a window over six rows
    cum = blk.select("fold", *[F.sum(c).over(prior).alias(c) for c in ("c", "sx", "sy", "sxy", "sxx")])
    cov = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("c")) / (F.col("c") - 1)
    var = F.col("sxx") / F.col("c") - (F.col("sx") / F.col("c")) ** 2
    phi = cum.filter(F.col("fold") >= 1).select("fold", (cov / (var + F.lit(EPS))).alias("phi"))
    test = pos.filter(F.col("fold") >= 1).join(F.broadcast(phi), "fold")
    ar = test.select("fold", "y", (F.col("phi") * F.col("x")).alias("yhat"), F.lit("ar1").alias("model"))
    rw = test.select("fold", "y", F.lit(0.0).alias("yhat"), F.lit("random_walk").alias("model"))
    m = M.regression_metrics(ar.unionByName(rw), ["fold", "model"])
    return m.select(F.col("fold").cast("int").alias("fold"), "model", F.col("n").alias("n_test"), "r2")


# ---------------------------------------------------------------------------
# Fold-wise comparison of the archived forecast models.
# ---------------------------------------------------------------------------


def date_folds(ev: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Assign each evaluation row the fold of its date among the model's distinct dates.

    The distinct-date table is one row per (model, trading day), bounded by the calendar.
    """
    d = ev.select("model", "date").distinct()
    w = Window.partitionBy("model").orderBy("date")
    d = d.withColumns({"_p": F.row_number().over(w) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy("model"))})
    t = F.floor(F.col("_n") / (folds + 1))
    fold = F.when(
        (t > 0) & (F.col("_p") >= F.col("_n") - folds * t),
        (F.lit(folds + 1) - F.ceil((F.col("_n") - F.col("_p")) / t)).cast("int"),
    )
    d = d.select("model", "date", fold.alias("fold")).filter(F.col("fold").isNotNull())
    return ev.join(F.broadcast(d), ["model", "date"])


def fold_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, fold): R-squared of the model and of the zero predictor."""
    ev = date_folds(eval_rows(spark, data_dir))
    e = F.col("y") - F.col("yhat")
    agg = ev.groupBy("model", "fold").agg(
        F.sum(e * e).alias("sse"), F.sum(F.col("y") * F.col("y")).alias("ssz"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "model", "fold",
        M.r2_expr(F.col("sse"), F.col("sst")).alias("r2_model"),
        M.r2_expr(F.col("ssz"), F.col("sst")).alias("r2_zero"),
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fold_r2(spark, data_dir)
    return f.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("r2_model").alias("mean_r2"),
        F.median("r2_model").alias("median_r2"),
        F.stddev_samp("r2_model").alias("std_r2"),
    )


def _phi(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def signed_rank(diffs: list[float], n_folds: int = FOLDS) -> tuple[float, float, float]:
    """Wilcoxon signed-rank statistic min(T+, T-), two-sided p-value and effect r = Z / sqrt(n_folds).

    Zero differences are dropped.  Without ties the p-value is exact (all
    sign assignments of the m ranks are enumerated); with ties it is the
    tie-corrected normal approximation.
    """
    d = [x for x in diffs if x != 0]
    m = len(d)
    if m == 0:
        return float("nan"), float("nan"), float("nan")
    a = sorted((abs(x), i) for i, x in enumerate(d))
    ranks = [0.0] * m
    i, ties = 0, []
    while i < m:
        j = i
        while j + 1 < m and a[j + 1][0] == a[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[a[k][1]] = (i + j) / 2.0 + 1.0
        if j > i:
            ties.append(j - i + 1)
        i = j + 1
    t_plus = sum(r for r, x in zip(ranks, d) if x > 0)
    t_minus = sum(r for r, x in zip(ranks, d) if x < 0)
    stat = min(t_plus, t_minus)
    mean = m * (m + 1) / 4.0
    sd = math.sqrt(m * (m + 1) * (2 * m + 1) / 24.0)
    if not ties:
        int_ranks = list(range(1, m + 1))
        count = 0
        for mask in range(1 << m):
            s = sum(r for b, r in enumerate(int_ranks) if mask >> b & 1)
            if s <= stat:
                count += 1
        p = min(1.0, 2.0 * count / (1 << m))
    else:
        var = m * (m + 1) * (2 * m + 1) / 24.0 - sum(t ** 3 - t for t in ties) / 48.0
        z = (stat - mean) / math.sqrt(var) if var > 0 else 0.0
        p = min(1.0, 2.0 * (1.0 - _phi(abs(z))))
    effect = ((stat - mean) / sd) / math.sqrt(n_folds)
    return stat, p, effect


def _wilcoxon_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("fold")
    diff = (pdf["r2_model"] - pdf["r2_zero"]).tolist()
    stat, p, eff = signed_rank(diff)
    return pd.DataFrame(
        {
            "model": [pdf["model"].iloc[0]],
            "mean_r2_model": [float(pdf["r2_model"].mean())],
            "mean_r2_zero": [float(pdf["r2_zero"].mean())],
            "mean_diff": [float(sum(diff) / len(diff))],
            "statistic": [stat],
            "p_value": [p],
            "effect_r": [eff],
            "significant": ["Yes" if p == p and p < 0.05 else "No"],
        }
    )


def wilcoxon_fold_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-rank test of each model's fold R-squared against the zero predictor's.

    The input of the test is the (model, fold) table of five rows per model,
    so the per-model statistic runs as a grouped pandas function on it.
    """
    schema = (
        "model string, mean_r2_model double, mean_r2_zero double, mean_diff double, statistic double, "
        "p_value double, effect_r double, significant string"
    )
    return fold_r2(spark, data_dir).groupBy("model").applyInPandas(_wilcoxon_group, schema)


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

_XY = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
xy AS (SELECT mack, date,
  lag(close, 1) OVER w / lag(close, 2) OVER w - 1 AS x,
  ln(lead(close, 1) OVER w / close) AS y
  FROM clean_bars WINDOW w AS (PARTITION BY mack ORDER BY date)),
r AS (SELECT * FROM xy WHERE x IS NOT NULL AND y IS NOT NULL)
"""
)

BASELINE_FOLD_R2_SQL = (
    _XY
    + """, p AS (SELECT *, row_number() OVER (ORDER BY date, mack) - 1 AS pos, count(*) OVER () AS n FROM r),
q AS (SELECT *, n // 6 AS t FROM p),
f AS (SELECT *, CASE WHEN t > 0 AND pos >= n - 5 * t THEN 6 - CAST(ceil((n - pos) / t) AS INTEGER) ELSE 0 END AS fold FROM q),
folds AS (SELECT DISTINCT fold, n, t FROM f WHERE fold >= 1),
phi AS (SELECT k.fold, covar_samp(f.x, f.y) / (var_pop(f.x) + 1e-12) AS phi
        FROM folds k JOIN f ON f.pos < k.n - (6 - k.fold) * k.t GROUP BY k.fold),
s AS (SELECT f.fold, f.y, ph.phi * f.x AS ar, 0.0 AS rw FROM f JOIN phi ph USING (fold)),
m AS (SELECT fold, count(*) AS n_test, sum((y - ar) ^ 2) AS sse_ar, sum(y ^ 2) AS sse_rw, var_pop(y) * count(*) AS sst FROM s GROUP BY fold)
SELECT CAST(fold AS INTEGER) AS fold, 'ar1' AS model, n_test,
  CASE WHEN sst = 0 THEN CASE WHEN sse_ar = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse_ar / sst END AS r2 FROM m
UNION ALL
SELECT CAST(fold AS INTEGER), 'random_walk', n_test,
  CASE WHEN sst = 0 THEN CASE WHEN sse_rw = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse_rw / sst END FROM m"""
)


def _metrics_sql(keys: str, source: str) -> str:
    """Test metrics of yhat against y over ``source`` rows grouped by ``keys`` (may be empty)."""
    g = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    on = " AND ".join(f"a.{k.strip()} IS NOT DISTINCT FROM b.{k.strip()}" for k in keys.split(",")) if keys else "TRUE"
    using = ", ".join(f"a.{k.strip()}" for k in keys.split(",")) + ", " if keys else ""
    return f"""
ts AS (SELECT *, CASE WHEN y > 0 THEN 1 ELSE 0 END AS t, CASE WHEN yhat > 0 THEN 1 ELSE 0 END AS p FROM {source}),
reg AS (SELECT {sel} count(*) AS n_test, sum((y - yhat) ^ 2) AS sse, var_pop(y) * count(*) AS sst, avg(abs(y - yhat)) AS mae,
  sum(CASE WHEN t = p THEN 1 ELSE 0 END) AS hit, sum(t * p) AS tp, sum((1 - t) * p) AS fp, sum(t * (1 - p)) AS fn,
  sum(t) AS pos, sum(1 - t) AS neg FROM ts {g}),
sg AS (SELECT {sel} yhat AS s, sum(t) AS ps, sum(1 - t) AS ns FROM ts {g}{', ' if keys else 'GROUP BY '}yhat),
sc AS (SELECT *, coalesce(sum(ns) OVER ({part} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM sg),
au AS (SELECT {sel} sum(ps * (nb + 0.5 * ns)) AS u FROM sc {g})
SELECT {using}a.n_test,
  CASE WHEN a.sst = 0 THEN CASE WHEN a.sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - a.sse / a.sst END AS r2,
  sqrt(a.sse / a.n_test) AS rmse, a.mae, a.hit / a.n_test AS accuracy,
  CASE WHEN a.pos = 0 OR a.neg = 0 OR a.tp + a.fp = 0 THEN 0.0 ELSE a.tp / (a.tp + a.fp) END AS precision,
  CASE WHEN a.pos = 0 OR a.neg = 0 THEN 0.0 ELSE a.tp / (a.tp + a.fn) END AS recall,
  CASE WHEN a.pos = 0 OR a.neg = 0 OR 2 * a.tp + a.fp + a.fn = 0 THEN 0.0 ELSE 2 * a.tp / (2 * a.tp + a.fp + a.fn) END AS f1,
  CASE WHEN a.pos = 0 OR a.neg = 0 THEN 0.5 ELSE b.u / (a.pos * a.neg) END AS auc
FROM reg a JOIN au b ON {on}"""


RANDOM_WALK_BASELINE_SQL = (
    _XY + ", test AS (SELECT y, 0.0 AS yhat FROM r WHERE date >= DATE '2023-01-01'), " + _metrics_sql("", "test")
)

AR1_BASELINE_SQL = (
    _XY
    + """, phi AS (SELECT covar_samp(x, y) / (var_pop(x) + 1e-12) AS phi, count(*) AS n_train FROM r WHERE date < DATE '2023-01-01'),
test AS (SELECT y, phi * x AS yhat FROM r, phi WHERE date >= DATE '2023-01-01'), m AS (WITH """
    + _metrics_sql("", "test")
    + ") SELECT phi, n_train, m.* FROM phi, m"
)

AR1_BY_SECTOR_SQL = (
    _XY
    + ", "
    + SECTOR_MAP_SQL
    + """, rs AS (SELECT r.*, sm.sector FROM r JOIN sector_map sm USING (mack)),
phi AS (SELECT sector, covar_samp(x, y) / (var_pop(x) + 1e-12) AS phi, count(*) AS n_train FROM rs
        WHERE date < DATE '2023-01-01' GROUP BY sector),
test AS (SELECT rs.sector, y, phi * x AS yhat FROM rs JOIN phi USING (sector) WHERE date >= DATE '2023-01-01'), m AS (WITH """
    + _metrics_sql("sector", "test")
    + """) SELECT m.sector, phi, n_train, n_test, r2, rmse, mae, accuracy, precision, recall, f1, auc
FROM phi JOIN m USING (sector)"""
)
