"""Evaluation of archived forecasts against realised log returns.

Evaluation rows join each forecast to the clean bar on its origin and to the
bar ``horizon`` rows later.  The realised value comes from ``lead`` windows
over the clean bars (one per distinct horizon, a handful), so the forecasts
meet the bars in a single equi-join on (mack, date) instead of a second join
on a row index.

Metrics are grouped aggregations (see :mod:`tickpanel.operators.metrics`).
Bootstrap intervals use Poisson(1) row weights drawn from a hash of the row
and the resample number, so a lost task recomputes the same resample.  For
R-squared each task draws the weights of all resamples beside its rows and
passes on only their weighted sums.  Backtest paths are
prefix sums over (date, mack); they are decomposed into one block per
(model, date) so that no task holds a model's whole series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import normal_cdf, positive, safe_div, three_class
from tickpanel.operators import metrics as M
from tickpanel.operators import windows as W
from tickpanel.operators.vectors import sum_vectors
from tickpanel.plans.common import EVAL_ROWS_SQL, SECTOR_MAP_SQL, bars, sectors_of
from tickpanel.sources.tables import read_table

MODELS = [
    "fundamental",
    "technical",
    "sentiment",
    "fundamental_technical",
    "fundamental_sentiment",
    "technical_sentiment",
    "all",
]
# pair model -> its two single-group parts
PAIRS = {
    "fundamental_technical": ("fundamental", "technical"),
    "fundamental_sentiment": ("fundamental", "sentiment"),
    "technical_sentiment": ("technical", "sentiment"),
}
FLAT_BAND = 1e-6
BOOTSTRAP_RESAMPLES = 1000
TRADING_DAYS = 252


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def with_truth(fc: DataFrame, clean: DataFrame) -> DataFrame:
    """Forecast rows with ``has_bar`` and realised ``y`` = ln(close[t + horizon] / close[t]).

    Every forecast row is kept (left join); ``y`` is NULL when the origin has
    no clean bar, the later row does not exist or a close is NULL or not
    positive.
    """
    horizons = sorted(r[0] for r in fc.select("horizon").distinct().collect() if r[0] is not None)
    leads = {f"_c{h}": F.lead("close", h).over(W.ordered()) for h in horizons if h > 0}
    b = clean.select("mack", "date", "close").withColumns(leads) if leads else clean.select("mack", "date", "close")
    later = F.lit(None).cast("double")
    for h in horizons:
        if h > 0:
            later = F.when(F.col("horizon") == h, F.col(f"_c{h}")).otherwise(later)
    ratio = safe_div(later, F.col("close"))
    j = fc.join(b.withColumn("_bar", F.lit(True)), ["mack", "date"], "left")
    return j.select(
        *fc.columns,
        F.coalesce(F.col("_bar"), F.lit(False)).alias("has_bar"),
        F.when((F.col("close") > 0) & (later > 0), F.ln(ratio)).alias("y"),
    )


def eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with non-null yhat and prob_up, a clean origin bar and a realised y; t = 1 if y > 0."""
    ev = with_truth(forecasts(spark, data_dir), bars(spark, data_dir))
    ev = ev.filter(F.col("yhat").isNotNull() & F.col("prob_up").isNotNull() & F.col("y").isNotNull())
    return ev.withColumn("t", positive("y"))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with a prediction and a realised return: residual, absolute and squared error."""
    ev = with_truth(forecasts(spark, data_dir), bars(spark, data_dir))
    ev = ev.filter(F.col("yhat").isNotNull() & F.col("y").isNotNull())
    r = F.col("y") - F.col("yhat")
    return ev.select(
        "model", "mack", "date", "horizon", "y", "yhat",
        r.alias("residual"), F.abs(r).alias("abs_error"), (r * r).alias("sq_error"),
    )


def forecast_signals(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Predicted signal (yhat > threshold) next to the realised one, for every forecast with a yhat."""
    ev = with_truth(forecasts(spark, data_dir), bars(spark, data_dir)).filter(F.col("yhat").isNotNull())
    t = F.lit(threshold)
    return ev.select(
        "model", "mack", "date", "horizon", "yhat", "y",
        F.when(F.col("yhat") > t, 1).otherwise(0).cast("int").alias("signal_pred"),
        F.when(F.col("y").isNull(), None).when(F.col("y") > t, 1).otherwise(0).cast("int").alias("signal_true"),
    )


def forecast_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.regression_metrics(eval_rows(spark, data_dir), ["model"])


def forecast_direction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = eval_rows(spark, data_dir)
    counts = M.binary_counts(ev, ["model"], F.col("t"), positive("yhat"))
    return M.binary_scores(counts).select("model", "n", "accuracy", "precision", "recall", "f1")


def model_auc(ev: DataFrame, keys: list[str], score: str = "prob_up", out: str = "auc") -> DataFrame:
    return M.auc(ev, keys, "t", score, out=out)


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = eval_rows(spark, data_dir)
    n = ev.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return (
        n.join(model_auc(ev, ["model"], "yhat", "auc_yhat"), "model")
        .join(model_auc(ev, ["model"], "prob_up", "auc_prob"), "model")
        .select("model", "n", "auc_yhat", "auc_prob")
    )


def _with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_rows(spark, data_dir).join(sectors_of(spark, data_dir), "mack")


def forecast_auc_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _with_sector(spark, data_dir)
    n = ev.groupBy("model", "sector").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return n.join(model_auc(ev, ["model", "sector"]), ["model", "sector"]).select("model", "sector", "n", "auc")


def sector_model_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC by sector (rows) and model (columns); the model list is fixed, so the pivot needs no extra pass."""
    a = model_auc(_with_sector(spark, data_dir), ["model", "sector"])
    p = a.groupBy("sector").pivot("model", MODELS).agg(F.first("auc"))
    return p.select("sector", *[F.col(f"`{m}`").cast("double").alias(f"auc_{m}") for m in MODELS])


def forecast_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = eval_rows(spark, data_dir)
    n = ev.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return n.join(M.average_precision(ev, ["model"], "t", "prob_up"), "model").select("model", "n", "average_precision")


def forecast_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(eval_rows(spark, data_dir), ["model"], "t", "prob_up")


def forecast_pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_points(eval_rows(spark, data_dir), ["model"], "t", "prob_up")


def _three_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = eval_rows(spark, data_dir)
    return ev.select("model", three_class("y", FLAT_BAND).alias("tc"), three_class("yhat", FLAT_BAND).alias("pc"))


def forecast_confusion_3class(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion(_three_class_rows(spark, data_dir), ["model"], "tc", "pc")


def forecast_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _three_class_rows(spark, data_dir)
    acc = rows.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.when(F.col("tc") == F.col("pc"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    f1 = M.per_class_f1(rows, ["model"], "tc", "pc").groupBy("model").agg(F.avg("f1").alias("macro_f1"))
    return acc.join(f1, "model").select("model", "n", "accuracy", "macro_f1")


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class (0, 1) precision / recall / F1 / support of prob_up >= 0.5, with macro and weighted averages."""
    ev = eval_rows(spark, data_dir).select(
        "model", "t", F.when(F.col("prob_up") >= 0.5, 1).otherwise(0).cast("int").alias("p")
    )
    pc = M.per_class_f1(ev, ["model"], "t", "p")
    classes = pc.select(
        "model", F.col("cls").cast("string").alias("row"), "precision", "recall", "f1", "support"
    )
    total = ev.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    s = F.col("support").cast("double")
    avgs = pc.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * s) / F.sum(s)).alias("wp"),
        (F.sum(F.col("recall") * s) / F.sum(s)).alias("wr"),
        (F.sum(F.col("f1") * s) / F.sum(s)).alias("wf"),
    ).join(total, "model")
    macro = avgs.select("model", F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("_n").alias("support"))
    weighted = avgs.select("model", F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("_n").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def pooled_threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of a model pooled: accuracy of prob_up >= 0.5 against up moves, predicted and true up shares."""
    ev = with_truth(forecasts(spark, data_dir), bars(spark, data_dir))
    ev = ev.filter(F.col("prob_up").isNotNull() & F.col("y").isNotNull())
    pred = F.when(F.col("prob_up") >= 0.5, 1.0).otherwise(0.0)
    truth = F.when(F.col("y") > 0, 1.0).otherwise(0.0)
    return ev.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.when(pred == truth, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(pred).alias("pred_up_share"),
        F.avg(truth).alias("true_up_share"),
    )


def _r2_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = eval_rows(spark, data_dir)
    reg = M.regression_metrics(ev, ["model"]).select("model", "r2")
    return reg.join(model_auc(ev, ["model"]), "model")


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by test R-squared (best first, ties by name), AUC alongside.

    The ranked table has one row per model, so an unpartitioned window is fine.
    """
    t = _r2_auc(spark, data_dir)
    return t.select(
        "model", "r2", "auc", F.row_number().over(Window.orderBy(F.desc("r2"), "model")).cast("int").alias("rank")
    )


def combination_effect(spark: SparkSession, data_dir: str, band: float = 0.005) -> DataFrame:
    """Pair model AUC minus the better of its two parts: SYNERGY / NEUTRAL / INTERFERENCE."""
    a = model_auc(eval_rows(spark, data_dir), ["model"])
    spark_ = a.sparkSession
    pairs = spark_.createDataFrame([(p, x, y) for p, (x, y) in PAIRS.items()], "pair string, part_a string, part_b string")
    pa = a.select(F.col("model").alias("pair"), F.col("auc").alias("auc_pair"))
    aa = a.select(F.col("model").alias("part_a"), F.col("auc").alias("auc_a"))
    ab = a.select(F.col("model").alias("part_b"), F.col("auc").alias("auc_b"))
    j = pairs.join(pa, "pair").join(aa, "part_a").join(ab, "part_b")
    a_wins = F.col("auc_a") >= F.col("auc_b")
    j = j.withColumns(
        {
            "best_part": F.when(a_wins, F.col("part_a")).otherwise(F.col("part_b")),
            "auc_best_part": F.greatest("auc_a", "auc_b"),
        }
    ).withColumn("effect", F.col("auc_pair") - F.col("auc_best_part"))
    verdict = F.when(F.col("effect") > band, "SYNERGY").when(F.col("effect") < -band, "INTERFERENCE").otherwise("NEUTRAL")
    return j.select("pair", "auc_pair", "best_part", "auc_best_part", "effect", verdict.alias("verdict"))


def all_vs_best_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    a = model_auc(eval_rows(spark, data_dir), ["model"])
    best = (
        a.filter(F.col("model").isin(list(PAIRS)))
        .select(F.min_by(F.struct("model", "auc"), F.struct(-F.col("auc"), F.col("model"))).alias("b"))
        .select(F.col("b.model").alias("best_pair"), F.col("b.auc").alias("auc_best_pair"))
    )
    al = a.filter(F.col("model") == "all").select(F.col("auc").alias("auc_all"))
    return best.crossJoin(al).select(
        "best_pair", "auc_best_pair", "auc_all", (F.col("auc_all") - F.col("auc_best_pair")).alias("difference")
    ).filter(F.col("best_pair").isNotNull())


def diebold_mariano(spark: SparkSession, data_dir: str) -> DataFrame:
    """DM statistic of each model against the zero forecast, squared and absolute loss, normal p-values."""
    ev = eval_rows(spark, data_dir)
    e = F.col("y") - F.col("yhat")
    d_sq = e * e - F.col("y") * F.col("y")
    d_abs = F.abs(e) - F.abs(F.col("y"))
    agg = ev.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(d_sq).alias("m_sq"), F.var_samp(d_sq).alias("v_sq"),
        F.avg(d_abs).alias("m_abs"), F.var_samp(d_abs).alias("v_abs"),
    )

    def stat(m, v):
        return F.when((F.col("n") >= 2) & (F.col(v) > 0), F.col(m) / F.sqrt(F.col(v) / F.col("n")))

    agg = agg.withColumns({"dm_sq": stat("m_sq", "v_sq"), "dm_abs": stat("m_abs", "v_abs")})
    return agg.select(
        "model", "n",
        "dm_sq", (2.0 * (1.0 - normal_cdf(F.abs("dm_sq")))).alias("p_sq"),
        "dm_abs", (2.0 * (1.0 - normal_cdf(F.abs("dm_abs")))).alias("p_abs"),
    )


# ---------------------------------------------------------------------------
# Bootstrap: Poisson(1) weights per (row, resample) from a hash.
# ---------------------------------------------------------------------------


def _poisson_thresholds(kmax: int = 12) -> list[float]:
    """Cumulative Poisson(1) probabilities P(K <= k), k = 0..kmax-1."""
    out, acc = [], 0.0
    for k in range(kmax):
        acc += math.exp(-1.0) / math.factorial(k)
        out.append(acc)
    return out


ROW_IDS = ("model", "mack", "date", "horizon")


def poisson_weights(row_hash: np.ndarray, resamples: int) -> np.ndarray:
    """Poisson(1) weights, one row per hash and one column per resample, from well-mixed 64-bit integers."""
    z = row_hash.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    u = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_poisson_thresholds(), u, side="right").astype(float)


def _resampled_sums(ev: DataFrame, resamples: int, seed: int, ids) -> DataFrame:
    """Per model and resample b: the weighted sums sw, sy, syy and sse."""
    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            for start in range(0, len(pdf), 1000):  # bounds the block of weights
                for model, g in pdf.iloc[start:start + 1000].groupby("model", dropna=False):
                    y, e = g["y"].to_numpy(), (g["y"] - g["yhat"]).to_numpy()
                    sums = np.stack([np.ones(len(g)), y, y * y, e * e]) @ poisson_weights(g["h"].to_numpy(), resamples)
                    acc[model] = acc.get(model, 0.0) + sums.ravel()
        yield pd.DataFrame([(m, v.tolist()) for m, v in acc.items()], columns=["model", "v"])

    rows = ev.select("model", "y", "yhat", F.xxhash64(F.lit(seed), *ids).alias("h"))
    summed = sum_vectors(rows.mapInPandas(partial, "model string, v array<double>"), ["model"])
    parts = [F.slice("v", i * resamples + 1, resamples).alias(name) for i, name in enumerate(("sw", "sy", "syy", "sse"))]
    return summed.select("model", *parts).select("model", F.posexplode(F.arrays_zip("sw", "sy", "syy", "sse")).alias("b", "s")).select(
        "model", "b", "s.*").where("sw > 0")


def bootstrap_r2_ci(spark: SparkSession, data_dir: str, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 42) -> DataFrame:
    """R-squared with a 95% percentile interval from ``resamples`` Poisson-bootstrap resamples.

    Each resample's R-squared comes from four weighted sums (n, sum y,
    sum y^2, SSE); only these leave a task, whatever its number of rows.
    """
    return r2_with_interval(eval_rows(spark, data_dir), resamples, seed)


def r2_with_interval(ev: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 42, ids=ROW_IDS) -> DataFrame:
    """Per model: n, R-squared and its 95% Poisson-bootstrap percentile interval.

    ``ev`` holds model, y, yhat and the row identifier columns ``ids``
    (hashed with the seed and the resample number to draw each weight).
    """
    base = M.regression_metrics(ev, ["model"]).select("model", "n", "r2")
    per = _resampled_sums(ev, resamples, seed, ids)
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("sw")
    per = per.withColumn("r2b", M.r2_expr(F.col("sse"), F.greatest(sst, F.lit(0.0))))
    ci = per.groupBy("model").agg(
        F.percentile("r2b", 0.025).alias("ci_low"), F.percentile("r2b", 0.975).alias("ci_high")
    )
    return base.join(ci, "model", "left").select("model", "n", "r2", "ci_low", "ci_high")


class _ScoreRuns:
    """One model's rows of a task, met in order of score: the weight of ups and downs in every resample at the first score, between, and at the last.

    Other tasks may hold more rows of the first and last score, so these two stand alone; all pairs between are counted here.
    """

    def __init__(self, model: str | None) -> None:
        self.model, self.first, self.between, self.last = model, None, None, None

    def add(self, score: np.ndarray, up: np.ndarray, weights: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])
        ups = np.add.reduceat(weights * up[:, None], starts)
        downs = np.add.reduceat(weights, starts) - ups
        score = score[starts]
        if self.last is not None and self.last[0] == score[0]:
            ups[0] += self.last[1]
            downs[0] += self.last[2]
        elif self.last is not None:
            score, ups, downs = np.r_[self.last[0], score], np.vstack([self.last[1], ups]), np.vstack([self.last[2], downs])
        self.last = score[-1], ups[-1], downs[-1]
        done = slice(0, -1)
        if self.first is None and len(score) > 1:
            self.first, done = (score[0], ups[0], downs[0]), slice(1, -1)
        score, ups, downs = score[done], ups[done], downs[done]
        if len(score):
            start, u, d, right = self.between or (score[0], 0.0, 0.0, 0.0)
            below = d + np.cumsum(downs, 0) - downs
            self.between = start, u + ups.sum(0), d + downs.sum(0), right + (ups * (below + downs / 2)).sum(0)

    def table(self) -> pd.DataFrame:
        alone = [(score, u, d, u * d * 0, True) for score, u, d in filter(None, (self.first, self.last))]
        runs = alone + ([(*self.between, False)] if self.between else [])
        return pd.DataFrame([(self.model, score, u, d, right, one) for score, u, d, right, one in runs], columns=["model", "score", "ups", "downs", "right", "one_score"])


def _resampled_auc(ev: DataFrame, resamples: int, seed: int, ids) -> DataFrame:
    """Per model and resample with both classes: ``aucb``."""
    def runs(batches):
        found = None
        for pdf in batches:
            for start in range(0, len(pdf), 1000):  # bounds the block of weights
                for model, g in pdf.iloc[start:start + 1000].groupby("model", sort=False, dropna=False):
                    if found is None or found.model != model:
                        if found is not None:
                            yield found.table()
                        found = _ScoreRuns(model)
                    found.add(g["prob_up"].to_numpy(), g["t"].to_numpy(float), poisson_weights(g["h"].to_numpy(), resamples))
        if found is not None:
            yield found.table()

    rows = ev.select("model", "prob_up", "t", F.xxhash64(F.lit(seed), *ids).alias("h"))
    order = rows.repartitionByRange("model", "prob_up", "h").sortWithinPartitions("model", "prob_up", "h")
    found = order.mapInPandas(runs, "model string, score double, ups array<double>, downs array<double>, right array<double>, one_score boolean")
    sums = found.select("model", "score", "one_score", F.posexplode(F.arrays_zip("ups", "downs", "right")).alias("b", "s")).groupBy("model", "b", "score", "one_score").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("ups", "downs", "right")])
    below = F.coalesce(F.sum("downs").over(Window.partitionBy("model", "b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    inside = F.when(F.col("one_score"), F.col("ups") * F.col("downs") / 2).otherwise(F.col("right"))
    total = sums.withColumn("right", inside + F.col("ups") * below).groupBy("model", "b").agg(*[F.sum(c).alias(c) for c in ("ups", "downs", "right")])
    return total.where("ups > 0 and downs > 0").select("model", "b", F.expr("right / (ups * downs)").alias("aucb"))


def bootstrap_auc_ci(spark: SparkSession, data_dir: str, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 42) -> DataFrame:
    """ROC AUC with a 95% percentile interval over Poisson-bootstrap resamples; one-class resamples skipped.

    The rows are sorted by score once. Each task passes on what every resample holds in its runs of scores, so the data that is shuffled
    after the sort grows with tasks and resamples, not with rows.
    """
    ev = eval_rows(spark, data_dir)
    n = ev.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    base = n.join(model_auc(ev, ["model"]), "model")
    per = _resampled_auc(ev, resamples, seed, ROW_IDS)
    ci = per.groupBy("model").agg(
        F.percentile("aucb", 0.025).alias("ci_low"), F.percentile("aucb", 0.975).alias("ci_high"),
        F.count(F.lit(1)).cast("bigint").alias("used"),
    )
    return base.join(ci, "model", "left").select(
        "model", "n", "auc", "ci_low", "ci_high", F.coalesce("used", F.lit(0)).cast("bigint").alias("used")
    )


# ---------------------------------------------------------------------------
# Backtests.
# ---------------------------------------------------------------------------


def _strategy(ev: DataFrame) -> DataFrame:
    return ev.select(
        "model", "mack", "date",
        F.when(F.col("yhat") > 0, F.col("y")).otherwise(0.0).alias("r_s"),
        F.col("y").alias("r_h"),
    )


def _path_stats(rows: DataFrame, r: str, prefix: str) -> DataFrame:
    """Per model: n, cum_return, sharpe, max_drawdown of the series ordered by (date, mack).

    Cumulative log wealth S_j and its running peak P_j are built from blocks
    of one (model, date): a per-block table (models x trading days, bounded by
    the calendar) carries the offsets and the peak of all earlier blocks;
    inside a block a window ordered by mack finishes the prefix.
    """
    blk = rows.groupBy("model", "date").agg(F.sum(r).alias("_bs"))
    wm = Window.partitionBy("model").orderBy("date")
    prior = wm.rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.partitionBy("model", "date").orderBy("mack")
    run = wb.rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select(
        "model", "date", "mack", r,
        F.sum(r).over(run).alias("_ls"),
    ).withColumn("_lm", F.max("_ls").over(run))
    blk_max = local.groupBy("model", "date").agg(F.max("_ls").alias("_bm"))
    blk = blk.join(blk_max, ["model", "date"]).withColumn(
        "_off", F.coalesce(F.sum("_bs").over(prior), F.lit(0.0))
    ).withColumn("_peak_before", F.max(F.col("_off") + F.col("_bm")).over(prior))
    j = local.join(F.broadcast(blk.select("model", "date", "_off", "_peak_before")), ["model", "date"])
    s = F.col("_off") + F.col("_ls")
    peak = F.greatest(F.coalesce(F.col("_peak_before"), F.lit(float("-inf"))), F.col("_off") + F.col("_lm"))
    dd = F.exp(s) / (F.exp(peak) + 1e-12) - 1.0
    out = j.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(r).alias("_sum"), F.avg(r).alias("_mean"), F.stddev_pop(r).alias("_sd"), F.min(dd).alias("_mdd"),
    )
    sharpe = F.when(F.col("_sd") < 1e-12, 0.0).otherwise(F.col("_mean") / F.col("_sd") * math.sqrt(TRADING_DAYS))
    return out.select(
        "model", "n",
        (F.exp("_sum") - 1.0).alias(f"{prefix}cum_return"),
        sharpe.alias(f"{prefix}sharpe"),
        F.col("_mdd").alias(f"{prefix}max_drawdown"),
    )


def backtest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat on yhat > 0 over pooled rows, next to buy and hold, per model."""
    rows = _strategy(eval_rows(spark, data_dir))
    s = _path_stats(rows, "r_s", "")
    h = _path_stats(rows, "r_h", "bh_").drop("n")
    return s.join(h, "model").select(
        "model", "n", "cum_return", "sharpe", "max_drawdown", "bh_cum_return", "bh_sharpe", "bh_max_drawdown"
    )


def backtest_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight daily portfolio per model: mean long-or-flat return of the day, wealth and drawdown paths.

    The daily table is one row per (model, trading day), bounded by the calendar.
    """
    rows = _strategy(eval_rows(spark, data_dir))
    d = rows.groupBy("model", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickers"),
        F.avg("r_s").alias("port_return"),
        F.avg("r_h").alias("hold_return"),
    )
    w = Window.partitionBy("model").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("wealth", F.exp(F.sum("port_return").over(w)))
    d = d.withColumn("drawdown", F.col("wealth") / (F.max("wealth").over(w) + 1e-12) - 1.0)
    return d.select("model", "date", "tickers", "port_return", "hold_return", "wealth", "drawdown")


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

_EV = EVAL_ROWS_SQL + ", evt AS (SELECT *, CASE WHEN y > 0 THEN 1 ELSE 0 END AS t FROM ev)\n"

FORECAST_REGRESSION_METRICS_SQL = (
    _EV
    + """, m AS (SELECT model, count(*) AS n, sum((y - yhat) ^ 2) AS sse, avg(y) AS ybar, avg(abs(y - yhat)) AS mae,
                  sum(abs(y - yhat)) AS sae FROM evt GROUP BY model),
d AS (SELECT e.model, sum((e.y - m.ybar) ^ 2) AS sst, sum(abs(e.y - m.ybar)) AS sad FROM evt e JOIN m USING (model) GROUP BY e.model)
SELECT model, n, CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
  sqrt(sse / n) AS rmse, mae, CASE WHEN sad = 0 THEN NULL ELSE sae / sad END AS rae
FROM m JOIN d USING (model)"""
)

FORECAST_DIRECTION_METRICS_SQL = (
    _EV
    + """, c AS (SELECT model, count(*) AS n,
   sum(CASE WHEN t = 1 AND yhat > 0 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN t = 0 AND yhat > 0 THEN 1 ELSE 0 END) AS fp,
   sum(CASE WHEN t = 1 AND yhat <= 0 THEN 1 ELSE 0 END) AS fn, sum(CASE WHEN t = 0 AND yhat <= 0 THEN 1 ELSE 0 END) AS tn
  FROM evt GROUP BY model)
SELECT model, n, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 OR tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 OR 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""
)


def _auc_sql(keys: str, score: str, name: str) -> str:
    return f"""
{name}_g AS (SELECT {keys}, {score} AS s, sum(t) AS pos, sum(1 - t) AS neg FROM evt GROUP BY {keys}, {score}),
{name}_c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
             FROM {name}_g),
{name} AS (SELECT {keys}, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.5
                   ELSE sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM {name}_c GROUP BY {keys})"""


FORECAST_AUC_SQL = (
    _EV
    + ", "
    + _auc_sql("model", "yhat", "ay")
    + ", "
    + _auc_sql("model", "prob_up", "ap")
    + """
SELECT model, (SELECT count(*) FROM evt e WHERE e.model = ay.model) AS n, ay.auc AS auc_yhat, ap.auc AS auc_prob
FROM ay JOIN ap USING (model)"""
)

FORECAST_AUC_BY_SECTOR_SQL = (
    EVAL_ROWS_SQL
    + ", "
    + SECTOR_MAP_SQL
    + """, evt AS (SELECT ev.*, sm.sector, CASE WHEN y > 0 THEN 1 ELSE 0 END AS t FROM ev JOIN sector_map sm USING (mack)), """
    + _auc_sql("model, sector", "prob_up", "a")
    + """, n AS (SELECT model, sector, count(*) AS n FROM evt GROUP BY model, sector)
SELECT model, sector, n, auc FROM n JOIN a USING (model, sector)"""
)

FORECAST_RESIDUALS_SQL = (
    EVAL_ROWS_SQL.replace(
        "ev AS (SELECT * FROM truth WHERE yhat IS NOT NULL AND prob_up IS NOT NULL AND y IS NOT NULL)",
        "ev AS (SELECT * FROM truth WHERE yhat IS NOT NULL AND y IS NOT NULL)",
    )
    + """
SELECT model, mack, date, horizon, y, yhat, y - yhat AS residual, abs(y - yhat) AS abs_error, (y - yhat) ^ 2 AS sq_error FROM ev"""
)

FORECAST_CONFUSION_3CLASS_SQL = (
    _EV
    + """, c AS (SELECT model,
    CASE WHEN y > 0.000001 THEN 1 WHEN y < -0.000001 THEN -1 ELSE 0 END AS tc,
    CASE WHEN yhat > 0.000001 THEN 1 WHEN yhat < -0.000001 THEN -1 ELSE 0 END AS pc FROM evt),
g AS (SELECT m.model, a.v AS true_class, b.v AS pred_class FROM (SELECT DISTINCT model FROM evt) m,
      (VALUES (-1), (0), (1)) a(v), (VALUES (-1), (0), (1)) b(v))
SELECT g.model, CAST(g.true_class AS INTEGER) AS true_class, CAST(g.pred_class AS INTEGER) AS pred_class,
  (SELECT count(*) FROM c WHERE c.model = g.model AND c.tc = g.true_class AND c.pc = g.pred_class) AS count FROM g"""
)

POOLED_THRESHOLD_ACCURACY_SQL = (
    EVAL_ROWS_SQL.replace(
        "ev AS (SELECT * FROM truth WHERE yhat IS NOT NULL AND prob_up IS NOT NULL AND y IS NOT NULL)",
        "ev AS (SELECT * FROM truth WHERE prob_up IS NOT NULL AND y IS NOT NULL)",
    )
    + """
SELECT model, count(*) AS n,
  avg(CASE WHEN (prob_up >= 0.5) = (y > 0) THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN prob_up >= 0.5 THEN 1.0 ELSE 0.0 END) AS pred_up_share,
  avg(CASE WHEN y > 0 THEN 1.0 ELSE 0.0 END) AS true_up_share
FROM ev GROUP BY model"""
)

BACKTEST_POOLED_SQL = (
    _EV
    + """, r AS (SELECT model, date, mack, CASE WHEN yhat > 0 THEN y ELSE 0 END AS rs, y AS rh FROM evt),
p AS (SELECT *, exp(sum(rs) OVER w) AS ws, exp(sum(rh) OVER w) AS wh FROM r
      WINDOW w AS (PARTITION BY model ORDER BY date, mack ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, ws / (max(ws) OVER w + 1e-12) - 1 AS ds, wh / (max(wh) OVER w + 1e-12) - 1 AS dh FROM p
      WINDOW w AS (PARTITION BY model ORDER BY date, mack ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, count(*) AS n, exp(sum(rs)) - 1 AS cum_return,
  CASE WHEN stddev_pop(rs) < 1e-12 THEN 0.0 ELSE avg(rs) / stddev_pop(rs) * sqrt(252) END AS sharpe, min(ds) AS max_drawdown,
  exp(sum(rh)) - 1 AS bh_cum_return,
  CASE WHEN stddev_pop(rh) < 1e-12 THEN 0.0 ELSE avg(rh) / stddev_pop(rh) * sqrt(252) END AS bh_sharpe, min(dh) AS bh_max_drawdown
FROM q GROUP BY model"""
)

BACKTEST_BY_DATE_SQL = (
    _EV
    + """, d AS (SELECT model, date, count(*) AS tickers, avg(CASE WHEN yhat > 0 THEN y ELSE 0 END) AS port_return,
              avg(y) AS hold_return FROM evt GROUP BY model, date),
w AS (SELECT *, exp(sum(port_return) OVER (PARTITION BY model ORDER BY date)) AS wealth FROM d)
SELECT model, date, tickers, port_return, hold_return, wealth,
  wealth / (max(wealth) OVER (PARTITION BY model ORDER BY date) + 1e-12) - 1 AS drawdown FROM w"""
)
