"""Model jobs on the feature panel: ablation by feature group, the sector x group grid, time-series
cross-validation, paired group comparison, best-model refit and explanations.

Every model here is trained by :mod:`tickpanel.operators.neural`, which fits
all networks of a job (one per group, per sector and group, or per fold and
group) in the same distributed passes.  The stacked training rows are
checkpointed once to the shared checkpoint folder, so the Newton passes read
materialised rows instead of re-running the panel windows, and a lost
executor does not replay the lineage.

Splits are temporal: rows dated before the split date train, the rest test;
cross-validation folds are expanding blocks of the rows ordered by (date,
ticker), each test block after all its training rows.
"""

from __future__ import annotations

import logging
import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.operators import metrics as M
from tickpanel.operators.deep import Net, fit_deep_nets
from tickpanel.operators.importance import shuffled_drops
from tickpanel.operators.neural import fit_keyed_nets
from tickpanel.plans.baselines import METRIC_COLS, signed_rank, test_metrics
from tickpanel.plans.common import SPLIT_DATE
from tickpanel.plans.panel import (
    FEATURE_GROUPS,
    MIN_FEATURES,
    MIN_ROWS,
    MIN_TEST_ROWS,
    build_panel,
    eligible_groups,
    group_rows,
)
from tickpanel.session import ensure_checkpoint_dir
from tickpanel.sources.tables import read_table

FOLDS = 5
REG_LABEL = "target"
CLS_LABEL = "deadzone_label"
PERMUTATION_REPEATS = 10
SHAPLEY_ROWS = 200
SHAPLEY_BACKGROUND = 100
SHAPLEY_PERMUTATIONS = 8
FEATURES = FEATURE_GROUPS["All"]
HIDDEN = (64, 32)
HELD_SHARE = 15  # percent of the training rows held out to stop in time
SHORT_PATIENCE = 5  # epochs without a better held-out score after which the many networks of a comparison stop

log = logging.getLogger("tickpanel")


def _train_flag(split_date: str):
    return F.col("date") < F.lit(split_date).cast("date")


def panel_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel written once to the checkpoint folder, for jobs that read it several times."""
    ensure_checkpoint_dir(spark)
    return build_panel(spark, data_dir).checkpoint(eager=True)


def stacked_rows(spark: SparkSession, data_dir: str, label: str, keys: list[str] | None = None,
                 groups: dict[str, list[str]] | None = None, panel: DataFrame | None = None) -> DataFrame:
    """Panel rows stacked per feature group, complete cases only, checkpointed once.

    ``panel`` is an already built panel to reuse; by default it is built here.
    """
    ensure_checkpoint_dir(spark)
    keys = keys or []
    p = panel if panel is not None else build_panel(spark, data_dir)
    rows = group_rows(p, ["mack", "date", *keys], label, groups)
    return rows.checkpoint(eager=True)


def _eligible(train: DataFrame, test: DataFrame, keys: list[str], min_rows: int = MIN_ROWS,
              min_test: int = MIN_TEST_ROWS) -> DataFrame:
    """Model keys with enough rows and features to be trained (one small aggregate per side)."""
    tr = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_train"), F.max(F.size("x")).alias("features"))
    te = test.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_test"))
    ok = tr.join(te, keys).filter(
        (F.col("features") >= MIN_FEATURES)
        & (F.col("n_train") + F.col("n_test") >= min_rows)
        & (F.col("n_test") >= min_test)
    )
    return ok


def _fit_split(rows: DataFrame, keys: list[str], kind: str, split_date: str, seed: int = 7):
    train = rows.filter(_train_flag(split_date))
    test = rows.filter(~_train_flag(split_date))
    ok = _eligible(train, test, keys)
    if kind == "classification":
        two = train.groupBy(*keys).agg(F.count_distinct("y").alias("_k")).filter(F.col("_k") >= 2)
        ok = ok.join(two.select(*keys), keys, "left_semi")
    ok = F.broadcast(ok.select(*keys, "n_train", "features"))  # one row per model key
    train = train.join(ok.select(*keys), keys, "left_semi")
    test = test.join(ok.select(*keys), keys, "left_semi")
    nets = fit_keyed_nets(train, keys, kind=kind, seed=seed)
    return nets, test, ok


def _all_listed(metrics: DataFrame, rows: DataFrame, key: str, wanted: list, split_date: str) -> DataFrame:
    """One row for each wanted key: its complete rows before and after the split, its metrics, and why they are NULL where no model was trained."""
    train = _train_flag(split_date)
    counts = rows.groupBy(key).agg(F.count(F.when(train, 1)).alias("n_train"), F.count(F.when(~train, 1)).alias("n_test"))
    kind = rows.schema[key].dataType.simpleString()
    names = rows.sparkSession.createDataFrame([(k,) for k in wanted], f"{key} {kind}")
    out = names.join(counts, key, "left").join(metrics.drop("n_train", "n_test").withColumn("_trained", F.lit(True)), key, "left")
    few = f"fewer than {MIN_ROWS} complete rows, or than {MIN_TEST_ROWS} of them to test"
    return out.fillna(0, ["n_train", "n_test"]).withColumn("reason", F.when(F.col("_trained").isNull(), few)).drop("_trained")


def network_rows(rows: DataFrame, features: list[str], label: str, part: Column, kind: Column | None = None) -> DataFrame:
    """The rows as the networks read them, next to mack and date; missing features stay missing."""
    return rows.select("mack", "date", F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(label).cast("double").alias("y"), part.cast("int").alias("part"),
                       (F.pmod(F.xxhash64("mack", "date"), F.lit(100)) < HELD_SHARE).alias("held"), (F.lit(None) if kind is None else kind).cast("string").alias("kind"))


def missing_inputs(n: int) -> Column:
    """The places of the ``n`` entries of ``x``, 63 at most, that are null or not a number, as the bits of one number."""
    return reduce(lambda a, b: a + b, [F.when(F.col("x")[i].isNull() | F.isnan(F.col("x")[i]), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i in range(n)])


def has_inputs(missing: Column, places: tuple[int, ...]) -> Column:
    """Whether none of the ``places`` is among those of :func:`missing_inputs`."""
    return missing.bitwiseAND(F.lit(sum(1 << i for i in places)).cast("long")) == 0


def feature_group_ablation(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, panel: DataFrame | None = None) -> DataFrame:
    """One network per feature group for the next day's log return; test metrics per group.

    Columns: feature_group, features, n_train, n_test, r2, rmse, mae, accuracy / precision / recall / f1 of the predicted direction, auc,
    reason. A group without enough complete rows has its counts, null metrics and the reason. All groups learn from the same rows.
    """
    ensure_checkpoint_dir(spark)
    cases = network_rows(panel if panel is not None else build_panel(spark, data_dir), FEATURES, REG_LABEL, ~_train_flag(split_date)).checkpoint()
    places = {name: tuple(FEATURES.index(c) for c in cols) for name, cols in FEATURE_GROUPS.items()}
    alike = cases.where("y is not null and not isnan(y)").groupBy("part", missing_inputs(len(FEATURES)).alias("missing")).agg(F.count(F.lit(1)).alias("n"))
    counts = alike.agg(*[F.coalesce(F.sum(F.when(has_inputs(F.col("missing"), at) & (F.col("part") == part), F.col("n"))), F.lit(0)).alias(f"{name} {part}")
                         for name, at in places.items() for part in (0, 1)]).first()
    sizes = [(name, len(at), counts[f"{name} 0"], counts[f"{name} 1"]) for name, at in places.items()]
    few = f"fewer than {MIN_ROWS} complete rows, than {MIN_TEST_ROWS} of them to test, or none to learn from"
    enough = {name for name, _, train, test in sizes if train and train + test >= MIN_ROWS and test >= MIN_TEST_ROWS}
    fitted = fit_deep_nets(cases, {name: Net(HIDDEN, places[name], before=1, tests=1) for name in places if name in enough}, patience=SHORT_PATIENCE)
    pred = fitted.score(cases, ["mack", "date"]).withColumnRenamed("net", "feature_group").checkpoint()
    listed = spark.createDataFrame([(*s, None if s[0] in enough else few) for s in sizes], "feature_group string, features int, n_train bigint, n_test bigint, reason string")
    return listed.join(test_metrics(pred, ["feature_group"]).drop("n_train", "n_test"), "feature_group", "left").select("feature_group", "features", "n_train", "n_test", *METRIC_COLS, "reason")


def sector_feature_grid(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """One classifier per sector and feature group on the dead-zone label; test accuracy and AUC of all sectors, pivoted by group.

    Two rows per sector (metric: accuracy, auc) with a column for each group. A cell is null where too few rows are complete or
    they hold one class; ``reason`` names these groups. All classifiers learn from the same rows, in the same passes.
    """
    panel = panel_once(spark, data_dir)
    cases = network_rows(panel, FEATURES, CLS_LABEL, ~_train_flag(split_date), F.col("sector")).where("y is not null").checkpoint()
    enough = {(r["sector"], r["feature_group"]) for r in eligible_groups(panel, split_date).where("eligible").collect()}
    nets = {f"{sector}\t{group}": Net((32,), tuple(FEATURES.index(c) for c in FEATURE_GROUPS[group]), before=1, tests=1, kind=sector) for sector, group in sorted(enough)}
    pred = fit_deep_nets(cases, nets, classify=True, patience=SHORT_PATIENCE).score(cases, []).withColumn("t", F.col("y").cast("int")).checkpoint()
    scores = M.binary_scores(M.binary_counts(pred, ["net"], F.col("t"), (F.col("yhat") >= 0.5).cast("int"))).join(M.auc(pred, ["net"], "t", "yhat"), "net")
    cells = scores.select(F.split("net", "\t")[0].alias("sector"), F.split("net", "\t")[1].alias("group"), F.explode(F.create_map(F.lit("accuracy"), "accuracy", F.lit("auc"), "auc")).alias("metric", "value"))
    groups = list(FEATURE_GROUPS)
    wide = cells.groupBy("sector", "metric").pivot("group", groups).agg(F.first("value"))
    all_rows = read_table(spark, data_dir, "sectors").select("sector", F.explode(F.array(F.lit("accuracy"), F.lit("auc"))).alias("metric"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"`{g}`").isNull(), F.lit(g)) for g in groups]))
    reason = F.when(F.size(missing) > 0, F.concat(F.lit("too few complete rows, or one class: "), F.array_join(missing, ", ")))
    return all_rows.join(wide, ["sector", "metric"], "left").select("sector", "metric", *[F.col(f"`{g}`").alias(g.lower().replace("+", "_")) for g in groups], reason.alias("reason"))


def _positions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """0-based position and row count of each row within its key, ordered by (date, mack).

    Counts per (key, date) - bounded by the calendar - get running offsets;
    each row adds its rank among the rows of its date.
    """
    per_date = rows.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("date")
    off = per_date.select(
        *keys, "date",
        F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    r = rows.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "date").orderBy("mack")))
    return r.join(off, [*keys, "date"]).withColumns(
        {"position": F.col("_off") + F.col("_r") - 1, "n_rows": F.col("_n")}
    ).drop("_off", "_r", "_n")


def _fold_block(folds: int = FOLDS):
    """Block of a row: 0 for rows only ever trained on, k for the k-th test block of an expanding split."""
    n, p = F.col("n_rows"), F.col("position")
    t = F.floor(n / (folds + 1))
    return F.when((t > 0) & (p >= n - folds * t), (F.lit(folds + 1) - F.ceil((n - p) / t)).cast("int")).otherwise(0)


def _fold_rows(rows: DataFrame, keys: list[str], folds: int = FOLDS):
    """The rows with their block as ``fold``: those that later folds learn from, and those that each fold tests."""
    b = _positions(rows, keys).withColumn("fold", _fold_block(folds)).select(*keys, "fold", "x", "y").checkpoint()
    return b.filter(F.col("fold") < folds), b.filter(F.col("fold") >= 1)


def _later_folds(folds: int):
    """The models that learn from a block: those of all later folds."""
    return lambda key: [(*key[:-1], fold) for fold in range(key[-1] + 1, folds + 1)]


def _fold_scores(rows: DataFrame, keys: list[str], metric: str, folds: int = FOLDS) -> DataFrame:
    kind = "classification" if metric == "auc" else "regression"
    train, test = _fold_rows(rows, keys, folds)
    fk = [*keys, "fold"]
    nets = fit_keyed_nets(train, fk, kind=kind, learners=_later_folds(folds))
    pred = nets.transform(test).persist()
    if metric == "auc":
        s = M.auc(pred.withColumn("t", F.col("y").cast("int")), fk, "t", "yhat", out="score")
    else:
        s = M.regression_metrics(pred, fk).select(*fk, F.col("r2").alias("score"))
    n = test.groupBy(*fk).agg(F.count(F.lit(1)).cast("bigint").alias("n_test"))
    return s.join(n, fk)


def rolling_cv_scores(spark: SparkSession, data_dir: str, metric: str = "r2", folds: int = FOLDS) -> DataFrame:
    """Mean and deviation of each feature group's fold score over expanding time-series folds.

    ``metric`` is ``"r2"`` (regressor of the next-day log return) or
    ``"auc"`` (classifier of the up move).  Each group's folds split its own
    complete rows; all (group, fold) models train in the same passes.
    """
    label = "up" if metric == "auc" else REG_LABEL
    rows = stacked_rows(spark, data_dir, label)
    s = _fold_scores(rows, ["group"], metric, folds)
    return s.groupBy(F.col("group").alias("feature_group")).agg(
        F.lit(metric).alias("metric"),
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("std_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def paired_group_cv(spark: SparkSession, data_dir: str, group_a: str = "Technical", group_b: str = "Sentiment",
                    folds: int = FOLDS) -> DataFrame:
    """Fold-wise R-squared of two feature groups' models on the same complete rows, with a signed-rank test.

    Rows are complete over the union of both groups' features, so both
    models see the same folds.  One row per fold; the test columns
    (statistic, p_value, effect_r, significant) repeat on each row.
    """
    cols_a, cols_b = FEATURE_GROUPS[group_a], FEATURE_GROUPS[group_b]
    union = list(dict.fromkeys(cols_a + cols_b))
    p = build_panel(spark, data_dir)
    ok = F.col(REG_LABEL).isNotNull()
    for c in union:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    common = p.filter(ok)
    ensure_checkpoint_dir(spark)
    rows = group_rows(common, ["mack", "date"], REG_LABEL, {group_a: cols_a, group_b: cols_b}).checkpoint(eager=True)
    # both groups hold the same rows, so positions counted per group give both the same folds
    train, test = _fold_rows(rows, ["group"], folds)
    fk = ["group", "fold"]
    nets = fit_keyed_nets(train, fk, kind="regression", learners=_later_folds(folds))
    pred = nets.transform(test)
    r2 = M.regression_metrics(pred, fk).select(*fk, "n", "r2")
    wide = r2.groupBy("fold").agg(
        F.max(F.when(F.col("group") == group_a, F.col("r2"))).alias("r2_a"),
        F.max(F.when(F.col("group") == group_b, F.col("r2"))).alias("r2_b"),
        F.max("n").alias("n_test"),
    ).withColumns({"group_a": F.lit(group_a), "group_b": F.lit(group_b)})

    def test_of(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("fold")
        stat, pv, eff = signed_rank((pdf["r2_a"] - pdf["r2_b"]).tolist(), len(pdf))
        return pdf.assign(
            diff=pdf["r2_a"] - pdf["r2_b"], statistic=stat, p_value=pv, effect_r=eff,
            significant="Yes" if pv == pv and pv < 0.05 else "No",
        )

    schema = (
        "fold int, r2_a double, r2_b double, n_test bigint, group_a string, group_b string, diff double, "
        "statistic double, p_value double, effect_r double, significant string"
    )
    # the fold table has one row per fold: grouping it by pair is a handful of rows
    return wide.groupBy("group_a", "group_b").applyInPandas(test_of, schema).select(
        "group_a", "group_b", "fold", "n_test", "r2_a", "r2_b", "diff", "statistic", "p_value", "effect_r",
        "significant",
    )


def best_group(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE,
               panel: DataFrame | None = None) -> str:
    """Feature group with the highest test R-squared (ties: name); all features, with a warning, if no group has enough rows."""
    group = trained_group(spark, data_dir, split_date, panel)
    if group is None:
        log.warning("no feature group has enough rows to train a model; there are no results")
    return group or "All"


def trained_group(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, panel: DataFrame | None = None) -> str | None:
    """Feature group with the highest test R-squared (ties: name), or none if no group has enough rows."""
    scores = feature_group_ablation(spark, data_dir, split_date, panel=panel).filter("r2 is not null")
    best = scores.orderBy(F.col("r2").desc(), "feature_group").select("feature_group").first()
    return best and best["feature_group"]


def _best_model(spark: SparkSession, data_dir: str, split_date: str, panel: DataFrame | None = None):
    p = panel if panel is not None else panel_once(spark, data_dir)
    g = best_group(spark, data_dir, split_date, panel=p)
    rows = stacked_rows(spark, data_dir, REG_LABEL, groups={g: FEATURE_GROUPS[g]}, panel=p)
    nets, test, _ = _fit_split(rows, ["group"], "regression", split_date)
    return g, nets, rows, test


def best_model(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, panel: DataFrame | None = None):
    """The feature group with the best test R-squared and its refitted networks; ``panel`` is an already built panel to reuse."""
    group, nets, _, _ = _best_model(spark, data_dir, split_date, panel)
    return group, nets


def best_model_refit(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Refit the feature group with the best test R-squared and emit its test predictions.

    Columns: mack, date, feature_group, y (realised log return), yhat,
    up (y > 0), pred_up (yhat > 0); the input of curves and backtests.
    """
    g, nets, _, test = _best_model(spark, data_dir, split_date)
    pred = nets.transform(test)
    return pred.select(
        "mack", "date", F.col("group").alias("feature_group"), "y", "yhat",
        (F.col("y") > 0).cast("int").alias("up"), (F.col("yhat") > 0).cast("int").alias("pred_up"),
    )


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = PERMUTATION_REPEATS,
                           split_date: str = SPLIT_DATE, seed: int = 42) -> DataFrame:
    """Drop in test R-squared of the best model when one feature's values are shuffled among the test rows: mean and deviation over the repeats."""
    group, nets, _, test = _best_model(spark, data_dir, split_date)
    names = FEATURE_GROUPS[group]
    if (group,) not in nets.w_out:
        test = test.limit(0)
    drops = shuffled_drops(test, lambda x: nets.output((group,), x), len(names), repeats, seed)
    return drops.groupBy("feature").agg(
        F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"), F.count(F.lit(1)).cast("int").alias("repeats"), F.first("r2").alias("base_r2"),
    ).select(F.lit(group).alias("feature_group"), F.array(*map(F.lit, names))[F.col("feature")].alias("feature"), "importance_mean", "importance_std", "repeats", "base_r2")


def _sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A seeded sample of at most n rows: the n smallest hashes (a distributed top-n)."""
    return df.orderBy(F.xxhash64("mack", "date", F.lit(seed)), "mack", "date").limit(n)


def shapley_attributions(spark: SparkSession, data_dir: str, rows: int = SHAPLEY_ROWS,
                         background: int = SHAPLEY_BACKGROUND, permutations: int = SHAPLEY_PERMUTATIONS,
                         split_date: str = SPLIT_DATE, seed: int = 42) -> DataFrame:
    """Mean absolute Shapley value per feature of the best model over a sample of test rows.

    Sampling-permutation estimate: for each explained row and each seeded
    feature order, features are switched from a background row to the
    explained row one at a time and the change of the prediction is
    credited to the switched feature, averaged over all background rows.
    The explained rows (at most ``rows``) are spread over tasks; the
    background (at most ``background`` rows, a sampling bound) travels with
    the task code.
    """
    g, nets, train_rows, test = _best_model(spark, data_dir, split_date)
    names = FEATURE_GROUPS[g]
    key = (g,)
    bg = np.array([r["x"] for r in _sample(train_rows.filter(_train_flag(split_date)), background, seed + 1)
                   .select("x").collect()])
    explain = _sample(test, rows, seed).select("mack", "date", "x").repartition(8)
    d = len(names)

    def attribute(batches):
        for pdf in batches:
            out = []
            for mack, date, x in zip(pdf["mack"], pdf["date"], pdf["x"]):
                x = np.asarray(x, dtype=float)
                rng = np.random.default_rng(zlib.crc32(f"{mack}|{date}|{seed}".encode()))
                phi = np.zeros(d)
                for _ in range(permutations):
                    order = rng.permutation(d)
                    z = bg.copy()
                    prev = nets.output(key, z).mean()
                    for f in order:
                        z[:, f] = x[f]
                        cur = nets.output(key, z).mean()
                        phi[f] += cur - prev
                        prev = cur
                phi /= permutations
                out += [(mack, date, int(j), float(phi[j])) for j in range(d)]
            yield pd.DataFrame(out, columns=["mack", "date", "feature_pos", "phi"])

    phis = explain.mapInPandas(attribute, "mack string, date date, feature_pos int, phi double")
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("feature_pos") + 1)
    return phis.groupBy("feature_pos").agg(
        F.avg(F.abs("phi")).alias("mean_abs_shap"), F.count(F.lit(1)).cast("int").alias("rows"),
    ).select(F.lit(g).alias("feature_group"), name_of.alias("feature"), "mean_abs_shap", "rows")


SECTOR_MIN_ROWS = 300
HORIZON_GROUP = "All"


def sector_best_group_models(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE,
                             min_rows: int = SECTOR_MIN_ROWS) -> DataFrame:
    """One regressor per sector on the best feature group; test metrics per sector.

    The best group is the one with the highest test R-squared overall.
    Sectors with fewer than ``min_rows`` panel rows are left out.  Columns:
    sector, feature_group, samples (panel rows of the sector), n_train,
    n_test, r2, rmse, mae, accuracy (of the predicted direction).
    """
    p = panel_once(spark, data_dir)
    g = best_group(spark, data_dir, split_date, panel=p)
    samples = p.groupBy("sector").agg(F.count(F.lit(1)).cast("bigint").alias("samples"))
    big = samples.filter(F.col("samples") >= min_rows)
    rows = stacked_rows(spark, data_dir, REG_LABEL, keys=["sector"], groups={g: FEATURE_GROUPS[g]}, panel=p)
    rows = rows.join(F.broadcast(big.select("sector")), "sector", "left_semi")  # one row per sector
    keys = ["sector", "group"]
    nets, test, ok = _fit_split(rows, keys, "regression", split_date)
    pred = nets.transform(test).persist()
    m = test_metrics(pred, keys).join(ok, keys).join(big, "sector")
    return m.select(
        "sector", F.col("group").alias("feature_group"), "samples", F.col("n_train").cast("bigint").alias("n_train"),
        "n_test", "r2", "rmse", "mae", "accuracy",
    )


def multi_horizon_models(spark: SparkSession, data_dir: str, group: str = HORIZON_GROUP,
                         split_date: str = SPLIT_DATE) -> DataFrame:
    """Regressors of the 1, 5 and 10-row forward log return on one feature group, test metrics per horizon.

    The panel is read once: each row explodes into one (horizon, target)
    pair per horizon, and the three networks train in the same pass.
    """
    cols = FEATURE_GROUPS[group]
    p = build_panel(spark, data_dir)
    feats_ok = F.lit(True)
    for c in cols:
        feats_ok = feats_ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    per_h = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"fwd_logret_{h}").alias("y")) for h in (1, 5, 10)])
    ensure_checkpoint_dir(spark)
    rows = (
        p.filter(feats_ok)
        .select("mack", "date", F.array(*[F.col(c).cast("double") for c in cols]).alias("x"), F.explode(per_h).alias("_h"))
        .select("mack", "date", "_h.horizon", "x", "_h.y")
        .filter(F.col("y").isNotNull())
        .checkpoint(eager=True)
    )
    nets, test, _ = _fit_split(rows, ["horizon"], "regression", split_date)
    pred = nets.transform(test).persist()
    m = _all_listed(test_metrics(pred, ["horizon"]), rows, "horizon", [1, 5, 10], split_date)
    return m.select("horizon", F.lit(group).alias("feature_group"), "n_train", "n_test", "r2", "rmse", "mae", "accuracy", "reason")


def model_results_table(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """The results table: one row per feature-group model plus the random-walk and AR(1) baselines.

    Columns: model, kind ("network" or "baseline"), n_test and the metric
    columns; a metric a row does not have is null.
    """
    from tickpanel.plans.baselines import ar1_baseline, random_walk_baseline

    nets = feature_group_ablation(spark, data_dir, split_date).select(
        F.col("feature_group").alias("model"), F.lit("network").alias("kind"), "n_test", *METRIC_COLS
    )
    rw = random_walk_baseline(spark, data_dir, split_date).select(
        F.lit("Random walk").alias("model"), F.lit("baseline").alias("kind"), "n_test", *METRIC_COLS
    )
    ar = ar1_baseline(spark, data_dir, split_date).select(
        F.lit("AR(1)").alias("model"), F.lit("baseline").alias("kind"), "n_test", *METRIC_COLS
    )
    return nets.unionByName(rw, allowMissingColumns=True).unionByName(ar, allowMissingColumns=True)


def best_model_ci(spark: SparkSession, data_dir: str, resamples: int = 1000, split_date: str = SPLIT_DATE,
                  seed: int = 42) -> DataFrame:
    """The best feature group's refitted model with its test R-squared and 95% bootstrap interval.

    Columns: model (the feature group), n, r2, ci_low, ci_high.  The
    interval comes from Poisson-weighted resamples of the test predictions,
    summed per resample, so no resample is ever materialised as rows in one task.
    """
    from tickpanel.plans.evaluation import r2_with_interval

    pred = best_model_refit(spark, data_dir, split_date).withColumnRenamed("feature_group", "model")
    return r2_with_interval(pred, resamples, seed, ids=("model", "mack", "date"))
