"""Model jobs by kind of label: next-day direction as a number, next close as a price, and three ways to label an up move.

All networks come from :mod:`tickpanel.operators.neural`.  They learn from
bars before the split date whose features are all known, and score later
bars; a bar with a missing feature keeps its row and has no prediction.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.operators import metrics as M
from tickpanel.operators.neural import fit_keyed_nets
from tickpanel.operators.quantiles import exact_quantiles
from tickpanel.plans.common import SPLIT_DATE, bars
from tickpanel.plans.panel import FEATURE_GROUPS, add_targets, add_technical, build_panel
from tickpanel.session import ensure_checkpoint_dir

log = logging.getLogger("tickpanel")

DIRECTION_BAND = 1e-6
UP_MOVE = 0.01
LABEL_MODES = ("quantile", "binary", "fixed_pct")


def inputs(names: list[str]) -> Column:
    """The features as one array; NULL if one of them is missing."""
    known = F.lit(True)
    for c in names:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return F.when(known, F.array(*[F.col(c).cast("double") for c in names]))


def _scored(rows: DataFrame, key: str, kind: str, split_date: str, out: str = "yhat") -> DataFrame:
    """Rows from the split date on with the output of the network that learned from the earlier ones (key, date, x, y)."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    early = F.col("date") < F.lit(split_date).cast("date")
    train = rows.where(early & F.col("x").isNotNull() & F.col("y").isNotNull()).select(key, "x", "y")
    return fit_keyed_nets(train, [key], kind=kind).transform(rows.where(~early), out)


def _report(job: str, scored: DataFrame, truth: str, hit: Column) -> None:
    """Log R-squared, RMSE, MAE and the share of rows with ``hit`` over the predicted rows."""
    rows = scored.where("yhat is not null").withColumns({"y": F.col(truth).cast("double"), "job": F.lit(job)})
    quality = M.regression_metrics(rows, ["job"]).join(rows.groupBy("job").agg(F.avg(hit.cast("double")).alias("accuracy")), "job").first()
    log.info("%s: %s", job, quality.asDict() if quality else "no predicted rows")


def direction_class_forecast(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Regress the next-day direction (-1, 0, 1) on all features and round each prediction to a class.

    One row per clean bar from ``split_date`` on with a known next-day
    return.  Beyond 0.5 on either side the class is 1 or -1, else 0.
    """
    r = F.col("fwd_ret_1")
    panel = build_panel(spark, data_dir, drop_critical=False, mapped_only=False).where(r.isNotNull() & ~F.isnan(r))
    direction = F.when(r > DIRECTION_BAND, 1).when(r < -DIRECTION_BAND, -1).otherwise(0)
    rows = panel.select("mack", "date", F.lit("direction").alias("model"), inputs(FEATURE_GROUPS["All"]).alias("x"),
                        direction.cast("double").alias("y"))
    yhat = F.col("yhat")
    pred_class = F.when(yhat > 0.5, 1).when(yhat < -0.5, -1).when(yhat.isNotNull(), 0)
    out = _scored(rows, "model", "regression", split_date).select(
        "mack", "date", F.col("y").cast("int").alias("direction"), "yhat", pred_class.alias("pred_class")
    ).checkpoint(eager=True)
    _report("direction_class_forecast", out, "direction", F.col("pred_class") == F.col("direction"))
    return out


def price_mode_signals(spark: SparkSession, data_dir: str, threshold: float = 0.0, split_date: str = SPLIT_DATE) -> DataFrame:
    """Predict the next close from the technical features and buy where it promises more than ``threshold``.

    The network learns the next close relative to the five-day mean price,
    which is one of its features, so that cheap and dear tickers count alike;
    ``yhat`` is turned back into a price.  One row per clean bar from
    ``split_date`` on whose close and next close are positive.
    """
    df = add_targets(add_technical(bars(spark, data_dir).select("mack", "date", "close", "volume")))
    for c in ("close", "target_price"):
        df = df.where((F.col(c) > 0) & ~F.isnan(c))
    unit = F.greatest(F.abs("sma_5"), F.lit(1e-8))
    rows = df.select("mack", "date", "close", "target_price", "sma_5", F.lit("price").alias("model"),
                     inputs(FEATURE_GROUPS["Technical"]).alias("x"), ((F.col("target_price") - F.col("sma_5")) / unit).alias("y"))
    out = _scored(rows, "model", "regression", split_date).withColumn("yhat", F.col("sma_5") + F.col("yhat") * unit)

    def gain(price: str) -> Column:
        return (F.col(price) - F.col("close")) / F.greatest(F.col("close"), F.lit(1e-8))

    def signal(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), (F.col(c) > threshold).cast("int"))

    out = out.withColumns({"pred_return": gain("yhat"), "true_return": gain("target_price")}).select(
        "mack", "date", "close", "target_price", "yhat", "pred_return", "true_return",
        signal("pred_return").alias("signal_pred"), signal("true_return").alias("signal_true"),
    ).checkpoint(eager=True)
    _report("price_mode_signals", out, "target_price", F.col("signal_pred") == F.col("signal_true"))
    return out


def label_mode_comparison(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Train the up-move classifier under three labels of the five-row return and compare data use and test quality.

    Labels: ``quantile`` (upper 30% against lower 30%), ``binary`` (more than
    1% against the rest), ``fixed_pct`` (beyond 1% on either side).  One row
    per label: labelled bars before and from ``split_date``, the confusion
    counts of the scored ones and their metrics, NULL if there was no row to
    learn from.
    """
    ensure_checkpoint_dir(spark)
    r = F.col("fwd_ret_5")
    panel = build_panel(spark, data_dir, drop_critical=False, mapped_only=False).where(r.isNotNull() & ~F.isnan(r)).select(
        "mack", "date", "fwd_ret_5", inputs(FEATURE_GROUPS["All"]).alias("x")).checkpoint(eager=True)
    cut = {row["q"]: row["value"] for row in exact_quantiles(panel, "fwd_ret_5", [0.3, 0.7]).collect()}
    low, high = (F.lit(cut.get(q)).cast("double") for q in (0.3, 0.7))
    labels = {
        "quantile": F.when(r >= high, 1.0).when(r <= low, 0.0),
        "binary": F.when(r > UP_MOVE, 1.0).otherwise(0.0),
        "fixed_pct": F.when(r > UP_MOVE, 1.0).when(r < -UP_MOVE, 0.0),
    }
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("label_mode"), labels[m].alias("y")) for m in LABEL_MODES])).alias("l")
    rows = panel.select("date", "x", each).select("date", "x", "l.*").where("y is not null").checkpoint(eager=True)
    early, up = F.col("date") < F.lit(split_date).cast("date"), F.col("y") == 1
    used = rows.groupBy("label_mode").agg(
        F.count_if(early).alias("train_rows"), F.count_if(early & up).alias("train_up"),
        F.count_if(~early).alias("test_rows"), F.count_if(~early & up).alias("test_up"),
        F.count_if(early & F.col("x").isNotNull()).alias("_learned"),
    )
    scored = _scored(rows, "label_mode", "classification", split_date, "prob").where("prob is not null").select(
        "label_mode", F.col("y").cast("int").alias("t"), "prob").checkpoint(eager=True)
    yes, true = F.col("prob") >= 0.5, F.col("t") == 1
    counts = scored.groupBy("label_mode").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(yes & true).alias("tp"), F.count_if(yes & ~true).alias("fp"),
        F.count_if(~yes & true).alias("fn"), F.count_if(~yes & ~true).alias("tn"),
    ).join(M.auc(scored, ["label_mode"], "t", "prob"), "label_mode")
    out = spark.createDataFrame([(m,) for m in LABEL_MODES], "label_mode string").join(used, "label_mode", "left").join(counts, "label_mode", "left")
    numbers = ["train_rows", "train_up", "test_rows", "test_up", "scored", "tp", "fp", "fn", "tn"]
    out = out.fillna(0, [*numbers, "_learned"])

    def measured(value: Column) -> Column:
        return F.when(F.col("_learned") > 0, value)

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select(
        "label_mode", *numbers,
        measured(_share(tp + F.col("tn"), F.col("scored"))).alias("accuracy"),
        measured(_share(tp, tp + fp)).alias("precision"),
        measured(_share(tp, tp + fn)).alias("recall"),
        measured(_share(2 * tp, 2 * tp + fp + fn)).alias("f1"),
        measured(F.coalesce("auc", F.lit(0.5))).alias("auc"),
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)
