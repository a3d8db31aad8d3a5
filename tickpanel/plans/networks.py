"""Jobs on networks with several hidden layers: the choice of their shape, a comparison with other classifiers, and the deep
return model.

All networks of a job train in the same passes over one written table (:mod:`tickpanel.operators.deep`).
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.operators import metrics as M
from tickpanel.operators.deep import Net, fit_deep_nets
from tickpanel.plans.common import SPLIT_DATE
from tickpanel.plans.learners import RETURN_FEATURES, direction_rows
from tickpanel.plans.models import FEATURES, FOLDS, REG_LABEL, SHORT_PATIENCE, _fold_block, _positions, _train_flag, network_rows
from tickpanel.plans.panel import MIN_ROWS, MIN_TEST_ROWS, build_panel
from tickpanel.session import ensure_checkpoint_dir, scratch_path

log = logging.getLogger("tickpanel")

SHAPES = ((256, 128, 64, 32), (128, 64), (64, 32))


def mlp_architecture_search(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, out_dir: str | None = None) -> DataFrame:
    """Choose the hidden layers of the next-day classifier by five expanding folds of the rows before ``split_date``.

    Every fold tests a block of rows, in order of date and ticker, and trains on all earlier ones; all shapes and folds train in the same
    passes. The chosen shape is trained again on all rows before the split and saved under ``out_dir`` (default: a fresh
    folder under the checkpoint root) with its AUC on the later rows, which have no part in the choice.
    """
    out_dir = out_dir or scratch_path(spark, "mlp_architecture_search")
    ensure_checkpoint_dir(spark)
    rows = direction_rows(spark, data_dir)
    blocks = _positions(rows.where(_train_flag(split_date)), []).withColumn("block", _fold_block())
    cases = network_rows(blocks, RETURN_FEATURES, "label", F.col("block")).checkpoint()
    columns = tuple(range(len(RETURN_FEATURES)))
    name = lambda shape: ",".join(map(str, shape))
    nets = {f"{name(shape)} {fold}": Net(shape, columns, before=fold, tests=fold) for shape in SHAPES for fold in range(1, FOLDS + 1)}
    scored = fit_deep_nets(cases, nets, classify=True, patience=SHORT_PATIENCE).score(cases, []).checkpoint()
    found = {r["net"]: r["auc"] for r in M.auc(scored.withColumn("t", F.col("y").cast("int")), ["net"], "t", "yhat").collect()}
    n = cases.count()
    size, table, mean = n // (FOLDS + 1), [], {}
    for shape in SHAPES:
        scores = [found.get(f"{name(shape)} {fold}", 0.5 if size else None) for fold in range(1, FOLDS + 1)]  # 0.5: learnt from one class only
        mean[shape] = sum(scores) / FOLDS if size else None
        table += [(name(shape), fold, n - (FOLDS + 1 - fold) * size, size, score) for fold, score in enumerate(scores, 1)]
    chosen = max(SHAPES, key=lambda shape: mean[shape] or 0.0)

    final = fit_deep_nets(cases, {name(chosen): Net(chosen, columns)}, classify=True, patience=SHORT_PATIENCE)
    final.save(spark, f"{out_dir}/model")
    later = final.score(network_rows(rows.where(~_train_flag(split_date)), RETURN_FEATURES, "label", F.lit(0)), []).withColumn("t", F.col("y").cast("int"))
    test = M.auc(later, ["net"], "t", "yhat").withColumnRenamed("net", "hidden_layers")
    test.write.json(f"{out_dir}/test")
    log.info("mlp_architecture_search: hidden layers %s, saved with their test AUC in %s", name(chosen), out_dir)
    return spark.createDataFrame([(*row, mean[tuple(map(int, row[0].split(",")))], row[0] == name(chosen)) for row in table],
                                 "hidden_layers string, fold int, n_train bigint, n_test bigint, auc double, mean_auc double, chosen boolean")


def classifier_comparison(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """The neural next-day classifier next to logistic regression, a random forest and boosted trees, on the same rows.

    One row per classifier: its confusion counts and AUC on the rows from ``split_date`` on, and the seconds it took to learn. If the earlier
    rows hold one class or none, nothing can be learnt and every probability is one half.
    """
    ensure_checkpoint_dir(spark)
    rows = direction_rows(spark, data_dir).checkpoint()  # written once, so that learning times leave out the features
    train, test = rows.where(_train_flag(split_date)), rows.where(~_train_flag(split_date))
    n_train, classes = train.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    options = {"featuresCol": "features", "labelCol": "label"}
    learners = {
        "mlp": None,
        "logistic_regression": LogisticRegression(**options, maxIter=100),
        "random_forest": RandomForestClassifier(**options, numTrees=50, maxDepth=6, seed=42),
        "boosted_trees": GBTClassifier(**options, maxIter=20, maxDepth=4, seed=42),
    }
    scored, seconds = [], {}
    for name, learner in learners.items():
        start = time.monotonic()
        if classes < 2:
            found = test.select("label", F.lit(0.5).alias("prob"))
        elif learner is None:
            net = fit_deep_nets(network_rows(train, RETURN_FEATURES, "label", F.lit(0)), {name: Net(SHAPES[-1], tuple(range(len(RETURN_FEATURES))))}, classify=True, patience=SHORT_PATIENCE)
            found = net.score(network_rows(test, RETURN_FEATURES, "label", F.lit(0)), []).select(F.col("y").cast("int").alias("label"), F.col("yhat").alias("prob"))
        else:
            model = Pipeline(stages=[VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features"), learner]).fit(train)
            found = model.transform(test).select("label", vector_to_array("probability")[1].alias("prob"))
        seconds[name] = max(time.monotonic() - start, 1e-6)
        scored.append(found.select(F.lit(name).alias("classifier"), F.col("label").cast("int").alias("label"), "prob"))
    together = scored[0]
    for found in scored[1:]:
        together = together.union(found)
    together = together.checkpoint()
    truth, said = F.col("label") == 1, F.col("prob") >= 0.5
    counts = together.groupBy("classifier").agg(F.count_if(truth).alias("test_up"), F.count_if(truth & said).alias("tp"), F.count_if(~truth & said).alias("fp"),
                                                F.count_if(truth & ~said).alias("fn"), F.count_if(~truth & ~said).alias("tn"))
    names = spark.createDataFrame(list(seconds.items()), "classifier string, train_seconds double")
    out = names.join(counts, "classifier", "left").join(M.auc(together, ["classifier"], "label", "prob"), "classifier", "left").fillna(0, ["test_up", "tp", "fp", "fn", "tn"])
    return out.select("classifier", F.lit(n_train).cast("long").alias("n_train"), F.expr("tp + fp + fn + tn").alias("n_test"), "test_up", "tp", "fp", "fn", "tn",
                      F.coalesce("auc", F.lit(0.5)).alias("auc"), "train_seconds")


def deep_return_model(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, out_dir: str | None = None) -> DataFrame:
    """Learning curve of a network with four hidden layers that forecasts the next day's log return from all features.

    One row per epoch. Training stops when the R-squared on held-out bars has not risen for 20 epochs, and the best epoch's weights are kept. The
    network with its scaling, its test forecasts and their errors next to those of a zero forecast are written under ``out_dir`` (default: a fresh
    folder under the checkpoint root). Too few complete bars give no rows.
    """
    out_dir = out_dir or scratch_path(spark, "deep_return_model")
    ensure_checkpoint_dir(spark)
    panel = build_panel(spark, data_dir, mapped_only=False)
    complete = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v)) & F.col("y").isNotNull() & ~F.isnan("y")
    cases = network_rows(panel, FEATURES, REG_LABEL, ~_train_flag(split_date)).where(complete).checkpoint()
    used, tests = cases.agg(F.count(F.lit(1)), F.count_if(F.col("part") == 1)).first()
    result = "epoch int, train_loss double, validation_r2 double, kept boolean"
    if used < MIN_ROWS or tests < MIN_TEST_ROWS or used == tests:
        log.warning("deep_return_model: %d complete bars, %d of them to test, are too few", used, tests)
        return spark.createDataFrame([], result)
    fitted = fit_deep_nets(cases, {"deep": Net(SHAPES[0], tuple(range(len(FEATURES))), before=1, tests=1)})
    fitted.save(spark, f"{out_dir}/model")
    fitted.score(cases, ["mack", "date"]).drop("net").write.parquet(f"{out_dir}/forecasts")
    pred = spark.read.parquet(f"{out_dir}/forecasts")
    both = pred.withColumn("model", F.lit("network")).union(pred.withColumn("yhat", F.lit(0.0)).withColumn("model", F.lit("zero")))
    M.regression_metrics(both, ["model"]).write.json(f"{out_dir}/errors")
    log.info("deep_return_model: model, forecasts and errors are in %s", out_dir)
    return spark.createDataFrame([(i, loss, score, i == fitted.best["deep"]) for i, (loss, score) in enumerate(fitted.history["deep"], 1)], result)
