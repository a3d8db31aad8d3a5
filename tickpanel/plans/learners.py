"""Jobs built on Spark ML estimators: the neural up-move classifier, first-layer weight impact by
sector, and the trained headline scorer.

Each fit is a Spark ML pipeline (assembler, scaler fitted on training rows
only, estimator), so training runs distributed over the rows; only fitted
parameters - weight vectors of a few hundred numbers - come back to the
driver.
"""

from __future__ import annotations

import json
import logging
import unicodedata

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickpanel.functions.exprs import argmax3_label, prep_text, utc_date
from tickpanel.operators import metrics as M
from tickpanel.operators import windows as W
from tickpanel.plans.common import SPLIT_DATE, bars
from tickpanel.plans.indicators import LAG_RETURN_ROWS, add_lagged_returns
from tickpanel.plans.models import panel_once
from tickpanel.plans.panel import FEATURE_GROUPS, MIN_ROWS
from tickpanel.session import ensure_checkpoint_dir, scratch_path
from tickpanel.sources.news import distinct_items, score_logits
from tickpanel.sources.tables import read_table

log = logging.getLogger("tickpanel")

RETURN_FEATURES = [f"ret_{k}d" for k in LAG_RETURN_ROWS]
HIDDEN_LAYERS = (16, 8)
MAX_ITER = 200
HOLDOUT_SHARE = 20  # percent of labelled headlines held out for the quality check
TEXT_FEATURES = 1 << 16  # hashed slots per n-gram order (unigrams, bigrams)
FIT_ROWS = 10_000  # labelled headlines at least that a task of the scorer's regression reads


def _mlp_pipeline(features: list[str], hidden=HIDDEN_LAYERS, max_iter: int = MAX_ITER, seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(
                featuresCol="_features", labelCol="label", layers=[len(features), *hidden, 2],
                maxIter=max_iter, seed=seed, blockSize=128,
            ),
        ]
    )


def direction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with the four lagged returns and label = next close above today's; incomplete rows dropped."""
    b = add_lagged_returns(bars(spark, data_dir))
    nxt = F.lead("close", 1).over(W.ordered())
    b = b.withColumn("label", F.when(nxt.isNotNull() & F.col("close").isNotNull(), (nxt > F.col("close")).cast("int")))
    return b.dropna(subset=[*RETURN_FEATURES, "label"]).select("mack", "date", *RETURN_FEATURES, "label")


def mlp_direction_classifier(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Neural classifier of next-day up moves from lagged returns: train before ``split_date``, score every later row.

    Columns: mack, date, label, prob_up, pred (prob_up >= 0.5).  The test AUC
    is computed and logged; :func:`mlp_direction_report` returns it as a table.
    """
    pred = _direction_predictions(spark, data_dir, split_date)
    a = M.auc(pred, [], "label", "prob_up").first()
    log.info("mlp_direction_classifier: test AUC %s", a["auc"] if a else None)
    return pred


def _direction_predictions(spark: SparkSession, data_dir: str, split_date: str) -> DataFrame:
    rows = direction_rows(spark, data_dir)
    train_flag = F.col("date") < F.lit(split_date).cast("date")
    model = _mlp_pipeline(RETURN_FEATURES).fit(rows.filter(train_flag))
    scored = model.transform(rows.filter(~train_flag))
    prob = vector_to_array("probability")[1]
    return scored.select(
        "mack", "date", F.col("label").cast("int").alias("label"), prob.alias("prob_up"),
        (prob >= 0.5).cast("int").alias("pred"),
    )


def mlp_direction_report(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Test rows, AUC, accuracy and up-share of the neural up-move classifier (one row)."""
    pred = _direction_predictions(spark, data_dir, split_date)
    a = M.auc(pred, [], "label", "prob_up")
    c = M.binary_scores(M.binary_counts(pred, [], F.col("label"), F.col("pred")))
    return c.crossJoin(a).select("n", "accuracy", "precision", "recall", "f1", "auc")


def _first_layer_impact(model: PipelineModel, n_in: int, n_hidden: int) -> np.ndarray:
    """Mean absolute weight from each input to the first hidden layer.

    Spark stores a layer's weights as an (outputs x inputs) column-major
    matrix followed by the biases, so input i's weights are entries
    i*outputs .. i*outputs + outputs - 1.
    """
    w = np.asarray(model.stages[-1].weights.toArray())[: n_in * n_hidden].reshape(n_in, n_hidden)
    return np.abs(w).mean(axis=1)


def weight_impact_by_sector(spark: SparkSession, data_dir: str, group: str = "Tech+Sent",
                            split_date: str = SPLIT_DATE) -> DataFrame:
    """Mean absolute first-layer weight per input feature of each sector's neural classifier, feature by sector.

    One classifier per sector on the dead-zone label, inputs standardised
    with the sector's training rows.  Sectors with too few rows or a single
    class are left out.  Rows: feature; columns: one per sector.
    """
    feats = FEATURE_GROUPS[group]
    # written once: every sector's fit below reads it again
    p = panel_once(spark, data_dir).filter(F.col("date") < F.lit(split_date).cast("date"))
    p = p.dropna(subset=[*feats, "deadzone_label"]).withColumn("label", F.col("deadzone_label").cast("double"))
    sizes = p.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).collect()
    cells = []
    for r in sorted(sizes, key=lambda r: r["sector"]):
        if r["n"] < MIN_ROWS or r["k"] < 2:
            continue
        model = _mlp_pipeline(feats, hidden=(HIDDEN_LAYERS[0],), max_iter=100).fit(
            p.filter(F.col("sector") == r["sector"])
        )
        impact = _first_layer_impact(model, len(feats), HIDDEN_LAYERS[0])
        cells += [(f, r["sector"], float(v)) for f, v in zip(feats, impact)]
    sectors = sorted({c[1] for c in cells})
    long = spark.createDataFrame(cells, "feature string, sector string, impact double")
    # one row per (feature, sector): the size of the weight matrices, not of the data
    return long.groupBy("feature").pivot("sector", sectors).agg(F.first("impact"))


# ---------------------------------------------------------------------------
# Headline scorer trained on hand labels.
# ---------------------------------------------------------------------------


@F.pandas_udf(T.StringType())
def _nfc_casefold(s: pd.Series) -> pd.Series:
    return s.map(lambda t: unicodedata.normalize("NFC", t).casefold())


def scorer_text(title: str | Column) -> Column:
    """Text the scorer reads: prepared title in composed Unicode, case folded."""
    return _nfc_casefold(prep_text(title))


def _scorer_pipeline(reg: float = 0.02) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_tok", pattern=r"(?U)[^\p{L}\p{N}]+", gaps=True,
                           toLowercase=False),
            NGram(n=2, inputCol="_tok", outputCol="_bi"),
            HashingTF(inputCol="_tok", outputCol="_tf1", numFeatures=TEXT_FEATURES),
            HashingTF(inputCol="_bi", outputCol="_tf2", numFeatures=TEXT_FEATURES),
            VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
            IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
            LogisticRegression(featuresCol="_features", labelCol="class", family="multinomial",
                               regParam=reg, maxIter=60),
        ]
    )


def _fit_scorer(labelled: DataFrame) -> PipelineModel:
    """The scorer fitted on ``labelled`` (text, class).

    Its features are written once: each of the many passes of the regression reads them then, and its tasks carry neither the steps before it nor their tables.
    """
    *steps, regression = _scorer_pipeline().getStages()
    made = Pipeline(stages=steps).fit(labelled)
    ready = made.transform(labelled).select("_features", "class")
    tasks = max(labelled.count() // FIT_ROWS, 1)  # each task returns a gradient as long as the model
    return PipelineModel([*made.stages, regression.fit(ready.coalesce(tasks).checkpoint())])


def headline_scorer(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 17) -> DataFrame:
    """Train a three-class headline scorer on the hand labels and score every distinct headline.

    A seeded random draw holds out ``HOLDOUT_SHARE`` percent of the labels;
    the scorer is trained on the rest, and its held-out accuracy and the
    majority-label share are written next to the saved model and logged.
    The fitted pipeline and the scored table are written under ``out_dir``
    (default: a fresh folder under the checkpoint root) and the scored table
    is returned: news_id, prob_pos, prob_neu, prob_neg, sent_score,
    sentiment_label.
    """
    out_dir = out_dir or scratch_path(spark, "headline_scorer")
    titles = distinct_items(read_table(spark, data_dir, "news"), ["news_id", "title"])
    news = titles.select("news_id", scorer_text("title").alias("text"))
    labels = read_table(spark, data_dir, "headline_labels").select(
        "news_id", (F.col("label") + 1).cast("double").alias("class")
    )
    # one seeded draw per labelled headline, written once, so the fit and the
    # held-out check below see the same split
    ensure_checkpoint_dir(spark)
    lab = titles.join(labels, "news_id").withColumn("_u", F.rand(seed)).select("news_id", scorer_text("title").alias("text"), "class", "_u").checkpoint(eager=True)
    held = F.col("_u") < F.lit(HOLDOUT_SHARE / 100.0)
    model = _fit_scorer(lab.filter(~held))
    model.write().overwrite().save(f"{out_dir}/model")

    check = model.transform(lab.filter(held)).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("class")).cast("double")).alias("acc")
    ).first()
    shares = lab.filter(held).groupBy("class").count().agg(F.max("count").alias("m")).first()
    majority = (shares["m"] / check["n"]) if check["n"] else None
    quality = {"holdout_rows": check["n"], "accuracy": check["acc"], "majority_share": majority}
    spark.createDataFrame([(json.dumps(quality),)], "quality string").write.mode("overwrite").text(f"{out_dir}/quality")
    log.info("headline_scorer held-out quality %s", quality)

    scored = score_headlines(model, news)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def _class_probabilities(model: PipelineModel) -> Column:
    """What the fitted regression gives for ``_features``.

    Most of its weights are zero, so it keeps them as a sparse matrix, which it goes through as a whole for every headline. Here a headline looks up the
    weights of its own words alone.
    """
    weights, intercepts = model.stages[-1].coefficientMatrix.toArray().T.copy(), model.stages[-1].interceptVector.toArray()

    @F.pandas_udf("array<double>")
    def probabilities(indices: pd.Series, values: pd.Series) -> pd.Series:
        at = [np.arange(len(v)) if i is None else i for i, v in zip(indices, values)]  # a dense vector has no indices
        row = np.repeat(np.arange(len(at)), [len(i) for i in at])
        terms = weights[np.concatenate(at).astype(int)] * np.concatenate(values.to_numpy())[:, None] if len(row) else np.zeros((0, len(intercepts)))
        margins = np.column_stack([np.bincount(row, t, len(at)) for t in terms.T]) + intercepts
        odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        return pd.Series(list(odds / odds.sum(axis=1, keepdims=True)))

    vector = F.unwrap_udt("_features")
    return probabilities(vector["indices"], vector["values"])


def score_headlines(model: PipelineModel, news_text: DataFrame) -> DataFrame:
    """Apply a fitted scorer to rows (news_id, text): class probabilities, score and label."""
    p = F.col("_p")
    s = PipelineModel(model.stages[:-1]).transform(news_text).select("news_id", _class_probabilities(model).alias("_p")).select(
        "news_id", p[2].alias("prob_pos"), p[1].alias("prob_neu"), p[0].alias("prob_neg")
    )
    return s.withColumns(
        {
            "sent_score": F.col("prob_pos") - F.col("prob_neg"),
            "sentiment_label": argmax3_label("prob_pos", "prob_neu", "prob_neg"),
        }
    )


def load_scorer(path: str) -> PipelineModel:
    """A scorer saved by :func:`headline_scorer` (its ``model`` folder)."""
    return PipelineModel.load(path)


def sentiment_model_comparison(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE) -> DataFrame:
    """Quality of three headline scorers on hand labels from ``split`` on: the external model, one trained on earlier labels, and their mean.

    All are judged on the same headlines, those with logits and a label. Metrics are null without test headlines, and for the trained and
    the combined scorer also without training headlines.
    """
    news = distinct_items(read_table(spark, data_dir, "news"), ["news_id", "title", "date"]).select(
        "news_id", scorer_text("title").alias("text"), (utc_date("date") < F.lit(split).cast("date")).alias("train")
    )
    labels = read_table(spark, data_dir, "headline_labels").where("label in (1, 0, -1)").select("news_id", "label")
    external = score_logits(read_table(spark, data_dir, "headline_logits")).select(
        "news_id", F.array("sent_pos", "sent_neu", "sent_neg").alias("external")
    )
    ensure_checkpoint_dir(spark)
    items = news.join(labels, "news_id").join(external, "news_id").checkpoint(eager=True)
    n_train, n_test = items.agg(F.count_if("train"), F.count_if(~F.col("train"))).first()

    test, scorers = items.where(~F.col("train")), ["external"]
    if n_train:
        model = _fit_scorer(items.where("train").withColumn("class", (F.col("label") + 1).cast("double")))
        p = vector_to_array(F.col("probability"))  # ends at the largest class that was seen
        test = model.transform(test).withColumn("trained", F.array(*[F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in (2, 1, 0)]))
        test = test.withColumn("combined", F.zip_with("external", "trained", lambda a, b: (a + b) / 2))
        scorers += ["trained", "combined"]

    each = F.explode(F.array(*[F.struct(F.lit(s).alias("scorer"), F.col(s).alias("p")) for s in scorers]))
    scored = test.select("label", each.alias("s")).select(
        "s.scorer",
        "label",
        argmax3_label(F.col("s.p")[0], F.col("s.p")[1], F.col("s.p")[2]).alias("predicted"),
        F.get("s.p", 1 - F.col("label")).alias("p_true"),
    )
    quality = scored.groupBy("scorer").agg(
        F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
        F.avg(-F.ln(F.greatest("p_true", F.lit(1e-15)))).alias("log_loss"),
    )
    macro = M.per_class_f1(scored, ["scorer"], "label", "predicted").groupBy("scorer").agg(F.avg("f1").alias("macro_f1"))
    every = spark.createDataFrame([(s, n_train, n_test) for s in ("external", "trained", "combined")], "scorer string, n_train bigint, n_test bigint")
    return every.join(quality, "scorer", "left").join(macro, "scorer", "left").select(
        "scorer", "n_train", "n_test", "correct", "macro_f1", "log_loss"
    )
