"""Comparison of headline scorers against plain sums over the same headlines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tickpanel.plans import learners
from tickpanel.plans.learners import sentiment_model_comparison


def test_scorers_are_judged_on_later_labels(spark, sf_mid):
    news, labels, logits = (pd.read_parquet(f"{sf_mid}/{t}.parquet") for t in ("news", "headline_labels", "headline_logits"))
    items = news.drop_duplicates("news_id").merge(labels[labels["label"].isin([1, 0, -1])], on="news_id").merge(logits, on="news_id")
    late = pd.to_datetime(items["date"], utc=True) >= pd.Timestamp("2023-01-01", tz="UTC")
    test = items[late]
    e = np.exp(test[["logit_pos", "logit_neu", "logit_neg"]].to_numpy(np.float64))
    p, truth = e / e.sum(1, keepdims=True), test["label"].to_numpy()
    predicted = 1 - p.argmax(1)
    f1 = [2 * ((truth == c) & (predicted == c)).sum() / ((truth == c).sum() + (predicted == c).sum()) for c in sorted({*truth, *predicted})]

    got = {r.scorer: r for r in sentiment_model_comparison(spark, sf_mid).collect()}
    assert set(got) == {"external", "trained", "combined"} and {(r.n_train, r.n_test) for r in got.values()} == {((~late).sum(), late.sum())}
    row = got["external"]
    assert row.correct == (predicted == truth).sum() and row.macro_f1 == pytest.approx(np.mean(f1))
    assert row.log_loss == pytest.approx(-np.log(np.maximum(p[np.arange(len(p)), 1 - truth], 1e-15)).mean())
    majority = np.unique(truth, return_counts=True)[1].max()
    assert got["trained"].correct > majority and got["combined"].log_loss < max(row.log_loss, got["trained"].log_loss)

    never = {r.scorer: r for r in sentiment_model_comparison(spark, sf_mid, split="1990-01-01").collect()}
    assert never["external"].correct > 0 and never["trained"].correct is None and never["combined"].macro_f1 is None


def test_the_regression_reads_written_features(spark, monkeypatch):
    seen, fit = [], learners.LogisticRegression.fit
    monkeypatch.setattr(learners.LogisticRegression, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    texts = [("profit rises again", 2.0), ("profit falls again", 0.0), ("nothing new", 1.0)] * 5  # made-up headlines
    labelled = spark.createDataFrame(texts, "text string, class double")
    model = learners._fit_scorer(labelled)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert len(seen) == 1 and "ExistingRDD" in plan and "UDF" not in plan
    assert all(r["prediction"] == r["class"] for r in model.transform(labelled).collect())

    new = spark.createDataFrame([(1, "profit rises"), (2, ""), (3, "unseen words"), (4, "nothing falls again again")], "news_id long, text string")
    scored = learners.score_headlines(model, new)
    assert "probability" not in scored._jdf.queryExecution().executedPlan().toString()  # no pass through all weights for each headline
    want = {r["news_id"]: r["probability"].toArray() for r in model.transform(new).collect()}
    for r in scored.collect():
        assert np.allclose([r["prob_neg"], r["prob_neu"], r["prob_pos"]], want[r["news_id"]], atol=1e-12)
