"""The hand-over file and the tests of the best model, against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tickpanel.plans import models, studies


def test_scored_news_survives_its_csv_file(spark, scratch):
    # Made-up titles with everything that a CSV reader may trip over.
    titles = ["a\nb", "a\r\nb\r", ' "x", y ', "\\", 'a\\"b\\', '""', "\ttab\t", "é é", None, "", "#x,", "null", "'", ",", '"']
    when = dt.datetime(2024, 3, 31, 1, 30, 0, 123456)
    news = [(i, f" m{i} " if i else "", when, t, "src", when) for i, t in enumerate(titles)]
    spark.createDataFrame(news + news[:2], "news_id bigint, mack string, date timestamp, title string, source string, fetched_at timestamp").write.parquet(f"{scratch}/news.parquet")
    spark.createDataFrame([(i, 1.0, 0.5, float(i)) for i in range(len(titles))], "news_id bigint, logit_pos float, logit_neu float, logit_neg float").write.parquet(f"{scratch}/headline_logits.parquet")
    got = {r["news_id"]: r for r in studies.scored_news_csv(spark, scratch).collect()}
    assert [got[i]["title"] for i in range(len(titles))] == [t or "" for t in titles]
    assert got[0]["mack"] is None and got[1]["mack"] == " m1 " and {r["date"] for r in got.values()} == {when}
    assert [got[i]["sentiment_label"] for i in range(3)] == [1, 1, -1]
    assert got[2]["sent_neg"] == pytest.approx(math.exp(2) / (math.exp(2) + math.exp(1) + math.exp(0.5)))


def test_best_model_is_traded_and_tested_on_the_same_rows(spark, sf_mid):
    rows = studies.best_model_backtest(spark, sf_mid).toPandas().sort_values(["date", "mack"])
    assert len(rows) and not rows.duplicated(["mack", "date"]).any() and rows["feature_group"].nunique() == 1
    for value, total, fall in ((np.where(rows["yhat"] > 0, rows["y"], 0.0), "cum_strategy", "drawdown"), (rows["y"].to_numpy(), "cum_hold", "hold_drawdown")):
        running = np.cumsum(value)
        np.testing.assert_allclose(rows[total], running, atol=1e-9)
        np.testing.assert_allclose(rows[fall], np.exp(running - np.maximum.accumulate(running)) - 1, atol=1e-9)
    test = studies.best_model_dm_test(spark, sf_mid).toPandas().set_index("benchmark")
    assert set(test.index) == {"random_walk", "ar1"} and test["n"].nunique() == test["mse_model"].nunique() == 1
    if test["n"].iloc[0] == len(rows):  # no row lacks the lagged return
        error = (rows["y"] - rows["yhat"]) ** 2
        d = error - rows["y"] ** 2
        assert test.loc["random_walk", "mse_model"] == pytest.approx(error.mean())
        assert test.loc["random_walk", "dm"] == pytest.approx(d.mean() / (d.std() / math.sqrt(len(d))))


def test_backtest_scores_each_row_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def score(batches):
        for pdf in batches:
            scored.add(len(pdf))
            yield pdf

    rows = spark.range(40).selectExpr("concat('T', id % 4) as mack", "date_add(date'2023-01-02', int(id / 4)) as date", "sin(id) as y", "cos(id) as yhat")
    monkeypatch.setattr(studies, "_best_model_rows", lambda *_: ("Technical", None, rows.mapInPandas(score, rows.schema)))
    got = studies.best_model_backtest(spark, "unused").toPandas().sort_values(["date", "mack"])
    assert scored.value == 40
    total = got["strategy_return"].cumsum()
    assert np.allclose(got["cum_strategy"], total) and np.allclose(got["drawdown"], np.exp(total - total.cummax()) - 1)


def test_best_model_learns_from_the_panel_that_is_scored(spark, sf_mid, monkeypatch):
    built, build = [], studies.build_panel

    def counted(*args, **options):
        built.append(options)
        return build(*args, **options)

    monkeypatch.setattr(studies, "build_panel", counted)
    monkeypatch.setattr(models, "build_panel", counted)
    monkeypatch.setattr(models, "best_group", lambda *_, **__: "Technical")
    group, train, test = studies._best_model_rows(spark, sf_mid, "2024-10-01")
    assert group == "Technical" and train.count() and test.count() and len(built) == 1
