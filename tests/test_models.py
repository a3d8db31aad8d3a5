"""Model-side operators: grouped networks, exact neighbours, SMOTE, row indexes, scoring jobs.

Inputs here are small made-up tables built by the tests (numbers only), plus
the sf0.001 / sf0.01 table sets for the jobs that read the tables.
"""

from __future__ import annotations

import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickpanel.operators.indexing import with_row_index
from tickpanel.operators.neighbours import knn
from tickpanel.plans import learners, models, resampling, sentiment


def _rows(spark, n, seed, fn, key="a"):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    return [(key, [float(v) for v in r], float(fn(r))) for r in x]


def test_row_index_matches_sorted_rank(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("xyz"), i, rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, v double").repartition(7)
    got = with_row_index(df, ["v", "i"], "idx", by=["g"]).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values(["v", "i"])
        assert list(part["idx"]) == list(range(len(part)))


def _brute_knn(pts, k):
    out = []
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(1))
        d[i] = np.inf
        out.append(np.sort(d)[:k])
    return out


def test_knn_is_exact_with_duplicates(spark):
    rng = np.random.default_rng(8)
    pts = np.vstack([rng.normal(size=(300, 2)), np.zeros((7, 2)), rng.normal(5, 0.01, size=(20, 2))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id int, a double, b double")
    got = knn(df, ["a", "b"], 5).toPandas()
    ref = _brute_knn(pts, 5)
    by_vec = {(r["a"], r["b"]): r["nn"] for r in got.to_dict("records")}
    for i, p in enumerate(pts):
        nn = by_vec[(float(p[0]), float(p[1]))]
        dists = []
        for e in nn:
            dists += [e["dist"]] * e["m"]
        assert np.allclose(sorted(dists)[:5], ref[i], atol=1e-12), i


def test_knn_is_exact_across_cells_of_uneven_density(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1e-6, size=(5000, 3)), rng.normal(size=(2500, 3)), rng.normal(0, 1e4, size=(20, 3))])
    df = spark.createDataFrame(pts.tolist(), "a double, b double, c double")
    got = knn(df, ["a", "b", "c"], 5, queries=df.where("pmod(hash(a), 20) = 0 or abs(a) > 100")).toPandas()
    assert 200 < len(got) < 1000
    for r in got.to_dict("records"):
        d = np.sort(np.sqrt(((pts - [r["a"], r["b"], r["c"]]) ** 2).sum(1)))[1:6]
        assert np.allclose([e["dist"] for e in r["nn"]], d, rtol=1e-12, atol=0)


def test_smote_balances_with_segments_to_neighbours(spark):
    rng = np.random.default_rng(11)
    rows = [("T", f"2020-01-{i % 28 + 1:02d}", i, *map(float, rng.normal(size=2)), 0) for i in range(60)]
    rows += [("U", f"2020-02-{i % 28 + 1:02d}", i, *map(float, rng.normal(1, 1, size=2)), 1) for i in range(13)]
    df = spark.createDataFrame(rows, "mack string, d string, i int, f1 double, f2 double, label int")
    out = resampling.smote(df, ["f1", "f2"], "label", k=5, key=["mack", "d", "i"]).toPandas()
    assert (out["label"] == 0).sum() == (out["label"] == 1).sum() == 60
    minority = np.array([[r[3], r[4]] for r in rows if r[5] == 1])
    for z in out[out["synthetic"]][["f1", "f2"]].to_numpy():
        ok = False
        for i, x in enumerate(minority):
            d = np.sqrt(((minority - x) ** 2).sum(1))
            d[i] = np.inf
            for j in np.argsort(d, kind="stable")[:5]:
                v = minority[j] - x
                u = float(np.dot(z - x, v) / np.dot(v, v))
                ok |= -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * v, z, atol=1e-9)
        assert ok


def test_smote_leaves_tiny_minority_alone(spark):
    rows = [("T", str(i), float(i), 0) for i in range(20)] + [("U", str(i), float(i), 1) for i in range(5)]
    df = spark.createDataFrame(rows, "mack string, date string, f double, label int")
    out = resampling.smote(df, ["f"], "label", k=5)
    assert out.filter("synthetic").count() == 0
    assert out.count() == 25


def test_scorer_text_ignores_case_and_unicode_form(spark):
    # made-up headline with diacritics, in composed and decomposed form
    t = "ABC: Lợi nhuận tăng mạnh"
    rows = [(1, unicodedata.normalize("NFC", t)), (2, unicodedata.normalize("NFD", t.upper())), (3, None)]
    df = spark.createDataFrame(rows, "news_id long, title string")
    got = {r["news_id"]: r["t"] for r in df.select("news_id", learners.scorer_text("title").alias("t")).collect()}
    assert got[1] == got[2]
    assert got[3] == ""


def test_headline_scorer_outputs(spark, sf_mid, scratch):
    out = learners.headline_scorer(spark, sf_mid, out_dir=scratch).toPandas()
    news_ids = spark.read.parquet(f"{sf_mid}/news.parquet").select("news_id").distinct().count()
    assert len(out) == news_ids and out["news_id"].is_unique
    s = out["prob_pos"] + out["prob_neu"] + out["prob_neg"]
    assert np.allclose(s, 1.0, atol=1e-6)
    assert np.allclose(out["sent_score"], out["prob_pos"] - out["prob_neg"])
    q = spark.read.text(f"{scratch}/quality").first()[0]
    assert "accuracy" in q
    assert learners.load_scorer(f"{scratch}/model") is not None


def test_incremental_scores_append_once(spark, sf_small, scratch):
    table = f"{scratch}/scored"
    news = spark.read.parquet(f"{sf_small}/news.parquet")
    logits = spark.read.parquet(f"{sf_small}/headline_logits.parquet")
    early = news.filter(F.col("news_id") < 500)
    n1 = sentiment.append_new_scores(spark, early, logits, table)
    n2 = sentiment.append_new_scores(spark, news, logits, table)
    n3 = sentiment.append_new_scores(spark, news, logits, table)
    assert n1 > 0 and n2 > 0 and n3 == 0
    got = spark.read.parquet(table)
    want = news.select("news_id").distinct().join(logits.select("news_id"), "news_id").count()
    assert got.count() == want == got.select("news_id").distinct().count()


def test_mlp_direction_classifier_rows(spark, sf_mid):
    out = learners.mlp_direction_classifier(spark, sf_mid).toPandas()
    rows = learners.direction_rows(spark, sf_mid).filter(F.col("date") >= F.lit("2023-01-01").cast("date"))
    assert len(out) == rows.count()
    assert out["prob_up"].between(0, 1).all()
    assert ((out["prob_up"] >= 0.5).astype(int) == out["pred"]).all()


def test_paired_cv_uses_the_same_rows_for_both_groups(spark, sf_mid):
    out = models.paired_group_cv(spark, sf_mid).toPandas()
    assert sorted(out["fold"]) == [1, 2, 3, 4, 5]
    assert (out["n_test"] > 0).all()
    assert np.allclose(out["diff"], out["r2_a"] - out["r2_b"])
    assert out["p_value"].nunique() == 1


@pytest.mark.parametrize("metric", ["r2", "auc"])
def test_rolling_cv_scores_five_folds(spark, sf_mid, metric):
    out = models.rolling_cv_scores(spark, sf_mid, metric=metric).toPandas()
    assert len(out) > 0 and (out["folds"] == 5).all() and (out["metric"] == metric).all()
    if metric == "auc":
        assert out["mean_score"].between(0, 1).all()


def test_sector_models_use_one_group_and_big_sectors(spark, sf_mid):
    out = models.sector_best_group_models(spark, sf_mid).toPandas()
    assert out["feature_group"].nunique() == 1
    assert (out["samples"] >= models.SECTOR_MIN_ROWS).all() and out["sector"].is_unique


def test_mlp_direction_report_one_row(spark, sf_mid):
    r = learners.mlp_direction_report(spark, sf_mid).first()
    rows = learners.direction_rows(spark, sf_mid).filter(F.col("date") >= F.lit("2023-01-01").cast("date")).count()
    assert r["n"] == rows and 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["accuracy"] <= 1.0


def test_rows_are_told_apart_by_their_missing_inputs(spark):
    rows = spark.createDataFrame([([1.0, None, 3.0],), ([1.0, 2.0, float("nan")],), ([1.0, 2.0, float("inf")],)], "x array<double>")
    missing = models.missing_inputs(3)
    got = rows.select(missing.alias("m"), models.has_inputs(missing, (0, 1)).alias("a"), models.has_inputs(missing, (0, 2)).alias("b")).collect()
    assert [tuple(r) for r in got] == [(2, False, True), (4, True, False), (0, True, True)]
