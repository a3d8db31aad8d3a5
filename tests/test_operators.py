"""Operators on small hand-made panels, against direct Python definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickpanel.operators import metrics as M
from tickpanel.operators import quantiles as Q
from tickpanel.operators import windows as W
from tickpanel.plans.evaluation import _resampled_auc, poisson_weights


def _panel(spark, series: dict[str, list]):
    rows = []
    for mack, closes in series.items():
        d = dt.date(2020, 1, 1)
        for c in closes:
            rows.append((mack, d, c))
            d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "mack string, date date, close double")


def _ema_ref(closes, span):
    a, e, out = 2.0 / (span + 1.0), None, []
    for c in closes:
        out.append(e)  # value of the previous row
        if c is not None:
            e = c if e is None else (1 - a) * e + a * c
    return out


@pytest.mark.parametrize("block", [1, 3, 4, 256])
def test_block_ema_equals_recursion(spark, block):
    rnd = random.Random(7)
    series = {
        "AAA": [100 + rnd.gauss(0, 3) for _ in range(40)],
        "BBB": [None, None, 5.0, None, 6.0] + [rnd.uniform(1, 9) if rnd.random() > 0.2 else None for _ in range(30)],
        "CCC": [7.0],
        "DDD": [3.0] * 12,
    }
    got = W.add_ema(_panel(spark, series), "close", {"e5": 5, "e20": 20}, block=block).orderBy("mack", "date").toPandas()
    for mack, closes in series.items():
        g = got[got["mack"] == mack]
        for col, span in (("e5", 5), ("e20", 20)):
            for a, b in zip(g[col].tolist(), _ema_ref(closes, span)):
                if b is None:
                    assert a is None or math.isnan(a)
                else:
                    assert math.isclose(a, b, rel_tol=1e-9)
    # constant close c gives c from the second row on
    assert np.allclose(got[got["mack"] == "DDD"]["e20"].iloc[1:], 3.0, rtol=1e-12, atol=0)


def test_rolling_needs_a_full_frame(spark):
    df = _panel(spark, {"A": [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]})
    got = df.select("date", W.sma("close", 3, 1).alias("s")).orderBy("date").toPandas()["s"].tolist()
    # frames ending yesterday: (1,2,None) (2,None,4) (None,4,5) are incomplete
    assert [None if x is None or math.isnan(x) else x for x in got] == [None, None, None, None, None, None, 5.0]


def test_forward_fill_limit_counts_rows(spark):
    df = _panel(spark, {"A": [1.0, None, None, None, 2.0, None]})
    got = df.select("date", W.forward_fill("close", 2).alias("f")).orderBy("date").toPandas()["f"].tolist()
    assert [None if x is None or math.isnan(x) else x for x in got] == [1.0, 1.0, 1.0, None, 2.0, 2.0]


def test_exact_quantiles_by_group(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([0.0, 1.0, 1.0, 2.5]) for _ in range(200)] + [rnd.gauss(0, 1) for _ in range(300)]
    rows = [("g1" if i % 3 else "g2", v) for i, v in enumerate(vals)] + [("g3", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.05, 0.3, 0.5, 0.7, 0.95, 1.0]
    got = Q.exact_quantiles(df, "v", qs, keys=["k"]).toPandas()
    for k in ("g1", "g2", "g3"):
        x = np.array([v for kk, v in rows if kk == k])
        for q in qs:
            r = got[(got["k"] == k) & (got["q"] == q)].iloc[0]
            assert math.isclose(r["value"], float(np.quantile(x, q)), rel_tol=1e-12, abs_tol=1e-12)
            assert r["n"] == len(x)


def test_exact_quantiles_of_many_ungrouped_tied_and_no_values(spark):
    df = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.col("id") * 7919 % 300_007).cast("double").alias("v"))
    x, qs = df.toPandas()["v"].to_numpy(), [0.0, 0.1, 0.3, 0.33, 0.7, 1.0]
    got = {r["q"]: (r["value"], r["n"]) for r in Q.exact_quantiles(df, "v", qs).collect()}
    assert got == {q: (pytest.approx(np.quantile(x, q)), 300_000) for q in qs}
    assert Q.exact_quantiles(df.where("v < 0"), "v", qs).count() == 0


def test_approx_quantiles_rank_error(spark):
    x = np.random.default_rng(5).normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = Q.approx_quantiles(df, "v", [0.1, 0.5, 0.9], rel_error=0.01).toPandas()
    s = np.sort(x)
    for r in got.to_dict("records"):
        rank = np.searchsorted(s, r["value"])
        assert abs(rank - r["q"] * len(x)) <= 0.01 * len(x) + 1


def _auc_ref(t, s):
    pos = [b for a, b in zip(t, s) if a == 1]
    neg = [b for a, b in zip(t, s) if a == 0]
    if not pos or not neg:
        return 0.5
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [2, 5, 256])
def test_ladder_auc_with_ties_and_groups(spark, buckets):
    rnd = random.Random(11)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(120):
            s = round(rnd.random(), 1)  # many ties
            rows.append((g, int(rnd.random() < s), s))
    rows += [("d", 1, 0.3), ("d", 1, 0.4)]  # one class only
    df = spark.createDataFrame(rows, "g string, t int, s double")
    got = {r["g"]: r["auc"] for r in M.auc(df, ["g"], "t", "s").collect()}
    assert M.LADDER_BUCKETS >= 2
    for g in ("a", "b", "c", "d"):
        t = [r[1] for r in rows if r[0] == g]
        s = [r[2] for r in rows if r[0] == g]
        assert math.isclose(got[g], _auc_ref(t, s), rel_tol=1e-12)


def test_regression_metrics_constant_truth(spark):
    df = spark.createDataFrame([("m", 0.5, 0.5), ("m", 0.5, 0.5), ("k", 1.0, 0.0), ("k", 1.0, 2.0)], "g string, y double, yhat double")
    got = {r["g"]: r for r in M.regression_metrics(df, ["g"]).collect()}
    assert got["m"]["r2"] == 1.0 and got["m"]["rae"] is None
    assert got["k"]["r2"] == 0.0 and math.isclose(got["k"]["rmse"], 1.0)


def test_confusion_lists_all_cells(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 0)], "g string, t int, p int")
    got = M.confusion(df, ["g"], "t", "p").toPandas()
    assert len(got) == 9 and got["count"].sum() == 2


def test_resampled_auc_counts_every_pair(spark):
    rng = np.random.default_rng(3)
    rows = [(m, i, float(s), int(t)) for m, scores in (("ties", rng.integers(0, 4, 3000) / 4), ("many", rng.random(2500)), ("one", np.full(40, 0.5)))
            for i, (s, t) in enumerate(zip(scores, rng.integers(0, 2, len(scores)), strict=True))]
    df = spark.createDataFrame(rows, "model string, id int, prob_up double, t int").repartition(5)
    got = {(r["model"], r["b"]): r["aucb"] for r in _resampled_auc(df, 6, 1, ["model", "id"]).collect()}
    hashed = df.withColumn("h", F.xxhash64(F.lit(1), "model", "id")).toPandas()
    for model, g in hashed.groupby("model"):
        w, s, up = poisson_weights(g.h.to_numpy(), 6), g.prob_up.to_numpy(), g.t.to_numpy() == 1
        right = (s[up][:, None] > s[~up]) + (s[up][:, None] == s[~up]) / 2
        for b in range(6):
            want = w[up, b] @ right @ w[~up, b] / (w[up, b].sum() * w[~up, b].sum())
            assert math.isclose(got[model, b], want, rel_tol=1e-9)


def test_poisson_weights_of_neighbouring_rows_and_resamples_are_independent():
    w = poisson_weights(np.arange(-2000, 2000), 200)
    assert abs(w.mean() - 1) < 0.01 and abs(w.var() - 1) < 0.02
    assert abs(np.corrcoef(w[:-1].ravel(), w[1:].ravel())[0, 1]) < 0.01
    assert abs(np.corrcoef(w[:, :-1].ravel(), w[:, 1:].ravel())[0, 1]) < 0.01
