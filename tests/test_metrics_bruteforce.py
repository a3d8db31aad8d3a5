"""Ranking, multi-class and test-statistic jobs checked against plain numpy definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tickpanel.plans import baselines, evaluation


@pytest.fixture(scope="module")
def ev(spark, odd_dir) -> pd.DataFrame:
    return evaluation.eval_rows(spark, odd_dir).toPandas()


def _auc(t: np.ndarray, s: np.ndarray) -> float:
    pos, neg = s[t == 1], s[t == 0]
    if len(pos) == 0 or len(neg) == 0:
        return 0.5
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def _by_model(df: pd.DataFrame, key: str = "model") -> dict:
    return {r[key]: r for r in df.to_dict("records")}


def test_average_precision(spark, odd_dir, ev):
    got = _by_model(evaluation.forecast_average_precision(spark, odd_dir).toPandas())
    for m, g in ev.groupby("model"):
        t, s = g["t"].to_numpy(), g["prob_up"].to_numpy()
        ap, prev_r = 0.0, 0.0
        for v in sorted(set(s), reverse=True):
            pred = s >= v
            tp = (pred & (t == 1)).sum()
            p, r = tp / pred.sum(), tp / (t == 1).sum()
            ap += (r - prev_r) * p
            prev_r = r
        assert got[m]["n"] == len(g)
        assert math.isclose(got[m]["average_precision"], ap, rel_tol=1e-9)


def test_roc_points(spark, odd_dir, ev):
    got = evaluation.forecast_roc_points(spark, odd_dir).toPandas()
    for m, g in ev.groupby("model"):
        t, s = g["t"].to_numpy(), g["prob_up"].to_numpy()
        pts = got[got["model"] == m].sort_values("step")
        assert pts.iloc[0]["step"] == 0 and pd.isna(pts.iloc[0]["threshold"])
        vs = sorted(set(s), reverse=True)
        assert list(pts["step"]) == list(range(len(vs) + 1))
        for (_, row), v in zip(pts.iloc[1:].iterrows(), vs):
            assert row["threshold"] == v
            assert math.isclose(row["tpr"], ((s >= v) & (t == 1)).sum() / (t == 1).sum())
            assert math.isclose(row["fpr"], ((s >= v) & (t == 0)).sum() / (t == 0).sum())
        assert (pts.iloc[-1]["fpr"], pts.iloc[-1]["tpr"]) == (1.0, 1.0)


def test_pr_points(spark, odd_dir, ev):
    got = evaluation.forecast_pr_points(spark, odd_dir).toPandas()
    for m, g in ev.groupby("model"):
        t, s = g["t"].to_numpy(), g["prob_up"].to_numpy()
        pts = got[got["model"] == m].sort_values("step")
        vs = sorted(set(s))
        assert len(pts) == len(vs) + 1
        for (_, row), v in zip(pts.iloc[:-1].iterrows(), vs):
            pred = s >= v
            tp = (pred & (t == 1)).sum()
            assert math.isclose(row["precision"], tp / pred.sum())
            assert math.isclose(row["recall"], tp / (t == 1).sum())
        last = pts.iloc[-1]
        assert pd.isna(last["threshold"]) and last["precision"] == 1.0 and last["recall"] == 0.0


def _cls3(v: np.ndarray) -> np.ndarray:
    return np.where(v > 1e-6, 1, np.where(v < -1e-6, -1, 0))


def test_macro_f1(spark, odd_dir, ev):
    got = _by_model(evaluation.forecast_macro_f1(spark, odd_dir).toPandas())
    for m, g in ev.groupby("model"):
        tc, pc = _cls3(g["y"].to_numpy()), _cls3(g["yhat"].to_numpy())
        f1s = []
        for c in sorted(set(tc) | set(pc)):
            tp = ((tc == c) & (pc == c)).sum()
            fp = ((tc != c) & (pc == c)).sum()
            fn = ((tc == c) & (pc != c)).sum()
            f1s.append(0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn))
        assert math.isclose(got[m]["accuracy"], (tc == pc).mean())
        assert math.isclose(got[m]["macro_f1"], float(np.mean(f1s)))


def test_class_report(spark, odd_dir, ev):
    got = evaluation.forecast_class_report(spark, odd_dir).toPandas()
    for m, g in ev.groupby("model"):
        t, p = g["t"].to_numpy(), (g["prob_up"].to_numpy() >= 0.5).astype(int)
        rows = got[got["model"] == m].set_index("row")
        stats = []
        for c in sorted(set(t) | set(p)):
            tp = ((t == c) & (p == c)).sum()
            prec = tp / (p == c).sum() if (p == c).sum() else 0.0
            rec = tp / (t == c).sum() if (t == c).sum() else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            stats.append((prec, rec, f1, (t == c).sum()))
            r = rows.loc[str(c)]
            assert math.isclose(r["precision"], prec) and math.isclose(r["recall"], rec)
            assert math.isclose(r["f1"], f1, abs_tol=1e-12) and r["support"] == (t == c).sum()
        a = np.array(stats, dtype=float)
        assert math.isclose(rows.loc["macro avg"]["f1"], a[:, 2].mean())
        assert math.isclose(rows.loc["weighted avg"]["recall"], (a[:, 1] * a[:, 3]).sum() / a[:, 3].sum())
        assert rows.loc["macro avg"]["support"] == len(g)


def test_ranking_pivot_and_combinations(spark, odd_dir, ev):
    auc = {m: _auc(g["t"].to_numpy(), g["prob_up"].to_numpy()) for m, g in ev.groupby("model")}
    r2 = {}
    for m, g in ev.groupby("model"):
        y, yh = g["y"].to_numpy(), g["yhat"].to_numpy()
        r2[m] = 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    rk = evaluation.model_ranking(spark, odd_dir).toPandas().sort_values("rank")
    assert list(rk["model"]) == sorted(r2, key=lambda m: (-r2[m], m))
    for r in rk.to_dict("records"):
        assert math.isclose(r["auc"], auc[r["model"]]) and math.isclose(r["r2"], r2[r["model"]])
    ce = _by_model(evaluation.combination_effect(spark, odd_dir).toPandas(), "pair")
    for pair, (a, b) in evaluation.PAIRS.items():
        best = max(auc[a], auc[b])
        assert math.isclose(ce[pair]["effect"], auc[pair] - best)
    ab = evaluation.all_vs_best_pair(spark, odd_dir).toPandas().iloc[0]
    bp = sorted(evaluation.PAIRS, key=lambda p: (-auc[p], p))[0]
    assert ab["best_pair"] == bp and math.isclose(ab["difference"], auc["all"] - auc[bp])


def test_sector_pivot_matches_long_table(spark, odd_dir):
    long = evaluation.forecast_auc_by_sector(spark, odd_dir).toPandas()
    wide = evaluation.sector_model_pivot(spark, odd_dir).toPandas().set_index("sector")
    for r in long.to_dict("records"):
        assert math.isclose(wide.loc[r["sector"], f"auc_{r['model']}"], r["auc"])
    assert len(wide) == long["sector"].nunique()


def test_diebold_mariano(spark, odd_dir, ev):
    got = _by_model(evaluation.diebold_mariano(spark, odd_dir).toPandas())
    for m, g in ev.groupby("model"):
        y, yh = g["y"].to_numpy(), g["yhat"].to_numpy()
        d = (y - yh) ** 2 - y ** 2
        stat = d.mean() / math.sqrt(d.var(ddof=1) / len(d))
        assert math.isclose(got[m]["dm_sq"], stat, rel_tol=1e-9)
        assert math.isclose(got[m]["p_sq"], math.erfc(abs(stat) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-15)


def test_bootstrap_intervals_cover_the_numpy_bootstrap(spark, odd_dir, ev):
    got = _by_model(evaluation.bootstrap_r2_ci(spark, odd_dir).toPandas())
    rng = np.random.default_rng(0)
    for m, g in ev.groupby("model"):
        y, yh = g["y"].to_numpy(), g["yhat"].to_numpy()
        vals = []
        for _ in range(1000):
            i = rng.integers(0, len(y), len(y))
            yy, hh = y[i], yh[i]
            vals.append(1 - ((yy - hh) ** 2).sum() / ((yy - yy.mean()) ** 2).sum())
        lo, hi = np.percentile(vals, [2.5, 97.5])
        tol = 0.25 * (hi - lo)
        assert abs(got[m]["ci_low"] - lo) <= tol and abs(got[m]["ci_high"] - hi) <= tol
        assert math.isclose(got[m]["r2"], 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)


def test_bootstrap_auc(spark, odd_dir, ev):
    got = _by_model(evaluation.bootstrap_auc_ci(spark, odd_dir, resamples=300).toPandas())
    rng = np.random.default_rng(1)
    for m, g in ev.groupby("model"):
        t, s = g["t"].to_numpy(), g["prob_up"].to_numpy()
        vals = []
        for _ in range(300):
            i = rng.integers(0, len(t), len(t))
            if len(set(t[i])) == 2:
                vals.append(_auc(t[i], s[i]))
        lo, hi = np.percentile(vals, [2.5, 97.5])
        tol = 0.25 * (hi - lo)
        assert abs(got[m]["ci_low"] - lo) <= tol and abs(got[m]["ci_high"] - hi) <= tol
        assert math.isclose(got[m]["auc"], _auc(t, s), rel_tol=1e-9)
        assert 0 < got[m]["used"] <= 300


def test_fold_summary_and_signed_rank(spark, odd_dir, ev):
    summary = _by_model(baselines.fold_metric_summary(spark, odd_dir).toPandas())
    test = _by_model(baselines.wilcoxon_fold_test(spark, odd_dir).toPandas())
    for m, g in ev.groupby("model"):
        dates = np.array(sorted(g["date"].unique()))
        n = len(dates)
        t = n // 6
        model_r2, zero_r2 = [], []
        for k in range(1, 6):
            ds = set(dates[n - (6 - k) * t: n - (5 - k) * t])
            f = g[g["date"].isin(ds)]
            y, yh = f["y"].to_numpy(), f["yhat"].to_numpy()
            sst = ((y - y.mean()) ** 2).sum()
            model_r2.append(1 - ((y - yh) ** 2).sum() / sst)
            zero_r2.append(1 - (y ** 2).sum() / sst)
        assert summary[m]["folds"] == 5
        assert math.isclose(summary[m]["mean_r2"], np.mean(model_r2), rel_tol=1e-9)
        assert math.isclose(summary[m]["median_r2"], np.median(model_r2), rel_tol=1e-9)
        assert math.isclose(summary[m]["std_r2"], np.std(model_r2, ddof=1), rel_tol=1e-9)
        assert math.isclose(test[m]["mean_diff"], np.mean(np.array(model_r2) - np.array(zero_r2)), rel_tol=1e-9)


def test_signed_rank_known_values():
    stat, p, eff = baselines.signed_rank([0.1, 0.2, 0.3, 0.4, 0.5])
    assert stat == 0 and math.isclose(p, 0.0625)
    assert math.isclose(eff, (0 - 7.5) / math.sqrt(5 * 6 * 11 / 24) / math.sqrt(5))
    stat, p, _ = baselines.signed_rank([1.0, -2.0, 3.0, -4.0, 5.0])
    # 13 of the 32 sign patterns of ranks 1..5 have a positive-rank sum <= 6
    assert stat == 6 and math.isclose(p, 2 * 13 / 32)
    # tied magnitudes use mid-ranks and the normal approximation
    stat, p, _ = baselines.signed_rank([1.0, 1.0, -2.0, 3.0, 0.0])
    assert stat == 3.0 and 0 < p <= 1


def test_ar1_multi_horizon_matches_numpy(spark, odd_dir):
    got = _by_model(baselines.ar1_multi_horizon(spark, odd_dir).toPandas(), "horizon")
    b = baselines.xy_rows(spark, odd_dir, baselines.AR_HORIZONS).toPandas()
    for h in baselines.AR_HORIZONS:
        r = b[["date", "x", f"y{h}"]].dropna()
        tr = r[r["date"] < pd.Timestamp("2023-01-01").date()]
        te = r[r["date"] >= pd.Timestamp("2023-01-01").date()]
        phi = np.cov(tr["x"], tr[f"y{h}"], ddof=1)[0, 1] / (tr["x"].var(ddof=0) + 1e-12)
        y, yh = te[f"y{h}"].to_numpy(), phi * te["x"].to_numpy()
        assert math.isclose(got[h]["phi"], phi, rel_tol=1e-7)
        assert math.isclose(got[h]["r2"], 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-7)
        assert math.isclose(got[h]["auc"], _auc((y > 0).astype(int), yh), rel_tol=1e-9)


def test_forecast_signals_keep_rows_without_truth(spark, odd_dir):
    got = evaluation.forecast_signals(spark, odd_dir).toPandas()
    fc = spark.read.parquet(f"{odd_dir}/forecasts.parquet").toPandas()
    assert len(got) == fc["yhat"].notna().sum()
    assert ((got["yhat"] > 0).astype(int) == got["signal_pred"]).all()
    known = got[got["y"].notna()]
    assert ((known["y"] > 0).astype(int) == known["signal_true"]).all()
    assert got[got["y"].isna()]["signal_true"].isna().all()
