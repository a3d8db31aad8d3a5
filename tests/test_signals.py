"""ATR / ADX and decile portfolios against plain pandas recomputations of the same definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tickpanel.plans import signals
from tickpanel.plans.common import bars
from tickpanel.plans.evaluation import eval_rows


def _ewm(s: pd.Series, n: int) -> pd.Series:
    return s.ewm(alpha=1.0 / n, adjust=False, ignore_na=True).mean()


def test_atr_adx_matches_pandas(spark, sf_small):
    n = signals.WILDER
    got = signals.atr_adx(spark, sf_small).toPandas().sort_values(["mack", "date"]).reset_index(drop=True)
    b = bars(spark, sf_small).select("mack", "date", "high", "low", "close").toPandas()
    parts = []
    for _, g in b.sort_values(["mack", "date"]).groupby("mack", sort=True):
        g = g.copy()
        pc = g["close"].shift(1)
        tr = pd.concat([g["high"] - g["low"], (g["high"] - pc).abs(), (g["low"] - pc).abs()], axis=1).max(axis=1, skipna=False)
        up = g["high"] - g["high"].shift(1)
        down = g["low"].shift(1) - g["low"]
        both = up.notna() & down.notna()
        pdm = np.where((up > down) & (up > 0), up, np.where(both, 0.0, np.nan))
        mdm = np.where((down > up) & (down > 0), down, np.where(both, 0.0, np.nan))
        atr = _ewm(tr, n)
        pdi = 100 * _ewm(pd.Series(pdm, index=g.index), n) / atr.replace(0, np.nan)
        mdi = 100 * _ewm(pd.Series(mdm, index=g.index), n) / atr.replace(0, np.nan)
        dx = 100 * (pdi - mdi).abs() / (pdi + mdi).replace(0, np.nan)
        adx = _ewm(dx, n)
        g["atr"], g["adx"] = atr.shift(1), adx.shift(1)
        parts.append(g)
    ref = pd.concat(parts).sort_values(["mack", "date"]).reset_index(drop=True)
    assert len(ref) == len(got)
    for a, b_ in ((f"atr_{n}", "atr"), (f"adx_{n}", "adx")):
        x, y = got[a].to_numpy(dtype=float), ref[b_].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(x), np.isnan(y)), a
        ok = ~np.isnan(x)
        assert np.allclose(x[ok], y[ok], rtol=1e-9, atol=1e-9), a


def _ntile(k: int, n: int, buckets: int) -> int:
    """Spark's ntile: the first n % buckets groups hold one extra row (k is 0-based)."""
    small, extra = divmod(n, buckets)
    cut = extra * (small + 1)
    return k // (small + 1) + 1 if k < cut else extra + (k - cut) // small + 1


def test_decile_returns_match_pandas(spark, sf_mid):
    got = signals.decile_returns(spark, sf_mid).toPandas()
    ev = eval_rows(spark, sf_mid).select("model", "date", "mack", "yhat", "y").toPandas()
    ev = ev.sort_values(["model", "date", "yhat", "mack"])
    ev["k"] = ev.groupby(["model", "date"]).cumcount()
    ev["n"] = ev.groupby(["model", "date"])["mack"].transform("size")
    ev["decile"] = [_ntile(k, n, signals.DECILES) for k, n in zip(ev["k"], ev["n"])]
    daily = ev.groupby(["model", "date", "decile"])["y"].mean().rename("r").reset_index()
    per = daily.groupby(["model", "decile"])["r"].mean()
    for r in got[got["decile"] > 0].to_dict("records"):
        assert np.isclose(r["mean_return"], per[(r["model"], r["decile"])], rtol=1e-9, atol=1e-12)
    assert len(got[got["decile"] > 0]) == len(per)
