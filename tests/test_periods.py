"""Answers from daily summaries against the returns themselves."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tickpanel.plans import drift, periods, targets


def test_period_quantiles_and_tickers_match_the_returns(spark, sf_mid):
    got = periods.return_distribution_by_period(spark, sf_mid).toPandas()
    returns = targets.future_returns(spark, sf_mid).select("mack", "date", "fwd_ret_5").dropna().toPandas()
    tickers, sectors = (pd.read_parquet(f"{sf_mid}/{t}.parquet") for t in ("tickers", "sectors"))
    sector_of = tickers.merge(sectors, on="sector_id").set_index("mack")["sector"]
    returns["sector"] = returns["mack"].map(sector_of).fillna("none")
    dates, rows = pd.to_datetime(returns["date"]), 0
    for period, code in (("month", "M"), ("quarter", "Q"), ("year", "Y")):
        for (sector, start), own in returns.groupby(["sector", dates.dt.to_period(code).dt.start_time.dt.date]):
            row = got[(got["sector"].fillna("none") == sector) & (got["period"] == period) & (got["period_start"] == start)].iloc[0]
            r, n = np.sort(own["fwd_ret_5"].to_numpy()), len(own)
            assert row["n"] == n and abs(row["tickers"] - own["mack"].nunique()) <= 0.05 * own["mack"].nunique()
            for q, v in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
                assert np.abs(r - v).min() < 1e-12
                assert (r < v - 1e-12).sum() <= (q + 0.01) * n + 1 and (r <= v + 1e-12).sum() >= (q - 0.01) * n - 1
            rows += 1
    assert rows == len(got)


def test_any_date_range_and_tickers_of_two_ranges(spark):
    rows = [("s", f"t{i}", f"2024-01-{d:02d}", float(i)) for i in range(30) for d in range(1, 11) if (i < 20) == (d < 6) or i == 25]
    rows += [(None, "x", "2024-01-01", 1.0)]
    returns = spark.createDataFrame(rows, "sector string, mack string, date string, r double").withColumn("date", periods.F.to_date("date"))
    days = periods.summarise_days(returns)
    got = {r.sector: r for r in periods.distribution_between(days, "2024-01-02", "2024-01-04").collect()}
    assert set(got) == {"s"} and (got["s"].n, got["s"].tickers, got["s"].p50) == (63, 21, 10.0)
    both = periods.tickers_in_both(days, ("2024-01-01", "2024-01-05"), ("2024-01-06", "2024-01-10")).collect()
    assert {r.sector: r.tickers for r in both} == {"s": 1, None: 0}


def test_distance_is_exact_and_features_are_computed_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    days, computed = pd.date_range("2022-12-20", periods=20), spark.sparkContext.accumulator(0)
    made = pd.DataFrame({"mack": "T", "date": np.repeat(days, 400).date, "smooth": rng.normal(size=8000), "coarse": rng.integers(0, 4, 8000).astype(float)})
    made.loc[::7, "smooth"] = np.nan
    source = spark.createDataFrame(made, "mack string, date date, smooth double, coarse double")

    def features(*_):
        def count(batches):
            for pdf in batches:
                computed.add(len(pdf))
                yield pdf
        return source.mapInPandas(count, source.schema)

    monkeypatch.setattr(drift, "FEATURE_JOBS", ((features, ""),))
    monkeypatch.setattr(drift, "bars", lambda *_: source)
    got = {r["feature"]: r["ks"] for r in drift.feature_drift(spark, "unused").collect()}
    assert computed.value == 8000
    before = pd.to_datetime(made["date"]) < "2023-01-01"
    for name in ("smooth", "coarse"):
        a, b = (np.sort(made.loc[rows, name].dropna()) for rows in (before, ~before))
        at = np.concatenate([a, b])
        assert got[name] == np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
