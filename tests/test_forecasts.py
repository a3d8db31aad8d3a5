"""Model jobs by kind of label: rows, classes, signals and counts follow from the bars and the predictions."""

import numpy as np
import pytest

from tickpanel.plans import forecasts, targets

SPLIT = "2024-10-01"


def test_direction_is_rounded_to_a_class(spark, sf_mid):
    got = forecasts.direction_class_forecast(spark, sf_mid, split_date=SPLIT).toPandas()
    want = targets.direction_target(spark, sf_mid).where(f"date >= '{SPLIT}'")
    assert len(got) == want.count() and not got.duplicated(["mack", "date"]).any()
    known = got.dropna(subset=["yhat"])
    assert (known["pred_class"] == np.select([known["yhat"] > 0.5, known["yhat"] < -0.5], [1, -1], 0)).all()
    assert got.loc[got["yhat"].isna(), "pred_class"].isna().all()


def test_predicted_prices_become_signals(spark, sf_mid):
    got = forecasts.price_mode_signals(spark, sf_mid, threshold=0.001, split_date=SPLIT).toPandas()
    known = got.dropna(subset=["yhat"])
    assert len(known) > 300
    error = ((known["yhat"] - known["target_price"]) ** 2).sum()
    assert 1 - error / ((known["target_price"] - known["target_price"].mean()) ** 2).sum() > 0.9
    assert np.allclose(known["pred_return"], known["yhat"] / known["close"] - 1)
    assert (known["signal_pred"] == (known["pred_return"] > 0.001)).all()
    assert (got["signal_true"] == (got["true_return"] > 0.001)).all()


@pytest.mark.parametrize("split", [SPLIT, "2000-01-01"])
def test_label_modes_are_always_listed(spark, sf_mid, split):
    got = forecasts.label_mode_comparison(spark, sf_mid, split_date=split).toPandas().set_index("label_mode")
    assert set(got.index) == {"quantile", "binary", "fixed_pct"}
    assert (got[["tp", "fp", "fn", "tn"]].sum(axis=1) == got["scored"]).all()
    assert got.loc["quantile", ["train_rows", "test_rows"]].sum() == targets.quantile_target(spark, sf_mid).count()
    assert got.loc["binary", ["train_up", "test_up"]].sum() == targets.binary_target(spark, sf_mid).where("target = 1").count()
    if split == "2000-01-01":
        assert (got["scored"] == 0).all() and got["auc"].isna().all()
