"""Jobs on deep networks: which rows they use, and that every wanted row is listed."""

from __future__ import annotations

from tickpanel.operators.deep import load_nets
from tickpanel.plans import learners, models, networks
from tickpanel.sources.tables import read_table


def test_architecture_search_uses_earlier_rows_only(spark, sf_small, scratch):
    got = networks.mlp_architecture_search(spark, sf_small, out_dir=f"{scratch}/search").toPandas()
    n = learners.direction_rows(spark, sf_small).filter("date < '2023-01-01'").count()
    assert len(got) == 15 and set(got.n_test) == {n // 6}
    assert (got.n_train == n - (6 - got.fold) * (n // 6)).all()
    means = got.groupby("hidden_layers").auc.mean()
    chosen = got[got.chosen].hidden_layers.unique().tolist()
    assert len(chosen) == 1 and means[chosen[0]] == means.max() and got.auc.between(0, 1).all()
    assert list(load_nets(spark, f"{scratch}/search/model").layers) == chosen
    assert spark.read.json(f"{scratch}/search/test").first()["hidden_layers"] == chosen[0]


def test_classifiers_are_compared_on_the_same_rows(spark, sf_small):
    got = networks.classifier_comparison(spark, sf_small).toPandas()
    assert set(got.classifier) == {"mlp", "logistic_regression", "random_forest", "boosted_trees"}
    rows = learners.direction_rows(spark, sf_small)
    assert set(got.n_train) == {rows.filter("date < '2023-01-01'").count()} and set(got.n_test) == {rows.filter("date >= '2023-01-01'").count()}
    assert (got.tp + got.fn == got.test_up).all() and (got.tp + got.fp + got.fn + got.tn == got.n_test).all() and (got.train_seconds > 0).all()


def test_sector_grid_lists_every_sector(spark, sf_mid):
    got = models.sector_feature_grid(spark, sf_mid).toPandas()
    sectors = {r.sector for r in read_table(spark, sf_mid, "sectors").collect()}
    groups = [c for c in got.columns if c not in ("sector", "metric", "reason")]
    assert len(got) == 2 * len(sectors) and set(got.sector) == sectors and len(groups) == 7
    assert (got[groups].isna().any(axis=1) == got.reason.notna()).all() and got[groups].notna().any(axis=None)
    assert got[groups].stack().between(0, 1).all()


def test_deep_return_model_needs_enough_bars(spark, sf_small):
    got = networks.deep_return_model(spark, sf_small)
    assert got.columns == ["epoch", "train_loss", "validation_r2", "kept"] and got.count() == 0
