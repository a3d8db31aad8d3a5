"""Networks with several hidden layers: gradients, what depth brings, and rows shared by many networks."""

from __future__ import annotations

import numpy as np
import pytest

from tickpanel.operators import deep
from tickpanel.operators.deep import Net, fit_deep_nets, load_nets

SCHEMA = "id int, x array<double>, y double, part int, held boolean, kind string"


@pytest.mark.parametrize("classify", [False, True])
def test_gradients_equal_small_differences(classify):
    rng = np.random.default_rng(1)
    layers = [rng.normal(size=s) for s in ((4, 5), (6, 3), (4, 1))]
    x, y = rng.normal(size=(20, 3)), (rng.random(20) > 0.5).astype(float)
    found, _ = deep._gradients(layers, x, y, classify)
    for w, g in zip(layers, found, strict=True):
        for at in np.ndindex(*w.shape):
            w[at] += 1e-6
            above = deep._gradients(layers, x, y, classify)[1]
            w[at] -= 2e-6
            below = deep._gradients(layers, x, y, classify)[1]
            w[at] += 1e-6
            slope = (above - below) / 2e-6 / len(y) * (1 if classify else 0.5)
            assert abs(slope + deep.DECAY / 10 * w[at] - g[at]) < 1e-4


def folded(n: int) -> list[tuple]:
    """A target with many folds, which few units of one layer can't follow; the third input is noise."""
    x = np.random.default_rng(4).uniform(-1, 1, (n, 3))
    y = np.abs((np.abs(x[:, 0] + x[:, 1]) * 2) % 2 - 1) * 100 + 5
    return [(i, [*map(float, v)], float(t), i % 3, i % 7 == 0, "a" if v[0] > 0 else "b") for i, (v, t) in enumerate(zip(x, y, strict=True))]


def test_depth_follows_a_folded_target_and_nets_share_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(deep, "TASK_ROWS", 3000)
    odd = [(-1, [None, 1.0, 1.0], 1.0, 0, False, "a"), (-2, [0.0, 0.0, 0.0], None, 0, False, "a"), (-3, [0.5, 0.5, float("nan")], 5.0, 0, False, None)]
    rows = spark.createDataFrame(folded(6000) + odd, SCHEMA)
    nets = {"deep": Net((64, 32), (0, 1)), "flat": Net((8,), (0, 1)), "noise": Net((8,), (2,)), "fold": Net((8,), (0, 1), before=2, tests=2), "kind": Net((8,), (0, 1), kind="a"), "none": Net((8,), (0,), kind="c")}
    fitted = fit_deep_nets(rows, nets, epochs=40)
    score = {n: max(s for _, s in h) for n, h in fitted.history.items()}
    assert score["deep"] > 0.8 > score["flat"] + 0.1 and abs(score["noise"]) < 0.05 and "none" not in fitted.layers
    assert all(h[fitted.best[n] - 1][1] == score[n] for n, h in fitted.history.items())
    learnt = [r for r in folded(6000) if not r[4]]
    assert fitted.rows["deep"] == len(learnt) + 1 and fitted.rows["fold"] == sum(r[3] < 2 for r in learnt) + 1 and fitted.rows["kind"] == sum(r[5] == "a" for r in learnt)
    got = fitted.score(rows, ["id"]).toPandas().set_index("net")
    assert len(got.loc["fold"]) == 2000 and len(got.loc["deep"]) == 6002 and got.loc["deep"].y.isna().sum() == 1
    fitted.save(spark, f"{scratch}/nets")
    again = load_nets(spark, f"{scratch}/nets")
    x = np.random.default_rng(5).uniform(-1, 1, (50, 2))
    assert np.allclose(again.output("deep", x), fitted.output("deep", x))


def test_classes_are_told_apart(spark):
    rows = spark.createDataFrame([(*r[:2], float(r[1][0] * r[1][1] > 0), *r[3:]) for r in folded(3000)], SCHEMA)
    fitted = fit_deep_nets(rows, {"n": Net((16, 8), (0, 1))}, classify=True, epochs=40)
    got = fitted.score(rows, ["held"]).where("held").toPandas()
    assert ((got.yhat > 0.5) == (got.y > 0.5)).mean() > 0.9 and got.yhat.between(0, 1).all()
    assert not fit_deep_nets(rows.where("y = 1"), {"n": Net((4,), (0,))}, classify=True).layers
    assert fit_deep_nets(rows.limit(0), {"n": Net((4,), (0,))}).score(rows, []).count() == 0


def test_steps_in_shared_memory_equal_plain_adam_steps():
    rng = np.random.default_rng(2)
    plain = [rng.normal(size=s).astype(np.float32) for s in ((4, 6), (7, 1))]
    x, y = rng.normal(size=(150, 3)).astype(np.float32), rng.normal(size=150).astype(np.float32)  # the last mini-batch is smaller
    learner = deep._Learner(plain, False)
    learner.learn(x, y)
    first, second = ([np.zeros_like(w) for w in plain] for _ in range(2))
    for step, k in enumerate(range(0, len(x), deep.BATCH), 1):
        for w, g, m, v in zip(plain, deep._gradients(plain, x[k:k + deep.BATCH], y[k:k + deep.BATCH], False)[0], first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= deep.RATE * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(learner.layers, plain, strict=True))


@pytest.mark.parametrize("classify", [False, True])
def test_networks_that_step_together_learn_what_each_learns_alone(classify, monkeypatch):
    rng, layers, cases = np.random.default_rng(3), {}, {}
    for i, (inputs, rows) in enumerate([(5, 400), (2, 650), (3, 64), (4, 20)]):  # the fifth has no rows here, the sixth another shape
        layers[i] = [rng.normal(size=s).astype(np.float32) for s in ((inputs + 1, 6), (7, 1))]
        cases[i] = rng.normal(size=(rows, inputs)).astype(np.float32), (rng.random(rows) > 0.5).astype(np.float32)
    layers[4], layers[5] = [w.copy() for w in layers[0]], [rng.normal(size=s).astype(np.float32) for s in ((3, 4), (5, 1))]
    alone = {i: deep._Learner(layers[i], classify) for i in cases}
    losses = {i: float(alone[i].learn(*cases[i])[0]) for i in cases}

    calls, gradients = [], deep._gradients
    monkeypatch.setattr(deep, "_gradients", lambda *a: calls.append(1) or gradients(*a))
    stacks = deep._stacks(layers, classify)
    assert [stack.members for stack in stacks] == [[0, 1, 2, 3, 4], [5]]
    found = stacks[0].learn(cases)
    assert len(calls) == 10 + 3  # the full mini-batches of the longest, and three smaller ones
    weights = stacks[0].weights()
    assert found[4] == 0 and np.array_equal(weights[4], np.concatenate([w.ravel() for w in layers[4]]))
    for i in cases:
        assert np.allclose(weights[i], alone[i].weights[0], atol=1e-5) and found[i] == pytest.approx(losses[i], rel=1e-5)
