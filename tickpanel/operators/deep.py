"""Networks with any number of hidden layers, many of them trained in the same passes over one table.

A pass is one epoch. Every task starts from the same weights, takes mini-batch steps by back-propagation through its own
rows, and returns its weights; their mean, weighted by rows, starts the next epoch. So an epoch costs one job however large the table is
and however many networks learn from it, and a lost task is simply run again.

The table has one row for each case: ``x`` (array of double), ``y``, ``part`` (a whole number, such as a fold), ``held`` (kept out of
learning, to stop in time) and ``kind`` (such as a sector). A network names the columns of ``x`` that it reads and the rows that it
learns from, so feature groups, folds and sectors share the rows instead of copying them. Rows with a missing input or label are passed over.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.session import ensure_checkpoint_dir

#: Epochs at most, and epochs without a better held-out score after which a network is final.
EPOCHS, PATIENCE = 1000, 20
#: The least gain of the held-out score that counts.
LEAST_GAIN = 1e-4
BATCH, RATE, DECAY = 64, 3e-3, 1e-3
#: Rows that a task learns from at least, so that small tables take enough steps in an epoch.
TASK_ROWS = 8_000
#: Weights at most that take their steps together; more would not stay near the processor.
STACKED_WEIGHTS = 1 << 16


@dataclass(frozen=True)
class Net:
    """What a network looks like and which rows are its own."""

    hidden: tuple[int, ...]
    columns: tuple[int, ...]          #: places in x that it reads
    before: int | None = None         #: it learns from rows whose part is smaller; null: from all
    tests: int | None = None          #: it scores rows of this part; null: all
    kind: str | None = None           #: only rows of this kind; null: all


@dataclass
class DeepNets:
    """Fitted networks by name, with the scaling of their inputs and outputs."""

    nets: dict[Hashable, Net]
    classify: bool
    layers: dict[Hashable, list[np.ndarray]] = field(default_factory=dict)   #: weights of each layer, biases in the last row
    scaling: dict[Hashable, np.ndarray] = field(default_factory=dict)        #: mean and deviation of each input, then of y
    rows: dict[Hashable, int] = field(default_factory=dict)                  #: rows that it learnt from
    history: dict[Hashable, list[tuple[float, float]]] = field(default_factory=dict)  #: training loss and held-out score of each epoch
    best: dict[Hashable, int] = field(default_factory=dict)                  #: the epoch whose weights were kept, from 1

    def scaled(self, name: Hashable, x: np.ndarray) -> np.ndarray:
        mean, deviation = self.scaling[name][:, :-1]
        return ((x - mean) / deviation).astype(np.float32)

    def output(self, name: Hashable, x: np.ndarray) -> np.ndarray:
        """Forecasts, or probabilities of class 1, for inputs in the network's own order."""
        z = _forward(self.layers[name], self.scaled(name, x))[-1][:, 0].astype(float)
        mean, deviation = self.scaling[name][:, -1]
        return _logistic(z) if self.classify else z * deviation + mean

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, net (name), y and yhat: one row for each network and complete row that it tests, with or without a label."""
        names = [str(n) for n in self.nets]
        if len(set(names)) < len(names):
            raise ValueError("two networks have the same name")
        schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "net string", "y double", "yhat double"])
        fitted = [name for name in self.nets if name in self.layers]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pdf, x in _tables(iter([batch])):
                    y = pdf["y"].to_numpy(float)
                    for name, own in zip(fitted, _own([self.nets[n] for n in fitted], pdf, x), strict=True):
                        net = self.nets[name]
                        at = np.flatnonzero(own & (pdf["part"] == net.tests).to_numpy() if net.tests is not None else own)
                        if len(at):
                            kept = [batch.column(c).take(pa.array(at)) for c in keep]
                            found = [pa.array(v, pa.float64(), from_pandas=True) for v in (y[at], self.output(name, x[at][:, net.columns]))]
                            yield pa.RecordBatch.from_arrays([*kept, pa.array([str(name)] * len(at), pa.string()), *found], names=[*keep, "net", "y", "yhat"])

        return rows.mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one JSON line for each network: shape, scaling and weights."""
        lines = [(json.dumps({"net": str(n), "hidden": self.nets[n].hidden, "columns": self.nets[n].columns, "classify": self.classify,
                              "scaling": self.scaling[n].tolist(), "layers": [w.tolist() for w in self.layers[n]]}),) for n in self.layers]
        spark.createDataFrame(lines, "net string").write.text(path)


def load_nets(spark: SparkSession, path: str) -> DeepNets:
    """Networks saved by ``DeepNets.save``; they score all rows."""
    found = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    nets = DeepNets({n["net"]: Net(tuple(n["hidden"]), tuple(n["columns"])) for n in found}, any(n["classify"] for n in found))
    for n in found:
        nets.layers[n["net"]], nets.scaling[n["net"]] = [np.array(w, np.float32) for w in n["layers"]], np.array(n["scaling"])
    return nets


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of each batch without ``x``, and ``x`` as a matrix, taken from Arrow as a whole and not row by row."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
            yield batch.select(["y", "part", "held", "kind"]).to_pandas(), x.reshape(batch.num_rows, -1)


def _own(nets: list[Net], pdf: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """For each network, which rows are of its kind and have all its inputs."""
    reads = np.zeros((len(nets), x.shape[1]), np.float32)
    for row, net in zip(reads, nets, strict=True):
        row[list(net.columns)] = 1
    own = reads @ (~np.isfinite(x)).T.astype(np.float32) == 0
    of_kind = {kind: (pdf["kind"] == kind).to_numpy() for kind in {net.kind for net in nets} - {None}}
    for row, net in zip(own, nets, strict=True):
        if net.kind is not None:
            row &= of_kind[net.kind]
    return own


def _with_ones(h: np.ndarray) -> np.ndarray:
    return np.hstack([h, np.ones((len(h), 1), h.dtype)])


def _forward(layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Inputs and outputs of every layer; all but the last are rectified."""
    out = [x]
    for i, w in enumerate(layers):
        z = _with_ones(out[-1]) @ w
        out.append(np.maximum(z, 0) if i < len(layers) - 1 else z)
    return out


def _gradients(layers: list[np.ndarray], x: np.ndarray, y: np.ndarray, classify: bool,
               found: list[np.ndarray] | None = None, inputs: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Mean gradient of every layer, and the summed loss, for scaled inputs and labels; of one network, or of several in stacked arrays.

    ``found`` and ``inputs`` are memory to use again: arrays like the layers, and what each layer reads, with ones in the last column.
    """
    found, n = found or [np.empty_like(w) for w in layers], x.shape[-2]
    inputs = [h[..., :n, :] for h in inputs] if inputs else [np.ones((*x.shape[:-1], w.shape[-2]), w.dtype) for w in layers]
    inputs[0][..., :-1] = x
    active = []
    for w, h, after in zip(layers, inputs, inputs[1:], strict=False):
        z = h @ w
        active.append(z > 0)
        np.multiply(z, active[-1], out=after[..., :-1])
    z = (inputs[-1] @ layers[-1])[..., 0]
    error = (_logistic(z) if classify else z) - y
    back = (error / n).astype(np.float32)[..., None]
    for i in range(len(layers) - 1, -1, -1):
        np.matmul(inputs[i].swapaxes(-1, -2), back, out=found[i])
        found[i] += np.float32(DECAY / 10) * layers[i]
        if i:
            across = layers[i][..., :-1, :].swapaxes(-1, -2)
            back = back @ across if back.shape[-1] > 1 else back * across
            back *= active[i - 1]
    return found, np.sum(np.logaddexp(0, z) - y * z if classify else error**2, axis=-1)


class _Learner:
    """Weights that learn by Adam steps, of one network or of several stacked ones, which take their steps at once.

    All layers of a network lie in one vector and every step writes to the same memory, as the layers are small and the steps many.
    """

    def __init__(self, layers: list[np.ndarray], classify: bool) -> None:
        self.classify, shapes = classify, [w.shape[-2:] for w in layers]
        self.weights = np.concatenate([w.reshape(-1, a * b) for w, (a, b) in zip(layers, shapes, strict=True)], axis=1)
        self.gradient, self.first, self.second, self.spare, self.move = (np.zeros_like(self.weights) for _ in range(5))
        self.layers, self.gradients = _views(self.weights, shapes), _views(self.gradient, shapes)
        self.inputs = [np.ones((len(self.weights), BATCH, a), np.float32) for a, _ in shapes]
        self.steps = np.zeros((len(self.weights), 1))

    def learn(self, x: np.ndarray, y: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Steps through scaled inputs and labels, a mini-batch each; returns the summed loss of each network. ``rows``: how many are its own, if not all."""
        x, y = x.reshape(-1, *x.shape[-2:]), y.reshape(-1, y.shape[-1])
        rows = np.full(len(x), x.shape[1]) if rows is None else rows
        order, loss = np.argsort(-rows, kind="stable"), np.zeros(len(x))
        x, y, rows = x[order], y[order], rows[order]
        self._arrange(order)
        for k in range(0, rows[0] - BATCH + 1, BATCH):
            some = slice(0, int(np.count_nonzero(rows >= k + BATCH)))
            loss[order[some]] += self._step(some, x[some, k:k + BATCH], y[some, k:k + BATCH])
        for i, n in enumerate(rows):
            if n % BATCH:
                some, rest = slice(i, i + 1), slice(n - n % BATCH, n)
                loss[order[some]] += self._step(some, x[some, rest], y[some, rest])
        self._arrange(np.argsort(order))
        return loss

    def _arrange(self, order: np.ndarray) -> None:
        for kept in (self.weights, self.first, self.second, self.steps):
            kept[:] = kept[order]

    def _step(self, some: slice, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        _, loss = _gradients([w[some] for w in self.layers], x, y, self.classify, [g[some] for g in self.gradients], [h[some] for h in self.inputs])
        self.steps[some] += 1
        fix1, fix2 = 1 - 0.9**self.steps[some], 1 - 0.99**self.steps[some]
        g, m, v, spare, move = (a[some] for a in (self.gradient, self.first, self.second, self.spare, self.move))
        np.subtract(g, m, out=spare)
        spare *= np.float32(0.1)
        m += spare
        np.multiply(g, g, out=spare)
        spare -= v
        spare *= np.float32(0.01)
        v += spare
        np.divide(v, fix2.astype(np.float32), out=spare)
        np.sqrt(spare, out=spare)
        spare += np.float32(1e-8)
        np.multiply(m, (RATE / fix1).astype(np.float32), out=move)
        move /= spare
        self.weights[some] -= move
        return loss


def _views(vectors: np.ndarray, shapes: list[tuple[int, int]]) -> list[np.ndarray]:
    """The layers that lie one after the other in a vector, or in each of several."""
    ends = np.cumsum([a * b for a, b in shapes])
    return [part.reshape(*vectors.shape[:-1], *shape) for part, shape in zip(np.split(vectors, ends[:-1], axis=-1), shapes, strict=True)]


class _Stack:
    """Networks that learn together in one task: they have the same hidden layers, and unused inputs of the narrower ones stay zero."""

    def __init__(self, layers: dict[int, list[np.ndarray]], classify: bool) -> None:
        self.members, self.inputs = list(layers), [len(own[0]) - 1 for own in layers.values()]
        width = max(self.inputs)
        first = np.stack([np.insert(own[0], [n] * (width - n), 0, axis=0) for n, own in zip(self.inputs, layers.values(), strict=True)])
        self.learner = _Learner([first, *map(np.stack, list(zip(*layers.values(), strict=True))[1:])], classify)
        self.width = width

    def learn(self, cases: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, float]:
        """Steps through the scaled inputs and labels of each member that has some; returns their summed losses."""
        rows = np.array([len(cases[i][1]) if i in cases else 0 for i in self.members])
        x, y = np.zeros((len(rows), rows.max(), self.width), np.float32), np.zeros((len(rows), rows.max()), np.float32)
        for k, i in enumerate(self.members):
            if rows[k]:
                x[k, :rows[k], :self.inputs[k]], y[k, :rows[k]] = cases[i]
        return dict(zip(self.members, self.learner.learn(x, y, rows), strict=True))

    def weights(self) -> dict[int, np.ndarray]:
        """All weights of each member in one vector."""
        first, *others = self.learner.layers
        return {i: np.concatenate([np.delete(first[k], slice(n, self.width), axis=0).ravel(), *(w[k].ravel() for w in others)])
                for k, (i, n) in enumerate(zip(self.members, self.inputs, strict=True))}


def _stacks(layers: dict[int, list[np.ndarray]], classify: bool) -> list[_Stack]:
    """The networks in stacks of at most ``STACKED_WEIGHTS`` weights, or of one network."""
    alike: dict[tuple, list[int]] = {}
    for i, own in layers.items():
        alike.setdefault(tuple(w.shape[1] for w in own), []).append(i)
    found = []
    for members in alike.values():
        each = max(1, STACKED_WEIGHTS // max(sum(w.size for w in layers[i]) for i in members))
        found += [_Stack({i: layers[i] for i in members[k:k + each]}, classify) for k in range(0, len(members), each)]
    return found


def fit_deep_nets(rows: DataFrame, nets: dict[Hashable, Net], classify: bool = False, epochs: int = EPOCHS, patience: int = PATIENCE, seed: int = 7) -> DeepNets:
    """Train all ``nets`` on ``rows`` (x, y, part, held, kind) until the held-out score of each has stopped rising.

    The score is the share of the held-out rows' squared error (classes: log loss) that a network removes, compared with forecasting their
    mean; without held-out rows the training loss decides. Networks without a row to learn from, and classifiers that see one class only, get no weights.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select("x", "y", "part", "held", "kind").where("y is not null and not isnan(y)")
    tasks = max(min(rows.count() // TASK_ROWS, 2 * rows.sparkSession.sparkContext.defaultParallelism), 1)
    rows = rows.repartition(tasks, F.xxhash64("x", "y")).sortWithinPartitions("y", "x", "part", "held", "kind").checkpoint()  # one order, so that reruns agree
    order, fitted = list(nets), DeepNets(nets, classify)

    def summed(of_rows: Callable, learning: list[int]) -> dict[int, np.ndarray]:
        """The vectors that ``of_rows`` gives for each network and task, added up over all tasks; of many tasks, first in groups."""
        vectors = pa.schema([("net", pa.int32()), ("v", pa.binary())])
        parts = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pandas(found, vectors, False) for found in packed(of_rows(_tables(batches), learning))), "net int, v binary")
        if tasks > 8:
            groups = math.isqrt(tasks)
            parts = parts.repartition(groups, F.spark_partition_id() % groups).mapInPandas(lambda found: packed(added(found)), "net int, v binary")
        return added(iter([parts.toPandas()]))

    def added(found: Iterator[pd.DataFrame]) -> dict[int, np.ndarray]:
        total: dict[int, np.ndarray] = {}
        for pdf in found:
            for net, v in zip(pdf["net"], pdf["v"], strict=True):
                total[net] = total.get(net, 0.0) + np.frombuffer(v)
        return total

    def packed(total: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"net": pd.Series(list(total), dtype="int32"), "v": pd.Series([v.tobytes() for v in total.values()], dtype=object)})

    def cases(pdf: pd.DataFrame, x: np.ndarray, learning: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each network, places of the rows that it learns from, and of its held-out ones."""
        some = [nets[order[i]] for i in learning]
        part, held = pdf["part"].to_numpy(), pdf["held"].to_numpy(bool)
        for i, net, own in zip(learning, some, _own(some, pdf, x), strict=True):
            own = own & (part < net.before) if net.before is not None else own
            yield i, np.flatnonzero(own & ~held), np.flatnonzero(own & held)

    def moments(batches: Iterator[tuple[pd.DataFrame, np.ndarray]], learning: list[int]) -> dict[int, np.ndarray]:
        total: dict[int, np.ndarray] = {}
        for pdf, x in batches:
            for i, at, _ in cases(pdf, x, learning):
                if len(at):
                    both = np.column_stack([x[at][:, nets[order[i]].columns], pdf["y"].to_numpy(float)[at]])
                    total[i] = total.get(i, 0.0) + np.concatenate([[len(at)], both.sum(0), (both**2).sum(0)])
        return total

    for i, v in summed(moments, list(range(len(order)))).items():
        name, (first, second) = order[i], v[1:].reshape(2, -1) / v[0]
        deviation = np.sqrt(np.maximum(second - first**2, 0))
        if classify and not 0 < first[-1] < 1:
            continue
        deviation[deviation <= 1e-9 * np.abs(first)] = 1.0
        fitted.scaling[name], fitted.rows[name] = np.array([first, deviation]), int(v[0])
        if classify:
            fitted.scaling[name][:, -1] = 0, 1
        sizes, rng = [len(nets[name].columns), *nets[name].hidden, 1], np.random.default_rng([seed, i])
        fitted.layers[name] = [np.vstack([rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros((1, b))]).astype(np.float32) for a, b in zip(sizes, sizes[1:], strict=False)]
        fitted.history[name] = []

    def learn(epoch: int) -> Callable:
        def run(batches: Iterator[tuple[pd.DataFrame, np.ndarray]], learning: list[int]) -> dict[int, np.ndarray]:
            """Per network: learnt rows, loss, held-out rows, their loss, sum of y and of its square; then the weights times the learnt rows."""
            stacks = _stacks({i: fitted.layers[order[i]] for i in learning}, classify)
            sums, rng = {i: np.zeros(6) for i in learning}, np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
            for pdf, x in batches:
                y, learnt = pdf["y"].to_numpy(float), {}
                for i, at, held in cases(pdf, x, learning):
                    name = order[i]
                    mean, deviation = fitted.scaling[name][:, -1]
                    if len(held):
                        out, truth = _forward(fitted.layers[name], fitted.scaled(name, x[held][:, nets[name].columns]))[-1][:, 0].astype(float), (y[held] - mean) / deviation
                        loss = np.logaddexp(0, out) - truth * out if classify else (out - truth) ** 2
                        sums[i][2:] += len(held), loss.sum(), truth.sum(), (truth**2).sum()
                    if len(at):
                        at = rng.permutation(at)
                        learnt[i] = fitted.scaled(name, x[at][:, nets[name].columns]), ((y[at] - mean) / deviation).astype(np.float32)
                        sums[i][0] += len(at)
                for stack in stacks:
                    if not learnt.keys().isdisjoint(stack.members):
                        for i, loss in stack.learn(learnt).items():
                            sums[i][1] += loss
            return {i: np.concatenate([sums[i], sums[i][0] * w.astype(float)]) for stack in stacks for i, w in stack.weights().items()}
        return run

    learning = [i for i, n in enumerate(order) if n in fitted.layers]
    kept = {i: (-np.inf, fitted.layers[order[i]], 0) for i in learning}  # best held-out score, its weights and epoch
    reached = dict.fromkeys(learning, -np.inf)  # the score that the next improvement is measured against
    waited, loss_before = dict.fromkeys(learning, 0), {}
    for epoch in range(epochs + 1):  # each pass also scores the weights that the one before has left
        if not learning:
            break
        for i, v in summed(learn(epoch), learning).items():
            name, (n, loss, held, held_loss, first, second) = order[i], v[:6]
            if epoch:
                share = np.clip(first / max(held, 1), 1e-12, 1 - 1e-12)
                plain = -held * (share * np.log(share) + (1 - share) * np.log(1 - share)) if classify else second - first**2 / max(held, 1)
                score = 1 - held_loss / plain if plain > 0 else -loss_before[i]
                fitted.history[name].append((loss_before[i], float(score)))
                if score > kept[i][0]:
                    kept[i] = (score, fitted.layers[name], epoch)
                waited[i] = 0 if epoch == 1 or score >= reached[i] + LEAST_GAIN else waited[i] + 1
                reached[i] = max(reached[i], score)
                if waited[i] >= patience:
                    learning = [k for k in learning if k != i]
                    continue
            loss_before[i] = float(loss / n)
            fitted.layers[name] = _views((v[6:] / n).astype(np.float32), [w.shape for w in fitted.layers[name]])
    for i, (_, layers, epoch) in kept.items():
        fitted.layers[order[i]], fitted.best[order[i]] = layers, epoch
    return fitted
