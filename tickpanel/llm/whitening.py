"""Whiten embeddings along the directions in which they vary most.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace iteration. One pass over the vectors multiplies
a small block of directions by the covariance, so the covariance itself, which grows with the square of the width, is never
formed. A polynomial of it, built pass by pass, shrinks what lies in the unwanted part of the spectrum. Orthonormal directions
and their Ritz values are then taken from the block, until the directions fulfil the eigenvector equation to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.storage import stored

#: Entries are rounded down to multiples of 1 / GRID: sums are then exact, and the same vector has the same entries in every copy.
GRID = 256
#: Scaled entries from here on are out of range; their vectors are left out.
OUT_OF_RANGE = 1 << 40
#: Directions in the block for each one wanted, and least of all.
BLOCK_PER_COMPONENT, LEAST_BLOCK = 3, 12
#: Passes of one polynomial, and polynomials at most.
DEGREE, MAX_ROUNDS = 10, 60
#: A direction q with Ritz value e is accepted if V q - e q is shorter than this share of the largest eigenvalue.
TOLERANCE = 1e-12
#: Vectors stored as one matrix.
_ROWS = 1 << 14


@dataclass
class Whitening:
    """Where the vectors lie and how they vary; components come by falling variance."""

    n: int                       #: different vectors that it was fitted on
    sums: list[int]              #: their sum by dimension, in steps of 1 / GRID
    axes: np.ndarray             #: unit eigenvectors, one for each column
    variances: np.ndarray        #: their eigenvalues
    total_variance: float
    identity_error: float        #: largest entry of the whitened vectors' covariance minus the identity

    def apply(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
        """vec_id, whitened (array<double>, one entry for each component) and deviation of each usable row.

        The deviation is the sum over dimensions of (n x - sum)^2 in whole numbers, for the scaled entries x. Rows that
        ``usable`` leaves out and rows of another width have no result; repeated rows have one each.
        """
        width, n, sums, axes, scale = len(self.sums), self.n, self.sums, self.axes, np.sqrt(self.variances)
        rows = usable(vectors, id_col, vector_col).where(F.size("v") == width)
        result = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)"
        if not n:
            return vectors.sparkSession.createDataFrame([], result)
        mean, square = np.array([s / n for s in sums]), sum(s * s for s in sums)

        def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _scaled(batch.column("v"), width)
                whole = x if int(np.abs(x).max(initial=1)) * max(*map(abs, sums), int(np.abs(x).max(initial=1))) * width < 1 << 62 else x.astype(object)
                squares, products = (whole * whole).sum(1), whole @ np.array(sums, whole.dtype)
                deviation = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip(squares, products, strict=True)]
                white = ((x - mean) @ axes / scale).ravel()
                ends = np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]
                yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(ends, white), pa.array(deviation, pa.decimal128(38, 0))],
                                      names=["vec_id", "whitened", "deviation"])

        return rows.mapInArrow(transform, result)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and v (array<double>) of the rows whose vector is not null or empty and has only finite entries within range."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where(F.coalesce(F.expr(f"size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < {OUT_OF_RANGE // GRID}D)"), F.lit(False)))


def _scaled(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) * GRID).astype(np.int64)


def _different(rows: DataFrame, width: int) -> DataFrame:
    """Each different scaled vector once, as matrices of whole numbers (bytes of an entry, entries)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _scaled(batch.column("v"), width)
            largest = np.abs(x).max(1, initial=0)
            size = 1 << np.searchsorted([1 << 7, 1 << 15, 1 << 31], largest, "right")  # the same for every copy
            for s in np.unique(size).tolist():
                own = x[size == s].astype(f"<i{s}")
                ends = np.arange(len(own) + 1, dtype=np.int32) * (width * s)
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(own.tobytes())])], names=["x"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[bytes]] = {}
        for batch in batches:
            for x in batch.column(0):
                own = waiting.setdefault(len(x.as_buffer()) // width, [])
                own.append(x.as_py())
                if len(own) == _ROWS:
                    yield matrices({len(own[0]) // width: own})
                    own.clear()
        yield matrices({s: own for s, own in waiting.items() if own})

    def matrices(parts: dict[int, list[bytes]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([b"".join(own) for own in parts.values()], pa.binary())], names=["bytes", "x"])

    return stored(rows.mapInArrow(packed, "x binary").distinct().mapInArrow(joined, "bytes int, x binary"), "different-vectors")


def _summed(matrices: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all matrices of the numbers that ``part`` gives for each; tasks add up their own first."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for size, x in zip(batch.column("bytes").to_pylist(), batch.column("x"), strict=True):
                found = part(np.frombuffer(x.as_buffer(), f"<i{size}").reshape(-1, width)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["cells"])

    cells = matrices.mapInArrow(own, f"cells array<{kind}>").select(F.posexplode("cells").alias("cell", "x"))
    return [r["x"] for r in cells.groupBy("cell").agg(F.sum(F.col("x").cast("decimal(38,0)") if kind == "bigint" else F.col("x")).alias("x")).orderBy("cell").collect()]


def _filtered(product: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``q``: small for eigenvalues from low to high, about 1 at the top one."""
    half, middle = (high - low) / 2, (high + low) / 2
    first = ratio = half / (top - middle)
    before, now = q, (vq - middle * q) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - (ratio * following) * before
        ratio = following
    return now


def fit_whitening(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """The mean and the leading ``components`` of the different vectors of a table; copies of a vector count once.

    Left out are rows that ``usable`` drops and rows whose vector is not as long as most (ties: the shorter length). There are
    fewer components if the vectors are narrower or vary in fewer directions, and none for an empty table or equal vectors.
    """
    rows = usable(vectors, id_col, vector_col)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    width = usual["n"]
    matrices = _different(rows.where(F.size("v") == width), width)
    *sums, n = map(int, _summed(matrices, width, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)), "bigint"))
    mean = np.array([s / n for s in sums])
    total = _summed(matrices, width, lambda x: np.square(x - mean).sum(keepdims=True), "double")[0] / n

    def product(q: np.ndarray) -> np.ndarray:
        """Covariance times q, in one pass."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return np.array(_summed(matrices, width, part, "double")).reshape(q.shape) / n

    def ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values by size, directions and their products within the span of q."""
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        return values[::-1], q @ turn[:, ::-1], vq @ turn[:, ::-1]

    block = min(width, max(BLOCK_PER_COMPONENT * components, LEAST_BLOCK))
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(width, block)))[0]
    vq, low = product(q), 0.0
    if total > 0 and 2 * block < width:  # a second block tells where the spectrum begins and gives a better start
        more = np.linalg.qr(np.hstack([q, vq]))[0][:, block:]
        values, q, vq = ritz(np.hstack([q, more]), np.hstack([vq, product(more)]))
        low = max(values[-1] - 2 * np.linalg.norm(vq[:, -1] - values[-1] * q[:, -1]), 0.0)
        q, vq = q[:, :block], vq[:, :block]
    for _ in range(MAX_ROUNDS):
        values, q, vq = ritz(q, vq)
        if np.linalg.norm(vq - q * values, axis=0)[:components].max() <= TOLERANCE * values[0]:
            break
        if values[-1] <= low:
            low = 0.0
        q = np.linalg.qr(_filtered(product, q, vq, low, values[-1], values[0]))[0]
        vq = product(q)
    else:
        raise ArithmeticError(f"the directions of {n} vectors did not settle in {MAX_ROUNDS} rounds")
    found = int((values[:components] > 1e-10 * values[0]).sum()) if total > 0 else 0
    scale = np.sqrt(values[:found])
    error = np.abs(q[:, :found].T @ vq[:, :found] / np.outer(scale, scale) - np.eye(found)).max(initial=0.0)
    return Whitening(n, sums, q[:, :found], values[:found], total, float(error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its four leading components, one row for each, with the quality of the fit."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    fit = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return fit.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
