"""Exact k nearest neighbours inside one point set, searched in cells of about equally many points.

Points are first collapsed to distinct feature vectors with their
multiplicity, so a pile of identical rows is one point and never a quadratic
block of pairs.  A small sample is halved at medians until it gives the
borders of cells with about ``CELL_VECTORS`` vectors each, however unevenly
the points lie.  Every vector is first compared with its own cell; the
distance of the k-th neighbour found there tells which other cells can hold
a nearer one, and only those are searched too.  So the result is exact, and
the work for one vector does not grow with the data or with local density.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.session import ensure_checkpoint_dir

CELL_VECTORS = 2048
SAMPLED_PER_CELL = 16
BLOCK = 256  # vectors compared with a cell at once


def distinct_vectors(points: DataFrame, features: list[str]) -> DataFrame:
    """(vid, f..., m): distinct feature vectors with their row count; vid is a hash of the vector."""
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias("m")).withColumn(
        "vid", F.xxhash64(*features)
    )


def _borders(sample: np.ndarray, numbers: Iterator[int]) -> tuple | int:
    """Halve the sample along its widest feature: (feature, border, cells up to it, cells above), or the number of a cell."""
    if len(sample) > SAMPLED_PER_CELL:
        f = int(np.argmax(sample.std(axis=0)))
        values = np.sort(sample[:, f])
        below = values[values < values[-1]]
        if len(below):
            border = min(values[(len(values) - 1) // 2], below[-1])
            left = sample[:, f] <= border
            return f, float(border), _borders(sample[left], numbers), _borders(sample[~left], numbers)
    return next(numbers)


def _reached(cells: tuple | int, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in x, cell) of all cells that vectors reach within ``radius`` along every feature."""
    places, numbers, todo = [], [], [(cells, np.arange(len(x)))]
    while todo:
        node, at = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            places.append(at)
            numbers.append(np.full(len(at), node))
            continue
        f, border, left, right = node
        todo += [(left, at[x[at, f] - radius[at] <= border]), (right, at[x[at, f] + radius[at] > border])]
    return (np.concatenate(places), np.concatenate(numbers)) if places else (np.zeros(0, int), np.zeros(0, int))


def _columns(table: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([np.asarray(table.column(n)) for n in names])


def _nearest(queries: pa.Table, cell: pa.Table, features: list[str], need: int) -> pa.ListArray:
    """For each query its nearest vectors of the cell, by (distance, vid), until they stand for ``need`` rows."""
    cell = cell.sort_by("vid")
    points, vid, m = _columns(cell, features), cell["vid"].to_numpy(), cell["m"].to_numpy()
    x, own = _columns(queries, features), queries["vid"].to_numpy()
    found, counts = [], []
    for start in range(0, len(x), BLOCK):
        q, q_vid = x[start:start + BLOCK], own[start:start + BLOCK]
        square = sum((q[:, f, None] - points[None, :, f]) ** 2 for f in range(len(features)))
        # the query's own vector contributes its other copies at distance 0
        at = np.minimum(np.searchsorted(vid, q_vid), len(vid) - 1)
        same = np.flatnonzero(vid[at] == q_vid)
        alone = same[m[at[same]] == 1]
        square[alone, at[alone]] = np.inf
        last = min(need, len(vid)) - 1
        limit = np.partition(square, last, axis=1)[:, last] * (1 + 1e-15)  # distances may be equal where their squares are not
        row, col = np.nonzero((square <= limit[:, None]) & np.isfinite(square))
        dist = np.sqrt(square[row, col])
        order = np.lexsort((col, dist, row))
        row, col, dist = row[order], col[order], dist[order]
        rows = m[col] - (vid[col] == q_vid[row])
        before = np.cumsum(rows) - rows
        first = np.searchsorted(row, np.arange(len(q)))
        kept = before - before[first[row]] < need
        found.append((dist[kept], col[kept], rows[kept]))
        counts.append(np.bincount(row[kept], minlength=len(q)))
    dist, col, rows = (np.concatenate(v) for v in zip(*found, strict=True))
    entries = pa.StructArray.from_arrays([pa.array(dist), pa.array(vid[col]), pa.array(rows), *[pa.array(points[col, f]) for f in range(len(features))]], ["dist", "vid", "m", *features])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def knn(points: DataFrame, features: list[str], k: int, queries: DataFrame | None = None) -> DataFrame:
    """For every distinct vector (vid): its k nearest other rows as (rank-ordered) neighbour entries.

    Output rows: vid, the query's features, and ``nn``: array of
    struct(dist, vid, m, features...) sorted by (distance, vid), covering at
    least k rows counting multiplicities (a vector's own extra copies come
    first at distance 0).  Vectors with fewer than k other rows in total get
    all of them.  ``queries``, some of the points, limits the output to their vectors.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select(*[F.col(f).cast("double").alias(f) for f in features])
    vecs = distinct_vectors(points, features)
    if queries is None:
        vecs = vecs.withColumn("asked", F.lit(True))
    else:
        asked = queries.select(F.xxhash64(*[F.col(f).cast("double") for f in features]).alias("vid")).distinct().withColumn("asked", F.lit(True))
        vecs = vecs.join(asked, "vid", "left").fillna(False, ["asked"])
    vecs = vecs.select("vid", *features, "m", "asked").checkpoint()
    n, total = vecs.agg(F.count(F.lit(1)), F.coalesce(F.sum("m"), F.lit(0))).first()
    need = min(k, max(total - 1, 0))
    fields = ", ".join(f"`{f}` double" for f in features)
    entries = "array<struct<dist: double, vid: bigint, m: bigint, " + ", ".join(f"`{f}`: double" for f in features) + ">>"
    if need == 0:
        return vecs.where("asked").select("vid", *features, F.array().cast(entries).alias("nn"))
    share = int((1 << 20) * SAMPLED_PER_CELL / CELL_VECTORS)
    sample = vecs.where(F.pmod(F.xxhash64("vid"), F.lit(1 << 20)) < (share if n > CELL_VECTORS else 0))
    cells = _borders(sample.select(*features).toPandas().to_numpy(float), itertools.count())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _columns(batch, features)
            at, cell = _reached(cells, x, np.zeros(len(x)))
            yield batch.take(pa.array(at)).append_column("cell", pa.array(cell, pa.int32()))

    def found(queries: pa.Table, cell: pa.Table) -> pa.Table:
        own = queries.select(["cell", "vid", *features])
        if not len(own) or not len(cell):
            return own.slice(0, 0).append_column("nn", pa.array([], nn_type))
        return own.append_column("nn", _nearest(own, cell, features, need))

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Other cells that may hold nearer neighbours of a vector than its own cell."""
        for batch in batches:
            at, cell = _reached(cells, _columns(batch, features), np.asarray(batch.column("reach")))
            other = cell != np.asarray(batch.column("cell"))[at]
            yield pa.RecordBatch.from_arrays([pa.array(cell[other], pa.int32()), *[batch.column(c).take(pa.array(at[other])) for c in ("vid", *features)]], ["cell", "vid", *features])

    nn_type = pa.list_(pa.struct([("dist", pa.float64()), ("vid", pa.int64()), ("m", pa.int64()), *[(f, pa.float64()) for f in features]]))
    placed = vecs.mapInArrow(place, f"vid bigint, {fields}, m bigint, asked boolean, cell int")
    result = f"cell int, vid bigint, {fields}, nn {entries}"
    near = placed.groupBy("cell").applyInArrow(lambda cell: found(cell.filter(cell["asked"]), cell), result).checkpoint()
    rows = F.aggregate("nn", F.lit(0).cast("bigint"), lambda n, e: n + e["m"])
    reach = F.when(rows >= need, F.element_at("nn", -1)["dist"] * (1 + 1e-12)).otherwise(float("inf"))
    further = near.select("cell", "vid", *features, reach.alias("reach")).mapInArrow(elsewhere, f"cell int, vid bigint, {fields}")
    far = further.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(found, result)
    every = near.union(far).groupBy("vid", *features).agg(F.sort_array(F.flatten(F.collect_list("nn"))).alias("nn"))
    nearer = lambda i: F.aggregate(F.slice("nn", 1, i), F.lit(0).cast("bigint"), lambda n, e: n + e["m"])
    return every.withColumn("nn", F.slice("nn", 1, need)).withColumn("nn", F.filter("nn", lambda e, i: nearer(i) < need))
