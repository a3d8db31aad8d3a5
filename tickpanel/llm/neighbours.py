"""Nearest vectors by cosine, searched in learned partitions.

A sample's neighbour graph is cut into parts of equal size, so that close vectors share a part. A small softmax
classifier learns the part of a vector from its components; it files every row under its most probable part and sends each
query to several. Rows found there are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.storage import stored

#: Rows that the partitions are learned from at most, picked by a hash of their id, and neighbours of each in the graph.
SAMPLE_ROWS, GRAPH_NEIGHBOURS = 8192, 10
#: Rows of a partition on average, until MAX_PARTS are in use.
PART_ROWS, MAX_PARTS = 2000, 256
#: A query looks at the most probable parts until they hold this share of the probability, and at LEAST_PROBES at least.
PROBED_SHARE, LEAST_PROBES = 0.995, 3
#: Rows of a part, and queries sent to it, that one task compares at a time; larger parts and sets of queries are split.
BLOCK_ROWS = 4096


def _balanced_parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Part of each row of unit vectors: the neighbour graph, halved again and again along its slowest-varying direction."""
    near = np.concatenate([np.argpartition(-(x[i:i + 1024] @ x.T), min(GRAPH_NEIGHBOURS, len(x) - 1), 1)[:, :GRAPH_NEIGHBOURS + 1] for i in range(0, len(x), 1024)])
    part, todo, done = np.zeros(len(x), np.int64), [(np.arange(len(x)), parts)], 0
    while todo:
        rows, k = todo.pop()
        if k == 1 or len(rows) < 2:
            part[rows] = done
            done += 1
            continue
        place = np.full(len(x), -1)
        place[rows] = np.arange(len(rows))
        links = place[near[rows]]
        inside = links >= 0
        a, b = np.repeat(np.arange(len(rows)), inside.sum(1)), links[inside]
        degree = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows)) + 1.0
        v = x[rows] @ np.linalg.svd(x[rows] - x[rows].mean(0), full_matrices=False)[2][0]
        for _ in range(30):  # smooth over the graph, apart from the constant direction
            v = (v + np.bincount(a, v[b], len(rows)) + np.bincount(b, v[a], len(rows))) / degree
            v -= (v * degree).sum() / degree.sum()
            v /= np.abs(v).max() + 1e-12
        half = k // 2
        cut = np.argsort(v, kind="stable")
        at = len(rows) * half // k
        todo += [(rows[cut[:at]], half), (rows[cut[at:]], k - half)]
    return part


def _classifier(x: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Softmax weights (components and a constant, by part), fitted by gradient steps with momentum."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, speed, wanted = np.zeros((x.shape[1], parts)), 0.0, np.eye(parts)[part]
    for _ in range(150):
        p = np.exp((z := x @ w) - z.max(1, keepdims=True))
        speed = 0.9 * speed - 20.0 * (x.T @ (p / p.sum(1, keepdims=True) - wanted) / len(x) + 1e-6 * w)
        w = w + speed
    return w


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row for which the SQL condition ``is_query`` (on ``id_col``) holds: query_id, rank, vec_id, score.

    The score is the cosine in double precision, ties go to the smaller id, and a row isn't its own neighbour. Rows whose id or
    vector is null, whose vector is zero or holds null, NaN or infinity, or is not as long as most are left out. Rows with one id count once,
    with the smallest of their vectors. A query that
    finds fewer than ``k`` rows in its partitions is compared with all rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("vec_id"), F.expr(is_query).alias("is_query"), F.col(vector_col).cast("array<double>").alias("v"))
    fine = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    rows = rows.where(F.coalesce(F.expr(fine), F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    rows, total = rows.where(F.size("v") == usual["n"]), usual["count"]
    rows = rows.groupBy("vec_id").agg(F.first("is_query").alias("is_query"), F.min("v").alias("v"))
    parts = int(min(max(total // PART_ROWS, 1), MAX_PARTS))
    few = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 2_000_000 * SAMPLE_ROWS / total  # so that tasks don't send SAMPLE_ROWS each
    sample = rows.where(few).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    x = _unit(sample)
    part = _balanced_parts(x.astype(np.float32), parts)
    parts = int(part.max()) + 1
    weights = _classifier(x, part, parts)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            z = np.hstack([_unit(batch.column("v")), np.ones((len(batch), 1))]) @ weights
            order = np.argsort(-z, 1, kind="stable")
            p = np.exp(np.take_along_axis(z, order, 1) - z.max(1, keepdims=True))
            before = np.cumsum(p / p.sum(1, keepdims=True), 1) - p / p.sum(1, keepdims=True)
            probes = np.maximum((before < PROBED_SHARE).sum(1), min(LEAST_PROBES, parts))
            yield pa.record_batch([*batch.columns, pa.array([o[:n] for o, n in zip(order.astype(np.int32), probes, strict=True)], pa.list_(pa.int32()))],
                                  names=["vec_id", "is_query", "v", "parts"])

    routed = stored(rows.mapInArrow(route, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, is_query boolean, v array<double>, parts array<int>"), "routed-vectors")
    filed = routed.select("vec_id", "v", F.col("parts")[0].alias("part"))

    def by_part(rows: DataFrame) -> tuple[dict[int, int], Column]:
        """Blocks of BLOCK_ROWS rows in each part, and their number for the part of a row."""
        blocks = {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in rows.groupBy("part").count().collect()}  # at most MAX_PARTS rows
        return blocks, F.coalesce(F.element_at(F.create_map(*[F.lit(int(x)) for pair in (blocks or {-1: 1}).items() for x in pair]), F.col("part")), F.lit(1))

    blocks, n_blocks = by_part(filed)
    filed = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
    queries = routed.where("is_query").select(F.col("vec_id").alias("query_id"), "v", "parts")

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if not len(asked) or not len(there):
            return empty
        a, ids, b = np.stack(asked["v"]), there["vec_id"].to_numpy(), np.stack(there["v"])
        size_a, size_b, found = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1)), [empty]
        for i in range(0, len(a), 256):
            near = (a[i:i + 256] / size_a[i:i + 256, None]) @ (b / size_b[:, None]).T
            near[asked["query_id"].to_numpy()[i:i + 256, None] == ids] = -np.inf
            last = np.partition(near, -min(k, len(b)), 1)[:, -min(k, len(b))]
            q, r = np.nonzero((near >= last[:, None] - 1e-9) & (near > -np.inf))  # with all that rounding may have put behind
            score = (a[i + q] * b[r]).sum(1) / (size_a[i + q] * size_b[r])
            order = np.lexsort((ids[r], -score, q))
            rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            best = order[rank < k]
            found.append(pd.DataFrame({"query_id": asked["query_id"].to_numpy()[i + q[best]], "vec_id": ids[r[best]], "score": score[best]}))
        return pd.concat(found)

    def search(queries: DataFrame) -> DataFrame:
        """Queries (with parts) against the blocks of their parts, and the best of all blocks."""
        sent = queries.select("query_id", "v", F.explode("parts").alias("part")).where(F.col("part").isin(*blocks))
        _, n_groups = by_part(sent)
        sent = (sent.withColumn("group", F.pmod(F.xxhash64("query_id"), n_groups).cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1))).withColumn("block", F.col("block").cast("int")))
        there = filed.withColumn("group", F.explode(F.sequence(F.lit(0), n_groups - 1))).withColumn("group", F.col("group").cast("int"))
        pairs = sent.groupBy("part", "block", "group").cogroup(there.groupBy("part", "block", "group")).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
        best = pairs.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
        return best.select("query_id", F.posexplode("best").alias("rank", "b")).select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score"))

    found = stored(search(queries), "neighbours")
    short = queries.join(found.where(F.col("rank") == min(k, total - 1)), "query_id", "left_anti")
    rest = search(short.withColumn("parts", F.array(*[F.lit(p) for p in blocks]))) if short.limit(1).count() else None
    return found if rest is None else found.join(short, "query_id", "left_anti").union(rest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    return nearest(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), "vec_id % 50 = 0")
