"""Mix documents of several sources to target weights.

The documents of a source lie one after the other in a random order that is the same in every run, and are cut into blocks of
about equal length. A source sends as many blocks as its target asks for: all of them once or more, and the first ones once again.
Which output shard gets how many blocks of which source is drawn by a splitting tree. Each node halves its shards and the
blocks of every source by a multivariate hypergeometric draw, so every shard is a fair sample of the mix and the quotas of the sources are kept
exactly. A node's draw depends on its place in the tree alone; tasks can therefore draw the parts of a tree on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents, stored
from tickpanel.operators.indexing import with_row_index
from tickpanel.session import ensure_checkpoint_dir

#: A source is repeated at most so many times.
REPEATS = 3
#: Words of a block, and of an output shard. Blocks are longer in a corpus of more than MOST_BLOCKS of them.
BLOCK_WORDS, SHARD_WORDS, MOST_BLOCKS = 1 << 13, 1 << 20, 1 << 28
#: Sources that share a tree, and shards that a task draws of it.
TREE_SOURCES, TASK_SHARDS = 512, 256
WORD = r"[^\x20\x09-\x0D]+"
_WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _key(source: Column) -> Column:
    """A source's name as a join key; null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """source and weight: the sources by the order of their code points, null last, take the weights in turn."""
    ensure_checkpoint_dir(docs.sparkSession)
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    numbered = with_row_index(sources, [F.col("source").isNull(), F.col("source")], "at")
    return numbered.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int")).alias("weight"))


def with_targets(sources: DataFrame, repeats: float = REPEATS) -> DataFrame:
    """Add the target of each source (words) to a table of sources with size and weight.

    The sources share the sum of all sizes by weight. A target stops at ``repeats`` times the source's size, and what is
    above is shared again among the others.
    """
    limit, share = F.col("size") * float(repeats), F.lit(0.0)
    total, weights, full = *sources.agg(F.sum("size"), F.sum("weight")).first(), -1
    rest, found = float(total or 0), 0
    while weights and found > full:
        share, full = F.col("weight") * (rest / weights), found
        capped = limit <= share
        found, taken, weights = sources.agg(F.count_if(capped), F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))).first()
        rest = float(total) - taken
    return sources.withColumn("target", F.least(limit, share))


def shard_shares(quotas: np.ndarray, shards: int, low: int, high: int, tree: int, seed: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, first blocks, numbers of blocks) by source for the shards from low to high; the blocks of all shards are disjoint."""
    total, shift = int(quotas.sum()), (tree * 0x9E3779B1) % shards
    before = lambda shard: (shard * total + shift) // shards
    nodes = [(0, shards, np.zeros_like(quotas), quotas)]
    while nodes:
        a, b, first, n = nodes.pop()
        if b <= low or a >= high:
            continue
        if b - a == 1:
            yield a, first, n
            continue
        middle = (a + b) // 2
        left = np.random.default_rng([seed, tree, a, b]).multivariate_hypergeometric(n, before(middle) - before(a), method="marginals")
        nodes += [(middle, b, first + left, n - left), (a, middle, first, left)]


def _draws(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """source_id, block and draws (epoch, shard) of every block that the mix takes."""
    trees = sources.where("quota > 0").groupBy((F.col("source_id") / TREE_SOURCES).cast("long").alias("tree")).agg(
        F.array_sort(F.collect_list(F.struct("source_id", "quota"))).alias("own"))
    parts = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((shards - 1) // TASK_SHARDS)))).repartition("tree", "part")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, quotas = (np.array([s[x] for s in row["own"]], np.int64) for x in ("source_id", "quota"))
                low = row["part"] * TASK_SHARDS
                for shard, first, n in shard_shares(quotas, shards, low, low + TASK_SHARDS, row["tree"], seed):
                    some = n > 0
                    yield pa.record_batch([pa.array(ids[some]), pa.array(first[some]), pa.array(n[some]), pa.array(np.full(some.sum(), shard, np.int32))], names=["source_id", "first", "n", "shard"])

    drawn = parts.mapInArrow(draw, "source_id bigint, first bigint, n bigint, shard int").join(sources.select("source_id", "blocks"), "source_id")
    taken = drawn.select("source_id", "blocks", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("at"))
    return taken.groupBy("source_id", (F.col("at") % F.col("blocks")).alias("block")).agg(F.array_sort(F.collect_list(F.struct(F.expr("at div blocks").alias("epoch"), "shard"))).alias("drawn"))


def plan_mix(docs: DataFrame, weights: DataFrame, repeats: float = REPEATS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What a mix takes of each document: doc_id, source, text, size, source_size, target, order_key and draws.

    ``weights`` has a weight for each source (null is a source); one without has weight 0. The sizes are words. A draw says how
    many words go to which shard in which round through the source; fewer than all are the document's first words, which
    happens to one document of a source, so that the source gives its target to the word. Repeated rows are drawn one by one. Null and
    empty texts have no words and are never drawn.
    """
    bucket_count = max(int(docs.count() ** 0.5), 1)  # as many buckets as documents in one
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    rows = rows.select("*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), _key(F.col("source")).alias("key"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("order_key")).withColumn("bucket", F.pmod("order_key", F.lit(bucket_count)))
    buckets = stored(rows.groupBy("key", "bucket").agg(F.sum("size").alias("size")), "source-buckets")
    ensure_checkpoint_dir(docs.sparkSession)
    sized = with_row_index(buckets.groupBy("key").agg(F.sum("size").alias("size")), [F.col("key")], "source_id")
    weight = weights.groupBy(_key(F.col("source")).alias("key")).agg(F.max(F.col("weight").cast("double")).alias("weight"))
    sources = stored(with_targets(stored(sized.join(weight, "key", "left").fillna(0.0, ["weight"]), "source-sizes"), repeats), "source-targets")

    total = sources.agg(F.sum("size")).first()[0] or 0
    block, shards = max(BLOCK_WORDS, -(-total // MOST_BLOCKS)), max(-(-total // SHARD_WORDS), 1)
    sources = sources.withColumn("wanted", F.round("target").cast("long")).withColumn("rounds", F.when(F.col("size") > 0, F.expr("wanted div size")).otherwise(0))
    sources = sources.withColumn("rest", F.col("wanted") - F.col("rounds") * F.col("size")).withColumn("blocks", F.expr(f"(size + {block - 1}) div {block}"))
    sources = sources.withColumn("quota", F.col("rounds") * F.col("blocks") + F.expr(f"(rest + {block - 1}) div {block}"))

    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("key", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(sources.select("key", "source_id", F.col("size").alias("source_size"), "target", "rounds", "rest"), "key")
    before = Window.partitionBy("key", "bucket").orderBy("order_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(starts, ["key", "bucket"]).withColumn("at", F.col("start") + F.col("before"))
    placed = placed.withColumn("block", F.when(F.col("size") > 0, F.expr(f"at div {block}")).otherwise(-1 - F.pmod("order_key", F.lit(1000))))
    words = "if(d.epoch < rounds, size, greatest(least(rest - at, size), 0L))"
    draws = F.expr(f"filter(transform(coalesce(drawn, array()), d -> struct(d.epoch as epoch, d.shard as shard, {words} as words)), d -> d.words > 0)")
    return placed.join(_draws(sources, shards, seed), ["source_id", "block"], "left").select("doc_id", "source", "text", "size", "source_size", "target", "order_key", draws.alias("draws"))


def mixed_texts(plan: DataFrame) -> DataFrame:
    """The texts of a mix, shard by shard and shuffled within each: shard, doc_id, source, words, text."""
    drawn = plan.select("*", F.explode("draws").alias("d"))
    text = F.when(F.col("d.words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(F.split("text", F.lit(_WORD_ENDS), (F.col("d.words") + 1).cast("int")), F.lit(1), F.col("d.words").cast("int")), ""))
    rows = drawn.select("d.shard", "doc_id", "source", "d.words", text.alias("text"), F.xxhash64("order_key", "d.epoch", "d.shard").alias("place"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place").drop("place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a mix of all documents takes of each: its sources weigh 5, 2 and 1 in turn."""
    docs = documents(spark, data_dir)
    plan = plan_mix(docs, cycled_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)").alias("taken"))
