"""Pack documents into token sequences of one length in which every source keeps its share.

The documents of a source form a queue. Queues are served in rounds of one sequence each by deficit round-robin:
a queue earns its share of every round and sends a quantum of tokens when it has earned one, so what it is owed
carries over from round to round. When a quantum is sent follows from its place in the queue and the queue's length
alone. The rounds are therefore laid out by a shuffle, for any number of sources, and run on across partitions without
gaps. Only the last sequence of all has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.llm.bpe import encode, load_encoding
from tickpanel.llm.storage import documents, stored

LENGTH = 1024
#: Tokens that a queue sends at once.
QUANTUM = 128
#: Token after each document.
END_OF_TEXT = 0
#: Rounds that one task lays out at a time (about a million tokens).
STRETCH = 1024
#: Tokens that a task holds at a time.
_CHUNK = 1 << 21


def _binaries(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids`` as binary values."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])


def _places(sizes: DataFrame) -> DataFrame:
    """Tokens before each stretch, from the tokens in it: running sums over blocks of stretches, then over the blocks."""
    sizes = sizes.withColumn("block", F.expr("stretch div 4096"))
    before = Window.partitionBy("block").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("block").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for every 4 billion tokens
    blocks = blocks.select("block", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    inside = sizes.select("stretch", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("inside"))
    return inside.join(blocks, "block").select("stretch", (F.col("first") + F.col("inside")).alias("first"))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", length: int = LENGTH) -> DataFrame:
    """Pieces of documents: doc_id, start, length, ids (little-endian uint32), doc_tokens, sequence_id, offset.

    A document is its token ids and END_OF_TEXT; each id lies in one piece. The pieces of a sequence fill it from offset 0 without gaps.
    Null and empty texts are END_OF_TEXT alone, a null source is a source, and repeated documents are packed as often
    as they occur. Texts of any length are packed whole; a task holds one text at a time beside its chunk. An empty table gives
    no pieces. ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    quantum = min(QUANTUM, length)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(source_col).cast("string")).alias("queue"), F.col(text_col).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents cut where a quantum of their queue ends."""
        encoding, part, sent = load_encoding(tokenizer), TaskContext.get().partitionId(), {}
        width = np.uint16 if encoding.n_vocab <= 1 << 16 else np.uint32

        def cut(own: pa.RecordBatch, tokens: list[np.ndarray], at: list[int]) -> pa.RecordBatch:
            n, at = np.array([len(x) for x in tokens]), np.array(at)
            cuts = (at + n - 1) // quantum - at // quantum + 1
            doc = np.repeat(np.arange(len(n)), cuts)
            turn = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts) + (at // quantum)[doc]
            first, last = np.maximum(turn * quantum, at[doc]), np.minimum((turn + 1) * quantum, (at + n)[doc])
            take = pa.array(doc)
            return pa.record_batch([own.column(0).take(take), own.column(1).take(take), pa.array(np.full(len(doc), part, np.int32)), pa.array(first),
                                    pa.array(first - at[doc]), pa.array(last - first), _binaries(np.concatenate(tokens), last - first), pa.array(n[doc])],
                                   names=["doc_id", "queue", "part", "before", "start", "n", "ids", "doc_tokens"])

        for batch in batches:
            done, tokens, at, held = 0, [], [], 0
            for text, queue in zip(batch.column(2), batch.column(1).to_pylist(), strict=True):
                tokens.append(np.append(encode(encoding, text.as_py() or ""), END_OF_TEXT).astype(width))
                at.append(sent.get(queue, 0))
                sent[queue] = at[-1] + len(tokens[-1])
                held += len(tokens[-1])
                if held >= _CHUNK:
                    yield cut(batch.slice(done, len(tokens)), tokens, at)
                    done, tokens, at, held = done + len(tokens), [], [], 0
            if tokens:
                yield cut(batch.slice(done), tokens, at)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    quanta = stored(rows.mapInArrow(tokenize, f"doc_id {id_type}, queue bigint, part int, before bigint, start bigint, n bigint, ids binary, doc_tokens bigint"), "token-ids")
    own = Window.partitionBy("queue")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = quanta.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))  # a row for each queue and task
    queues = stored(queues.select("queue", "part", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"),
                                  F.sum("tokens").over(own).alias("queue_tokens")), "queue-parts")
    rounds = -(-(queues.agg(F.sum("tokens")).first()[0] or 0) // length)

    # A queue goes once around a ring of all rounds, from a point of its own: equal queues don't send together.
    place = F.col("first") + F.col("before")
    turn = place / F.greatest("queue_tokens", F.lit(quantum)) + F.pmod("queue", F.lit(1 << 20)) / (1 << 20) * quantum / F.greatest("queue_tokens", F.lit(quantum))
    sent = (quanta.join(queues.drop("tokens"), ["queue", "part"]).withColumn("place", place)
            .withColumn("round", F.least(F.floor((turn - F.floor(turn)) * rounds), F.lit(max(rounds - 1, 0)))).withColumn("stretch", F.expr(f"round div {STRETCH}")))
    order = Window.partitionBy("stretch").orderBy("round", "queue", "place").rowsBetween(Window.unboundedPreceding, -1)
    laid = stored(sent.select("stretch", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("inside"), "doc_id", "start", "n", "ids", "doc_tokens"), "rounds")
    firsts = stored(_places(laid.groupBy("stretch").agg(F.sum("n").alias("tokens"))), "stretches")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces at their places; a quantum that runs over the end of its sequence goes on in the next."""
        for batch in batches:
            place, start, n = (batch.column(x).to_numpy() for x in ("place", "start", "n"))
            raw = b"".join(batch.column("ids").to_pylist())
            ids = np.frombuffer(raw, np.uint16 if len(raw) == 2 * n.sum() else np.uint32).astype("<u4")
            room = length - place % length
            row = np.repeat(np.arange(len(n)), 1 + (n > room))
            second = np.append(False, row[1:] == row[:-1])[:len(row)]
            first, last = np.where(second, room[row], 0), np.where(second, n[row], np.minimum(n, room)[row])
            place = place[row] + first
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(start[row] + first), pa.array(last - first), _binaries(ids, last - first),
                                   batch.column("doc_tokens").take(pa.array(row)), pa.array(place // length), pa.array(place % length)],
                                  names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = laid.join(firsts, "stretch").select("doc_id", (F.col("first") + F.col("inside")).alias("place"), "start", "n", "ids", "doc_tokens")
    return placed.mapInArrow(fill, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(documents(spark, data_dir), path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
