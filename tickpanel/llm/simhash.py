"""Group near-identical documents by the Hamming distance of their SimHash fingerprints.

Candidates come from covering locality-sensitive hashing: each bit gets a vector over {0, 1}, and each non-zero
vector v makes a table that compares only the bits whose vector has an odd product with v. Up to ``radius`` differing bits
are always orthogonal to some v, so every pair within the radius agrees in at least one table; nothing is left to chance.
Fingerprints that share a bucket are linked through the points one bit away from both, which needs no pairs of members.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.components import connected_components
from tickpanel.llm.storage import documents, stored

BITS = 64
#: Words of a shingle.
SHINGLE = 3
SEED = 42


def _majority(h: np.ndarray) -> int:
    """The bits that are set in over half the hashes. Bytes of a word count up to 255 hashes side by side."""
    padded = np.zeros(-(-len(h) // 255) * 255, np.uint64)
    padded[:len(h)] = h
    ones = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = ((padded >> np.uint64(k)) & np.uint64(0x0101010101010101)).reshape(-1, 255).sum(1, dtype=np.uint64)
        ones[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones.ravel() > len(h)).tolist())


def fingerprint(text: str | Column, size: int = SHINGLE) -> Column:
    """SimHash of the whole text as a bigint: shingles of ``size`` words, A-Z in lower case, hashed with XXH64.

    A text of fewer words is one shingle; null and texts without words get 0.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        out = []
        for raw in texts.cast(pa.binary()):
            words = (raw.as_py() or b"").lower().split()
            shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)] if words else []
            n = max(len(words) - size + 1, 1 if words else 0)
            out.append(_majority(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)) if n else 0)
        return pa.array(np.array(out, np.uint64).view(np.int64))

    return simhash(F.col(text) if isinstance(text, str) else text)


def covering_masks(radius: int) -> list[int]:
    """Bits that each table compares, as signed 64-bit values."""
    vectors = [1 + i % ((1 << (radius + 1)) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints (column ``f``, distinct) reachable over steps of at most 2 differing bits.

    Two fingerprints 2 bits apart have a common point 1 bit from each. At most 65 fingerprints meet at a point, so groups
    of near copies of any size are linked without pairing their members.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(2)])
    rows = fingerprints.select("f", F.explode(masks).alias("mask")).withColumn("key", F.col("f").bitwiseAND(F.col("mask")))
    shared = rows.groupBy("mask", "key").agg(F.min("f").alias("lo"), F.max("f").alias("hi")).where("lo < hi").select("mask", "key")
    free = rows.join(shared, ["mask", "key"]).groupBy("f").agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    points = free.select("f", F.explode(F.expr(f"""concat(array(f), transform(
        filter(sequence(0, {BITS - 1}), i -> (shiftright(free, i) & 1) = 1), i -> f ^ shiftleft(1L, i)))""")).alias("point"))
    met = points.groupBy("point").agg(F.collect_set("f").alias("fs")).where(F.size("fs") > 1)
    return met.select(F.array_min("fs").alias("a"), F.explode("fs").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, row_key, fingerprint (bigint), component_id and first_key.

    Documents are in one component if a chain of fingerprints with steps of at most 2 bits joins them; component_id is the smallest doc_id
    in it (null only if it has none). ``row_key`` is a hash of id and text, and ``first_key`` the key of the document to keep of
    the component: that with the smallest id, rows without an id last. Repeated rows are in one component; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                                fingerprint(text_col).alias("f")), "fingerprints")
    distinct = prints.groupBy("f").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first"))
    components = connected_components(fingerprint_links(distinct.select("f"))).withColumnRenamed("node", "f")
    named = stored(distinct.join(components, "f", "left").select("f", "first", F.coalesce("component", "f").alias("component")), "components")
    heads = named.groupBy("component").agg(F.min("first").alias("first"))
    kept = named.select("f", "component").join(heads, "component").select("f", "first")
    return prints.join(kept, "f").select("doc_id", "row_key", F.col("f").alias("fingerprint"), F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("first_key"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near copies."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
