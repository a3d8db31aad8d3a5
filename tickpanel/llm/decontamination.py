"""Find passages of benchmark items in documents: a prefix-filtered join of word shingles with exact verification.

Each item is cut into windows of ten consecutive words. A document can only contain a window
if it contains each of the window's shingles, so the rarest one (counted over all documents) is the necessary
prefix: documents are searched for these shingles alone. Every place found is then held against the window
itself: the window has to fit between the document's ends around the shingle, and all of its words have to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents, stored
from tickpanel.llm.word_arrays import text_slices, words_of

#: Words of a window; an item of fewer words is one window.
WINDOW = 10
#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Most bits of the map of wanted shingles that every task gets (8 MB). It only spares the join rows, so a larger benchmark needs no larger map.
MAP_BITS = 1 << 26

_PLACE = "array<struct<shingle:bigint,word:int,before:int,around:string>>"


def _windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Every window of every item with the shingles it consists of: item_id, window, size, shingles (place, shingle)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, out = words_of(data, offsets), []
                hashes = {k: dict(zip(*(a.tolist() for a in _signed(words.shingles(k))), strict=True)) for k in range(1, SHINGLE + 1)}
                for i in range(len(offsets) - 1):
                    lo, hi = int(words.first[i]), int(words.first[i + 1])
                    for at in range(lo, max(hi - WINDOW, lo) + 1) if hi > lo else ():
                        size = min(WINDOW, hi - at)
                        k = min(SHINGLE, size)
                        out.append({"item_id": batch.column(0)[row + i].as_py(), "window": words.text(at, at + size), "size": size,
                                    "shingles": [{"place": j, "shingle": hashes[k][at + j]} for j in range(size - k + 1)]})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("item_id", pa.string()), ("window", pa.string()), ("size", pa.int32()),
                        ("shingles", pa.list_(pa.struct([("place", pa.int32()), ("shingle", pa.int64())])))])
    picked = items.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(cut, "item_id string, window string, size int, shingles array<struct<place:int,shingle:bigint>>")


def _signed(found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return found[0], found[1].view(np.int64)


def _shingle_map(shingles: DataFrame) -> tuple[np.ndarray, int]:
    """One bit for each shingle's lowest bits; the size follows the number of shingles up to MAP_BITS."""
    n = shingles.count()
    bits = min(MAP_BITS, max(1 << 16, 1 << (512 * max(n, 1) - 1).bit_length()))
    slot = F.col("shingle").bitwiseAND(F.lit(bits - 1))
    words = shingles.groupBy(F.shiftright(slot, 5).alias("w")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shingle & 31 as int))")).alias("v")).toPandas()
    table = np.zeros(bits // 32, np.uint32)
    table[words["w"].to_numpy(np.int64)] = words["v"].to_numpy(np.int64).astype(np.uint32)
    return table, bits - 1


def _hits(table: np.ndarray, mask: int, h: np.ndarray) -> np.ndarray:
    low = h & np.uint64(mask)
    return np.flatnonzero((table[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, row_key, n_words, n_hit, item_ids (sorted).

    ``n_hit`` counts the document's words that lie inside an occurrence of a window of any item; ``item_ids`` names the
    items with such windows. ``row_key`` is a hash of id and text and tells apart rows that share an id. Null and empty
    texts have no words and no hits; repeated documents and items are handled one by one, and other columns are ignored.
    """
    spark = docs.sparkSession
    windows = stored(_windows(items, item_col, item_text_col), "benchmark-windows")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = windows.select(F.explode("shingles").alias("s")).select("s.shingle").distinct()
    table, mask = _shingle_map(wanted)
    shared = spark.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets)
                for k in range(1, SHINGLE + 1):
                    h = words.shingles(k)[1]
                    found.append(h[_hits(shared.value, mask, h)])
            h, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch([pa.array(h.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    seen = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    parts = windows.select("window", "size", F.explode("shingles").alias("s")).select("window", "size", "s.*").distinct()
    rare = (parts.join(seen, "shingle")  # a window with a shingle that no document has occurs nowhere, and rarity 0 drops it below
            .groupBy("window", "size").agg(F.min(F.struct("n", "shingle", "place")).alias("p"), F.count_distinct("place").alias("places")))
    rare = stored(rare.where(F.col("places") == F.greatest(F.col("size") - SHINGLE + 1, F.lit(1))).select("window", "size", "p.shingle", "p.place"), "rarest-shingles")
    table2, mask2 = _shingle_map(rare.select("shingle").distinct())
    sizes = sorted({min(SHINGLE, r["size"]) for r in rare.select("size").distinct().collect()})  # at most WINDOW rows
    wanted2 = spark.sparkContext.broadcast(table2)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = np.zeros(len(batch), np.int32), [[] for _ in range(len(batch))]
            for row, data, offsets in text_slices(batch.column(2)):
                words = words_of(data, offsets)
                n_words[row:row + len(offsets) - 1] = np.diff(words.first)
                for k in sizes:
                    at, h = words.shingles(k)
                    for i in _hits(wanted2.value, mask2, h).tolist():
                        w, r = int(at[i]), int(words.row[at[i]])
                        lo, hi = max(int(words.first[r]), w - WINDOW + k), min(int(words.first[r + 1]), w + WINDOW)
                        places[row + r].append({"shingle": int(h[i].view(np.int64)), "word": w - int(words.first[r]), "before": w - lo, "around": words.text(lo, hi)})
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n_words), pa.array(places, type=place_type)],
                                  names=["doc_id", "row_key", "n_words", "places"])

    place_type = pa.list_(pa.struct([("shingle", pa.int64()), ("word", pa.int32()), ("before", pa.int32()), ("around", pa.string())]))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = stored(texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
                   .mapInArrow(search, f"doc_id {id_type}, row_key bigint, n_words int, places {_PLACE}")
                   .withColumn("row", F.monotonically_increasing_id()), "benchmark-places")

    around = F.split("around", " ")
    first = F.col("before") - F.col("place")  # of the window, in the words around the shingle
    matched = (found.where(F.size("places") > 0).select("row", F.explode("places").alias("p")).select("row", "p.*")
               .join(rare, "shingle")
               .where((first >= 0) & (first + F.col("size") <= F.size(around)))
               .where(F.array_join(F.slice(around, F.greatest(first, F.lit(0)) + 1, F.col("size")), " ") == F.col("window"))
               .select("row", (F.col("word") - F.col("place")).alias("lo"), "size", "window"))
    matched = stored(matched, "benchmark-matches")
    # Sorted by their first word, the windows' hit words are counted with the last word reached so far.
    hit = (matched.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("lo", "size"))).alias("spans"))
           .select("row", F.expr("""aggregate(spans, struct(0 as n, 0 as reached), (a, s) -> struct(
                       a.n + greatest(s.lo + s.size - greatest(s.lo, a.reached), 0) as n, greatest(a.reached, s.lo + s.size) as reached)).n""").alias("n_hit")))
    in_items = (matched.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
                .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (found.select("row", "doc_id", "row_key", "n_words").join(hit.join(in_items, "row"), "row", "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which (as a digest of their ids)."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_passages(documents(spark, data_dir), items).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
