"""Tell the language of texts by n-grams, looked up for all languages at once in a bit-sliced Bloom filter.

Every slot of the filter holds one bit for each language. The slots of an n-gram, joined by AND, name all languages
that have it; a text's n-grams are counted for each language, less those that the filter
reports by chance, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents, stored
from tickpanel.llm.word_arrays import mixed, text_slices

#: Bytes of an n-gram.
GRAM = 4
#: Slots of the filter (8 bytes each for every 64 languages) and slots of an n-gram.
SLOTS, PROBES = 1 << 20, 2
#: Labelled texts of each language that a fit uses at most, picked by a hash of their id.
SAMPLE_ROWS = 500
#: A language has an n-gram that occurs in this share of its texts, and at least in a fifth of the share of any other language.
LEAST_SHARE, LEAST_OF_MOST = 0.02, 0.2

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:97] = _LETTERS[123:128] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of a slice and the first n-gram of each row; all but letters count as blanks."""
    data = _LETTERS[data].astype(np.uint64)
    n = max(len(data) - GRAM + 1, 0)
    h = np.zeros(n, np.uint64)
    for k in range(GRAM):
        h = (h << np.uint64(8)) | data[k:n + k]
    ok = np.ones(n + 1, dtype=bool)
    for k in range(1, GRAM):
        border = offsets[1:-1] - k
        ok[border[(border >= 0) & (border < n)]] = False
    ok = ok[:n] & (h != np.uint64(int.from_bytes(b" " * GRAM)))
    before = np.concatenate(([0], np.cumsum(ok)))
    return mixed(h[ok]), before[np.minimum(offsets, n)]


def _padded(text: str | Column) -> Column:
    return F.concat(F.lit(" "), F.col(text) if isinstance(text, str) else text, F.lit(" "))


@dataclass
class LanguageModel:
    languages: list[str]
    slots: np.ndarray      #: a bit for each language; a row of slots for every 64 of them
    prior: np.ndarray      #: decides between languages that fit a text equally

    def masks(self, grams: np.ndarray) -> list[np.ndarray]:
        """For each n-gram the languages that have it, as bits; an array for every 64 languages."""
        at = [(grams >> np.uint64(20 * k)) & np.uint64(SLOTS - 1) for k in range(PROBES)]
        return [np.bitwise_and.reduce([slots[a] for a in at]) for slots in self.slots]

    def predict(self, text: str | Column) -> Column:
        """struct(lang, score) for the whole text: ``und`` and 0 for null and for texts without a letter, else a language and its share, 0 to 1."""
        by_chance = np.array([np.mean((self.slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(self.languages))]) ** PROBES

        @F.arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for row, data, offsets in text_slices(texts):
                grams, first = _grams(data, offsets)
                found, n = self.masks(grams), np.diff(first)
                share = np.empty((len(n), len(self.languages)))
                for k, chance in enumerate(by_chance):
                    sums = np.concatenate(([0], np.cumsum((found[k // 64] >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)))
                    share[:, k] = np.clip((np.diff(sums[first]) / np.maximum(n, 1) - chance) / (1 - chance), 0, 1)
                share += 1e-9 * self.prior
                rows = slice(row, row + len(n))
                best[rows] = share.argmax(1)
                score[rows] = share.max(1) / share.sum(1)
            return pa.StructArray.from_arrays([pa.array(self.languages).take(pa.array(best)), pa.array(score)], names=["lang", "score"])

        column = F.col(text) if isinstance(text, str) else text
        nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), language(_padded(column))).otherwise(nothing) if self.languages else nothing


def _texts_with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each language that have an n-gram, counted by batch; the null n-gram counts all texts."""
    for batch in batches:
        sets = {}
        langs = iter(batch.column(1).to_pylist())
        for _, data, offsets in text_slices(batch.column(0)):
            grams, first = _grams(data, offsets)
            for a, b in zip(first[:-1], first[1:], strict=True):
                sets.setdefault(next(langs), []).append(np.unique(grams[a:b]))
        for lang, own in sets.items():
            grams, n = np.unique(np.concatenate(own), return_counts=True)
            yield pa.record_batch([pa.array([lang] * (len(grams) + 1), pa.string()), pa.array([None, *grams.view(np.int64).tolist()], pa.int64()),
                                   pa.array([len(own), *n.tolist()], pa.int64())], names=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the filter on at most ``sample_rows`` texts of each language; rows with a null text or language are left out.

    Without labelled texts every prediction is ``und``.
    """
    texts = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))
    few = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < (2 << 40) * F.lit(sample_rows) / F.greatest("ids", F.lit(1))  # twice what is needed
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = (texts.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(few).select("doc_id", "lang").distinct()
           .withColumn("rank", rank).where(F.col("rank") <= sample_rows).drop("rank"))
    counts = (texts.join(F.broadcast(ids), ["doc_id", "lang"]).select(_padded("text"), "lang").mapInArrow(_texts_with_grams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = stored(counts, "language-n-grams")
    texts_of = {r["lang"]: r["n"] for r in counts.where("gram is null").collect()}
    languages = sorted(texts_of)
    slots, sizes = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64), np.array([texts_of[x] for x in languages], dtype=float)
    if not languages:
        return LanguageModel([], slots, sizes)
    size = counts.where("gram is null").select("lang", F.col("n").alias("texts"))
    common = (counts.where("gram is not null").join(F.broadcast(size), "lang").where(F.col("n") / F.col("texts") >= LEAST_SHARE)
              .select("lang", "gram", (F.col("n") / F.col("texts")).alias("share")))
    common = common.toPandas()
    common = common[common["share"] >= LEAST_OF_MOST * common.groupby("gram")["share"].transform("max")]
    for k, own in enumerate(languages):
        grams = common["gram"][common["lang"] == own].to_numpy(np.int64).view(np.uint64)
        for probe in range(PROBES):
            slots[k // 64, (grams >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1)] |= np.uint64(1 << k % 64)
    return LanguageModel(languages, slots, sizes / sizes.sum())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a checksum of the id, is held out from the fit to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
