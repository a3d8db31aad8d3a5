"""Find phrases whose words belong together, from exact counts of all word sequences of every language.

Words become 64-bit ids, and a sequence of them is permuted invertibly: a hash of the whole sequence takes the place of the
first id and the other ids stay. The upper bits of the hash, the quotient, say where a sequence is counted. Its other bits and ids, the
full remainder, are kept, so that no two sequences share a counter. Every task counts its texts into sorted runs of
remainders, one run for each quotient, and the runs of all tasks are merged quotient by quotient.

A longer sequence is as rare as its rarest part. Sequences with a part that is too rare are therefore not counted; a bitmap
of fixed size tells most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents, stored
from tickpanel.llm.word_arrays import mixed, text_slices, words_of

#: Bits of the map of frequent sequences (16 MB).
MAP_BITS = 1 << 27
#: Sequences that a task counts at a time, and occurrences of one quotient on average.
CHUNK, RUN = 1 << 21, 1 << 19
#: A word's counts are joined in so many parts, as one word may begin a large share of all phrases.
SALTS = 16
#: What ends a phrase, and what separates words.
PHRASE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

_WORD = np.ones(256, bool)
_WORD[list(PHRASE_ENDS + BLANKS)] = False
_ENDS = np.zeros(256, bool)
_ENDS[list(PHRASE_ENDS)] = True
_FACTOR = np.uint64(0xBF58476D1CE4E5B9)


def _unmixed(x: np.ndarray) -> np.ndarray:
    """The values that ``mixed`` has spread."""
    def shifted(x: np.ndarray, by: int) -> np.ndarray:
        return x ^ (x >> np.uint64(by)) ^ (x >> np.uint64(2 * by))
    x = shifted(x, 33) * np.uint64(pow(0x81DADEF4BC2DD44D, -1, 1 << 64))
    x = shifted(x, 27) * np.uint64(pow(0x7FB5D329728EA185, -1, 1 << 64))
    return shifted(x, 31)


def _rest(ids: np.ndarray) -> np.ndarray:
    """What the ids after the first (rows of ``ids``) add to the hash of a sequence."""
    total = np.zeros(ids.shape[1], np.uint64)
    for row in ids[::-1]:
        total = (total + row) * _FACTOR
    return total


def permuted(ids: np.ndarray) -> np.ndarray:
    """Hash of each sequence; ids has a row for each place. A single word is its own hash."""
    return mixed(ids[0] + _rest(ids[1:])) if len(ids) > 1 else ids[0]


def restored(h: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All ids of sequences from their hash and the ids after the first."""
    return np.vstack([_unmixed(h) - _rest(others), others])


def _counted(h: np.ndarray, others: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts of equal sequences; sorted by hash."""
    order = np.argsort(h)
    h, others, n = h[order], others[:, order], n[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1])
    if (~new[1:] & (others[:, 1:] != others[:, :-1]).any(0)).any():  # different sequences with one hash
        order = np.lexsort([*others, h])
        h, others, n = h[order], others[:, order], n[order]
        new[1:] = (h[1:] != h[:-1]) | (others[:, 1:] != others[:, :-1]).any(0)
    first = np.flatnonzero(new)
    return h[first], others[:, first], np.add.reduceat(n, first) if len(first) else n


def _word_ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """(ids, phrase of each word, words, row of each word) for slices of a batch of texts and languages."""
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    salt = salt[langs.indices.to_numpy(zero_copy_only=False)]
    for first, data, offsets in text_slices(batch.column("text")):
        words = words_of(data, offsets, _WORD)
        if not len(words.start):
            continue
        phrase = np.concatenate(([0], np.cumsum(_ENDS[data])))[words.start] + words.row
        ends = np.concatenate(([0], np.cumsum(words.end - words.start)))
        letters = data[_WORD[data]]
        texts = pa.Array.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
        yield mixed(words.hash ^ salt[first + words.row]), phrase, texts, first + words.row


def _word_counts(texts: DataFrame) -> DataFrame:
    """id, lang, word and count of every word of every language."""
    def of_slices(parts: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        ids, first, place = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        n = np.bincount(place, np.concatenate([p[1] for p in parts]), len(ids)).astype(np.int64)
        return ids, n, *(pa.concat_arrays([p[k] for p in parts]).take(pa.array(first)) for k in (2, 3))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for ids, _, words, row in _word_ids(batch):
                found, first, n = np.unique(ids, return_index=True, return_counts=True)
                waiting.append((found, n, batch.column("lang").take(pa.array(row[first])), words.take(pa.array(first))))
                rows += len(found)
                if rows >= CHUNK // 4:
                    yield batch_of(*of_slices(waiting))
                    waiting, rows = [], 0
        if waiting:
            yield batch_of(*of_slices(waiting))

    def batch_of(ids: np.ndarray, n: np.ndarray, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids.view(np.int64)), langs, words.cast(pa.binary()).cast(pa.string()), pa.array(n)], names=["id", "lang", "word", "n"])

    parts = texts.mapInArrow(count, "id bigint, lang string, word string, n bigint")
    words = stored(parts.groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n"),
                                           F.max("lang").alias("other_lang"), F.max("word").alias("other_word")), "words")
    if not words.where("lang <> other_lang or word <> other_word").isEmpty():
        raise ArithmeticError("two words have the same 64-bit id")
    return words.select("id", "lang", "word", "n")


def _map_of(frequent: DataFrame) -> np.ndarray:
    """Bits set at the hashes (column h) of frequent sequences."""
    at = frequent.select(F.col("h").bitwiseAND(MAP_BITS - 1).alias("at"))
    rows = at.groupBy(F.shiftright("at", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("at").bitwiseAND((1 << 15) - 1)).alias("bits")).toArrow()
    pages = np.zeros((MAP_BITS >> 15, 1 << 12), np.uint8)
    for page, bits in zip(rows["page"].to_pylist(), rows["bits"], strict=True):
        pages[page] = np.frombuffer(bits.as_py(), np.uint8)
    return pages.ravel()


def _sequence_counts(texts: DataFrame, size: int, frequent: DataFrame, least: int, occurrences: int) -> DataFrame:
    """ids, h and n of the sequences of ``size`` words that occur ``least`` times or more; ``frequent`` has those of one word less."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(_map_of(frequent))
    quotient_bits = min(max(int(occurrences // RUN).bit_length(), 3), 24)
    low = np.uint64(64 - quotient_bits)

    def runs(h: np.ndarray, others: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """The counts by quotient: remainders, other ids and counters as bytes."""
        quotient = (h >> low).astype(np.int32)
        first = np.flatnonzero(np.diff(quotient, prepend=-1))
        bounds = [*first.tolist(), len(h)]
        remainder = h & ((np.uint64(1) << low) - np.uint64(1))
        width = "<u4" if n.max(initial=0) < 1 << 32 else "<u8"
        columns = [[part[..., a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for part in (remainder, others, n.astype(width))]
        return pa.record_batch([pa.array(quotient[first]), *(pa.array(c, pa.binary()) for c in columns)], names=["quotient", "remainders", "others", "counters"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, waiting, rows = known.value, [], 0
        for batch in batches:
            for ids, phrase, _, _ in _word_ids(batch):
                many = len(ids) - size + 1
                if many <= 0:
                    continue
                h = permuted(np.stack([ids[k:many + 1 + k] for k in range(size - 1)])) & np.uint64(MAP_BITS - 1)
                fine = (bits[h >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(fine[:-1] & fine[1:] & (phrase[:many] == phrase[size - 1:]))
                waiting.append(np.stack([ids[at + k] for k in range(size)]))
                rows += len(at)
                if rows >= CHUNK:
                    yield flushed(waiting)
                    waiting, rows = [], 0
        if rows:
            yield flushed(waiting)

    def flushed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(waiting, 1)
        return runs(*_counted(permuted(ids), ids[1:], np.ones(ids.shape[1], np.int64)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by quotient; one quotient is held at a time, and counted again whenever it has grown by half."""
        quotient, waiting, rows, counted = None, [], 0, 0
        for batch in batches:
            for q, remainders, others, counters in zip(batch.column(0).to_pylist(), *(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                if q != quotient and waiting:
                    yield frequent_of(waiting)
                    waiting, rows, counted = [], 0, 0
                quotient, h = q, np.frombuffer(remainders, "<u8") | (np.uint64(q) << low)
                waiting.append((h, np.frombuffer(others, "<u8").reshape(size - 1, -1), np.frombuffer(counters, f"<u{len(counters) // len(h)}").astype(np.int64)))
                rows += len(h)
                if rows > counted * 3 // 2 + 4 * RUN:
                    waiting = [_counted(*joined(waiting))]
                    rows = counted = len(waiting[0][0])
        if waiting:
            yield frequent_of(waiting)

    def joined(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], 1), np.concatenate([p[2] for p in parts])

    def frequent_of(parts: list[tuple]) -> pa.RecordBatch:
        h, others, n = _counted(*joined(parts))
        fine = n >= least
        ids = restored(h[fine], others[:, fine])
        return pa.record_batch([pa.ListArray.from_arrays(np.arange(ids.shape[1] + 1, dtype=np.int32) * size, ids.T.ravel().view(np.int64)), pa.array(h[fine].view(np.int64)), pa.array(n[fine])],
                               names=["ids", "h", "n"])

    parts = texts.mapInArrow(count, "quotient int, remainders binary, others binary, counters binary")
    return stored(parts.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge, "ids array<bigint>, h bigint, n bigint"), f"sequences-of-{size}")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, ids, a, l, r, score) and words (id, lang, word, n) of a table of texts.

    A phrase has 2 to ``longest`` words that follow each other without punctuation or line end between them, and occurs ``least`` times or more
    in its language (a). Of all ways to cut it in two, the one counts that gives the lowest score floor(10^6 a^2 / (l r)), where l and r are the counts of its parts; ties go to the shorter first
    part. A phrase is left out if a longer one holds it in ``covered`` percent of its occurrences or more. A-Z count as a-z, null texts as
    empty, a null language as 'und', and repeated rows as often as they occur.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    words = _word_counts(texts)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    levels = [words.where(F.col("n") >= least).select(F.array("id").alias("ids"), F.col("id").alias("h"), "n", "lang")]
    for size in range(2, longest + 1):
        levels.append(_sequence_counts(texts, size, levels[-1], least, total).withColumn("lang", F.lit(None).cast("string")))
    phrases = levels[1].select("ids", F.col("n").alias("a"))
    parts = levels[0].select("ids", F.col("n"), "lang", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    for level in levels[2:]:
        phrases = phrases.union(level.select("ids", "n"))
    for level in levels[1:-1]:
        parts = parts.union(level.select("ids", "n", "lang", F.lit(0)))

    def part(of: str, name: str) -> DataFrame:
        """Counts of the parts of phrases; a frequent word is looked up in several places."""
        return parts.select(F.col("ids").alias(of), F.col("salt").alias(f"{of}_salt"), F.col("n").alias(name), F.col("lang").alias(f"{of}_lang"))

    salt = F.pmod(F.xxhash64("ids"), F.lit(SALTS)).cast("int")
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("tail"))
    cuts = cuts.select("*", *[F.when(F.size(x) == 1, salt).otherwise(0).alias(f"{x}_salt") for x in ("head", "tail")])
    cuts = cuts.join(part("head", "l"), ["head", "head_salt"]).join(part("tail", "r"), ["tail", "tail_salt"])
    score = F.expr("(1000000BD * (cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("ids").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("head_lang").alias("lang"))
    inside = phrases.where(F.size("ids") > 2).select("a", F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"))
    held = inside.groupBy("ids").agg(F.max("a").alias("longer"))
    kept = scored.join(held, "ids", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    return kept.select("lang", "ids", "a", "cut.l", "cut.r", "cut.score"), words


def best_phrases(phrases: DataFrame, words: DataFrame, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of each language, as text: lang, rank, phrase, a, l, r, n, score.

    Higher scores come first, then more occurrences, then the order of the texts' bytes; n counts all words of the language.
    """
    found = stored(phrases, "phrases")
    spread = F.pmod(F.xxhash64("ids"), F.lit(64))  # so that no task sorts a whole language
    order = [F.desc("score"), F.desc("a")]

    def first(rows: DataFrame, *order: Column) -> DataFrame:
        """The first k of each language, taken from the first k of each of its 64 parts."""
        for by in (["lang", "part"], ["lang"]):
            rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
        return rows.drop("part")

    last = first(found.select("lang", "score", "a", spread.alias("part")), *order).groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    close = found.join(last, "lang").where(F.struct("score", "a") >= F.col("last")).drop("last")  # with all that tie with the last
    spelled = (close.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids")
               .agg(*[F.first(c).alias(c) for c in ("lang", "a", "l", "r", "score")], F.array_sort(F.collect_list(F.struct("at", "word"))).alias("own")))
    texts = spelled.select("lang", F.array_join("own.word", " ").alias("phrase"), "a", "l", "r", "score", spread.alias("part"))
    n = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return first(texts, *order, F.col("phrase")).join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return best_phrases(*mine_phrases(documents(spark, data_dir)))
