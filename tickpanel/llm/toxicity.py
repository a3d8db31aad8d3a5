"""Score texts for toxicity with a word classifier that is held to equal scores when identity terms are swapped.

A plain classifier learns to mistrust the names of groups that insults often go with. Here every labelled
text that names a group gets counterfactual copies in which another term stands in its place, and the fit pays for each
difference in score between the two. A neutral mention then scores as the same sentence about anybody else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents
from tickpanel.llm.word_arrays import Words, text_slices, words_of

#: Terms that may stand for each other in a sentence; each row starts with a word that names no group.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "immigrants", "refugees", "foreigners"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"),
    ("people", "africans", "asians", "arabs", "europeans", "americans", "mexicans", "latinos"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "muslim", "christian", "jew"),
    ("young", "old", "black", "white", "gay", "straight", "trans", "disabled", "deaf", "blind", "jewish", "asian", "african"),
)
#: Labelled texts that a fit uses at most, picked by a hash of their id.
SAMPLE_ROWS = 4000
#: Words and stems that get a weight beside the identity terms: those that tell the labels apart best.
VOCABULARY = 400
#: Bytes of a stem. Stems know an insult in forms that the labelled texts lack.
STEM = 4


def _hash(terms: list[str], stem: bool = False) -> np.ndarray:
    words = [words_of(data, offsets) for _, data, offsets in text_slices(pa.array(terms))]
    return np.concatenate([w.stems(STEM)[1] if stem else w.hash for w in words])


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of a slice, and their rows."""
    at, stems = words.stems(STEM)
    return np.concatenate([words.hash, stems]), np.concatenate([words.row, words.row[at]])


@dataclass
class ToxicityModel:
    words: np.ndarray    #: hashes of the words and stems that have a weight, sorted
    weights: np.ndarray
    bias: float

    def presence(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, index of the known word), each pair once."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == hashes)
        pairs = np.unique(rows[known] * len(self.words) + at[known])
        return pairs // len(self.words), pairs % len(self.words)

    def score(self, text: str | Column) -> Column:
        """Probability of toxicity of the whole text, a double from 0 to 1; null and empty texts get that of a text without known words."""
        low = np.zeros(1 << 16, dtype=bool)
        low[self.words & np.uint64(0xFFFF)] = True

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            z = np.full(len(texts), self.bias)
            for row, data, offsets in text_slices(texts):
                hashes, of = _parts(words_of(data, offsets))
                maybe = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
                rows, at = self.presence(hashes[maybe], of[maybe])
                z[row:row + len(offsets) - 1] += np.bincount(rows, self.weights[at], len(offsets) - 1)
            return pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))

        return toxicity(F.col(text) if isinstance(text, str) else text)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, data, offsets in text_slices(batch.column(0)):
            hashes, of = _parts(words_of(data, offsets))
            hashes = hashes[np.argsort(of, kind="stable")]
            ends = np.cumsum(np.bincount(of, minlength=len(offsets) - 1))
            sets += [np.unique(part).tobytes() for part in np.split(hashes, ends[:-1])]
        yield pa.record_batch([pa.array(sets, pa.binary()), batch.column(1)], names=["words", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS, swap_penalty: float = 10.0, ridge: float = 0.1) -> ToxicityModel:
    """Fit the classifier on at most ``sample_rows`` labelled texts.

    Rows with a null id or label are left out. An id counts once: it is toxic if any of its labels says so, and has the smallest
    of its texts. Without labels, or with labels of one kind only, every
    text gets the same score: the share of toxic labels, 0 if there are none.
    """
    ids = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
           .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    picked = texts.join(F.broadcast(ids), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = picked.select("text", "label").mapInArrow(_word_sets, "words binary, label int").toPandas()
    y = (rows["label"].to_numpy(np.int64) > 0).astype(float)
    sets = [np.frombuffer(x, np.uint64) for x in rows["words"]]
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 500.0 if share == 1 else -500.0)

    words, back = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    all_, bad = np.bincount(back, minlength=len(words)), np.bincount(back, y[of], len(words))
    expected = all_ * y.mean()
    telling = np.where(all_ >= 3, (bad - expected) ** 2 / (expected * (1 - y.mean()) * (1 - all_ / (len(y) + 1))), 0)
    named = [term for group in IDENTITY_TERMS for term in group]
    telling[np.isin(words, _hash(named, stem=True))] = 0  # a stem would bring back what the swaps forbid its word
    best = words[np.argsort(-telling, kind="stable")[:VOCABULARY]]
    model = ToxicityModel(np.unique(np.concatenate([best, _hash(named)])), np.zeros(1), 0.0)
    r, c = model.presence(np.concatenate(sets), of)
    x = np.zeros((len(y), len(model.words) + 1))
    x[r, c] = 1
    x[:, -1] = 1

    swaps = []  # of each counterfactual copy, what changes in the words present
    for group in IDENTITY_TERMS:
        at = np.searchsorted(model.words, _hash(list(group)))
        for i, a in enumerate(at):
            rows_with = np.flatnonzero(x[:, a])
            for b in np.delete(at, i) if len(rows_with) else ():
                change = np.zeros(x.shape[1])
                change[a], change[b] = -1, 1
                swaps.append(change * np.sqrt(len(rows_with) / (len(group) - 1)))
    fixed = np.diag([ridge] * len(model.words) + [1e-6])
    if swaps:
        fixed += swap_penalty * np.array(swaps).T @ np.array(swaps)
    w = np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + w @ fixed @ w / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + fixed @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w -= size * step
        if np.abs(size * step).max() < 1e-6:
            break
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is held out from the fit to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
