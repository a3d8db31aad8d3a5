"""Small documents made up for the tests, with the odd cases that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, row_key string, f string, words string, queue string, spans string"
ODD = [None, "", " ", "\n\t", "one", "Ünï çodé 日本語 text", "a  b\n\n c <|endoftext|> d", "x" * 3000, "word " * 4000, "MIXED case Mixed CASE"]


def sentences(seed: int, n: int, words: int = 40) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(800)]
    return [" ".join(rng.choices(vocabulary, k=words)) + "." for _ in range(n)]


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with ids from 0 and columns whose names the operators use themselves; the last row has no id and the first comes twice."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en") for i, t in enumerate(texts)]
    rows += [(None, "no id", "s0", None)] + rows[:1]
    return spark.createDataFrame([(*r, 0, "k", "f", "w", "q", "s") for r in rows], SCHEMA)
