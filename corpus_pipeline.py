"""Clean a corpus of documents step by step and pack it for training.

Each stage takes the documents that the one before has kept: toxic ones go, one of each group of near copies stays,
documents with benchmark passages go, personal data is redacted, and what is left is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm import decontamination, packing, personal_data, simhash, toxicity
from tickpanel.llm.storage import documents, stored


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose hash of id and text is not among ``keys`` (column row_key)."""
    gone = stored(keys.select(F.col("row_key").alias("key of row")).distinct(), "removed-documents")
    return docs.withColumn("key of row", F.xxhash64("doc_id", "text")).join(gone, "key of row", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by the labels in ``sf_dir``. Null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; of a document that is repeated whole, one row."""
    groups = stored(simhash.near_duplicates(docs).select("row_key", "first_key"), "document-groups")
    kept = _without(docs, groups.where("row_key <> first_key"))
    repeated = stored(groups.where("row_key = first_key").groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    copies = kept.withColumn("key of row", F.xxhash64("doc_id", "text")).join(repeated.withColumnRenamed("row_key", "key of row"), "key of row", "left_semi")
    return _without(kept, repeated).union(copies.dropDuplicates(["key of row"]).select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``sf_dir``."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind; n_chars follows the new text."""
    found = personal_data.with_personal_data(docs, personal_data.fit_spans(docs), certain="certain spans of text", spans="all spans of text")
    clean = found.withColumn("text", personal_data.redacted("text", "all spans of text"))
    return (clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in packed sequences, for the tokenizer file in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
