"""Tables written in the shared folder of the session, to cut lineage and to read a result more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpanel.session import scratch_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under spark.checkpoint.dir and read it back.

    The files outlive lost executors, and what was computed once (row keys, token ids) stays the same in every later read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
