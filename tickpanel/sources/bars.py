"""Daily price bars: cleaning, ingest with quarantine, data-quality reports.

Raw bars arrive in load order with exact repeats and corrections (a second row
for the same (mack, date) with a later ``loaded_at``).  The clean table keeps,
per key, the row with the greatest ``loaded_at``.

Partitioning: cleaning is a window partitioned by ``mack`` and ordered by
``(date, loaded_at desc)``.  That one hash exchange on ``mack`` is the same
distribution every per-ticker indicator window needs, so the indicator
windows downstream reuse it without a second shuffle, and the sort order it
leaves (mack, date, ...) already satisfies their ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import utc_date

BAR_COLUMNS = ["mack", "date", "open", "high", "low", "close", "volume", "loaded_at"]


def clean_bars(raw: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per (mack, date): the row with the latest loaded_at.

    Exact repeats count once.  ``with_versions`` adds the number of distinct
    rows the key had (distinct loaded_at values, since rows equal in mack,
    date and loaded_at are copies).
    """
    w = Window.partitionBy("mack").orderBy(F.col("date"), F.col("loaded_at").desc())
    df = raw.select(*BAR_COLUMNS).withColumn("_prev_date", F.lag("date").over(w))
    if with_versions:
        wk = Window.partitionBy("mack", "date")
        df = df.withColumn("versions", F.size(F.collect_set("loaded_at").over(wk)).cast("bigint"))
    df = df.filter(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date"))).drop("_prev_date")
    return df


def ingest_bars(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean bar table and the quarantine of conflicting keys.

    clean:      one row per (mack, date) with ``versions``, partitioned by year.
    quarantine: every distinct row of keys that had more than one version.

    Both writes overwrite their target, so a rerun after a stop replaces a
    partial result with the same table.
    """
    clean = clean_bars(raw, with_versions=True)
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"
    (
        clean.withColumn("year", F.year("date"))
        .repartitionByRange("year", "mack")
        .sortWithinPartitions("year", "mack", "date")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(clean_path)
    )
    conflicted = raw.sparkSession.read.parquet(clean_path).filter(F.col("versions") > 1).select("mack", "date")
    (
        raw.select(*BAR_COLUMNS)
        .distinct()
        .join(conflicted, ["mack", "date"], "left_semi")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    return {"clean": clean_path, "quarantine": quarantine_path}


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*BAR_COLUMNS, "versions")


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per-ticker profile of raw bars: rows, repeats, corrected days, nulls, late loads, range.

    Two aggregation levels, both pre-aggregated map side: distinct rows per
    (mack, date, loaded_at) first, then per mack.
    """
    per_version = raw.groupBy("mack", "date", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max_by(F.struct("close", "volume"), F.lit(1)).alias("v"),
        F.sum(F.when(utc_date("loaded_at") > F.date_add("date", 1), 1).otherwise(0)).alias("late"),
    )
    per_day = per_version.groupBy("mack", "date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("v", "loaded_at").alias("latest"),
        F.sum("late").alias("late"),
    )
    return per_day.groupBy("mack").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)).cast("bigint").alias("corrected_days"),
        F.sum(F.when(F.col("latest.close").isNull(), 1).otherwise(0)).cast("bigint").alias("null_close"),
        F.sum(F.when(F.col("latest.volume").isNull(), 1).otherwise(0)).cast("bigint").alias("null_volume"),
        F.sum(F.when(F.col("latest.volume") == 0, 1).otherwise(0)).cast("bigint").alias("zero_volume"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(mack, date) keys with two or more distinct rows, with first and last close."""
    versions = raw.select(*BAR_COLUMNS).distinct()
    return (
        versions.groupBy("mack", "date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min_by("close", "loaded_at").alias("first_close"),
            F.max_by("close", "loaded_at").alias("last_close"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("versions") >= 2)
    )
