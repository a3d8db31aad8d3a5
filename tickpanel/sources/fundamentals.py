"""Quarterly fundamentals: restatement resolution, quarter-end dates, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import quarter_end
from tickpanel.sources.schemas import MEASURES

QUARTER_KEY = ["mack", "nam", "quy"]


def valid_quarter(df: DataFrame) -> DataFrame:
    return df.filter(F.col("quy").between(1, 4) & F.col("nam").isNotNull())


def clean_quarters(raw: DataFrame) -> DataFrame:
    """One row per (mack, nam, quy): latest published_on wins (NULL oldest), then larger eps.

    Exact repeats count once; ``restated`` is true when the key had more than
    one distinct row.  Rows with a quarter outside 1-4 are left out (see
    :func:`quarantine`).  NaN cells were already read as NULL.
    """
    cols = [*QUARTER_KEY, *MEASURES, "published_on"]
    df = valid_quarter(raw.select(*cols))
    w = Window.partitionBy(*QUARTER_KEY).orderBy(
        F.col("published_on").desc_nulls_last(),
        F.col("eps").desc_nulls_last(),
        *[F.col(m).desc_nulls_last() for m in MEASURES[1:]],
    )
    wk = Window.partitionBy(*QUARTER_KEY)
    versions = F.size(F.collect_set(F.struct(*MEASURES, "published_on")).over(wk))
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("restated", versions > 1)
        .filter("_rn = 1")
        .drop("_rn")
        .withColumn("quarter_end", quarter_end("nam", "quy"))
        .select(*QUARTER_KEY, "quarter_end", *MEASURES, "published_on", "restated")
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot name a quarter (quy outside 1-4 or no year)."""
    return raw.filter(~(F.col("quy").between(1, 4) & F.col("nam").isNotNull()) | F.col("quy").isNull())


def ingest_fundamentals(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean quarterly table (partitioned by year) and the quarantine."""
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean_quarters(raw).write.mode("overwrite").partitionBy("nam").parquet(clean_path)
    quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}
