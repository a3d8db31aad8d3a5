"""Scraped headlines: dedup by id, ticker normalisation, text preparation, logit scoring.

Rows with the same ``news_id`` are copies, so one row per id is kept with a
partially aggregated ``groupBy(news_id)``; syndicated copies carry other ids
and stay separate items.  The hot ticker (one code named by a large share of
all items) never becomes a grouping key on raw rows: every per-ticker
aggregate is pre-aggregated map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.functions.exprs import argmax3_label, prep_text, softmax3, utc_date

NEWS_COLUMNS = ["news_id", "mack", "date", "title", "source", "fetched_at"]


def distinct_items(news: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per news_id (rows sharing an id are copies)."""
    cols = columns or NEWS_COLUMNS
    return news.select(*cols).dropDuplicates(["news_id"])


def normalise_ticker(c: str = "mack"):
    """Trim blanks and upper-case; empty after trimming becomes NULL."""
    t = F.upper(F.trim(F.col(c)))
    return F.when(t == "", None).otherwise(t)


def clean_news(news: DataFrame) -> DataFrame:
    """Distinct items with normalised mack, UTC news_day and prepared text (NULL mack kept)."""
    return distinct_items(news).select(
        "news_id",
        normalise_ticker("mack").alias("mack"),
        "date",
        utc_date("date").alias("news_day"),
        prep_text("title").alias("text"),
        "source",
        "fetched_at",
    )


def ingest_news(news: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean news table (partitioned by news_day year) and the no-ticker quarantine."""
    clean = clean_news(news)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    (
        clean.filter(F.col("mack").isNotNull())
        .withColumn("news_year", F.year("news_day"))
        .write.mode("overwrite")
        .partitionBy("news_year")
        .parquet(clean_path)
    )
    clean.filter(F.col("mack").isNull()).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def score_logits(logits: DataFrame) -> DataFrame:
    """Softmax probabilities, score = pos - neg and the argmax label, per news_id."""
    p, u, n = softmax3("logit_pos", "logit_neu", "logit_neg")
    return logits.select(
        "news_id",
        p.alias("sent_pos"),
        u.alias("sent_neu"),
        n.alias("sent_neg"),
    ).withColumns(
        {
            "sent_score": F.col("sent_pos") - F.col("sent_neg"),
            "sentiment_label": argmax3_label("sent_pos", "sent_neu", "sent_neg"),
        }
    )


def scored_items(news: DataFrame, logits: DataFrame, keep_null_mack: bool = False) -> DataFrame:
    """Distinct headlines that have logits: news_id, mack, day and the scored columns.

    The dedup is a hash aggregate on news_id; the join to logits on the same
    key then needs only the logits side shuffled.
    """
    items = distinct_items(news, ["news_id", "mack", "date"]).select(
        "news_id", normalise_ticker("mack").alias("mack"), utc_date("date").alias("day")
    )
    if not keep_null_mack:
        items = items.filter(F.col("mack").isNotNull())
    return items.join(score_logits(logits), "news_id", "inner")
