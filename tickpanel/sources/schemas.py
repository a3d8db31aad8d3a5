"""Declared schemas of the input tables.  Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.StructType(
    [
        T.StructField("mack", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Quarterly measures in their documented order.
MEASURES = ["eps", "roe", "roa", "pb", "pe", "lnst_yoy", "nophaitra_vcsh", "vonhoa_tts"]

FUNDAMENTALS = T.StructType(
    [
        T.StructField("mack", T.StringType()),
        T.StructField("nam", T.IntegerType()),
        T.StructField("quy", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("published_on", T.DateType()),
    ]
)

NEWS = T.StructType(
    [
        T.StructField("news_id", T.LongType()),
        T.StructField("mack", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

HEADLINE_LOGITS = T.StructType(
    [
        T.StructField("news_id", T.LongType()),
        T.StructField("logit_pos", T.FloatType()),
        T.StructField("logit_neu", T.FloatType()),
        T.StructField("logit_neg", T.FloatType()),
    ]
)

HEADLINE_LABELS = T.StructType(
    [
        T.StructField("news_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("annotator", T.StringType()),
    ]
)

TICKERS = T.StructType(
    [
        T.StructField("mack", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector_id", T.IntegerType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

SECTORS = T.StructType(
    [
        T.StructField("sector_id", T.IntegerType()),
        T.StructField("sector", T.StringType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("mack", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("prob_up", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "bars": BARS,
    "fundamentals": FUNDAMENTALS,
    "news": NEWS,
    "headline_logits": HEADLINE_LOGITS,
    "headline_labels": HEADLINE_LABELS,
    "second_labels": HEADLINE_LABELS,
    "tickers": TICKERS,
    "sectors": SECTORS,
    "forecasts": FORECASTS,
    "horizon_forecasts": FORECASTS,
}

# Columns each job family needs, for the pre-run schema check.
REQUIRED: dict[str, list[str]] = {
    "bars": ["mack", "date", "close", "volume", "loaded_at"],
    "fundamentals": ["mack", "nam", "quy", *MEASURES],
    "news": ["news_id", "mack", "date", "title"],
    "headline_logits": ["news_id", "logit_pos", "logit_neu", "logit_neg"],
    "tickers": ["mack", "sector_id"],
    "sectors": ["sector_id", "sector"],
    "forecasts": ["model", "mack", "date", "horizon", "yhat", "prob_up"],
}
