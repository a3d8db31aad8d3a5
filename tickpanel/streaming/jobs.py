"""Structured Streaming versions of the bar upsert, news ingest, daily sentiment, EMA and alert jobs.

Every job reads Parquet files landing in a folder (``readStream`` with a
declared schema; ``maxFilesPerTrigger`` bounds a micro-batch) and writes
through ``foreachBatch``.  Each micro-batch writes the rows it changed under
``<target>/changes/batch=<id>`` in overwrite mode, so a batch replayed after a
restart rewrites the same folder instead of adding a copy; together with the
checkpointed offsets and state a restart neither loses nor doubles a batch.
The current table is the latest change per key (:func:`read_latest`), a
distributed group-by that a periodic compaction can also materialise.

State lives in Spark's state store, keyed and checkpointed:
  * bar upsert: one row per (mack, date), the row with the latest loaded_at;
  * news: all ids seen so far, so that repeats are known at any distance;
  * sentiment: running aggregates per (mack, day), late items included;
  * EMA: per ticker, its clean closes and EMA values, recomputed from the
    earliest date a batch changed;
  * alerts: per ticker, its clean closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickpanel.functions.exprs import nan_to_null, prep_text, softmax3, utc_date
from tickpanel.sources.news import normalise_ticker
from tickpanel.sources.schemas import BARS, NEWS
from tickpanel.sources.tables import read_table

PRICE_COLS = ["open", "high", "low", "close", "volume"]
EMA_STREAM_SPANS = (12, 26)


def _source(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _changes(target: str) -> str:
    return f"{target.rstrip('/')}/changes"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_latest(spark: SparkSession, target: str, keys: list[str], order: str = "batch") -> DataFrame:
    """The current table: for each key the change row of the latest batch (or greatest ``order``)."""
    ch = spark.read.parquet(_changes(target))
    cols = [c for c in ch.columns if c not in keys and c != "batch"]
    latest = ch.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Bar upsert.
# ---------------------------------------------------------------------------


def bars_upsert_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int = 1
) -> StreamingQuery:
    """Upsert streamed bar loads on (mack, date): a later loaded_at replaces the stored row.

    The aggregation state keeps, per key, the row with the greatest
    loaded_at; in update mode each batch emits only keys it changed.  No
    watermark: a late row for an old day still updates it.
    """
    raw = _source(spark, source, BARS, max_files).withColumns({c: nan_to_null(c) for c in PRICE_COLS})
    latest = raw.groupBy("mack", "date").agg(
        F.max_by(F.struct(*PRICE_COLS, "loaded_at"), F.col("loaded_at")).alias("_r")
    ).select("mack", "date", *[F.col(f"_r.{c}").alias(c) for c in [*PRICE_COLS, "loaded_at"]])

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, _changes(target), batch_id)

    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def read_upserted_bars(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["mack", "date"], order="loaded_at").select(
        "mack", "date", *PRICE_COLS, "loaded_at"
    )


# ---------------------------------------------------------------------------
# News ingest.
# ---------------------------------------------------------------------------


def _clean_news_stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    """Each news_id once, however late it comes: the state keeps every id seen, and no item is too old to count."""
    return _source(spark, source, NEWS, max_files).dropDuplicates(["news_id"])


def news_ingest_stream(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, max_files: int = 1
) -> StreamingQuery:
    """Each news_id written once into the clean table; items without a ticker go to the quarantine."""
    items = _clean_news_stream(spark, source, max_files).select(
        "news_id",
        normalise_ticker("mack").alias("mack"),
        utc_date("date").alias("news_day"),
        prep_text("title").alias("text"),
        "source",
        "fetched_at",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.filter(F.col("mack").isNotNull()), _changes(target), batch_id)
        _write_batch(batch.filter(F.col("mack").isNull()), _changes(quarantine), batch_id)
        batch.unpersist()

    return (
        items.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested_news(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["news_id"]).select("news_id", "mack", "news_day", "text", "source", "fetched_at")


# ---------------------------------------------------------------------------
# Daily sentiment.
# ---------------------------------------------------------------------------


def sentiment_stream_daily(
    spark: SparkSession, source: str, logits: DataFrame, target: str, checkpoint: str, max_files: int = 1
) -> StreamingQuery:
    """Per (mack, day) running score aggregates over streamed, deduplicated, scored headlines.

    ``logits`` is a static table joined to the stream.  No watermark on the
    aggregation: an item months late still updates its day.  The state is one
    row per (mack, day), bounded by tickers times days.
    """
    p, u, n = softmax3("logit_pos", "logit_neu", "logit_neg")
    scored_logits = logits.select("news_id", p.alias("sent_pos"), n.alias("sent_neg")).withColumn(
        "sent_score", F.col("sent_pos") - F.col("sent_neg")
    )
    items = (
        _clean_news_stream(spark, source, max_files)
        .select("news_id", normalise_ticker("mack").alias("mack"), utc_date("date").alias("day"))
        .filter(F.col("mack").isNotNull())
        .join(scored_logits, "news_id")
    )
    daily = items.groupBy("mack", "day").agg(
        F.avg("sent_score").alias("mean_score"),
        F.min("sent_score").alias("min_score"),
        F.max("sent_score").alias("max_score"),
        F.avg("sent_pos").alias("mean_pos"),
        F.avg("sent_neg").alias("mean_neg"),
        F.count(F.lit(1)).cast("bigint").alias("news_count"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, _changes(target), batch_id)

    return (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_sentiment(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["mack", "day"]).select(
        "mack", "day", "mean_score", "min_score", "max_score", "mean_pos", "mean_neg", "news_count"
    )


# ---------------------------------------------------------------------------
# EMA with per-ticker state.
# ---------------------------------------------------------------------------

EMA_STATE_SCHEMA = "days array<int>, closes array<double>, loaded array<bigint>, emas array<array<double>>"
EMA_OUT_SCHEMA = "mack string, date date, ema_12 double, ema_26 double"


def _merged(old: pd.DataFrame, batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Stored and new rows (day, close, loaded) of a ticker in date order, one a day; ``_o`` is 0 for new rows.

    A later load wins; an equal load time is a repeat and keeps the stored row.
    """
    new = pd.concat(list(batches), ignore_index=True)[["day", "close", "loaded"]].astype({"day": "int64", "close": "float64", "loaded": "int64"})
    both = pd.concat([old.assign(_o=1), new.assign(_o=0)], ignore_index=True)
    return both.sort_values(["day", "loaded", "_o"]).drop_duplicates("day", keep="last").reset_index(drop=True)


def _ema_path(closes: np.ndarray, alpha: float, start: int, prev: float | None, out: np.ndarray) -> None:
    """Fill out[start:] with the recursive EMA after each row (NULL close carries), given e before ``start``."""
    e = prev
    for i in range(start, len(closes)):
        c = closes[i]
        if not np.isnan(c):
            e = c if e is None else (1.0 - alpha) * e + alpha * c
        out[i] = np.nan if e is None else e


def _ema_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    mack = key[0]
    if state.exists:
        days, closes, loaded, emas = state.get
        old = pd.DataFrame({"day": list(days), "close": list(closes), "loaded": list(loaded)})
        old_emas = [np.array(e, dtype=float) for e in emas]
    else:
        old = pd.DataFrame({"day": pd.Series(dtype="int64"), "close": pd.Series(dtype="float64"),
                            "loaded": pd.Series(dtype="int64")})
        old_emas = [np.array([], dtype=float) for _ in EMA_STREAM_SPANS]
    both = _merged(old, batches)
    changed = both.index[both["_o"] == 0]
    if len(changed) == 0:
        return
    start = int(changed.min())
    closes_arr = both["close"].to_numpy(dtype=float)
    new_emas = []
    for j, s in enumerate(EMA_STREAM_SPANS):
        out = np.full(len(both), np.nan)
        keep = old_emas[j]
        # rows before the first change are unchanged and keep their stored EMA
        if start > 0 and len(keep) >= start:
            out[:start] = keep[:start]
            prev = None if np.isnan(out[start - 1]) else float(out[start - 1])
            _ema_path(closes_arr, 2.0 / (s + 1.0), start, prev, out)
        else:
            _ema_path(closes_arr, 2.0 / (s + 1.0), 0, None, out)
        new_emas.append(out)
    state.update((
        both["day"].astype(int).tolist(),
        [None if np.isnan(c) else float(c) for c in closes_arr],
        both["loaded"].astype("int64").tolist(),
        [[None if np.isnan(v) else float(v) for v in e] for e in new_emas],
    ))
    lagged = [np.concatenate([[np.nan], e[:-1]]) for e in new_emas]
    rows = slice(start, len(both))
    yield pd.DataFrame({
        "mack": mack,
        "date": pd.to_datetime(both["day"].iloc[rows], unit="D").dt.date,
        "ema_12": lagged[0][rows],
        "ema_26": lagged[1][rows],
    })


def ema_stream_state(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int = 1
) -> StreamingQuery:
    """Per-ticker lagged EMA 12 / 26 kept current as bar loads stream in.

    The state of a ticker holds its clean (latest-load) closes and the EMA
    after each row; a batch recomputes only from the earliest date it
    changed, and emits the rows from there on.
    """
    raw = _source(spark, source, BARS, max_files).select(
        "mack",
        F.unix_date("date").alias("day"),
        nan_to_null("close").alias("close"),
        F.unix_micros("loaded_at").alias("loaded"),
    )
    out = raw.groupBy("mack").applyInPandasWithState(
        _ema_update, EMA_OUT_SCHEMA, EMA_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, _changes(target), batch_id)

    return (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_emas(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["mack", "date"]).select("mack", "date", "ema_12", "ema_26")


# ---------------------------------------------------------------------------
# Trading alerts with per-ticker state.
# ---------------------------------------------------------------------------

ALERT_STATE_SCHEMA = "days array<int>, closes array<double>, loaded array<bigint>"
ALERT_OUT_SCHEMA = "mack string, date date, close double, alerts array<string>"
BAND_ROWS, SHORT_ROWS, LONG_ROWS = 20, 20, 50
#: Values nearer to each other than this count as equal.
LEAST_GAP = 1e-6


def _alerts(closes: np.ndarray, start: int, stop: int) -> list[list[str]]:
    """Alerts of the rows from ``start`` to ``stop``; averages and bands of a row come from the rows before it."""
    def before(i: int, rows: int) -> np.ndarray:
        return closes[i - rows:i] if i >= rows else np.full(rows, np.nan)

    gap = [float(before(i, SHORT_ROWS).mean() - before(i, LONG_ROWS).mean()) for i in range(start - 1, stop)]
    found = []
    for i, was, now in zip(range(start, stop), gap, gap[1:], strict=False):
        band = before(i, BAND_ROWS)
        off, width = closes[i] - band.mean(), 2 * band.std(ddof=1)
        known = not np.isnan(was)
        tests = {"band_up": off > width + LEAST_GAP, "band_down": off < -width - LEAST_GAP,
                 "cross_up": known and now > LEAST_GAP >= was, "cross_down": known and now < -LEAST_GAP <= was}
        found.append([name for name, met in tests.items() if met])
    return found


def _alert_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, closes, loaded = state.get if state.exists else ([], [], [])
    old = pd.DataFrame({"day": np.array(days, "int64"), "close": np.array(closes, float), "loaded": np.array(loaded, "int64")})
    both = _merged(old, batches)
    changed = np.flatnonzero(both["_o"] == 0)
    if not len(changed):
        return
    closes = both["close"].to_numpy(float)
    state.update((both["day"].tolist(), [None if np.isnan(c) else float(c) for c in closes], both["loaded"].tolist()))
    # a row counts in the averages of the next LONG_ROWS rows, and a crossing looks one row further back
    start, stop = int(changed[0]), min(int(changed[-1]) + LONG_ROWS + 2, len(both))
    yield pd.DataFrame({"mack": key[0], "date": pd.to_datetime(both["day"].iloc[start:stop], unit="D").dt.date, "close": closes[start:stop], "alerts": _alerts(closes, start, stop)})


def indicator_alerts_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Alerts while bars stream in: closes outside the Bollinger bands, and crossings of the 20- and 50-row averages.

    A late or corrected bar changes the alerts of up to 51 later rows too. Each batch writes the full list of alerts of every row that it
    may have changed, an empty one where none is left, so a wrong alert is withdrawn.
    """
    raw = _source(spark, source, BARS, max_files).select("mack", F.unix_date("date").alias("day"), nan_to_null("close").alias("close"), F.unix_micros("loaded_at").alias("loaded"))
    alerts = raw.groupBy("mack").applyInPandasWithState(_alert_update, ALERT_OUT_SCHEMA, ALERT_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    write = lambda batch, batch_id: _write_batch(batch, _changes(target), batch_id)
    return alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand, one row each."""
    return read_latest(spark, target, ["mack", "date"]).select("mack", "date", F.explode("alerts").alias("alert"), "close")


def static_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headline_logits")
