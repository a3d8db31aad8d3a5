"""Headlines that land long after newer ones are counted, and once."""

from __future__ import annotations

import datetime as dt

from tickpanel.sources.schemas import NEWS
from tickpanel.streaming import jobs


def test_late_and_repeated_headlines(spark, scratch):
    # Made-up headlines; the second file lands with items fetched more than a year before those of the first.
    def land(rows):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in NEWS.fields)
        full = [{"news_id": i, "mack": "AAA", "date": day, "title": "t", "source": "s", "fetched_at": day} for i, day in rows]
        spark.createDataFrame([tuple(r[f.name] for f in NEWS.fields) for r in full], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run():
        jobs.news_ingest_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/state-news").awaitTermination()
        jobs.sentiment_stream_daily(spark, f"{scratch}/in", logits, f"{scratch}/daily", f"{scratch}/state-daily").awaitTermination()

    logits = spark.createDataFrame([(i, 1.0, 0.0, 0.0) for i in range(5)], "news_id bigint, logit_pos float, logit_neu float, logit_neg float")
    new, old = dt.datetime(2024, 6, 1), dt.datetime(2023, 1, 1)
    land([(1, new), (2, new)])
    run()
    land([(3, old), (1, new)])
    run()
    assert sorted(r["news_id"] for r in jobs.read_ingested_news(spark, f"{scratch}/out").collect()) == [1, 2, 3]
    assert {r["day"]: r["news_count"] for r in jobs.read_daily_sentiment(spark, f"{scratch}/daily").collect()} == {new.date(): 2, old.date(): 1}
