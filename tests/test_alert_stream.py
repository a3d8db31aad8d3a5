"""A corrected bar withdraws the alerts that it caused, across a restart of the stream."""

from __future__ import annotations

import datetime as dt

from tickpanel.sources.schemas import BARS
from tickpanel.streaming import jobs


def test_correction_withdraws_alerts(spark, scratch):
    def land(closes: dict[int, float], hour: int) -> None:
        rows = [{"mack": "AAA", "date": dt.date(2024, 1, 1) + dt.timedelta(day), "close": close, "loaded_at": dt.datetime(2024, 6, 1, hour)} for day, close in closes.items()]
        spark.createDataFrame([{f.name: r.get(f.name) for f in BARS} for r in rows], BARS).write.mode("append").parquet(f"{scratch}/landing")
        jobs.indicator_alerts_stream(spark, f"{scratch}/landing", f"{scratch}/target", f"{scratch}/checkpoint").awaitTermination()

    def standing() -> set:
        return {((r["date"] - dt.date(2024, 1, 1)).days, r["alert"]) for r in jobs.read_alerts(spark, f"{scratch}/target").collect()}

    prices = {day: 10.0 + day % 2 for day in range(70)}
    land(prices | {60: 50.0}, 1)  # a made-up typing error on day 60
    assert (60, "band_up") in standing() and (61, "cross_up") in standing()
    land({60: prices[60]}, 2)
    assert standing() == set()
