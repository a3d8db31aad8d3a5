"""What happens where data comes in: headers, types, and panels without the rows that a job is fitted on."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickpanel.plans import distributions, ingest, splits, targets
from tickpanel.sources.schemas import BARS
from tickpanel.sources.tables import read_table


def _bars(spark, days: int, mack: str = "0057", start: dt.date = dt.date(2024, 1, 1)):
    # Made-up prices of a ticker whose code consists of digits.
    rows = [(mack, start + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.0 + i % 5, 10.0, dt.datetime(2024, 6, 1)) for i in range(days)]
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BARS.fields))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_padded_headers_are_read_like_others(spark, scratch, fmt):
    df = _bars(spark, 4)
    padded = df.toDF(*[f" {c} " if c in ("close", "mack") else c for c in df.columns]).withColumn("more", F.lit(1))
    padded.write.option("header", True).format(fmt).save(f"{scratch}/bars.{fmt}")
    got = read_table(spark, scratch, "bars", fmt)
    assert got.schema.simpleString() == BARS.simpleString()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_missing_column_raises(spark, scratch):
    _bars(spark, 2).drop("close").write.parquet(f"{scratch}/bars.parquet")
    with pytest.raises(ValueError, match="close"):
        read_table(spark, scratch, "bars")


def test_ingested_tickers_stay_text(spark, scratch):
    _bars(spark, 3).write.parquet(f"{scratch}/bars.parquet")
    got = ingest.bars_ingest(spark, scratch, f"{scratch}/out")
    assert dict(got.dtypes)["mack"] == "string" and {r["mack"] for r in got.collect()} == {"0057"} and got.count() == 3


def test_jobs_without_rows_to_fit_on(spark, scratch):
    _bars(spark, 4).write.parquet(f"{scratch}/bars.parquet")  # after the split date, and no return over five rows
    for job in (splits.robust_scaling, splits.standard_scaling):
        rows = job(spark, scratch).collect()
        assert len(rows) == 4 and all(r[f] is None for r in rows for f in splits.FEATURES)
    assert [job(spark, scratch).count() for job in (targets.quantile_target, targets.tails_target, distributions.return_quantiles)] == [0, 0, 0]
