"""Plan shape of the per-ticker jobs, and the newer jobs on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tickpanel.plans import resampling, signals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_signals_on_odd_tables(spark, odd_dir):
    a = signals.atr_adx(spark, odd_dir)
    assert a.count() == a.select("mack", "date").distinct().count()
    m = signals.sentiment_momentum(spark, odd_dir)
    assert m.count() == m.select("mack", "date").distinct().count()
    d = signals.decile_returns(spark, odd_dir)
    assert d.filter(F.col("decile") > 0).agg(F.max("decile")).first()[0] <= signals.DECILES


def test_smote_on_odd_tables(spark, odd_dir):
    out = resampling.smote_oversample(spark, odd_dir)
    c = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert len(c) == 2 and c[0] == c[1]
