"""The indicators that the panel takes from arrays are those of the window operators, and every step of a larger panel gets more partitions."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
from tickpanel.operators.series import carried
from tickpanel.plans import indicators


def _bars(spark):
    """Made-up prices: a walk with gaps, a flat series, one that falls to zero, one too short for any frame, and one without a ticker."""
    rng = np.random.default_rng(3)
    walk = [None if rng.random() < 0.03 else float(v) for v in 50 + rng.normal(size=400).cumsum()]
    series = {"WLK": walk, "FLT": [0.1] * 70, "NIL": [5.0, 4.0, 0.0, 0.0] + [float(v) for v in range(1, 60)], "TWO": [1.0, 2.0], None: [3.0] * 20 + [4.0, 5.0] * 20}
    rows = [(mack, dt.date(2020, 1, 1) + dt.timedelta(days=i), v, None if i % 37 == 5 else float(i % 11)) for mack, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "mack string, date date, close double, volume double").repartition(4)


def test_carried_counts_rows():
    x = np.array([np.nan, 1, np.nan, np.nan, np.nan, 2, np.nan])
    np.testing.assert_array_equal(carried(x, 2), [np.nan, 1, 1, 1, np.nan, 2, 2])
