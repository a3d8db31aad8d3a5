"""Scalar expressions shared by the jobs.

Spark runs with ANSI arithmetic, so a plain ``x / 0`` raises; every ratio that
can meet a zero goes through :func:`safe_div`.  NaN is converted to NULL at the
source boundary (:func:`nan_to_null`) because Spark orders NaN above every
number, which would corrupt max/min/quantiles and comparisons.
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an ANSI error)."""
    return F.try_divide(col(num), col(den))


def nan_to_null(c: str | Column) -> Column:
    """Turn floating NaN into NULL, keep everything else."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (greatest/least alone would skip it)."""
    c = col(c)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def positive(c: str | Column) -> Column:
    """1 if c > 0 else 0 (NULL stays NULL)."""
    c = col(c)
    return F.when(c.isNull(), None).when(c > 0, 1).otherwise(0).cast("int")


def three_class(c: str | Column, band: float = 1e-6) -> Column:
    """Direction in {-1, 0, 1} with a flat band: 1 above +band, -1 below -band."""
    c = col(c)
    return (
        F.when(c.isNull(), None).when(c > band, 1).when(c < -band, -1).otherwise(0).cast("int")
    )


def utc_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch; independent of the session time zone."""
    return F.unix_micros(col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def quarter_end(year: str | Column, quarter: str | Column) -> Column:
    """Last calendar day of quarter ``quarter`` (1-4) of ``year``."""
    return F.last_day(F.make_date(col(year), col(quarter) * 3, F.lit(1)))


def prep_text(title: str | Column) -> Column:
    """Headline text for scoring: NULL -> '', each newline -> one space, outer white space trimmed.

    Trimming removes blanks, tabs, carriage returns and newlines at both ends;
    case, inner spacing and Unicode form are left as given.
    """
    t = F.coalesce(col(title), F.lit(""))
    t = F.regexp_replace(t, "\n", " ")
    return F.regexp_replace(t, r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$", "")


def softmax3(a: str | Column, b: str | Column, c: str | Column) -> tuple[Column, Column, Column]:
    """Numerically stable softmax of three scores (shifted by their max)."""
    a, b, c = (col(x).cast("double") for x in (a, b, c))
    m = F.greatest(a, b, c)
    ea, eb, ec = F.exp(a - m), F.exp(b - m), F.exp(c - m)
    s = ea + eb + ec
    return ea / s, eb / s, ec / s


def argmax3_label(pos: str | Column, neu: str | Column, neg: str | Column) -> Column:
    """1 / 0 / -1 for the largest of (pos, neu, neg); ties go to the earlier one."""
    pos, neu, neg = col(pos), col(neu), col(neg)
    return (
        F.when((pos >= neu) & (pos >= neg), 1).when(neu >= neg, 0).otherwise(-1).cast("int")
    )


def normal_cdf(z: str | Column) -> Column:
    """Standard normal distribution function Phi(z), exact to double precision.

    Applied to result tables (one row per model or test), so an Arrow-batched
    pandas UDF around math.erfc is cheap and avoids a low-precision polynomial.
    """
    return _normal_cdf_udf(col(z).cast("double"))


def _normal_cdf_batch(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if v is None or v != v else 0.5 * math.erfc(-v / math.sqrt(2.0)))


_normal_cdf_udf = F.pandas_udf(_normal_cdf_batch, DoubleType())
