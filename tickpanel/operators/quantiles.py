"""Exact and approximate quantiles, per group, without gathering a whole column into one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.operators.indexing import with_row_index
from tickpanel.session import ensure_checkpoint_dir


def exact_quantiles(df: DataFrame, value: str, qs: list[float], keys: list[str] | None = None) -> DataFrame:
    """Rows (keys..., q, value, n): linear-interpolation quantiles of non-null ``value`` per group.

    The quantile q of n values lies at place q * (n - 1) of their order, as in numpy and pandas. All groups are
    sorted in one distributed sort, in which tied values may be split between tasks; the rows at the wanted places are then
    picked by their index. Groups of any size take this path, and no values give no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(keys or [])
    data = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    ranked = with_row_index(data.withColumn("_tie", F.monotonically_increasing_id()), ["_x", "_tie"], "_i", sorted_by=keys)
    sizes = ranked.groupBy(*keys).agg(F.min("_i").alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    place = F.col("_q") * (F.col("n") - 1)
    places = sizes.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("_q")).select(
        *keys, F.col("_q").alias("q"), "n", (place - F.floor(place)).alias("_part"),
        (F.col("_first") + F.floor(place)).alias("_lo"), (F.col("_first") + F.ceil(place)).alias("_hi"),
    )
    low, high = (ranked.select(F.col("_i").alias(i), F.col("_x").alias(x)) for i, x in (("_lo", "_a"), ("_hi", "_b")))
    return places.join(low, "_lo").join(high, "_hi").select(
        *keys, "q", (F.col("_a") + F.col("_part") * (F.col("_b") - F.col("_a"))).alias("value"), F.col("n").cast("bigint")
    )


def approx_quantiles(
    df: DataFrame, value: str, qs: list[float], keys: list[str] | None = None, rel_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles (values taken from the data) with rank error at most rel_error * n, and exact n."""
    keys = list(keys or [])
    acc = int(math.ceil(1.0 / rel_error))
    agg = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(value, qs, acc).alias("_v"), F.count(F.lit(1)).alias("n"))
    )
    arr = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.element_at("_v", i + 1).alias("value")) for i, q in enumerate(qs)])
    return agg.select(*keys, F.explode(arr).alias("_p"), "n").select(
        *keys, F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value"), F.col("n").cast("bigint")
    )
