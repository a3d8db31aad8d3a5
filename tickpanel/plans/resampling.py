"""SMOTE oversampling of the training rows of the dead-zone label.

Minority training rows get synthetic companions until both classes have the
same count: each synthetic row lies on the segment from a minority row x to
one of its k nearest other minority rows z, at x + u (z - x) with 0 <= u <= 1.
The neighbours come from the exact search of
:mod:`tickpanel.operators.neighbours`, for the rows that get companions; the number of synthetic rows is spread
evenly over the minority rows in a seeded order (a distributed row index),
and the neighbour and u of each synthetic row come from seeded hashes, so
the job is repeatable and never gathers rows in one task.  Test rows are
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.operators import windows as W
from tickpanel.operators.indexing import with_row_index
from tickpanel.operators.neighbours import knn
from tickpanel.plans.common import SPLIT_DATE, bars
from tickpanel.plans.indicators import LAG_RETURN_ROWS, add_lagged_returns
from tickpanel.session import ensure_checkpoint_dir

FEATURES = [f"ret_{k}d" for k in LAG_RETURN_ROWS]
NEIGHBOURS = 5
BAND = 0.005


def deadzone_training_rows(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE,
                           band: float = BAND) -> DataFrame:
    """Training rows (date < split) with the four lagged returns and the next-day dead-zone label."""
    b = add_lagged_returns(bars(spark, data_dir))
    r1 = W.forward_return("close", 1)
    b = b.withColumn("label", F.when(r1 > band, 1).when(r1 < -band, 0))
    b = b.filter(F.col("date") < F.lit(split_date).cast("date"))
    return b.dropna(subset=[*FEATURES, "label"]).select("mack", "date", *FEATURES, "label")


def _unit(*cols) -> F.Column:
    """A seeded uniform number in [0, 1) from a hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def smote(rows: DataFrame, features: list[str], label: str = "label", k: int = NEIGHBOURS, seed: int = 42,
          key: list[str] | None = None) -> DataFrame:
    """``rows`` plus synthetic minority rows until the two classes are equal (``synthetic`` flag added).

    ``key`` columns identify a row (used for the seeded order).  Nothing is
    added when the classes are already equal or the minority has at most
    ``k`` rows.
    """
    key = key or ["mack", "date"]
    ensure_checkpoint_dir(rows.sparkSession)
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    out = rows.select(*features, F.col(label).cast("int").alias(label), F.lit(False).alias("synthetic"))
    if len(counts) != 2:
        return out
    (minor, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    need = big - m
    if need == 0 or m <= k:
        return out
    mino = rows.filter(F.col(label) == minor).select(*key, *features)
    idx = with_row_index(mino, [F.xxhash64(*key, F.lit(seed)), *key], "_i")
    base, extra = divmod(need, m)
    copies = F.lit(base) + (F.col("_i") < F.lit(extra)).cast("long")
    copied = idx.withColumn("_q", copies).filter(F.col("_q") > 0)
    nn = knn(mino, features, k, queries=copied).select("vid", "nn").withColumnRenamed("vid", "_vid")
    syn = copied.withColumn("_s", F.explode(F.sequence(F.lit(1), F.col("_q").cast("int"))))
    syn = syn.withColumn("_vid", F.xxhash64(*features)).join(nn, "_vid")
    # pick the j-th nearest row (0 <= j < k), counting each neighbour vector's copies
    j = F.floor(_unit(*key, "_s", F.lit(seed)) * F.lit(k))
    cum = F.aggregate(
        "nn", F.struct(F.lit(0).cast("long").alias("c"), F.lit(None).cast("int").alias("pick"), F.lit(0).alias("i")),
        lambda acc, e: F.struct(
            (acc["c"] + e["m"]).alias("c"),
            F.when(acc["pick"].isNull() & (acc["c"] + e["m"] > j), acc["i"]).otherwise(acc["pick"]).alias("pick"),
            (acc["i"] + 1).alias("i"),
        ),
    )
    syn = syn.withColumn("_pick", F.coalesce(cum["pick"], F.size("nn") - 1))
    syn = syn.withColumn("_z", F.element_at("nn", F.col("_pick") + 1))
    u = _unit(*key, "_s", F.lit(seed + 1))
    made = syn.select(
        *[(F.col(f) + u * (F.col("_z")[f] - F.col(f))).alias(f) for f in features],
        F.lit(minor).cast("int").alias(label), F.lit(True).alias("synthetic"),
    )
    return out.unionByName(made)


def smote_oversample(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE, seed: int = 42) -> DataFrame:
    """Dead-zone training rows balanced by SMOTE: columns ret_1d, ret_3d, ret_5d, ret_10d, label, synthetic."""
    return smote(deadzone_training_rows(spark, data_dir, split_date), FEATURES, "label", NEIGHBOURS, seed)
