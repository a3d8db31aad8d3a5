"""Random samples of exact size that are the same for every order and division of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is cut from first, so that no task sorts a whole group.
PARTS = 64


def sample_per_group(rows: DataFrame, group: str, ids: list[str], size: int, seed: int) -> DataFrame:
    """All rows of a group of at most ``size``, else those with the ``size`` smallest seeded hashes of their ids.

    The smallest of a group are among the smallest of its parts, so at most PARTS x ``size`` rows meet in a task. ``ids``
    identify a row; of rows with the same ids any may be drawn.
    """
    found = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *ids)).withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
    for by in ([group, "_part"], [group]):
        found = found.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy("_hash", *ids))).filter(F.col("_rank") <= size)
    return found.drop("_hash", "_part", "_rank")
