"""Dense 0-based row indexes over a sort order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_index(df: DataFrame, order: list, index: str, by: list[str] | None = None,
                   sorted_by: list[str] | None = None) -> DataFrame:
    """0-based index of each row in ``order`` within the groups ``by``, computed without a single-task window.

    The rows are range-partitioned and sorted (distributed); each row's rank
    inside its sorted partition comes from the partition id and a running
    id, and the rows of earlier partitions are added from a table of
    partition counts (one row per partition and group).  With ``sorted_by``
    these columns only lead the order, and the index runs over all rows.
    """
    by = by or []
    s = df.orderBy(*by, *(sorted_by or []), *order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    cnt = s.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    cnt = cnt.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    return s.join(cnt.select(*by, "_pid", "_off", "_m0"), [*by, "_pid"]).withColumn(
        index, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("bigint")
    ).drop("_pid", "_mid", "_off", "_m0")
