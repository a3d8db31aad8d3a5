"""Evaluation metrics as aggregations over a predictions table, grouped by any keys.

Regression and thresholded classification metrics are single partially
aggregated passes.  Ranking metrics (ROC AUC, ROC / PR points, average
precision) need, for every distinct score, the counts of positives and
negatives below it.  :func:`score_ladder` computes those prefix counts
without sorting a whole group in one task: distinct scores are collapsed
first (map-side), then cut into value buckets at approximate quantiles of
each group; bucket totals (a table of groups x buckets) give the offsets,
and the running sums inside a bucket are a window over a bounded slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpanel.functions.exprs import safe_div

LADDER_BUCKETS = 256


def r2_expr(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; when SST is 0: 1 if SSE is 0 else 0."""
    return F.when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0)).otherwise(1.0 - sse / sst)


def regression_metrics(df: DataFrame, keys: list[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """n, r2, rmse, mae and rae per group.

    SST is n * var_pop(y) (a numerically stable central moment); RAE needs
    the group mean first, so it is a second pass joined on the group keys.
    """
    err = F.col(y) - F.col(yhat)
    base = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(F.abs(err)).alias("_sae"),
        F.avg(y).alias("_ybar"),
    )
    dev = (
        df.join(base.select(*keys, "_ybar"), keys) if keys else df.crossJoin(base.select("_ybar"))
    ).groupBy(*keys).agg(F.sum(F.abs(F.col(y) - F.col("_ybar"))).alias("_sad"))
    out = base.join(dev, keys) if keys else base.crossJoin(dev)
    return out.select(
        *keys,
        "n",
        r2_expr(F.col("_sse"), F.col("_sst")).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae",
        safe_div("_sae", "_sad").alias("rae"),
    )


def binary_counts(df: DataFrame, keys: list[str], truth: Column, pred: Column) -> DataFrame:
    """tp, fp, fn, tn and n per group for 0/1 truth and prediction."""
    t, p = truth, pred
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(F.when((t == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((t == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((t == 1) & (p == 0), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((t == 0) & (p == 0), 1).otherwise(0)).alias("tn"),
    )


def binary_scores(counts: DataFrame, one_class_zero: bool = True) -> DataFrame:
    """accuracy, precision, recall, f1 of class 1 from counts; a 0/0 ratio is 0.

    With ``one_class_zero`` precision, recall and f1 are 0 when the truth has a
    single class in the group.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(safe_div(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(safe_div(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(safe_div(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    one_class = ((tp + fn) == 0) | ((tn + fp) == 0)
    if one_class_zero:
        precision, recall, f1 = (F.when(one_class, 0.0).otherwise(m) for m in (precision, recall, f1))
    return counts.withColumns(
        {
            "accuracy": (tp + tn) / F.col("n"),
            "precision": precision,
            "recall": recall,
            "f1": f1,
        }
    )


def count_below(df: DataFrame, steps: str, n: int, value: str, out: str) -> DataFrame:
    """``out``: how many of the ``n`` ascending entries of the array ``steps`` lie below ``value``, found by halving."""
    df, width = df.withColumn(out, F.lit(0)), 1 << n.bit_length() >> 1
    while width:
        below = F.get(steps, F.col(out) + F.lit(width - 1)) < F.col(value)
        df, width = df.withColumn(out, F.col(out) + F.when(below, F.lit(width)).otherwise(F.lit(0))), width // 2
    return df


def score_ladder(
    df: DataFrame,
    keys: list[str],
    label: str,
    score: str,
    weight: str | None = None,
    buckets: int = LADDER_BUCKETS,
) -> DataFrame:
    """Per group and distinct score: pos, neg at that score, pos_below / neg_below (strictly lower scores),
    rank (1 = lowest distinct score), and the group totals P, N and D (distinct scores).

    ``label`` is 0/1, ``score`` non-null; ``weight`` optionally weights rows.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    lab = F.col(label)
    c = df.groupBy(*keys, score).agg(
        F.sum(F.when(lab == 1, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(lab == 0, w).otherwise(0.0)).alias("neg"),
    )
    probs = [i / buckets for i in range(1, buckets)]
    splits = c.groupBy(*keys).agg(F.percentile_approx(score, probs, 4 * buckets).alias("_splits"))
    c = c.join(F.broadcast(splits), keys) if keys else c.crossJoin(F.broadcast(splits))
    c = count_below(c, "_splits", len(probs), score, "_bucket").drop("_splits")
    bk = [*keys, "_bucket"]
    inner = Window.partitionBy(*bk).orderBy(score)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumns(
        {
            "_pos_in": F.coalesce(F.sum("pos").over(before), F.lit(0.0)),
            "_neg_in": F.coalesce(F.sum("neg").over(before), F.lit(0.0)),
            "_rank_in": F.row_number().over(inner),
        }
    )
    bt = c.groupBy(*bk).agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.count(F.lit(1)).alias("_bc"))
    wk = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
    prev = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    bt = bt.select(
        *bk,
        F.coalesce(F.sum("_bp").over(prev), F.lit(0.0)).alias("_pb"),
        F.coalesce(F.sum("_bn").over(prev), F.lit(0.0)).alias("_nb"),
        F.coalesce(F.sum("_bc").over(prev), F.lit(0)).alias("_cb"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
        F.sum("_bc").over(whole).alias("D"),
    )
    out = c.join(bt, bk)
    return out.select(
        *keys,
        score,
        "pos",
        "neg",
        (F.col("_pb") + F.col("_pos_in")).alias("pos_below"),
        (F.col("_nb") + F.col("_neg_in")).alias("neg_below"),
        (F.col("_cb") + F.col("_rank_in")).cast("bigint").alias("rank"),
        "P",
        "N",
        F.col("D").cast("bigint").alias("D"),
    )


def auc(df: DataFrame, keys: list[str], label: str, score: str, weight: str | None = None, out: str = "auc") -> DataFrame:
    """ROC AUC per group: P(score of a positive > score of a negative), ties 1/2; 0.5 with one class."""
    lad = score_ladder(df, keys, label, score, weight)
    agg = lad.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("_P"),
        F.first("N").alias("_N"),
    )
    value = F.when((F.col("_P") == 0) | (F.col("_N") == 0), 0.5).otherwise(F.col("_u") / (F.col("_P") * F.col("_N")))
    return agg.select(*keys, value.alias(out))


def roc_points(df: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """Point 0 (threshold NULL, 0, 0), then one point per distinct score, decreasing: predict 1 for score >= v.

    Groups whose label has one class get no rows.
    """
    lad = score_ladder(df, keys, label, score).filter((F.col("P") > 0) & (F.col("N") > 0))
    pts = lad.select(
        *keys,
        (F.col("D") - F.col("rank") + 1).alias("step"),
        F.col(score).cast("double").alias("threshold"),
        ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"),
    )
    origin = lad.select(*keys).distinct().select(
        *keys,
        F.lit(0).cast("bigint").alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def pr_points(df: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """One point per distinct score, increasing (step 0, 1, ...), then the closing point (NULL, 1, 0)."""
    lad = score_ladder(df, keys, label, score).filter(F.col("P") > 0)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    pts = lad.select(
        *keys,
        (F.col("rank") - 1).alias("step"),
        F.col(score).cast("double").alias("threshold"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.col("P")).alias("recall"),
    )
    end = lad.groupBy(*keys).agg(F.first("D").alias("D")).select(
        *keys,
        F.col("D").cast("bigint").alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(end)


def average_precision(df: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """Sum over distinct scores (decreasing) of (recall step) x precision; NULL if no positive."""
    lad = score_ladder(df, keys, label, score)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    agg = lad.groupBy(*keys).agg(
        F.sum(F.col("pos") / F.col("P") * (tp / (tp + fp))).alias("_ap"), F.first("P").alias("_P")
    )
    return agg.select(*keys, F.when(F.col("_P") > 0, F.col("_ap")).alias("average_precision"))


def confusion(df: DataFrame, keys: list[str], truth: str, pred: str, classes=(-1, 0, 1)) -> DataFrame:
    """Counts per (keys, true_class, pred_class) over the full class grid, 0 where none."""
    counts = df.groupBy(*keys, F.col(truth).alias("true_class"), F.col(pred).alias("pred_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    grid = F.array(*[F.struct(F.lit(a).alias("t"), F.lit(b).alias("p")) for a in classes for b in classes])
    cells = df.select(*keys).distinct().select(*keys, F.explode(grid).alias("_c")).select(
        *keys, F.col("_c.t").cast("int").alias("true_class"), F.col("_c.p").cast("int").alias("pred_class")
    )
    return cells.join(counts, [*keys, "true_class", "pred_class"], "left").select(
        *keys, "true_class", "pred_class", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def per_class_f1(df: DataFrame, keys: list[str], truth: str, pred: str) -> DataFrame:
    """Per (keys, class) over classes seen in truth or prediction: tp, fp, fn, support, precision, recall, f1."""
    t = df.select(*keys, F.col(truth).alias("cls")).groupBy(*keys, "cls").agg(F.count(F.lit(1)).alias("support"))
    p = df.select(*keys, F.col(pred).alias("cls")).groupBy(*keys, "cls").agg(F.count(F.lit(1)).alias("predicted"))
    tp = (
        df.filter(F.col(truth) == F.col(pred))
        .groupBy(*keys, F.col(truth).alias("cls"))
        .agg(F.count(F.lit(1)).alias("tp"))
    )
    j = t.join(p, [*keys, "cls"], "full").join(tp, [*keys, "cls"], "left").fillna(0, ["support", "predicted", "tp"])
    fp = F.col("predicted") - F.col("tp")
    fn = F.col("support") - F.col("tp")
    return j.select(
        *keys,
        "cls",
        F.col("tp").cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        F.col("support").cast("bigint").alias("support"),
        F.coalesce(safe_div(F.col("tp"), F.col("predicted")), F.lit(0.0)).alias("precision"),
        F.coalesce(safe_div(F.col("tp"), F.col("support")), F.lit(0.0)).alias("recall"),
        F.coalesce(safe_div(2 * F.col("tp"), 2 * F.col("tp") + fp + fn), F.lit(0.0)).alias("f1"),
    )
