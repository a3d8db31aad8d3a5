"""Distribution summaries of returns and fundamentals: quantiles, histogram, box plots, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.operators import windows as W
from tickpanel.operators.quantiles import approx_quantiles, exact_quantiles
from tickpanel.plans.common import CLEAN_BARS_SQL, QUARTERS_SQL, SECTOR_MAP_SQL, bars, quarters, sectors_of
from tickpanel.sources.schemas import MEASURES

REPORT_QS = [0.05, 0.25, 0.5, 0.75, 0.95]


def _fwd5(spark, data_dir):
    return bars(spark, data_dir).select("mack", "date", W.forward_return("close", 5).alias("f5"))


def _next_log(spark, data_dir):
    return bars(spark, data_dir).select("mack", "date", W.forward_return("close", 1, log=True).alias("y"))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact panel-wide 5/25/50/75/95% quantiles (linear interpolation) of the 5-row forward return."""
    return exact_quantiles(_fwd5(spark, data_dir), "f5", REPORT_QS)


def approx_return_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of the 5-row forward return (rank error <= rel_error * n), exact n."""
    return approx_quantiles(_fwd5(spark, data_dir), "f5", REPORT_QS, rel_error=rel_error)


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of the next-row log return over the whole panel; all bins listed, empty ones 0."""
    y = _next_log(spark, data_dir).filter(F.col("y").isNotNull())
    lo, hi = y.agg(F.min("y"), F.max("y")).first()
    spark_ = y.sparkSession
    if lo is None:
        return spark_.createDataFrame([], "bin int, left double, right double, count bigint")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("y") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = y.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark_.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("left"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("right"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def return_box_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: quartiles, 1.5 IQR whiskers (most extreme data inside the fences) and outliers."""
    y = _next_log(spark, data_dir).filter(F.col("y").isNotNull())
    y = y.join(sectors_of(spark, data_dir), "mack")
    q = exact_quantiles(y, "y", [0.25, 0.5, 0.75], keys=["sector"])
    stats = q.groupBy("sector").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
        F.max("n").alias("n"),
    )
    stats = stats.withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # one row per sector: a small, bounded side of the join
    j = y.join(F.broadcast(stats.select("sector", "_lo", "_hi")), "sector")
    inside = (F.col("y") >= F.col("_lo")) & (F.col("y") <= F.col("_hi"))
    w = j.groupBy("sector").agg(
        F.min(F.when(inside, F.col("y"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("y"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("outliers"),
    )
    return stats.join(w, "sector").select(
        "sector", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def fundamental_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the eight measures, upper triangle in long form.

    One aggregate pass computes all 28 (count, corr, deviation) triples; the
    single result row is unpivoted by exploding an array of structs.
    """
    q = quarters(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1 :]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n__{a}__{b}"),
            F.corr(xa, xb).alias(f"c__{a}__{b}"),
            F.stddev_samp(xa).alias(f"sa__{a}__{b}"),
            F.stddev_samp(xb).alias(f"sb__{a}__{b}"),
        ]
    wide = q.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.col(f"n__{a}__{b}").cast("bigint").alias("n"),
            F.when(
                (F.col(f"n__{a}__{b}") >= 2) & (F.col(f"sa__{a}__{b}") > 0) & (F.col(f"sb__{a}__{b}") > 0),
                F.col(f"c__{a}__{b}"),
            ).alias("corr"),
        )
        for a, b in pairs
    ]
    return wide.select(F.explode(F.array(*structs)).alias("p")).select("p.a", "p.b", "p.n", "p.corr")


def most_covered_ticker_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker with the most clean bars (ties: smallest code): close, volume, lagged SMA 20."""
    b = bars(spark, data_dir)
    top = b.groupBy("mack").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "mack").limit(1)
    chosen = b.join(F.broadcast(top.select("mack")), "mack", "left_semi")
    return chosen.select("mack", "date", "close", "volume", W.sma("close", 20, 1).alias("sma_20"))


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).
# ---------------------------------------------------------------------------

_F5 = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
f AS (SELECT mack, date, lead(close, 5) OVER (PARTITION BY mack ORDER BY date) / close - 1 AS f5 FROM clean_bars),
v AS (SELECT f5 FROM f WHERE f5 IS NOT NULL)
"""
)

RETURN_QUANTILES_SQL = (
    _F5
    + """, a AS (SELECT quantile_cont(f5, [0.05, 0.25, 0.5, 0.75, 0.95]) AS vals, count(*) AS n FROM v)
SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS q, unnest(vals) AS value, n FROM a"""
)

_Y1 = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
r AS (SELECT mack, date, ln(lead(close) OVER (PARTITION BY mack ORDER BY date) / close) AS y FROM clean_bars),
v AS (SELECT * FROM r WHERE y IS NOT NULL)
"""
)

RETURN_HISTOGRAM_SQL = (
    _Y1
    + """, s AS (SELECT min(y) AS lo, max(y) AS hi, (max(y) - min(y)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((y - s.lo) / s.w) AS INTEGER), 49) END AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.w AS "left", s.lo + (g.bin + 1) * s.w AS "right",
       coalesce(c.cnt, 0) AS count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""
)

RETURN_BOX_BY_SECTOR_SQL = (
    _Y1
    + ", "
    + SECTOR_MAP_SQL
    + """,
sv AS (SELECT m.sector, v.y FROM v JOIN sector_map m ON m.mack = v.mack),
st AS (
  SELECT sector, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
         quantile_cont(y, 0.75) AS q3 FROM sv GROUP BY sector),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM st)
SELECT f.sector, f.n, f.q1, f.median, f.q3,
  min(CASE WHEN sv.y >= f.lo AND sv.y <= f.hi THEN sv.y END) AS whisker_low,
  max(CASE WHEN sv.y >= f.lo AND sv.y <= f.hi THEN sv.y END) AS whisker_high,
  sum(CASE WHEN sv.y >= f.lo AND sv.y <= f.hi THEN 0 ELSE 1 END) AS outliers
FROM f JOIN sv ON sv.sector = f.sector
GROUP BY f.sector, f.n, f.q1, f.median, f.q3"""
)

MOST_COVERED_TICKER_SERIES_SQL = (
    "WITH "
    + CLEAN_BARS_SQL
    + """,
top AS (SELECT mack FROM clean_bars GROUP BY mack ORDER BY count(*) DESC, mack LIMIT 1)
SELECT mack, date, close, volume,
  CASE WHEN count(close) OVER f = 20 THEN avg(close) OVER f END AS sma_20
FROM clean_bars WHERE mack IN (SELECT mack FROM top)
WINDOW f AS (PARTITION BY mack ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""
)


def _correlations_sql() -> str:
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1 :]]
    parts = []
    for a, b in pairs:
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        parts.append(
            f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END AS corr "
            "FROM quarters"
        )
    return "WITH " + QUARTERS_SQL + " " + " UNION ALL ".join(parts)


FUNDAMENTAL_CORRELATIONS_SQL = _correlations_sql()
