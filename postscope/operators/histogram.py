"""Equal-width histograms and a Gaussian kernel density, as tables.

Values are first reduced to (distinct value, count) with a partial and
final aggregation; the bin edges and the density's statistics are
scalar subqueries over that small table, so the corpus is scanned once
and nothing but a few numbers is shared between tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, value_col: str, weight_col: str | None = None) -> DataFrame:
    """(x, c): each distinct non-null value and its number of occurrences
    (or its summed weight)."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.col(value_col).cast("double").alias("x"))
        .agg(F.sum(w).cast("bigint").alias("c"))
    )


def histogram_from_counts(counts: DataFrame, bins: int) -> DataFrame:
    """Histogram of a (x, c) table in ``bins`` equal-width bins from the
    minimum to the maximum; the maximum goes to the last bin, and a
    constant column is widened by 0.5 on each side.  Every bin has a row;
    no rows when the table is empty."""
    spark = counts.sparkSession
    # Reading the edges through the counts keeps them on the small table:
    # a plain min/max of the grouping key would be rewritten to a second
    # pass over the raw values.
    present = F.col("c") > 0
    edges = counts.agg(F.min(F.when(present, F.col("x"))).alias("lo0"), F.max(F.when(present, F.col("x"))).alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = edges.select("lo").scalar()
    hi = edges.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = counts.select(
        F.least(F.lit(bins - 1), F.floor((F.col("x") - lo) / width)).cast("int").alias("bin"), "c"
    ).groupBy("bin").agg(F.sum("c").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(lo.isNotNull())
    return (
        grid.join(binned, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lo"),
            (lo + (F.col("bin") + 1) * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def histogram(df: DataFrame, value_col: str, bins: int, weight_col: str | None = None) -> DataFrame:
    """Equal-width histogram of a numeric column: bin, lo, hi, n."""
    return histogram_from_counts(value_counts(df, value_col, weight_col), bins)


def kernel_density(df: DataFrame, value_col: str, points: int = 200, bins: int = 50, weight_col: str | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from the
    minimum to the maximum, with Scott's bandwidth (sample standard
    deviation times n^(-1/5)); ``scaled`` is the density times n times the
    width of one of ``bins`` histogram bins.  No rows when there are fewer
    than two values or all are equal.

    Everything is computed from the distinct values and their counts.  Each
    distinct value contributes to every point through a generated array,
    and the per-point sums are partial aggregates, so the work is
    (distinct values x points) with no join."""
    counts = value_counts(df, value_col, weight_col)
    value = F.when(F.col("c") > 0, F.col("x"))  # see histogram_from_counts
    mean = counts.agg((F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("mean")).scalar()
    stats = counts.agg(
        F.sum("c").alias("n"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.sum(F.col("c") * F.pow(F.col("x") - mean, 2)).alias("squares"),
    ).select(
        "n", "lo", "hi",
        (F.sqrt(F.try_divide("squares", F.col("n") - 1)) * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )
    n = stats.select("n").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = stats.select("h").scalar()
    step = (hi - lo) / F.lit(float(points - 1))
    usable = (n >= 2) & (hi > lo) & (h > 0)
    contrib = counts.where(usable).select(
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "p0"), "x", "c"
    ).select(
        F.col("point").cast("int").alias("point"),
        (F.col("c") * F.exp(-F.pow(lo + F.col("point") * step - F.col("x"), 2) / (2 * h * h))).alias("k"),
    )
    summed = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    density = F.col("k") / norm
    return summed.select(
        "point",
        (lo + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled"),
    )


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

def histogram_sql(values_sql: str, bins: int) -> str:
    """Equal-width histogram of a one-column query ``values_sql`` (column x)."""
    return f"""
WITH v AS (SELECT x::DOUBLE AS x FROM ({values_sql}) WHERE x IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least({bins - 1}, floor((x - lo) / ((hi - lo) / {float(bins)})))::INT AS bin, count(*) AS n
      FROM v, e GROUP BY 1)
SELECT g.bin::INT AS bin, e.lo + g.bin * ((e.hi - e.lo) / {float(bins)}) AS lo,
       e.lo + (g.bin + 1) * ((e.hi - e.lo) / {float(bins)}) AS hi, coalesce(b.n, 0)::BIGINT AS n
FROM e CROSS JOIN range({bins}) g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE e.lo IS NOT NULL
"""


def density_sql(values_sql: str, points: int = 200, bins: int = 50) -> str:
    """Gaussian kernel density of a one-column query ``values_sql`` (column x)."""
    return f"""
WITH v AS (SELECT x::DOUBLE AS x FROM ({values_sql}) WHERE x IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h FROM v),
c AS (SELECT x, count(*) AS c FROM v GROUP BY x),
g AS (SELECT p.point, s.lo + p.point * ((s.hi - s.lo) / {float(points - 1)}) AS gx, s.n, s.lo, s.hi, s.h
      FROM s CROSS JOIN range({points}) p(point) WHERE s.n >= 2 AND s.hi > s.lo AND s.h > 0),
d AS (SELECT g.point, g.gx, g.n, g.lo, g.hi,
             sum(c.c * exp(-pow(g.gx - c.x, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
      FROM g CROSS JOIN c GROUP BY g.point, g.gx, g.n, g.lo, g.hi, g.h)
SELECT point::INT AS point, gx AS x, density, density * n * (hi - lo) / {float(bins)} AS scaled FROM d
"""
