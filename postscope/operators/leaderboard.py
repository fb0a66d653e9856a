"""Model leaderboards and comparisons over the evaluation report.

Top-k lists are per-task top-k followed by a merge of k rows per task
(TakeOrderedAndProject); comparisons are one grouped aggregate.  The
bootstrap interval resamples with Poisson weights computed from a hash of
(run, replicate), so every replicate is a deterministic weighted sum
computed in the same grouped aggregate — no row is copied or collected.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_models(report: DataFrame, k: int = 12, metric: str = "accuracy") -> DataFrame:
    """The k rows with the highest ``metric``; ties by model_name descending."""
    order = [F.desc(metric), F.desc("model_name")]
    top = report.select("model_name", metric).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "model_name", metric)


def worst_models(report: DataFrame, k: int = 12, metric: str = "accuracy") -> DataFrame:
    """The k rows with the lowest ``metric``; ties by model_name ascending."""
    order = [F.asc(metric), F.asc("model_name")]
    top = report.select("model_name", metric).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "model_name", metric)


def model_leaderboard(report: DataFrame, k: int = 12, metric: str = "accuracy") -> DataFrame:
    """Best and worst k rows in one result, tagged by ``board``."""
    best = best_models(report, k, metric).select(F.lit("best").alias("board"), "*")
    worst = worst_models(report, k, metric).select(F.lit("worst").alias("board"), "*")
    return best.unionByName(worst)


def compare_models(report: DataFrame, metric: str = "label_1_f1") -> DataFrame:
    """Per model: number of runs, mean of ``metric`` and runs with generation."""
    return report.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(metric).alias(f"mean_{metric}"),
        F.count_if(F.col("use_generation") == 1).alias("with_generation"),
    )


def compare_models_ci(
    report: DataFrame, metric: str = "label_1_f1", replicates: int = 1000, level: float = 0.95, seed: int = 20
) -> DataFrame:
    """Bootstrap confidence interval of each model's mean ``metric``.

    Each replicate gives every run a Poisson(1) weight (the large-sample
    form of resampling with replacement), drawn by inverting the Poisson
    CDF at a uniform number hashed from (seed, row, replicate).  A run keeps its
    weights in one vector, and vectors are summed by model, so no run is copied.
    The interval is the percentile range of the replicates' weighted means."""
    # Exact repeats of a report row are told apart by their ordinal among
    # equal rows, so that each run draws its own weights.
    copies = Window.partitionBy(*[F.col(c) for c in report.columns]).orderBy(F.lit(1))
    rows = report.select(
        "model_name",
        F.col(metric).cast("double").alias("v"),
        F.xxhash64(*[F.col(c) for c in report.columns], F.row_number().over(copies)).alias("__h"),
    )
    # Poisson(1) quantile: smallest k with CDF(k) >= u.
    cdf, p, edges = 0.0, 0.36787944117144233, []
    for kk in range(12):
        cdf += p
        edges.append(cdf)
        p = p / (kk + 1)

    def weight(replicate: Column) -> Column:
        u = (F.abs(F.xxhash64(F.lit(seed), F.col("__h"), replicate)) % F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0
        drawn = F.lit(12.0)
        for kk in reversed(range(12)):
            drawn = F.when(u <= F.lit(edges[kk]), F.lit(float(kk))).otherwise(drawn)
        return drawn

    weights = rows.where("v is not null").select("model_name", "v", F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), weight).alias("w"))
    values = F.transform("w", lambda w: w * F.col("v"))
    sums = weights.groupBy("model_name").agg(
        vector_to_array(Summarizer.sum(array_to_vector("w"))).alias("w"), vector_to_array(Summarizer.sum(array_to_vector(values))).alias("v")
    )
    # A replicate that gives every run of a model weight 0 has no mean and is skipped.
    means = sums.select("model_name", F.explode(F.zip_with("v", "w", lambda v, w: F.round(F.try_divide(v, w), 12))).alias("m"))
    alpha = (1.0 - level) / 2.0
    interval = means.groupBy("model_name").agg(
        F.percentile(F.col("m"), F.lit(alpha)).alias("ci_low"),
        F.percentile(F.col("m"), F.lit(1.0 - alpha)).alias("ci_high"),
    )
    point = report.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(metric).alias(f"mean_{metric}")
    )
    return point.join(interval, "model_name").select(
        "model_name", "runs", f"mean_{metric}", "ci_low", "ci_high", F.lit(level).alias("level")
    )


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

BEST_MODELS_SQL = """
SELECT row_number() OVER (ORDER BY accuracy DESC, model_name DESC)::INT AS rank, model_name, accuracy
FROM eval_history ORDER BY accuracy DESC, model_name DESC LIMIT 12
"""

WORST_MODELS_SQL = """
SELECT row_number() OVER (ORDER BY accuracy, model_name)::INT AS rank, model_name, accuracy
FROM eval_history ORDER BY accuracy, model_name LIMIT 12
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT 'best' AS board, * FROM ({BEST_MODELS_SQL})
UNION ALL
SELECT 'worst' AS board, * FROM ({WORST_MODELS_SQL})
"""

COMPARE_MODELS_SQL = """
SELECT model_name, count(*)::BIGINT AS runs, avg(label_1_f1) AS mean_label_1_f1,
       count_if(use_generation = 1)::BIGINT AS with_generation
FROM eval_history GROUP BY model_name
"""
