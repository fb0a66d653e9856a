"""Approximate summaries of the token stream and text lengths.

These run in one pass with bounded memory per task: HyperLogLog++ for the
vocabulary size, a per-group quantile sketch (Greenwald-Khanna, merged
across tasks) for length quantiles.  Heavy hitters use exact counts: the
partial aggregation of a token count already combines hot tokens inside
each task, so an exact answer costs no more shuffle than a sketch would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.markers import missing_to_null

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct tokens (relative standard deviation
    ``rsd``) and the exact number of token occurrences."""
    return tokens.agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("token_occurrences"),
    )


def heavy_hitter_tokens(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Every token with at least ``support`` of all occurrences, with its count."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("N")).select("N").scalar()
    return counts.where(F.col("n") >= F.lit(float(support)) * total).select(
        "token", F.col("n").cast("double").alias("n_est")
    )


def approx_length_quantiles(
    features: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000, language_col: str = "language"
) -> DataFrame:
    """Approximate length quantiles per language and overall (language
    null), with the exact number of texts of each group.  One pass: a
    rollup over the language yields both the per-language and the overall
    groups; rows whose language is missing count only in the overall one."""
    rows = features.select(missing_to_null(language_col).alias("language"), F.col("length"))
    grouped = rows.rollup("language").agg(
        F.grouping_id().alias("__g"),
        F.percentile_approx("length", list(levels), accuracy).alias("__q"),
        F.count(F.lit(1)).alias("m"),
    )
    kept = grouped.where((F.col("__g") == 1) | F.col("language").isNotNull())
    levels_arr = F.array(*[F.lit(float(q)) for q in levels])
    return kept.select(
        F.when(F.col("__g") == 1, F.lit(None)).otherwise(F.col("language")).cast("string").alias("language"),
        F.posexplode(F.col("__q")).alias("__i", "length_est"),
        "m",
    ).select(
        "language", F.element_at(levels_arr, F.col("__i") + 1).alias("q"), F.col("length_est").cast("int"), "m"
    )
