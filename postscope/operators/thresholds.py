"""Precision and recall at every decision threshold."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_margin(logits: str = "logits") -> Column:
    """Class-1 logit minus class-0 logit; above 0 exactly where class 1 is
    predicted.  A class whose logit is NaN wins, class 0 first."""
    zero, one = F.col(logits)[0], F.col(logits)[1]
    return (
        F.when(zero == one, F.lit(0.0))
        .when(F.isnan(zero), F.lit(-math.inf))
        .when(F.isnan(one), F.lit(math.inf))
        .otherwise(one - zero)
    )


def precision_recall_curve(scored: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    """One row per group and distinct score: what predicting class 1 from that
    score upwards would find.

    The running counts need the scores in order.  They are dealt to tasks by
    range and counted within each range, then offset by the totals of the
    ranges above, so no group has to fit into one task.  The ranges are
    checkpointed, because a rerun might cut them elsewhere."""
    counts = scored.groupBy(group_col, score_margin().alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positive")
    )
    highest_first = F.col("threshold").desc()
    ranges = counts.repartitionByRange(F.col(group_col), highest_first).withColumn("range", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(group_col)
    above = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(group_col, "range").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")).select(
        group_col, "range",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("positive").over(above), F.lit(0)).alias("positive_above"),
        F.sum("positive").over(group).alias("all_positive"),
    )
    so_far = Window.partitionBy(group_col, "range").orderBy(highest_first).rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select(
        group_col, "range", "threshold", F.sum("n").over(so_far).alias("n"), F.sum("positive").over(so_far).alias("positive")
    )
    found = running.join(totals, [group_col, "range"]).select(
        group_col, "threshold", "all_positive",
        (F.col("n") + F.col("n_above")).alias("n_predicted"),
        (F.col("positive") + F.col("positive_above")).alias("n_correct"),
    )
    # 2PR / (P + R) in counts; its denominator is never 0.
    return found.select(
        group_col, "threshold", "n_predicted", "n_correct",
        (F.col("n_correct") / F.col("n_predicted")).alias("precision"),
        F.when(F.col("all_positive") > 0, F.col("n_correct") / F.col("all_positive")).otherwise(0.0).alias("recall"),
        (2 * F.col("n_correct") / (F.col("n_predicted") + F.col("all_positive"))).alias("f1"),
    )


PRECISION_RECALL_CURVE_SQL = """
WITH s AS (
  SELECT checkpoint, label, CASE WHEN logits[1] = logits[2] THEN 0 WHEN isnan(logits[1]) THEN '-inf'::DOUBLE
         WHEN isnan(logits[2]) THEN 'inf'::DOUBLE ELSE logits[2] - logits[1] END AS threshold FROM predictions),
c AS (SELECT checkpoint, threshold, count(*) AS n, count_if(label = 1) AS positive FROM s GROUP BY ALL),
r AS (SELECT checkpoint, threshold, sum(n) OVER w AS n, sum(positive) OVER w AS positive,
             sum(positive) OVER (PARTITION BY checkpoint) AS total
      FROM c WINDOW w AS (PARTITION BY checkpoint ORDER BY threshold DESC))
SELECT checkpoint, threshold, n::BIGINT AS n_predicted, positive::BIGINT AS n_correct, positive::DOUBLE / n AS precision,
       CASE WHEN total > 0 THEN positive::DOUBLE / total ELSE 0 END AS recall, 2.0::DOUBLE * positive / (n + total) AS f1
FROM r
"""
