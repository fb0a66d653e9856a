"""What stands behind a leaderboard: how models do on kinds of posts and on
posts they may have seen in training, whether a lead over another model is
real, and what all models say together.

All of these read the scores of each model's final checkpoint.  A table of
scores has few models but any number of posts, so posts are first counted by
what the models made of them, and only the counts are compared.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postscope.functions import text as T
from postscope.functions.logits import argmax_label
from postscope.functions.markers import is_present, sql_marker_list
from postscope.operators.metrics import class_one_metrics, confusion_counts, model_name_of

FINAL_STEP = "checkpoint-2000"
#: Tokens of a text that the models read; the rest of a longer text is cut off.
MODEL_TOKENS = 256


def _final(predictions: DataFrame, step: str) -> DataFrame:
    return predictions.where(F.col("checkpoint").contains(step)).withColumn("model_name", model_name_of())


def _predicted(predictions: DataFrame, step: str) -> DataFrame:
    return _final(predictions, step).select("model_name", "row_id", "label", argmax_label("logits").alias("prediction"))


def evaluation_by_text_kind(predictions: DataFrame, posts: DataFrame, step: str = FINAL_STEP, max_tokens: int = MODEL_TOKENS) -> DataFrame:
    """Metrics per model, markup and length of the posts.

    ``is_long`` marks texts with more than ``max_tokens`` tokens.  Predictions for posts
    without a valid text are left out.  Texts are classified where they are read, so
    only two short columns of each post are shuffled."""
    kinds = posts.where(is_present("text")).select(
        "row_id", T.format_class("text").alias("format"), (F.size(T.tokenize("text")) > max_tokens).alias("is_long")
    )
    keys = ("model_name", "format", "is_long")
    return class_one_metrics(confusion_counts(_predicted(predictions, step).join(kinds, "row_id"), keys), *keys)


def seen_in_training(posts: DataFrame, held_out: DataFrame, language: str = "en") -> DataFrame:
    """``row_id`` of the held-out posts whose id or text a training post has too.

    Training posts are those in ``language`` that ``held_out`` (``row_id``) doesn't list.  Texts are
    compared by their SHA-256 digest; missing texts equal nothing.  The digests are checkpointed,
    so that texts are read once and Spark can split the join of a text that very many posts share."""
    digest = F.when(is_present("text"), F.sha2("text", 256)).alias("digest")
    listed = held_out.select("row_id").distinct().withColumn("held_out", F.lit(True))
    keys = posts.select("row_id", "id", digest, (F.col("language") == language).alias("spoken")).join(listed, "row_id", "left").checkpoint()
    held, training = keys.where("held_out"), keys.where("held_out is null and spoken")
    same = [held.join(training.select(key), key, "left_semi").select("row_id") for key in ("id", "digest")]
    return same[0].union(same[1]).distinct()


def leakage_evaluation(predictions: DataFrame, posts: DataFrame, step: str = FINAL_STEP, language: str = "en") -> DataFrame:
    """Metrics per model on posts ``seen`` in training, on ``unseen`` ones, and on ``all``."""
    seen = seen_in_training(posts, predictions, language).withColumn("part", F.lit("seen"))
    rows = _predicted(predictions, step).join(seen, "row_id", "left").fillna("unseen", ["part"])
    counts = confusion_counts(rows, ["model_name", "part"])
    both = counts.withColumn("part", F.explode(F.array("part", F.lit("all"))))
    totals = both.groupBy("model_name", "part").agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])
    return class_one_metrics(totals, "model_name", "part").drop("n_positive")


def sign_test(fewer: int, more: int) -> float:
    """Two-sided exact sign test: the chance that ``fewer + more`` fair coin tosses
    are at least as uneven as this."""
    n = fewer + more
    # Sum the binomial tail from its largest term down, as multiples of that term.
    term, total, k = 1.0, 0.0, fewer
    while term > total * 1e-17:
        total += term
        term *= k / (n - k + 1)
        k -= 1
    largest = math.lgamma(n + 1) - math.lgamma(fewer + 1) - math.lgamma(more + 1) - n * math.log(2)
    return min(1.0, 2 * total * math.exp(largest))


@F.pandas_udf(DoubleType())
def _p_value(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([sign_test(min(pair), max(pair)) for pair in zip(one.tolist(), other.tolist(), strict=True)], dtype="float64")


def paired_model_test(predictions: DataFrame, step: str = FINAL_STEP) -> DataFrame:
    """For every two models: the posts that both, one or neither got right, and
    the probability of such a difference between equally good models.

    A model is right on a post if all its rows for it are.  Posts with the same
    outcome for every model are counted together before models are paired."""
    right = F.col("label") == F.col("prediction")
    by_model = _predicted(predictions, step).groupBy("row_id", "model_name").agg(F.min(right).alias("right"))
    outcomes = by_model.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "right"))).alias("models"))
    counted = outcomes.groupBy("models").agg(F.count("*").alias("n"))
    first = counted.select("n", "models", F.explode("models").alias("a"))
    later = F.filter("models", lambda m: m["model_name"] > F.col("a.model_name"))
    pairs = first.select("n", "a", F.explode(later).alias("b"))

    def posts(a_right: bool, b_right: bool) -> Column:
        return F.sum(F.when((F.col("a.right") == a_right) & (F.col("b.right") == b_right), F.col("n")).otherwise(0))

    tested = pairs.groupBy(F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")).agg(
        F.sum("n").alias("n_posts"),
        posts(True, True).alias("both_right"),
        posts(True, False).alias("only_a_right"),
        posts(False, True).alias("only_b_right"),
        posts(False, False).alias("both_wrong"),
    )
    return tested.withColumn("p_value", _p_value("only_a_right", "only_b_right"))


def ensemble_predictions(predictions: DataFrame, step: str = FINAL_STEP) -> DataFrame:
    """One prediction per post from the mean class-1 probability of all models.

    A model's probability is the mean over its rows for the post, so a rerun gives it
    no more weight.  Rows with a NaN or infinite logit are left out.  Probabilities
    within 1e-9 of a half count as a half, which predicts class 0."""
    finite = F.forall("logits", lambda z: ~F.isnan(z) & (F.abs(z) < float("inf")))
    # An overflowing exponential is infinite, which gives the right limit, 0.
    probability = 1 / (1 + F.exp(F.col("logits")[0] - F.col("logits")[1]))
    by_model = _final(predictions, step).where(finite).groupBy("row_id", "label", "model_name").agg(F.avg(probability).alias("p"))
    together = by_model.groupBy("row_id", "label").agg(F.count("*").alias("models"), F.avg("p").alias("probability"))
    return together.withColumn("prediction", (F.col("probability") > 0.5 + 1e-9).cast("int"))


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

_FINAL = f"""(SELECT row_id, label, logits, split_part(checkpoint, '/', -2) AS model_name,
  CASE WHEN isnan(logits[1]) THEN 0 WHEN isnan(logits[2]) OR logits[2] > logits[1] THEN 1 ELSE 0 END AS prediction
 FROM predictions WHERE contains(checkpoint, '{FINAL_STEP}'))"""

_METRICS = """count(*) FILTER (label = prediction) / count(*) AS accuracy,
  coalesce(sum(label * prediction) / nullif(sum(prediction), 0), 0) AS label_1_precision,
  coalesce(sum(label * prediction) / nullif(sum(label), 0), 0) AS label_1_recall,
  coalesce(2 * sum(label * prediction) / nullif(sum(label) + sum(prediction), 0), 0) AS label_1_f1"""

LEAKAGE_EVALUATION_SQL = f"""
WITH held AS (SELECT * FROM posts WHERE row_id IN (SELECT row_id FROM predictions)),
training AS (SELECT * FROM posts WHERE language = 'en' AND row_id NOT IN (SELECT row_id FROM predictions)),
seen AS (SELECT row_id FROM held WHERE id IN (SELECT id FROM training)
         OR (text NOT IN {sql_marker_list()} AND text IN (SELECT text FROM training WHERE text IS NOT NULL))),
parts AS (SELECT *, CASE WHEN row_id IN (SELECT row_id FROM seen) THEN 'seen' ELSE 'unseen' END AS part FROM {_FINAL}
          UNION ALL SELECT *, 'all' FROM {_FINAL})
SELECT model_name, part, count(*) AS n_rows, {_METRICS} FROM parts GROUP BY model_name, part
"""

PAIRED_MODEL_TEST_SQL = f"""
WITH m AS (SELECT row_id, model_name, bool_and(label = prediction) AS ok FROM {_FINAL} GROUP BY ALL),
p AS (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_posts, count_if(a.ok AND b.ok)::BIGINT AS both_right,
             count_if(a.ok AND NOT b.ok)::BIGINT AS only_a_right, count_if(b.ok AND NOT a.ok)::BIGINT AS only_b_right,
             count_if(NOT a.ok AND NOT b.ok)::BIGINT AS both_wrong
      FROM m a JOIN m b ON a.row_id = b.row_id AND a.model_name < b.model_name GROUP BY ALL),
t AS (SELECT *, only_a_right + only_b_right AS n, least(only_a_right, only_b_right) AS k FROM p)
SELECT * EXCLUDE (n, k), least(1, 2 * list_sum([exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) - n * ln(2)) FOR i IN range(k + 1)])) AS p_value
FROM t
"""

ENSEMBLE_PREDICTIONS_SQL = f"""
WITH m AS (SELECT row_id, label, model_name, avg(1 / (1 + exp(logits[1] - logits[2]))) AS p FROM {_FINAL}
           WHERE isfinite(logits[1]) AND isfinite(logits[2]) GROUP BY ALL)
SELECT row_id, label, count(*) AS models, avg(p) AS probability, (avg(p) > 0.5 + 1e-9)::INT AS prediction FROM m GROUP BY row_id, label
"""
