"""Rows to review before cleaning or relabelling: conflicting labels, exact
repeats, and posts that the models get wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.logits import argmax_label
from postscope.operators.metrics import model_name_of


def label_conflicts(posts: DataFrame) -> DataFrame:
    """Every row of the posts whose rows hold at least two different labels.
    A null label is no label, so it conflicts with nothing."""
    labels = posts.groupBy("id").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return posts.join(labels.where("low < high").select("id"), "id", "left_semi").select(posts.columns)


def duplicate_posts(posts: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows and exact repeats per file and language.  Rows are equal if all
    columns but ``id_col`` are, nulls included.  Texts are compared by their
    SHA-256 digest, so only short keys are shuffled."""
    rest = [c for c in posts.columns if c not in (id_col, "text")]
    distinct = posts.groupBy(*rest, F.sha2("text", 256).alias("digest")).agg(F.count("*").alias("n"))
    return distinct.groupBy("file_name", "language").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats")
    )


def misclassified_posts(predictions: DataFrame, posts: DataFrame, step: str = "checkpoint-2000") -> DataFrame:
    """Posts on which at least one model fails, with the number of models
    that scored them and that failed.  Only checkpoints whose path contains
    ``step`` count; a model fails if any of its rows for the post does."""
    wrong = argmax_label("logits") != F.col("label")
    by_model = (
        predictions.where(F.col("checkpoint").contains(step))
        .groupBy("row_id", model_name_of().alias("model"))
        .agg(F.max(wrong).alias("failed"))
    )
    by_post = by_model.groupBy("row_id").agg(
        F.count("*").alias("models_scored"), F.count_if("failed").alias("models_failed")
    )
    found = by_post.where("models_failed > 0").join(posts.select("row_id", "language", "text", "label"), "row_id", "left")
    return found.select("row_id", "language", "text", "label", "models_scored", "models_failed")


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

LABEL_CONFLICTS_SQL = """
SELECT * FROM posts WHERE id IN (SELECT id FROM posts GROUP BY id HAVING count(DISTINCT label) > 1)
"""

DUPLICATE_POSTS_SQL = """
SELECT file_name, language, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS n_repeats
FROM (SELECT file_name, language, count(*) AS n FROM posts
      GROUP BY id, file_name, origin, type, split, language, text, label)
GROUP BY file_name, language
"""

MISCLASSIFIED_POSTS_SQL = """
WITH m AS (
  SELECT row_id, split_part(checkpoint, '/', -2) AS model,
         bool_or(label <> CASE WHEN isnan(logits[1]) THEN 0 WHEN isnan(logits[2]) OR logits[2] > logits[1] THEN 1 ELSE 0 END) AS failed
  FROM predictions WHERE contains(checkpoint, 'checkpoint-2000') GROUP BY ALL),
c AS (SELECT row_id, count(*) AS models_scored, count_if(failed)::BIGINT AS models_failed FROM m GROUP BY row_id)
SELECT row_id, language, text, label, models_scored, models_failed
FROM c LEFT JOIN posts USING (row_id) WHERE models_failed > 0
"""
