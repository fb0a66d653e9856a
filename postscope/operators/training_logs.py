"""Training-log scalars: per-step curves and per-run status.

A run that stopped and resumed logs some steps twice; the value that
counts is the one written last (latest wall time, then the event file
that sorts last).  That choice is a ``max`` over a (wall_time,
event_file, value) struct inside the same grouped aggregate that pivots
tags into columns, so each curve needs one shuffle on (run_id, step).
Exact copies of a row pick the same value and need no deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Curve column -> logged tag.
CURVE_TAGS = {
    "train_loss": "train/loss",
    "grad_norm": "train/grad_norm",
    "learning_rate": "train/learning_rate",
    "epoch": "train/epoch",
    "eval_loss": "eval/loss",
    "eval_accuracy": "eval/accuracy",
    "eval_precision": "eval/precision",
    "eval_recall": "eval/recall",
    "eval_f1_micro": "eval/f1_micro",
    "eval_f1_macro": "eval/f1_macro",
}

SUMMARY_TAGS = ("train/train_runtime", "train/train_loss")


def _latest(tag: str):
    """The value of the latest row of ``tag`` in the group, null if none."""
    pick = F.when(F.col("tag") == tag, F.struct("wall_time", "event_file", "value"))
    return F.max(pick)["value"]


def training_log_curve(events: DataFrame) -> DataFrame:
    """One row per (run_id, step) with a column per curve tag."""
    rows = events.where(~F.col("tag").isin(*SUMMARY_TAGS))
    return rows.groupBy("run_id", "step").agg(*[_latest(tag).alias(name) for name, tag in CURVE_TAGS.items()])


def run_summary(events: DataFrame) -> DataFrame:
    """One status row per run: files, restarts, last step, completion,
    final training loss and first/last wall time."""
    return events.groupBy("run_id").agg(
        F.max("log_dir").alias("log_dir"),
        F.count_distinct("event_file").alias("event_files"),
        F.max("step").alias("last_step"),
        (F.count_if(F.col("tag") == "train/train_runtime") > 0).alias("completed"),
        _latest("train/train_loss").alias("train_loss"),
        F.min("wall_time").alias("started_at"),
        F.max("wall_time").alias("ended_at"),
    ).select(
        "run_id", "log_dir", "event_files", (F.col("event_files") - 1).alias("restarts"),
        "last_step", "completed", "train_loss", "started_at", "ended_at",
    )


def latest_eval_accuracy(events: DataFrame) -> DataFrame:
    """Per run: the largest step with an eval/accuracy row and the latest
    value logged for it."""
    acc = events.where(F.col("tag") == "eval/accuracy")
    best = acc.groupBy("run_id").agg(F.max(F.struct("step", "wall_time", "event_file", "value")).alias("m"))
    return best.select(
        "run_id",
        F.col("m.step").alias("last_eval_step"),
        F.col("m.value").alias("eval_accuracy"),
        F.col("m.wall_time").alias("logged_at"),
    )


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

def _latest_sql(tag: str) -> str:
    return f"arg_max(value, (wall_time, event_file)) FILTER (WHERE tag = '{tag}')"


TRAINING_LOG_CURVE_SQL = (
    "SELECT run_id, step, "
    + ", ".join(f"{_latest_sql(tag)} AS {name}" for name, tag in CURVE_TAGS.items())
    + " FROM train_events WHERE tag NOT IN ('train/train_runtime', 'train/train_loss') GROUP BY run_id, step"
)

RUN_SUMMARY_SQL = f"""
SELECT run_id, max(log_dir) AS log_dir, count(DISTINCT event_file)::BIGINT AS event_files,
       (count(DISTINCT event_file) - 1)::BIGINT AS restarts, max(step) AS last_step,
       count_if(tag = 'train/train_runtime') > 0 AS completed, {_latest_sql('train/train_loss')} AS train_loss,
       min(wall_time) AS started_at, max(wall_time) AS ended_at
FROM train_events GROUP BY run_id
"""

STREAM_TRAINING_LOG_SQL = """
SELECT run_id, max(step) AS last_eval_step, arg_max(value, (step, wall_time, event_file)) AS eval_accuracy,
       arg_max(wall_time, (step, wall_time, event_file)) AS logged_at
FROM train_events WHERE tag = 'eval/accuracy' GROUP BY run_id
"""
