"""Logistic regression in gradient steps that are all recorded, to follow a training run.

Each step is one aggregate over the rows.  The driver holds the coefficients only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _features(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The feature arrays of a batch as a matrix, with a column of ones for the intercept."""
    rows = batch["features"].flatten().to_numpy().reshape(len(batch), width - 1)
    return np.column_stack([rows, np.ones(len(batch))])


def _summed(rows: DataFrame, width: int, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``terms(features, labels)``, an array of fixed length."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(_features(batch, width), batch["label"].to_numpy()) for batch in batches if len(batch)), start=0.0)
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total), dtype=np.int32), "total": total})

    found = rows.select("label", "features").mapInArrow(add, "place int, total double")
    return np.array([row.total for row in found.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])


def descend(rows: DataFrame, width: int, steps: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Train on ``label`` (0.0 or 1.0) and ``features`` (an array of ``width`` numbers).

    Returns the coefficients before the first step and after each one, the intercept
    last, and the training loss of each: mean cross-entropy plus ``ridge`` / 2 times the
    squared coefficients but for the intercept.  Each step goes as far in every direction
    as the loss is sure to fall, so the loss never rises.
    """
    width += 1
    penalty = np.append(np.full(width - 1, ridge), 0.0)
    bound = _summed(rows, width, lambda x, y: np.append(np.abs(x).T @ np.abs(x).sum(axis=1) / 4, len(x)))
    if not len(bound):
        raise ValueError("no rows to train on")
    n, curvature = bound[-1], bound[:-1] / bound[-1] + penalty
    path, losses = [np.zeros(width)], []
    for step in range(steps + 1):
        now = path[-1]

        def terms(x: np.ndarray, y: np.ndarray, now: np.ndarray = now) -> np.ndarray:
            margin = x @ now
            loss = np.logaddexp(0, margin) - y * margin
            return np.append(x.T @ (1 / (1 + np.exp(-np.clip(margin, -700, 700))) - y), loss.sum())

        total = _summed(rows, width, terms) / n
        losses.append(total[-1] + (penalty * now**2).sum() / 2)
        if step < steps:
            # A feature that never occurs has no curvature and no gradient.
            path.append(now - np.divide(total[:-1] + penalty * now, curvature, out=np.zeros(width), where=curvature > 0))
    return np.array(path), np.array(losses)


def path_counts(rows: DataFrame, path: np.ndarray) -> DataFrame:
    """Confusion counts of every recorded model over ``rows``, read once: ``iteration``,
    ``tn``, ``fp``, ``fn``, ``tp``, ``rows`` and ``correct``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positive = _features(batch, path.shape[1]) @ path.T > 0
            real = batch["label"].to_numpy()[:, None] == 1
            cells = {"tn": ~positive & ~real, "fp": positive & ~real, "fn": ~positive & real, "tp": positive & real}
            yield pa.record_batch({"iteration": np.arange(len(path), dtype=np.int32)} | {k: v.sum(axis=0) for k, v in cells.items()})

    names = ["tn", "fp", "fn", "tp"]
    found = rows.select("label", "features").mapInArrow(count, "iteration int, tn long, fp long, fn long, tp long")
    totals = found.groupBy("iteration").agg(*[F.sum(name).alias(name) for name in names])
    return totals.withColumns({"rows": F.expr("tn + fp + fn + tp"), "correct": F.expr("tn + tp")})
