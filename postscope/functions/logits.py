"""Column expressions over classifier scores (arrays of logits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax_label(logits) -> Column:
    """0-based index of the largest logit; the first wins a tie.  Spark
    orders NaN above every number and treats NaN as equal to NaN, so the
    first NaN wins when one is present."""
    z = _col(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def logsumexp(logits) -> Column:
    """ln(sum(exp(z))) without overflow: shifted by the largest logit."""
    z = _col(logits)
    m = F.array_max(z)
    total = F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def cross_entropy(logits, label) -> Column:
    """Per-row cross-entropy of softmax(logits) against an integer label."""
    z = _col(logits)
    return logsumexp(z) - F.element_at(z, _col(label) + 1)
