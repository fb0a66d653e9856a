"""Classification metrics from scored rows, for many models in one pass.

Every metric derives from the four confusion counts of a group (a
checkpoint or a model).  Those are ``count_if`` sums in a single
``groupBy``, which Spark computes as partial aggregates inside each task,
so a scored table of any size shuffles four numbers per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.logits import argmax_label, cross_entropy

REPORT_COLUMNS = (
    "model_name", "accuracy", "micro_f1", "label_0_precision", "label_0_recall", "label_0_f1",
    "label_1_precision", "label_1_recall", "label_1_f1", "use_generation",
)


def with_prediction(scored: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``prediction``: the index of the largest logit, 0 on a tie."""
    return scored.withColumn("prediction", argmax_label(logits_col))


def argmax_labels(scored: DataFrame, keys=("checkpoint", "row_id", "label")) -> DataFrame:
    """Copy the key columns and add the predicted label of every row."""
    return scored.select(*keys, argmax_label("logits").alias("prediction"))


def confusion_counts(predicted: DataFrame, group_cols, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Per group: tn, fp, fn, tp for classes 0 and 1 (class 1 positive)."""
    y, p = F.col(label_col), F.col(pred_col)
    return predicted.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("correct"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 where the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_matrix(predicted: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    """Four rows per group, one per (label, prediction) cell, zeros included."""
    c = confusion_counts(predicted, [group_col])
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, n)")
    return c.select(F.col(group_col), cells).select(
        group_col, F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint")
    )


def accuracy(predicted: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    c = confusion_counts(predicted, [group_col])
    return c.select(group_col, F.col("rows").cast("bigint").alias("n"), _ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


def micro_f1(predicted: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    """2TP / (2TP + FP + FN) pooled over both classes; equals accuracy."""
    c = confusion_counts(predicted, [group_col])
    tp = F.col("correct")
    wrong = F.col("rows") - F.col("correct")
    return c.select(group_col, _ratio(2 * tp, 2 * tp + 2 * wrong).alias("micro_f1"))


def _class_metrics(c: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of both classes from the counts."""
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return c.select(
        "*",
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1"), (fn + tp).alias("s1"),
        ((tn + fp + fn) > 0).alias("has0"), ((fp + fn + tp) > 0).alias("has1"),
    )


def classification_report(predicted: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    """Per group: a row per class that occurs among labels or predictions,
    then 'macro avg' (unweighted mean over those classes) and 'weighted
    avg' (mean weighted by support); both averages have the group's row
    count as support."""
    m = _class_metrics(confusion_counts(predicted, [group_col]))
    k = F.col("has0").cast("int") + F.col("has1").cast("int")
    rows = F.col("rows")

    def macro(a: str, b: str) -> Column:
        return (F.when(F.col("has0"), F.col(a)).otherwise(0.0) + F.when(F.col("has1"), F.col(b)).otherwise(0.0)) / k

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), rows)

    def entry(name, p, r, f, support, keep) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            support.cast("bigint").alias("support"), keep.alias("keep"),
        )

    entries = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0"), F.col("has0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1"), F.col("has1")),
        entry("macro avg", macro("p0", "p1"), macro("r0", "r1"), macro("f0", "f1"), rows, k > 0),
        entry("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), rows, k > 0),
    )
    out = m.select(group_col, F.inline(entries))
    return out.where("keep").select(
        group_col, "class", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def validation_metrics(predicted: DataFrame, group_col: str = "checkpoint") -> DataFrame:
    """The metric set logged during training, for each group of scored rows."""
    return logged_metrics(confusion_counts(predicted, [group_col]), group_col)


def logged_metrics(counts: DataFrame, group_col: str) -> DataFrame:
    """The metric set logged during training, from confusion counts.  It passes
    predictions as the truth, so its precision is TP over rows labelled 1 and its recall
    TP over rows predicted 1 (the reverse of ``classification_report``);
    both are kept so logged curves stay comparable with earlier runs."""
    m = _class_metrics(counts)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    k = F.col("has0").cast("int") + F.col("has1").cast("int")
    macro = (F.when(F.col("has0"), F.col("f0")).otherwise(0.0) + F.when(F.col("has1"), F.col("f1")).otherwise(0.0)) / k
    acc = _ratio(F.col("correct"), F.col("rows"))
    return m.select(
        group_col,
        acc.alias("accuracy"),
        _ratio(tp, tp + fn).alias("precision"),
        _ratio(tp, tp + fp).alias("recall"),
        acc.alias("f1_micro"),
        F.when(k > 0, macro).otherwise(0.0).alias("f1_macro"),
    )


def class_one_metrics(counts: DataFrame, *keys: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, from confusion counts."""
    return _class_metrics(counts).select(
        *keys,
        F.col("rows").alias("n_rows"),
        F.col("s1").alias("n_positive"),
        _ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
        F.col("p1").alias("label_1_precision"), F.col("r1").alias("label_1_recall"), F.col("f1").alias("label_1_f1"),
    )


def mean_cross_entropy(scored: DataFrame, group_col: str = "checkpoint", w0: float = 1.0, w1: float = 1.0) -> DataFrame:
    """Class-weighted mean cross-entropy of the logits per group."""
    w = F.when(F.col("label") == 0, F.lit(float(w0))).when(F.col("label") == 1, F.lit(float(w1)))
    loss = cross_entropy("logits", "label")
    return scored.groupBy(group_col).agg((F.sum(w * loss) / F.sum(w)).alias("loss"))


def model_name_of(checkpoint_col: str = "checkpoint") -> Column:
    """The checkpoint's parent directory name: results/NAME/checkpoint-N -> NAME."""
    return F.element_at(F.split(F.col(checkpoint_col), "/"), -2)


def report_rows(predicted: DataFrame, group_col: str = "model_name", use_generation: int = 0) -> DataFrame:
    """One ten-column evaluation report row per group."""
    m = _class_metrics(confusion_counts(predicted, [group_col]))
    acc = _ratio(F.col("correct"), F.col("rows"))
    return m.select(
        F.col(group_col).alias("model_name"),
        acc.alias("accuracy"),
        acc.alias("micro_f1"),
        F.col("p0").alias("label_0_precision"), F.col("r0").alias("label_0_recall"), F.col("f0").alias("label_0_f1"),
        F.col("p1").alias("label_1_precision"), F.col("r1").alias("label_1_recall"), F.col("f1").alias("label_1_f1"),
        F.lit(int(use_generation)).cast("int").alias("use_generation"),
    )


def evaluation_report(predictions: DataFrame, step: str = "checkpoint-2000", use_generation: int = 0) -> DataFrame:
    """Report rows for the checkpoints whose path contains ``step``, named
    by the checkpoint's parent directory."""
    final = predictions.where(F.col("checkpoint").contains(step))
    predicted = final.select(model_name_of().alias("model_name"), "label", argmax_label("logits").alias("prediction"))
    return report_rows(predicted, "model_name", use_generation)


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

_PRED = """(SELECT *, CASE WHEN isnan(logits[1]) THEN 0 WHEN isnan(logits[2]) THEN 1
                     WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS prediction FROM predictions)"""

_COUNTS = f"""(SELECT checkpoint, count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0 AND prediction = 1) AS fp,
        count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 1 AND prediction = 1) AS tp,
        count(*) AS n, count_if(label = prediction) AS correct
 FROM {_PRED} GROUP BY checkpoint)"""

ARGMAX_LABEL_SQL = f"SELECT checkpoint, row_id, label, prediction::INT AS prediction FROM {_PRED}"

CONFUSION_MATRIX_SQL = f"""
SELECT checkpoint, l.label::INT AS label, p.prediction::INT AS prediction,
       (CASE WHEN l.label = 0 AND p.prediction = 0 THEN tn WHEN l.label = 0 THEN fp
             WHEN p.prediction = 0 THEN fn ELSE tp END)::BIGINT AS n
FROM {_COUNTS} CROSS JOIN (VALUES (0), (1)) l(label) CROSS JOIN (VALUES (0), (1)) p(prediction)
"""

ACCURACY_SQL = f"SELECT checkpoint, n::BIGINT AS n, correct::DOUBLE / n AS accuracy FROM {_COUNTS}"

MICRO_F1_SQL = f"""
SELECT checkpoint, CASE WHEN n = 0 THEN 0.0 ELSE 2.0 * correct / (2.0 * correct + 2.0 * (n - correct)) END AS micro_f1
FROM {_COUNTS}
"""

_CLASS = f"""(SELECT *,
   CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
   CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
   tn + fp AS s0, fn + tp AS s1, (tn + fp + fn) > 0 AS has0, (fp + fn + tp) > 0 AS has1
 FROM {_COUNTS})"""

_CLASS_F1 = f"""(SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
        CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
        has0::INT + has1::INT AS k FROM {_CLASS})"""

CLASSIFICATION_REPORT_SQL = f"""
SELECT checkpoint, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM {_CLASS_F1} WHERE has0
UNION ALL
SELECT checkpoint, '1', p1, r1, f1, s1::BIGINT FROM {_CLASS_F1} WHERE has1
UNION ALL
SELECT checkpoint, 'macro avg', ((CASE WHEN has0 THEN p0 ELSE 0 END) + (CASE WHEN has1 THEN p1 ELSE 0 END)) / k,
       ((CASE WHEN has0 THEN r0 ELSE 0 END) + (CASE WHEN has1 THEN r1 ELSE 0 END)) / k,
       ((CASE WHEN has0 THEN f0 ELSE 0 END) + (CASE WHEN has1 THEN f1 ELSE 0 END)) / k, n::BIGINT FROM {_CLASS_F1} WHERE k > 0
UNION ALL
SELECT checkpoint, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n::BIGINT
FROM {_CLASS_F1} WHERE k > 0
"""

VALIDATION_METRICS_SQL = f"""
SELECT checkpoint, correct::DOUBLE / n AS accuracy,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS precision,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS recall,
       correct::DOUBLE / n AS f1_micro,
       CASE WHEN k = 0 THEN 0.0 ELSE ((CASE WHEN has0 THEN f0 ELSE 0 END) + (CASE WHEN has1 THEN f1 ELSE 0 END)) / k END AS f1_macro
FROM {_CLASS_F1}
"""

CROSS_ENTROPY_SQL = """
SELECT checkpoint, sum(w * loss) / sum(w) AS loss FROM (
  SELECT checkpoint, CASE WHEN label = 0 THEN 1.0 WHEN label = 1 THEN 1.0 END AS w,
         greatest(logits[1], logits[2]) + ln(exp(logits[1] - greatest(logits[1], logits[2]))
             + exp(logits[2] - greatest(logits[1], logits[2]))) - logits[label + 1] AS loss
  FROM predictions) GROUP BY checkpoint
"""

EVALUATION_REPORT_SQL = f"""
WITH p AS (SELECT split_part(checkpoint, '/', -2) AS model_name, label, prediction FROM {_PRED}
           WHERE contains(checkpoint, 'checkpoint-2000')),
c AS (SELECT model_name, count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0 AND prediction = 1) AS fp,
             count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 1 AND prediction = 1) AS tp,
             count(*) AS n, count_if(label = prediction) AS correct FROM p GROUP BY model_name),
m AS (SELECT *, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1 FROM c)
SELECT model_name, correct::DOUBLE / n AS accuracy, correct::DOUBLE / n AS micro_f1,
       p0 AS label_0_precision, r0 AS label_0_recall, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS label_0_f1,
       p1 AS label_1_precision, r1 AS label_1_recall, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS label_1_f1,
       0::INT AS use_generation
FROM m
"""


def argmax_label_of(vector_col: str) -> Column:
    """Predicted label from an MLlib score vector (e.g. rawPrediction)."""
    from pyspark.ml.functions import vector_to_array

    return argmax_label(vector_to_array(F.col(vector_col)))
