"""Text classifiers with Spark MLlib over the whole vocabulary: fit, save, reload, score.

A model is a ``PipelineModel``: a regex tokenizer (the corpus token rule,
lower-cased), a binary bag of words over hash cells, the cells that the
labels depend on, a two-class classifier, and a decision cut.  Saving the
pipeline saves its text preprocessing with it, so a reloaded model scores
raw text exactly as the fitted one did.

Every word takes part.  Its weight is the log ratio of its share of
positive posts to its share of negative ones, or nothing if that lies within
four standard errors of zero.  So words without a clear tie to the label add no
noise, however many there are.  The driver holds a few numbers a hash cell.

Few posts are positive, so a classifier that minimises its loss rarely
predicts one.  The decision cut mends that without class weights: models
fitted without a third of the training posts score that third, and the
cut with the best F1 among those at least as accurate as always
predicting the larger class is subtracted from the final model's scores.

Posts are tokenised once, into a table of word vectors (``word_table``) that
all fits share.  Fits run side by side, each as a distributed job of its own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, RegexTokenizer, SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.functions.logits import argmax_label
from postscope.functions.patterns import TOKEN

#: Hash cells of words, parts for cross-fitting, and standard errors that a word's weight must exceed.
CELLS, FOLDS, ERRORS = 1 << 18, 3, 4.0

#: Named configurations: the classifier, and whether it reads word weights or only which words occur.
CONFIGS: dict[str, tuple[Callable, bool]] = {
    "words-logreg/l2-1e-2": (lambda **c: LogisticRegression(family="binomial", regParam=1e-2, standardization=False, maxIter=100, **c), True),
    "words-linear-svc/l2-1e-2": (lambda **c: LinearSVC(regParam=1e-2, standardization=False, maxIter=20, **c), True),
    "words-naive-bayes/bernoulli": (lambda **c: NaiveBayes(modelType="bernoulli", **c), False),
    "words-tree/depth5": (lambda **c: DecisionTreeClassifier(maxDepth=5, seed=20, **c), False),
}
DEFAULT_CONFIG = "words-logreg/l2-1e-2"
SWEEP_CONFIGS = tuple(CONFIGS)


def run_name(config: str) -> str:
    """Directory name of a configuration's saved model."""
    return config.replace("/", "-") + "_results"


def side_by_side(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """Apply ``work`` to each item in a thread of its own, so that their Spark jobs share the cluster."""
    items = list(items)
    if not items:
        return []
    with ThreadPool(len(items)) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)


def _text_stages() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="__tokens", pattern=TOKEN, gaps=False, toLowercase=True),
        HashingTF(inputCol="__tokens", outputCol="__words", numFeatures=CELLS, binary=True),
    ]


def word_table(rows: DataFrame, path: str) -> DataFrame:
    """Tokenise ``rows`` into word vectors and write them, without their texts, to ``path``.

    Equal texts get the same ``fold``.  ``is_post`` (default: true) marks the rows
    whose words and scores count for word weights and decision cuts."""
    rows = rows if "is_post" in rows.columns else rows.withColumn("is_post", F.lit(True))
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    PipelineModel(_text_stages()).transform(rows).drop("text", "__tokens").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def word_weights(counts: np.ndarray, posts: np.ndarray) -> np.ndarray:
    """The weight of each cell from the numbers of negative and positive posts
    with it (two rows) and without regard to it (two numbers)."""
    with_it, without = counts + 1.0, posts[:, None] + 2.0
    ratio = np.diff(np.log(with_it / without), axis=0)[0]
    error = np.sqrt((1 / with_it - 1 / without).sum(axis=0))
    clear = np.where(counts.any(axis=0), np.abs(ratio) / error, -1)
    # With too few posts to be sure of any word, the clearest one stays.
    return np.where(clear >= min(ERRORS, clear.max()), np.where(ratio == 0, error, ratio), 0)


def _word_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Posts with each cell, and all posts, by fold and label."""
    counts, posts = np.zeros((FOLDS, 2, CELLS)), np.zeros((FOLDS, 2))
    totals = words.where("is_post").groupBy("fold", "label").agg(F.count("*").alias("n"), Summarizer.sum(F.col("__words")).alias("total"))
    for row in totals.collect():
        counts[row.fold, int(row.label)], posts[row.fold, int(row.label)] = row.total.toArray(), row.n
    return counts, posts


def _selection(weights: np.ndarray, weighted: bool) -> list:
    """The stages that pick the cells with a weight and apply it."""
    cells = np.flatnonzero(weights)
    picked = VectorSlicer(inputCol="__words", outputCol="__picked", indices=cells.tolist())
    scale = weights[cells] if weighted else np.ones(len(cells))
    return [picked, ElementwiseProduct(inputCol="__picked", outputCol="__features", scalingVec=Vectors.dense(scale))]


def word_selection(words: DataFrame) -> list:
    """The stages that turn word vectors into the weights of the words that count."""
    counts, posts = _word_counts(words)
    return _selection(word_weights(counts.sum(axis=0), posts.sum(axis=0)), weighted=True)


def _margin(stages: list, words: DataFrame):
    """By how much the score of class 1 exceeds that of class 0."""
    raw = vector_to_array(F.col("__raw"))
    return PipelineModel(stages).transform(words).select("label", (raw[1] - raw[0]).alias("margin"))


def best_cut(scored: DataFrame) -> float:
    """The cut on ``margin`` with the best F1 of class 1, among cuts at least as accurate
    as always predicting the larger class (among all, if there is none).

    Margins are counted in steps of about 1%, so the driver gets a few thousand numbers at most."""
    step = F.round(100 * F.asinh("margin")).cast("int").alias("step")
    rows = scored.groupBy(step).agg(F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    steps, positive, n = (np.array([float(row[k]) for row in rows]) for k in range(3))
    if not positive.sum():
        return 0.0
    hits, marked = positive.cumsum(), n.cumsum()
    f1 = 2 * hits / (positive.sum() + marked)
    right = 2 * hits - marked + (n.sum() - positive.sum())
    accurate = right >= max(positive.sum(), n.sum() - positive.sum())
    best = np.where(accurate | ~accurate.any(), f1, -1).argmax()
    return math.sinh((steps[best] - 0.5) / 100)


def fit(words: DataFrame, config: str = DEFAULT_CONFIG, weight_col: str | None = None) -> PipelineModel:
    """Fit a named configuration on a table of word vectors with a ``label`` of 0 or 1.

    With ``weight_col`` the loss is weighted, which settles the decision; then no cut is sought."""
    if config not in CONFIGS:
        raise ValueError(f"unknown model configuration: {config}")
    kind, weighted = CONFIGS[config]
    words = words.withColumn("label", F.col("label").cast("double"))
    columns = {"featuresCol": "__features", "labelCol": "label", "predictionCol": "__prediction", "rawPredictionCol": "__raw"}
    classifier = kind(**columns, **({"weightCol": weight_col} if weight_col else {}))
    if hasattr(classifier, "setProbabilityCol"):
        classifier.setProbabilityCol("__probability")
    counts, posts = _word_counts(words)

    def fitted(fold: int | None) -> list:
        used = [k for k in range(FOLDS) if k != fold]
        stages = _selection(word_weights(counts[used].sum(axis=0), posts[used].sum(axis=0)), weighted)
        rows = PipelineModel(stages).transform(words.where(F.col("fold").isin(used))).drop("__words", "__picked")
        return [*stages, classifier.fit(rows)]

    # A part is left out only if both classes remain to learn from.
    folds = [k for k in range(FOLDS) if posts[k].any() and (posts.sum(axis=0) > posts[k]).all()] if not weight_col else []
    *others, final = side_by_side(words.sparkSession, fitted, [*folds, None])
    cut = 0.0
    if folds:
        unseen = [_margin(stages, words.where(F.col("is_post") & (F.col("fold") == k))) for k, stages in zip(folds, others, strict=True)]
        scored = unseen[0]
        for more in unseen[1:]:
            scored = scored.unionAll(more)
        cut = best_cut(scored)
    return PipelineModel([*_text_stages(), *final, SQLTransformer(statement=f"SELECT *, {cut!r}D AS __cut FROM __THIS__")])


def _logits(out: DataFrame, keep: Iterable[str]) -> DataFrame:
    raw = vector_to_array(F.col("__raw"))
    logits = F.array(raw[0] + F.col("__cut") / 2, raw[1] - F.col("__cut") / 2).alias("logits")
    return out.select(*keep, logits).withColumn("prediction", argmax_label("logits"))


def score(model: PipelineModel, rows: DataFrame, keep=("row_id", "label")) -> DataFrame:
    """``keep`` columns plus two logits and the predicted label (index of
    the larger logit, 0 on a tie) for the ``text`` of each row."""
    return _logits(model.transform(rows.select(*dict.fromkeys([*keep, "text"]))), keep)


def score_words(model: PipelineModel, words: DataFrame, keep=("row_id", "label")) -> DataFrame:
    """As ``score``, for a table of word vectors: nothing is tokenised again."""
    after_text = PipelineModel(model.stages[len(_text_stages()) :])
    return _logits(after_text.transform(words.select(*dict.fromkeys([*keep, "__words"]))), keep)


def save(model: PipelineModel, models_dir: str, name: str) -> str:
    """Save a model with its preprocessing under ``models_dir/name``."""
    path = os.path.join(models_dir, name)
    model.write().save(path)
    return path


def load(models_dir: str, name: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(models_dir, name))


def objective_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Training loss per iteration of the fitted classifier (empty for
    closed-form models)."""
    clf = model.stages[-2]
    history = []
    if getattr(clf, "hasSummary", False):
        summary = clf.summary() if callable(clf.summary) else clf.summary
        history = list(getattr(summary, "objectiveHistory", []))
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, train_loss double")
