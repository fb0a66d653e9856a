"""Training, scoring and evaluation jobs over the training export.

Each job writes its models and reports to a fresh run folder below
``spark.checkpoint.dir``.  The split is a deterministic column of each
row (see ``sampling.with_split_column``), so every model of a run, and
every later evaluation, sees the same training and validation rows.
A run tokenises its posts once, into a table of word vectors that all
its fits and evaluations read.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.functions.markers import is_present
from postscope.operators import metrics as E
from postscope.operators import models as M
from postscope.operators import sampling as S
from postscope.operators.descent import descend, path_counts
from postscope.plans.workspace import run_folder
from postscope.sources import report as R
from postscope.sources.tables import read_table

LANGUAGE = "en"
SEED = 20
SHARE = 0.2
SCORES = ("row_id", "label", "logits", "prediction")


class Split:
    """The English rows of a run, split into training and validation.

    The split is a column computed row by row against one (hash, id)
    threshold, evaluated once per run, so selecting training or
    validation rows is a filter on the scan, not a join."""

    def __init__(self, spark: SparkSession, data_dir: str, work: str):
        self.spark = spark
        self.work = work
        posts = read_table(spark, data_dir, "posts").where(F.col("language") == LANGUAGE)
        self.rows = posts.select("row_id", "text", "label")
        threshold = S.fixed_split_threshold(self.rows, SEED, SHARE)
        self.tagged = S.with_split_column(self.rows, SEED, SHARE, threshold=threshold)
        self.train_all = self.tagged.where(F.col("split") == "train").drop("split")

    @cached_property
    def words(self) -> DataFrame:
        """Word vectors of every row with label 0 or 1 and a valid text, made once."""
        return self.table(S.trainable(self.tagged), "posts")

    @property
    def train(self) -> DataFrame:
        return self.words.where(F.col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.words.where(F.col("split") == "validation")

    @property
    def models_dir(self) -> str:
        return os.path.join(self.work, "models")

    @property
    def report(self) -> str:
        return os.path.join(self.work, "evaluation_report")

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        return M.word_table(rows, os.path.join(self.work, "words", name))

    def with_generated(self, data_dir: str) -> DataFrame:
        """The training rows plus every generated question.  Those are phrased unlike
        posts, so the fit learns from them, but words are weighed on posts alone."""
        augmented = S.augment_train(self.train_all, read_table(self.spark, data_dir, "generated_texts"))
        generated = S.trainable(augmented).where(F.col("source") == "generated").select("text", "label", F.lit(False).alias("is_post"))
        return self.train.unionByName(self.table(generated, "generated"), allowMissingColumns=True)


def _split(spark: SparkSession, data_dir: str, job: str) -> Split:
    return Split(spark, data_dir, run_folder(spark, job))


def _fit_save(split: Split, words: DataFrame, config: str, name: str, weight_col: str | None = None) -> PipelineModel:
    model = M.fit(words, config, weight_col)
    M.save(model, split.models_dir, name)
    M.objective_history(split.spark, model).write.parquet(os.path.join(split.work, "training_metrics", name))
    return model


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default classifier on the training rows; score validation."""
    split = _split(spark, data_dir, "train_classifier")
    model = _fit_save(split, split.train, M.DEFAULT_CONFIG, M.run_name(M.DEFAULT_CONFIG))
    return M.score_words(model, split.validation).select(*SCORES)


def weighted_rows(train_all: DataFrame, train: DataFrame) -> DataFrame:
    """Trainable rows with their class weight N / (2 x class count),
    computed over all training rows with label 0 or 1.  The weight table
    has exactly one row per class, so broadcasting it is safe."""
    weights = S.class_weights(train_all).select("label", F.col("weight").alias("__weight"))
    return train.join(F.broadcast(weights), "label")


def train_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir, "train_weighted_classifier")
    rows = weighted_rows(split.train_all, split.train)
    name = M.run_name(M.DEFAULT_CONFIG + "/class-weighted")
    model = _fit_save(split, rows, M.DEFAULT_CONFIG, name, weight_col="__weight")
    return M.score_words(model, split.validation).select(*SCORES)


def train_augmented_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training rows plus every generated question; the
    validation rows are never augmented.  The run's evaluation report
    gets a row that says generated texts were used."""
    split = _split(spark, data_dir, "train_augmented_classifier")
    name = M.run_name(M.DEFAULT_CONFIG + "/with-generation")
    model = _fit_save(split, split.with_generated(data_dir), M.DEFAULT_CONFIG, name)
    evaluate_saved(split, [name], split.report, use_generation=1)
    return M.score_words(model, split.validation).select(*SCORES)


def sweep(split: Split, configs=M.SWEEP_CONFIGS, words: DataFrame | None = None, folder: str = "") -> DataFrame:
    """Fit and save each configuration, side by side, on the same word vectors
    (default: the training rows).  A failure is recorded and the others go on."""
    words = split.train if words is None else words
    counts = split.words.groupBy("split").count().collect()
    sizes = {row["split"]: row["count"] for row in counts}

    def attempt(config: str) -> tuple:
        name, error = M.run_name(config), None
        try:
            _fit_save(split, words, config, os.path.join(folder, name))
        except Exception as exc:  # a failed configuration must not stop the sweep
            error = f"{type(exc).__name__}: {exc}"
        return config, name, "failed" if error else "ok", error, sizes.get("train", 0), sizes.get("validation", 0)

    return split.spark.createDataFrame(
        M.side_by_side(split.spark, attempt, configs),
        "config string, run_name string, status string, error string, train_rows bigint, validation_rows bigint",
    )


def _fitted(status: DataFrame) -> list[str]:
    return [row.run_name for row in status.where(F.col("status") == "ok").collect()]


def model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(_split(spark, data_dir, "model_sweep"))


def evaluate_saved(
    split: Split, names, report_path: str, use_generation: int = 0, words: DataFrame | None = None, folder: str = ""
) -> DataFrame:
    """Reload each saved model by name, score ``words`` (default: the
    validation rows), and append one report row per model to the report at
    ``report_path``.  The models are applied one after another to a single
    scan of the rows, and all of them are measured in one aggregate."""
    names = list(names)
    frame = (split.validation if words is None else words).select("label", "__words")
    if not names:
        return R.read_report(split.spark, report_path)
    for i, name in enumerate(names):
        keep = frame.columns
        scored = M.score_words(M.load(split.models_dir, os.path.join(folder, name)), frame, keep=keep)
        frame = scored.select(*keep, F.col("prediction").alias(f"__p{i}"))
    per_model = F.array(
        *[F.struct(F.lit(name).alias("model_name"), F.col(f"__p{i}").alias("prediction")) for i, name in enumerate(names)]
    )
    predicted = frame.select("label", F.explode(per_model).alias("m")).select("m.model_name", "label", "m.prediction")
    R.append_report(E.report_rows(predicted, "model_name", use_generation), report_path)
    return R.read_report(split.spark, report_path)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir, "evaluate_models")
    return evaluate_saved(split, _fitted(sweep(split)), split.report)


def generation_experiment(spark: SparkSession, data_dir: str, configs=M.SWEEP_CONFIGS) -> DataFrame:
    """Fit each configuration without and with the generated questions, score all
    on the same validation rows, and rank them by accuracy."""
    split = _split(spark, data_dir, "generation_experiment")
    trials = [(0, "posts-only", split.train), (1, "with-generation", split.with_generated(data_dir))]
    fitted = M.side_by_side(spark, lambda trial: _fitted(sweep(split, configs, trial[2], folder=trial[1])), trials)
    for (use_generation, folder, _), names in zip(trials, fitted, strict=True):
        if names:
            evaluate_saved(split, names, split.report, use_generation, folder=folder)
    if not any(fitted):
        raise RuntimeError("no configuration could be fitted")
    report = R.read_report(spark, split.report)
    order = sorted(report.collect(), key=lambda row: (row.accuracy, row.model_name, row.use_generation), reverse=True)  # two rows a configuration
    return spark.createDataFrame([(k + 1, *row) for k, row in enumerate(order)], f"rank int, {', '.join(' '.join(x) for x in report.dtypes)}")


def dev_evaluation(spark: SparkSession, data_dir: str, configs=(M.DEFAULT_CONFIG,)) -> DataFrame:
    """Fit each configuration on the training rows and report how its saved
    model does on the English rows of the development export."""
    split = _split(spark, data_dir, "dev_evaluation")
    names = _fitted(sweep(split, configs))
    dev = S.trainable(read_table(spark, data_dir, "dev_posts").where(F.col("language") == LANGUAGE)).select("row_id", "label", "text")
    return evaluate_saved(split, names, split.report, words=split.table(dev, "dev_posts"))


def multilingual_model(spark: SparkSession, data_dir: str, work: str) -> PipelineModel:
    """Fit one classifier on the labelled posts of all languages, save it, and load it back."""
    posts = S.trainable(read_table(spark, data_dir, "posts")).select("label", "text")
    model = M.fit(M.word_table(posts, os.path.join(work, "words")))
    name = M.run_name(M.DEFAULT_CONFIG + "/all-languages")
    M.save(model, os.path.join(work, "models"), name)
    return M.load(os.path.join(work, "models"), name)


def multilingual_evaluation(spark: SparkSession, data_dir: str, languages=("en", "ru", "fr", "de")) -> DataFrame:
    """How one classifier for all languages does on the development posts of each
    language in ``languages``, and on ``all`` of them, other languages included."""
    model = multilingual_model(spark, data_dir, run_folder(spark, "multilingual_evaluation"))
    dev = S.trainable(read_table(spark, data_dir, "dev_posts")).select("language", "label", "text")
    counts = E.confusion_counts(M.score(model, dev, keep=("language", "label")), ["language"])
    listed = F.when(F.col("language").isin(*languages), F.array("language", F.lit("all"))).otherwise(F.array(F.lit("all")))
    totals = counts.withColumn("language", F.explode(listed)).groupBy("language").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
    return E.class_one_metrics(totals, "language")


def cross_validated_scores(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Score every labelled English post by a model that saw no post of the same part.

    Posts with the same id share a part, ``fold``.  All models read one table of word vectors."""
    posts = S.trainable(read_table(spark, data_dir, "posts").where(F.col("language") == LANGUAGE))
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds)).cast("int")
    words = M.word_table(posts.select("row_id", "label", "text", part.alias("part")), os.path.join(run_folder(spark, "cross_validated_scores"), "words"))

    def scored(k: int) -> DataFrame:
        model = M.fit(words.where(F.col("part") != k))
        return M.score_words(model, words.where(F.col("part") == k), keep=("row_id", "part", "label"))

    parts = [row.part for row in words.select("part").distinct().orderBy("part").collect()]
    found = reduce(DataFrame.unionAll, M.side_by_side(spark, scored, parts))
    return found.select("row_id", F.col("part").alias("fold"), "label", "logits", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model under its run name, reload it, and score the
    validation rows with both.  The reloaded model is applied to the
    output of the fitted one, so each row carries both scores from one
    narrow pass, with no join."""
    split = _split(spark, data_dir, "model_roundtrip")
    name = M.run_name(M.DEFAULT_CONFIG)
    model = _fit_save(split, split.train, M.DEFAULT_CONFIG, name)
    loaded = M.load(split.models_dir, name)
    texts = S.trainable(split.tagged.where(F.col("split") == "validation"))
    saved = M.score(model, texts, keep=("row_id", "text")).select(
        "row_id", "text", F.col("logits").alias("logits_saved"), F.col("prediction").alias("prediction_saved")
    )
    both = M.score(loaded, saved, keep=("row_id", "logits_saved", "prediction_saved"))
    return both.select(
        "row_id", "logits_saved", "prediction_saved",
        F.col("logits").alias("logits_loaded"), F.col("prediction").alias("prediction_loaded"),
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every English post with a valid text, whatever its label."""
    split = _split(spark, data_dir, "batch_predict")
    model = _fit_save(split, split.train, M.DEFAULT_CONFIG, M.run_name(M.DEFAULT_CONFIG))
    return M.score(model, split.rows.where(is_present("text")), keep=("row_id",)).select("row_id", "logits", "prediction")


def training_curve(spark: SparkSession, data_dir: str, steps: int = 30, ridge: float = 1e-2) -> DataFrame:
    """Training loss and validation metrics before the first and after every step of one training run.

    A prediction is positive from a probability of a half on; no decision cut is sought."""
    split = _split(spark, data_dir, "training_curve")
    select = M.word_selection(split.train)

    def features(words: DataFrame, name: str) -> DataFrame:
        picked = PipelineModel(select).transform(words).select(F.col("label").cast("double").alias("label"), vector_to_array("__features").alias("features"))
        path = os.path.join(split.work, "features", name)
        picked.write.parquet(path)
        return spark.read.parquet(path)

    path, losses = descend(features(split.train, "train"), len(select[-1].getScalingVec()), steps, ridge)
    loss = spark.createDataFrame([(k, float(x)) for k, x in enumerate(losses)], "iteration int, train_loss double")
    curve = E.logged_metrics(path_counts(features(split.validation, "validation"), path), "iteration")
    return loss.join(curve, "iteration", "left").select(
        "iteration",
        "train_loss",
        F.col("accuracy").alias("eval_accuracy"),
        F.col("precision").alias("eval_precision"),
        F.col("recall").alias("eval_recall"),
        F.col("f1_micro").alias("eval_f1_micro"),
        F.col("f1_macro").alias("eval_f1_macro"),
    )
