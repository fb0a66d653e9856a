"""Jobs over a data folder of named tables.

Each job takes a SparkSession and the folder holding the tables
(``posts.parquet``, ``predictions.parquet``, ...) and returns a lazy
DataFrame; nothing is collected to the driver.  Jobs that write (cleaned
corpora, models, reports, stream outputs) put their files in a fresh run
folder below ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.operators import comparison as _comparison
from postscope.operators import explore
from postscope.operators import histogram as _hist
from postscope.operators import leaderboard as _board
from postscope.operators import metrics as _metrics
from postscope.operators import prepare as _prepare
from postscope.operators import profile as _profile
from postscope.operators import review as _review
from postscope.operators import sampling as _sampling
from postscope.operators import sketches as _sketches
from postscope.operators import thresholds as _thresholds
from postscope.operators import tokens as _tokens
from postscope.operators import training_logs as _logs
from postscope.plans import training as _training
from postscope.plans.workspace import checkpoint_root, job_folder, run_folder
from postscope.sources import corpus as _corpus
from postscope.sources import csv as _csv
from postscope.sources import report as _reports
from postscope.sources.tables import read_table, table_path
from postscope.sources.versions import new_version
from postscope.streaming import jobs as _streams

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


# --- first look at the raw export -------------------------------------------------


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.table_summary(_posts(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.head_rows(_posts(spark, data_dir), n=20)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.label_counts(_posts(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.language_counts(_posts(spark, data_dir))


def distinct_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distinct_languages(_posts(spark, data_dir))


def language_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.language_label_counts(_posts(spark, data_dir))


def language_label_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.language_label_lengths(_posts(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review.label_conflicts(_posts(spark, data_dir))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review.duplicate_posts(_posts(spark, data_dir))


def misclassified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review.misclassified_posts(read_table(spark, data_dir, "predictions"), _posts(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return _thresholds.precision_recall_curve(read_table(spark, data_dir, "predictions"))


# --- text profiling ---------------------------------------------------------------



def _generated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generated_texts")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.text_features(_posts(spark, data_dir))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.post_tokens(_posts(spark, data_dir))


def _post_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.token_counts(_tokens.post_tokens(_posts(spark, data_dir)))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.token_frequencies(_tokens.post_tokens(_posts(spark, data_dir)))


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.top_tokens(_post_token_counts(spark, data_dir), k=20)


def rare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.rare_tokens(_post_token_counts(spark, data_dir), k=20)


def top_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.top_emojis(_post_token_counts(spark, data_dir), k=20)


def format_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens.format_distribution(text_features(spark, data_dir)).select("format", "n")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.length_histogram(text_features(spark, data_dir), bins=50)


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.length_density(text_features(spark, data_dir), points=200, bins=50)


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.word_length_histogram(post_tokens(spark, data_dir), bins=30)


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hist.histogram(_posts(spark, data_dir), "label", bins=30)


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.corpus_profile(_posts(spark, data_dir))


def profile_generated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    from postscope.operators.prepare import normalize_text_column

    gen = normalize_text_column(_generated(spark, data_dir))
    return _profile.corpus_profile(gen, text_col="text", id_col="gen_id")


def profile_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.profile_by_group(_posts(spark, data_dir), "language")


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.overview_report(_posts(spark, data_dir), top_n=20)


# --- predictions, reports and training logs ---------------------------------------


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_history")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_events")


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.argmax_labels(_predictions(spark, data_dir))


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.with_prediction(_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.confusion_matrix(_predicted(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.accuracy(_predicted(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.classification_report(_predicted(spark, data_dir))


def micro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.micro_f1(_predicted(spark, data_dir))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.validation_metrics(_predicted(spark, data_dir))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.mean_cross_entropy(_predictions(spark, data_dir), w0=1.0, w1=1.0)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics.evaluation_report(_predictions(spark, data_dir))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _board.best_models(_report(spark, data_dir), k=12)


def worst_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _board.worst_models(_report(spark, data_dir), k=12)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    from postscope.sources.report import read_report

    return _board.model_leaderboard(read_report(spark, table_path(data_dir, "eval_history")), k=12)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _board.compare_models(_report(spark, data_dir))


def compare_models_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return _board.compare_models_ci(_report(spark, data_dir))


def evaluation_by_text_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comparison.evaluation_by_text_kind(_predictions(spark, data_dir), _posts(spark, data_dir))


def leakage_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return _comparison.leakage_evaluation(_predictions(spark, data_dir), _posts(spark, data_dir))


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comparison.paired_model_test(_predictions(spark, data_dir))


def ensemble_predictions(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Combine all models' scores, and append the ensemble's row to the evaluation
    report at ``report`` (default: a new one in the run's folder)."""
    work = run_folder(spark, "ensemble_predictions")
    path = os.path.join(work, "predictions")
    _comparison.ensemble_predictions(_predictions(spark, data_dir)).write.parquet(path)
    found = spark.read.parquet(path)
    rows = _metrics.report_rows(found.withColumn("model_name", F.lit("ensemble")))
    _reports.append_report(rows, report or os.path.join(work, "evaluation_report"))
    return found


def training_log_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logs.training_log_curve(_events(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logs.run_summary(_events(spark, data_dir))


# --- grouped profiles -------------------------------------------------------------


def top_tokens_by_language_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.top_tokens_by_language_label(_posts(spark, data_dir), k=20)


def format_by_language_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile.format_by_language_label(_posts(spark, data_dir))


# --- cleaning, CSV and partitioned corpora ----------------------------------------

LANGUAGES = ("en", "ru", "fr", "de")


def read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts as headed quoted CSV, then read it back with the declared schema."""
    out = os.path.join(run_folder(spark, "read_raw_posts"), "posts_csv")
    _csv.write_quoted_csv(_posts(spark, data_dir), out)
    return _csv.read_raw_csv(spark, out)


def clean_train_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "clean_train_corpus")
    return _prepare.clean_and_write(_posts(spark, data_dir), out, LANGUAGES, keep_language=True)


def clean_dev_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "clean_dev_corpus")
    return _prepare.clean_and_write(read_table(spark, data_dir, "dev_posts"), out, LANGUAGES, keep_language=False)


def split_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    with new_version(spark, job_folder(spark, "split_class_files")) as out:
        _corpus.write_by_language_polarity(_sampling.split_class_rows(_posts(spark, data_dir), LANGUAGES), out)
    back = spark.read.parquet(out)
    return back.select(
        F.col("language").cast("string"), F.col("polarity").cast("string"), "idx", "row_id", "text", "label"
    )


# --- splits and samples -----------------------------------------------------------


def _english_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sampling.english_split(_posts(spark, data_dir), "en", seed=20, share=0.2)


def _english_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    posts = _posts(spark, data_dir).where(F.col("language") == "en").select("row_id", "text", "label")
    tagged = _sampling.with_split_column(posts, seed=20, share=0.2, split_col="__split")
    return tagged.where(F.col("__split") == split).drop("__split")


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _english_split(spark, data_dir)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sampling.class_weights(_english_rows(spark, data_dir, "train"))


def augment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sampling.augment_train(_english_rows(spark, data_dir, "train"), _generated(spark, data_dir))


def class_prefix_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    ru = _posts(spark, data_dir).where(F.col("language") == "ru")
    return _sampling.class_prefix_sample(ru, quota=10)


def class_prefix_samples_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _posts(spark, data_dir).where(F.col("language").isNotNull())
    return _sampling.class_prefix_sample(rows, quota=10, group_cols=["language"])


# --- approximate summaries --------------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sketches.approx_vocabulary_size(post_tokens(spark, data_dir))


def heavy_hitter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sketches.heavy_hitter_tokens(post_tokens(spark, data_dir), support=0.001)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from postscope.functions.text import text_length

    rows = _tokens.valid_texts(_posts(spark, data_dir)).select("language", text_length("text").alias("length"))
    return _sketches.approx_length_quantiles(rows)


# --- model input, training and evaluation -----------------------------------------


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    from postscope.operators.encoding import encode_fixed_length as encode

    return encode(_tokens.valid_texts(_posts(spark, data_dir)), max_length=256)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.train_classifier(spark, data_dir)


def train_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.train_weighted_classifier(spark, data_dir)


def train_augmented_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.train_augmented_classifier(spark, data_dir)


def model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.model_sweep(spark, data_dir)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.model_roundtrip(spark, data_dir)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.batch_predict(spark, data_dir)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.evaluate_models(spark, data_dir)


def dev_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.dev_evaluation(spark, data_dir)


def generation_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.generation_experiment(spark, data_dir)


def multilingual_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.multilingual_evaluation(spark, data_dir)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.cross_validated_scores(spark, data_dir)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.training_curve(spark, data_dir)


# --- streams ----------------------------------------------------------------------


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_clean_corpus")
    return _streams.stream_clean_corpus(spark, table_path(data_dir, "posts"), out, ckpt, LANGUAGES)


def stream_language_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_language_label_counts")
    return _streams.stream_language_label_counts(spark, table_path(data_dir, "posts"), out, ckpt)


def stream_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_profile_counts")
    return _streams.stream_profile_counts(spark, table_path(data_dir, "posts"), out, ckpt)


def stream_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_training_log")
    return _streams.stream_training_log(spark, table_path(data_dir, "train_events"), out, ckpt)


def stream_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_best_models")
    return _streams.stream_best_models(spark, table_path(data_dir, "eval_history"), out, ckpt, k=12)


def stream_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream_frequent_tokens")
    return _streams.stream_frequent_tokens(spark, table_path(data_dir, "posts"), out, ckpt, share=0.001)


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the development export as it arrives, by a saved model for all languages."""
    out, ckpt = _stream_run(spark, "stream_score_posts")
    model = _training.multilingual_model(spark, data_dir, os.path.dirname(out))
    return _streams.stream_score_posts(spark, table_path(data_dir, "dev_posts"), out, ckpt, model)
