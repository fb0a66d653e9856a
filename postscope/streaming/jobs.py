"""Streaming jobs: clean, count, profile and rank as rows arrive.

Every job reads its source folder (or file) as a file stream with a
declared schema, records progress in a checkpoint folder, and can be
stopped and restarted at any point: each input row is counted once.
Each function processes what is available, stops, and returns its
result read back from storage.
"""

from __future__ import annotations

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.functions import text as T
from postscope.functions.markers import is_present
from postscope.operators import leaderboard as L
from postscope.operators.models import score
from postscope.operators.prepare import clean_corpus
from postscope.sources.report import REPORT_SCHEMA
from postscope.sources.storage import is_single_file
from postscope.sources.versions import last_version, new_version
from postscope.streaming.sinks import append_updates, has_output, latest_per_key, run_until_caught_up

POSTS_SCHEMA = (
    "row_id bigint, id string, file_name string, origin string, type string, split string, "
    "language string, text string, label int"
)
EVENTS_SCHEMA = (
    "run_id bigint, log_dir string, event_file string, step bigint, tag string, value double, wall_time timestamp"
)


#: Files that a micro-batch reads at most.  A backlog takes several batches.
MAX_FILES = 1_000


def _stream(spark: SparkSession, source: str, schema: str, max_files: int):
    """A file stream over a folder of Parquet files, or over one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if is_single_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


# --- cleaning ---------------------------------------------------------------------


def stream_clean_corpus(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    languages=("en", "ru", "fr", "de"), max_files: int = MAX_FILES,
) -> DataFrame:
    """Clean arriving export rows into one Parquet table partitioned by
    ``corpus`` (the language when listed, else null).  The file sink
    commits each micro-batch's files atomically through its metadata log,
    so the combined corpus is the whole table and each per-language corpus
    its partition folder, both exactly once."""
    raw = _stream(spark, source, POSTS_SCHEMA, max_files)
    cleaned = clean_corpus(raw).select("row_id", "text", "label", "language")
    tagged = cleaned.withColumn("corpus", F.when(F.col("language").isin(*languages), F.col("language")))
    writer = tagged.writeStream.format("parquet").partitionBy("corpus").option("path", out_dir)
    run_until_caught_up(writer, checkpoint)
    return read_clean_corpus(spark, out_dir)


def read_clean_corpus(spark: SparkSession, out_dir: str, language: str | None = None) -> DataFrame:
    """The combined corpus written by the stream, or one language's corpus."""
    table = spark.read.schema("row_id bigint, text string, label int, language string, corpus string").parquet(out_dir)
    if language is not None:
        table = table.where(F.col("corpus") == language)
    return table.select("row_id", "text", "label", "language")


# --- running counts ---------------------------------------------------------------


def stream_language_label_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Running row counts per (language, label) in the state store."""
    raw = _stream(spark, source, POSTS_SCHEMA, max_files)
    counts = (
        raw.where(is_present("language") & F.col("label").isNotNull())
        .groupBy("language", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(append_updates(out_dir, ["language", "label"])), checkpoint)
    return latest_per_key(spark, out_dir, ["language", "label"], "language string, label int, n bigint")


PROFILE_COUNTS_SCHEMA = (
    "language string, rows bigint, valid_texts bigint, total_length bigint, max_length int, min_length int, "
    "html_texts bigint, markdown_texts bigint, latex_texts bigint, emoji_texts bigint"
)


def stream_profile_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Running per-language size, length and markup counts in the state store."""
    raw = _stream(spark, source, POSTS_SCHEMA, max_files)
    valid = is_present("text")
    length = F.when(valid, T.text_length("text"))
    profile = raw.where(is_present("language")).groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_texts"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_length"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"),
        F.count_if(valid & T.has_html("text")).alias("html_texts"),
        F.count_if(valid & T.has_markdown("text")).alias("markdown_texts"),
        F.count_if(valid & T.has_latex_loose("text")).alias("latex_texts"),
        F.count_if(valid & T.has_emoji("text")).alias("emoji_texts"),
    )
    run_until_caught_up(profile.writeStream.outputMode("update").foreachBatch(append_updates(out_dir, ["language"])), checkpoint)
    return latest_per_key(spark, out_dir, ["language"], PROFILE_COUNTS_SCHEMA)


# --- training logs ----------------------------------------------------------------


def stream_training_log(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Per run, the latest validation accuracy: the eval/accuracy row with
    the largest step, then the latest wall time, then the event file that
    sorts last.  The state is one struct per run; no row is dropped for
    lateness, and exact copies cannot change a maximum."""
    raw = _stream(spark, source, EVENTS_SCHEMA, max_files)
    best = (
        raw.where(F.col("tag") == "eval/accuracy")
        .groupBy("run_id")
        .agg(F.max(F.struct("step", "wall_time", "event_file", "value")).alias("m"))
        .select(
            "run_id",
            F.col("m.step").alias("last_eval_step"),
            F.col("m.value").alias("eval_accuracy"),
            F.col("m.wall_time").alias("logged_at"),
        )
    )
    run_until_caught_up(best.writeStream.outputMode("update").foreachBatch(append_updates(out_dir, ["run_id"])), checkpoint)
    return latest_per_key(
        spark, out_dir, ["run_id"], "run_id bigint, last_eval_step bigint, eval_accuracy double, logged_at timestamp"
    )


# --- leaderboard ------------------------------------------------------------------


def stream_best_models(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, k: int = 12, max_files: int = MAX_FILES
) -> DataFrame:
    """Keep the best-k report rows current as report rows are appended.

    The leaderboard itself is the state: each micro-batch merges its own
    top k (a per-task top-k, then a merge of k rows per task) with the k
    rows stored by the batch before it, and appends the new board under
    its batch id.  A replayed batch reads the same earlier board and so
    writes the same rows."""
    rows = _stream(spark, source, REPORT_SCHEMA, max_files)
    boards = os.path.join(out_dir, "boards")
    board_schema = "rank int, model_name string, accuracy double, batch_id bigint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        candidates = L.best_models(batch, k).select("model_name", "accuracy")
        if has_output(spark, boards):
            stored = spark.read.schema(board_schema).parquet(boards).where(F.col("batch_id") < batch_id)
            last = stored.agg(F.max("batch_id")).scalar()
            previous = stored.where(F.col("batch_id") == last).dropDuplicates(["rank"]).select("model_name", "accuracy")
            candidates = candidates.unionByName(previous)
        board = L.best_models(candidates, k)
        board.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(boards)

    run_until_caught_up(rows.writeStream.foreachBatch(merge), checkpoint)
    return read_best_models(spark, boards)


def read_best_models(spark: SparkSession, boards: str) -> DataFrame:
    """The board written by the latest batch (a replayed batch may have
    written its identical board twice)."""
    schema = "rank int, model_name string, accuracy double, batch_id bigint"
    if not has_output(spark, boards):
        return spark.createDataFrame([], "rank int, model_name string, accuracy double")
    stored = spark.read.schema(schema).parquet(boards)
    last = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == last).dropDuplicates(["rank"]).select("rank", "model_name", "accuracy")


# --- frequent tokens --------------------------------------------------------------


def stream_frequent_tokens(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    share: float = 0.001, tracked: int = 50_000, max_files: int = MAX_FILES,
) -> DataFrame:
    """Tokens that make up at least ``share`` of all token occurrences so far.

    The state is one frequent-items sketch of at most about ``tracked`` tokens and the
    number of tokens seen.  Each micro-batch is summed up by such sketches, which are
    merged with that of the batch before it and written as a new version numbered by the
    batch; a replayed batch starts from the same one.  Counts are off by at most
    4 / ``tracked`` of all occurrences, far less than ``share``, so no frequent token is missed."""
    posts = _stream(spark, source, POSTS_SCHEMA, max_files).where(is_present("text"))
    tokens = posts.select(F.explode(T.tokenize("text")).alias("token"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sketches = batch.agg(F.expr(f"approx_top_k_accumulate(token, {tracked})").alias("sketch"), F.count("token").alias("n"))
        if earlier := last_version(session, out_dir, before=batch_id):
            sketches = sketches.unionByName(session.read.parquet(earlier[1]))
        with new_version(session, out_dir, number=batch_id) as path:
            sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")).write.parquet(path)

    run_until_caught_up(tokens.writeStream.foreachBatch(merge), checkpoint)
    return read_frequent_tokens(spark, out_dir, share)


def read_frequent_tokens(spark: SparkSession, out_dir: str, share: float = 0.001) -> DataFrame:
    """``token``, ``n_est`` and ``n_tokens``, the number of all occurrences, from the last complete batch."""
    if not (found := last_version(spark, out_dir)):
        return spark.createDataFrame([], "token string, n_est bigint, n_tokens bigint")
    most = math.ceil(1 / share) + 1
    top = spark.read.parquet(found[1]).select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("top"))
    return top.where(F.col("top.count") >= share * F.col("n")).select(
        F.col("top.item").alias("token"), F.col("top.count").alias("n_est"), F.col("n").alias("n_tokens")
    )


# --- scores -----------------------------------------------------------------------


def stream_score_posts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, model: PipelineModel, max_files: int = MAX_FILES
) -> DataFrame:
    """Score every arriving post with a valid text by ``model``.  The file sink
    commits each micro-batch's scores once, so each row has exactly one."""
    posts = _stream(spark, source, POSTS_SCHEMA, max_files).where(is_present("text"))
    scored = score(model, posts, keep=("row_id",))
    run_until_caught_up(scored.writeStream.format("parquet").option("path", out_dir), checkpoint)
    return spark.read.schema("row_id bigint, logits array<double>, prediction int").parquet(out_dir)


# --- SQL cross-checks (DuckDB): the result once every row has arrived -------------

def _stream_profile_counts_sql() -> str:
    from postscope.functions import patterns as P
    from postscope.functions.markers import sql_marker_list

    m = sql_marker_list()
    valid = f"text IS NOT NULL AND text NOT IN {m}"
    return f"""
SELECT language, count(*)::BIGINT AS rows, count_if({valid})::BIGINT AS valid_texts,
       coalesce(sum(CASE WHEN {valid} THEN length(text) END), 0)::BIGINT AS total_length,
       max(CASE WHEN {valid} THEN length(text) END)::INT AS max_length,
       min(CASE WHEN {valid} THEN length(text) END)::INT AS min_length,
       count_if({valid} AND regexp_matches(text, '{P.HTML}'))::BIGINT AS html_texts,
       count_if({valid} AND regexp_matches(text, '{P.MARKDOWN}'))::BIGINT AS markdown_texts,
       count_if({valid} AND regexp_matches(text, '{P.LATEX_LOOSE}'))::BIGINT AS latex_texts,
       count_if({valid} AND regexp_matches(text, '{P.has_emoji_pattern()}'))::BIGINT AS emoji_texts
FROM posts WHERE language IS NOT NULL AND language NOT IN {m} GROUP BY language
"""


STREAM_PROFILE_COUNTS_SQL = _stream_profile_counts_sql()
