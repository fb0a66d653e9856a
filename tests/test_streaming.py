"""Streams give the batch answer once all rows have arrived, and a stop
and restart neither loses nor repeats a row."""

import os
from collections import Counter

import pytest
from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from postscope.operators import explore, leaderboard, prepare, training_logs
from postscope.plans import jobs
from postscope.streaming import jobs as S
from postscope.streaming import sinks


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_clean_corpus, prepare.CLEAN_TRAIN_CORPUS_SQL),
        (jobs.stream_language_label_counts, explore.LANGUAGE_LABEL_COUNTS_SQL),
        (jobs.stream_profile_counts, S.STREAM_PROFILE_COUNTS_SQL),
        (jobs.stream_training_log, training_logs.STREAM_TRAINING_LOG_SQL),
        (jobs.stream_best_models, leaderboard.BEST_MODELS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _land(df, landing, parts, wave):
    """Write the rows of each bucket in ``parts`` as one new file in the landing folder."""
    import pyarrow.parquet as pq

    for p in parts:
        table = df.where(F.col("__bucket") == p).drop("__bucket").toArrow()
        pq.write_table(table, os.path.join(landing, f"wave{wave}-part{p}.parquet"))


def _waves(spark, table_path, landing, key):
    df = spark.read.parquet(table_path).withColumn("__bucket", F.abs(F.xxhash64(key)) % 6)
    return df


def test_clean_stream_resumes_without_loss_or_repeats(spark, sf_mid, scratch):
    posts_path = os.path.join(sf_mid, "posts.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _waves(spark, posts_path, landing, "row_id")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0, 1, 2], 1)
    first = S.stream_clean_corpus(spark, landing, out, ckpt, max_files=1).count()
    _land(df, landing, [3, 4, 5], 2)
    final = S.stream_clean_corpus(spark, landing, out, ckpt, max_files=2)
    posts = spark.read.parquet(posts_path)
    want = prepare.clean_corpus(posts).select("row_id", "text", "label", "language")
    assert 0 < first < posts.count()
    assert rows_of_spark(final) == rows_of_spark(want)
    en = S.read_clean_corpus(spark, out, "en")
    assert rows_of_spark(en) == rows_of_spark(want.where(F.col("language") == "en"))


def test_counting_stream_survives_restart(spark, sf_mid, scratch):
    posts_path = os.path.join(sf_mid, "posts.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _waves(spark, posts_path, landing, "row_id")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0, 1], 1)
    S.stream_language_label_counts(spark, landing, out, ckpt, max_files=1)
    S.stream_language_label_counts(spark, landing, out, ckpt)  # restart with nothing new
    _land(df, landing, [2, 3, 4, 5], 2)
    final = S.stream_language_label_counts(spark, landing, out, ckpt, max_files=3)
    want = explore.language_label_counts(spark.read.parquet(posts_path))
    assert rows_of_spark(final) == rows_of_spark(want)


def test_training_log_stream_accepts_late_rows(spark, sf_mid, scratch):
    events_path = os.path.join(sf_mid, "train_events.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Later wall times arrive first: the newest half of the rows lands before the oldest.
    df = spark.read.parquet(events_path)
    cut = df.agg(F.percentile_approx("wall_time", 0.5)).first()[0]
    df = df.withColumn("__bucket", F.when(F.col("wall_time") >= F.lit(cut), 0).otherwise(1))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0], 1)
    S.stream_training_log(spark, landing, out, ckpt)
    _land(df, landing, [1], 2)
    final = S.stream_training_log(spark, landing, out, ckpt)
    want = training_logs.latest_eval_accuracy(spark.read.parquet(events_path))
    assert rows_of_spark(final) == rows_of_spark(want)


def test_best_models_stream_across_restarts(spark, sf_mid, scratch):
    report_path = os.path.join(sf_mid, "eval_history.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = spark.read.parquet(report_path).withColumn("__bucket", F.abs(F.xxhash64("model_name", "accuracy")) % 6)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0, 1, 2], 1)
    S.stream_best_models(spark, landing, out, ckpt, k=12, max_files=1)
    _land(df, landing, [3, 4, 5], 2)
    final = S.stream_best_models(spark, landing, out, ckpt, k=12, max_files=1)
    want = leaderboard.best_models(spark.read.parquet(report_path), 12)
    assert rows_of_spark(final) == rows_of_spark(want)


def test_profile_stream_survives_restart(spark, sf_mid, scratch):
    posts_path = os.path.join(sf_mid, "posts.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _waves(spark, posts_path, landing, "row_id")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0, 1, 2], 1)
    S.stream_profile_counts(spark, landing, out, ckpt, max_files=2)
    _land(df, landing, [3, 4, 5], 2)
    final = S.stream_profile_counts(spark, landing, out, ckpt, max_files=1)
    once = S.stream_profile_counts(spark, posts_path, os.path.join(scratch, "o2"), os.path.join(scratch, "c2"))
    assert rows_of_spark(final) == rows_of_spark(once)


def test_snapshots_bound_what_readers_go_through(spark, scratch):
    schema, write = "key string, n bigint", sinks.append_updates(scratch, ["key"], compact_every=4)
    assert sinks.latest_per_key(spark, scratch, ["key"], schema).isEmpty()
    want = {}
    for batch in range(14):
        rows = {f"k{batch % 5}": batch, "all": batch, None: -batch}
        want |= rows
        if batch == 8:  # the snapshot is complete, but the job stops before the batch's own rows are written
            sinks_updates, sinks._updates = sinks._updates, lambda *_: (_ for _ in ()).throw(OSError("made up for the test"))
            with pytest.raises(OSError, match="made up"):
                write(spark.createDataFrame(list(rows.items()), schema), batch)
            sinks._updates = sinks_updates
        for _ in range(2 if batch in (4, 8, 10) else 1):  # some batches are run again after a failure
            write(spark.createDataFrame(list(rows.items()), schema).coalesce(1), batch)
        found = sinks.latest_per_key(spark, scratch, ["key"], schema)
        assert {r.key: r.n for r in found.collect()} == want and found.count() == len(want)
        assert len(found.inputFiles()) <= 12


def test_frequent_tokens_across_restarts(spark, sf_mid, scratch):
    posts_path = os.path.join(sf_mid, "posts.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _waves(spark, posts_path, landing, "row_id")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    tracked, share = 2_000, 0.004  # fewer than the distinct tokens, so that counts are approximate
    _land(df, landing, [0, 1, 2], 1)
    S.stream_frequent_tokens(spark, landing, out, ckpt, share, tracked, max_files=1)
    _land(df, landing, [3, 4, 5], 2)
    found = {r.token: r for r in S.stream_frequent_tokens(spark, landing, out, ckpt, share, tracked, max_files=2).collect()}
    exact = Counter({r.token: r.n for r in jobs.token_frequencies(spark, sf_mid).select("token", "n").collect()})
    total = exact.total()
    assert len(exact) > tracked and {r.n_tokens for r in found.values()} == {total}
    assert {t for t, n in exact.items() if n >= share * total} <= set(found)
    assert all(abs(r.n_est - exact[t]) <= 4 / tracked * total for t, r in found.items())


def test_scores_of_a_stream_equal_batch_scores(spark, sf_mid, scratch):
    from postscope.functions.markers import is_present
    from postscope.operators.models import score
    from postscope.plans.training import multilingual_model

    model = multilingual_model(spark, sf_mid, scratch)
    source = os.path.join(sf_mid, "dev_posts.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _waves(spark, source, landing, "row_id")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(df, landing, [0, 1, 2], 1)
    S.stream_score_posts(spark, landing, out, ckpt, model, max_files=2)
    _land(df, landing, [3, 4, 5], 2)
    found = S.stream_score_posts(spark, landing, out, ckpt, model, max_files=1)
    want = score(model, spark.read.parquet(source).where(is_present("text")), keep=("row_id",))
    assert rows_of_spark(found) == rows_of_spark(want)
