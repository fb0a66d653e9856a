"""Classifier jobs: shapes, repeatability, save/reload identity, sweep
failure handling, and metrics that agree with MLlib's evaluator."""

import os
import random

import numpy as np
import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from postscope.operators import metrics as E
from postscope.operators import models as M
from postscope.operators import sampling as S
from postscope.operators.descent import descend, path_counts
from postscope.plans import jobs, training


BAYES = "words-naive-bayes/bernoulli"


@pytest.fixture(scope="module")
def small_split(spark, data_root):
    from postscope.plans.workspace import run_folder

    return training.Split(spark, os.path.join(data_root, "sf0.01"), run_folder(spark, "test-split"))


def test_train_classifier_scores_every_validation_row(spark, data_root, small_split):
    out = jobs.train_classifier(spark, os.path.join(data_root, "sf0.01"))
    assert out.columns == ["row_id", "label", "logits", "prediction"]
    got = out.collect()
    assert len(got) == small_split.validation.count()
    for r in got:
        assert len(r.logits) == 2
        assert r.prediction == (1 if r.logits[1] > r.logits[0] else 0)


def test_fit_is_repeatable(small_split):
    a = M.score_words(M.fit(small_split.train), small_split.validation)
    b = M.score_words(M.fit(small_split.train), small_split.validation)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_roundtrip_scores_identically(spark, data_root):
    rows = jobs.model_roundtrip(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        assert list(r.logits_saved) == list(r.logits_loaded)
        assert r.prediction_saved == r.prediction_loaded


def test_sweep_records_failure_and_continues(small_split):
    out = training.sweep(small_split, [M.DEFAULT_CONFIG, "no-such/model", BAYES]).collect()
    assert [r.config for r in out] == [M.DEFAULT_CONFIG, "no-such/model", BAYES]
    assert [r.status for r in out] == ["ok", "failed", "ok"]
    assert out[1].error and out[0].error is None
    assert out[1].run_name == "no-such-model_results"
    assert len({(r.train_rows, r.validation_rows) for r in out}) == 1


def test_report_rows_agree_with_mllib_evaluator(spark, small_split):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    scored = M.score_words(M.fit(small_split.train, BAYES), small_split.validation)
    rep = E.report_rows(scored.withColumn("model_name", F.lit("m"))).collect()[0]
    ev = scored.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    acc = MulticlassClassificationEvaluator(metricName="accuracy", predictionCol="prediction").evaluate(ev)
    assert rep.accuracy == pytest.approx(acc)
    for c in (0, 1):
        p = MulticlassClassificationEvaluator(metricName="precisionByLabel", metricLabel=float(c)).evaluate(ev)
        r = MulticlassClassificationEvaluator(metricName="recallByLabel", metricLabel=float(c)).evaluate(ev)
        assert getattr(rep, f"label_{c}_precision") == pytest.approx(p)
        assert getattr(rep, f"label_{c}_recall") == pytest.approx(r)


def test_separable_toy_data_is_learned(spark, scratch):
    # Made-up posts for the test: the word "rash" marks every positive.
    rows = [(i, f"took pill {i} then rash appeared", 1) for i in range(30)]
    rows += [(100 + i, f"took pill {i} and felt fine", 0) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id bigint, text string, label int")
    model = M.fit(M.word_table(df, f"{scratch}/words"))
    scored = M.score(model, df).collect()
    assert all(r.prediction == r.label for r in scored)


def test_evaluate_models_appends_one_row_per_saved_model(spark, small_split, scratch):
    training.sweep(small_split, [M.DEFAULT_CONFIG, BAYES])
    names = [M.run_name(M.DEFAULT_CONFIG), M.run_name(BAYES)]
    report = os.path.join(scratch, "report")
    first = training.evaluate_saved(small_split, names, report).collect()
    assert sorted(r.model_name for r in first) == sorted(names)
    second = training.evaluate_saved(small_split, names, report).collect()
    assert len(second) == 2 * len(first)


def test_encode_fixed_length_shapes(spark, data_root):
    out = jobs.encode_fixed_length(spark, os.path.join(data_root, "sf0.001")).collect()
    assert out
    for r in out:
        assert len(r.input_ids) == 256 and len(r.attention_mask) == 256
        assert set(r.attention_mask) <= {0, 1}


def _report(df):
    return E.report_rows(df.withColumn("model_name", F.lit("m"))).collect()[0]


def _majority_share(df):
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    return max(counts.values()) / sum(counts.values()), counts


def test_held_out_quality_on_largest_scale(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    plain = jobs.train_classifier(spark, data_dir).cache()
    share, counts = _majority_share(plain)
    assert min(counts.values()) >= 30
    assert _report(plain).accuracy >= share
    assert _report(plain).label_1_f1 >= 0.5
    weighted = _report(jobs.train_weighted_classifier(spark, data_dir))
    assert weighted.label_1_recall >= 0.5 and weighted.accuracy >= 0.6
    augmented = jobs.train_augmented_classifier(spark, data_dir)
    assert _report(augmented).label_1_f1 >= 0.5


def test_augmented_run_reports_use_of_generated_texts(spark, data_root):
    root = spark.sparkContext.getCheckpointDir()
    jobs.train_augmented_classifier(spark, os.path.join(data_root, "sf0.001"))
    reports = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/postscope/train_augmented_classifier-*/evaluation_report")
    assert {r.use_generation for r in reports.collect()} == {1}


def test_batch_predict_scores_every_valid_english_text(spark, data_root):
    from postscope.functions.markers import is_present

    data_dir = os.path.join(data_root, "sf0.01")
    posts = spark.read.parquet(os.path.join(data_dir, "posts.parquet")).where((F.col("language") == "en") & is_present("text"))
    scored = jobs.batch_predict(spark, data_dir).cache()
    assert rows_of_spark(scored.select("row_id")) == rows_of_spark(posts.select("row_id"))
    texts = posts.select("row_id", "text").dropDuplicates(["row_id"])
    per_text = scored.join(texts, "row_id").groupBy("text").agg(F.count_distinct("logits").alias("n"))
    assert per_text.where("n > 1").isEmpty()


def test_every_configuration_works_on_the_smallest_tables(spark, sf_small):
    rows = jobs.generation_experiment(spark, sf_small).collect()
    assert [r.rank for r in rows] == list(range(1, 2 * len(M.CONFIGS) + 1))
    assert {(r.model_name, r.use_generation) for r in rows} == {(M.run_name(c), k) for c in M.CONFIGS for k in (0, 1)}
    assert all(r.micro_f1 == r.accuracy for r in rows)


def test_generated_texts_are_compared_on_the_same_posts(spark, data_root):
    rows = jobs.generation_experiment(spark, os.path.join(data_root, "sf0.1")).collect()
    assert max(r.label_1_f1 for r in rows) >= 0.5
    order = [(-r.accuracy, r.model_name, r.use_generation) for r in rows]
    assert [x[0] for x in order] == sorted(x[0] for x in order)


def test_saved_models_on_the_development_posts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    (row,) = jobs.dev_evaluation(spark, data_dir).collect()
    assert row.label_1_f1 >= 0.4 and row.micro_f1 == row.accuracy
    by_language = {r.language: r for r in jobs.multilingual_evaluation(spark, data_dir).collect()}
    dev = S.trainable(spark.read.parquet(f"{data_dir}/dev_posts.parquet"))
    for language, rows in [("all", dev), *((x, dev.where(F.col("language") == x)) for x in ("en", "ru", "fr", "de"))]:
        found = by_language.pop(language)
        assert (found.n_rows, found.n_positive) == (rows.count(), rows.where("label = 1").count())
        if language == "all":
            assert found.label_1_f1 >= 0.3
    assert not by_language


def test_cross_validated_scores_keep_equal_ids_together(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = jobs.cross_validated_scores(spark, data_dir).cache()
    posts = S.trainable(spark.read.parquet(f"{data_dir}/posts.parquet").where("language = 'en'")).select("row_id", "id", "label")
    both = scored.join(posts, ["row_id", "label"]).cache()
    assert both.count() == posts.count() == scored.count()
    assert both.groupBy("id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    shares = [r["count"] / posts.count() for r in scored.groupBy("fold").count().collect()]
    assert len(shares) == 5 and 0.15 < min(shares) and max(shares) < 0.25
    assert _report(scored).label_1_f1 >= 0.5


def test_words_weigh_by_their_ratio_if_it_is_clear():
    posts = np.array([900.0, 100.0])
    counts = np.array([[10.0, 90.0, 0.0, 900.0], [40.0, 10.0, 0.0, 100.0]])  # tied to label 1, to neither, absent, in every post
    weights = M.word_weights(counts, posts)
    assert weights[0] == pytest.approx(np.log((41 / 102) / (11 / 902))) and not weights[1:].any()
    few = M.word_weights(np.array([[1.0, 0.0, 1.0]] * 2), np.array([2.0, 2.0]))
    assert np.count_nonzero(few) >= 1  # no word is clear, so the clearest stay


def test_the_cut_has_the_best_f1_of_the_accurate_ones(spark):
    chance = random.Random(2)
    rows = [(float(y), chance.gauss(y * 1.2 - 3, 1)) for y in (chance.random() < 0.2 for _ in range(3_000))]
    cut = M.best_cut(spark.createDataFrame(rows, "label double, margin double"))

    def quality(at):
        hits = sum(y for y, m in rows if m > at)
        marked = sum(m > at for _, m in rows)
        return 2 * hits / (marked + sum(y for y, _ in rows)), sum((m > at) == (y == 1) for y, m in rows)

    negatives = sum(y == 0 for y, _ in rows)
    best = max(f1 for f1, right in (quality(m) for _, m in rows[::5]) if right >= negatives)
    assert quality(cut)[0] >= best - 0.01 and quality(cut)[1] >= negatives - 3
    assert M.best_cut(spark.createDataFrame([(0.0, 1.0)], "label double, margin double")) == 0.0


def test_training_steps_equal_a_run_stopped_there(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    chance = np.random.default_rng(6)
    x = (chance.random((400, 5)) < 0.3) * np.array([1.0, -2.0, 0.5, 3.0, 0.0])
    y = (chance.random(400) < 1 / (1 + np.exp(1 - x.sum(axis=1)))).astype(float)
    rows = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y, strict=True)], "label double, features array<double>").repartition(3).cache()
    path, losses = descend(rows, 5, 200, 0.01)
    stopped, _ = descend(rows, 5, 7, 0.01)
    assert np.allclose(path[:8], stopped) and (np.diff(losses) < 1e-12).all()
    fitted = LogisticRegression(regParam=0.01, standardization=False, tol=1e-10).fit(rows.withColumn("features", array_to_vector("features")))
    assert np.allclose(path[-1], [*fitted.coefficients, fitted.intercept], atol=0.02)
    counts = path_counts(rows, path).where("iteration = 200").first()
    assert counts.tp == ((x @ path[-1][:-1] + path[-1][-1] > 0) & (y == 1)).sum() and counts.rows == 400


def test_training_curve_has_every_step(spark, data_root, small_split):
    curve = sorted(training.training_curve(spark, os.path.join(data_root, "sf0.01"), steps=5).collect())
    assert [r.iteration for r in curve] == list(range(6))
    assert curve[0].train_loss == pytest.approx(np.log(2)) and curve[5].train_loss < curve[0].train_loss
    negative = small_split.validation.where("label = 0").count() / small_split.validation.count()
    assert curve[0].eval_accuracy == pytest.approx(negative)  # nothing learned yet: every post counts as negative
