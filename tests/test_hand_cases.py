"""Hand-worked cases with known answers.

Every row in this module (texts, labels, scores, report rows) is made up
for the tests.
"""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postscope.operators import histogram, leaderboard, metrics, profile, sampling, tokens

# Made-up texts for the test, chosen to hit markup, line-break and Unicode corner cases.
TEXTS = [
    (1, "plain words only"),
    (2, "<b>bold</b> and *star*"),
    (3, "cost $5 or $6"),
    (4, "C:\\temp"),
    (5, "**"),
    (6, "*a\nb*"),
    (7, "Голова болит 😀😀"),
    (8, None),
    (9, "x² a_b 42"),
    (10, "*a\rb*"),
    (11, "\\begin{eq} 😀"),
]
# row_id -> (length, token count, flags html/markdown/latex-loose/latex-strict/emoji, class)
EXPECTED = {
    1: (16, 3, "00000", "None"),
    2: (22, 12, "11000", "HTML"),
    3: (13, 6, "00110", "LaTeX"),
    4: (7, 4, "00100", "None"),
    5: (2, 2, "01000", "Markdown"),
    6: (5, 4, "00000", "None"),
    7: (15, 4, "00001", "Emoji"),
    9: (9, 3, "00000", "None"),
    10: (5, 4, "01000", "Markdown"),
    11: (12, 6, "00111", "LaTeX"),
}


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, "row_id bigint, text string")


def test_features_and_classes(texts):
    feats = {r.row_id: r for r in tokens.text_features(texts).collect()}
    assert set(feats) == set(EXPECTED)
    for rid, (length, _, flags, klass) in EXPECTED.items():
        r = feats[rid]
        got = "".join(str(int(x)) for x in (r.has_html, r.has_markdown, r.has_latex_loose, r.has_latex_strict, r.has_emoji))
        assert (r.length, got, r.format_class) == (length, flags, klass), rid


def test_token_counts_per_text(texts):
    counts = {r.row_id: r.n for r in tokens.post_tokens(texts).groupBy("row_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {rid: e[1] for rid, e in EXPECTED.items()}
    toks9 = [r.token for r in tokens.post_tokens(texts).where("row_id = 9").orderBy("position").collect()]
    assert toks9 == ["x²", "a_b", "42"]


def test_profile_fields(texts):
    p = profile.corpus_profile(texts, k=5).collect()[0]
    assert p.total_texts == 11
    assert p.avg_length == pytest.approx(106 / 11)
    assert (p.max_length, p.min_length) == (22, 2)
    assert (p.html_texts, p.markdown_texts, p.latex_texts, p.emoji_texts) == (1, 3, 3, 2)
    assert [(t.token, t.n) for t in p.top_tokens] == [("*", 8), ("b", 4), ("😀", 3), ("<", 2), (">", 2)]
    assert list(p.rare_tokens) == ["plain", "words", "only", "bold", "/"]


def test_format_distribution(texts):
    got = {r.format: r.n for r in tokens.format_distribution(tokens.text_features(texts)).collect()}
    assert got == {"HTML": 1, "Markdown": 2, "LaTeX": 2, "Emoji": 1, "None": 4}


def test_no_words_in_row_nine(texts):
    row9 = tokens.post_tokens(texts.where("row_id = 9"))
    assert profile.word_length_histogram(row9).count() == 0


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,), (10,)], "x int")
    got = [r.n for r in histogram.histogram(df, "x", 5).orderBy("bin").collect()]
    assert got == [2, 1, 1, 0, 1]
    const = histogram.histogram(spark.createDataFrame([(3,), (3,)], "x int"), "x", 30).where("n > 0").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in const] == [(15, 3.0, 3.0 + 1 / 30, 2)]
    assert histogram.histogram(spark.createDataFrame([(None,)], "x int"), "x", 5).count() == 0


def _predicted(spark):
    # Ten made-up scored rows: TN 5, FP 1, FN 2, TP 2.
    cells = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    rows = [("c", i, y, [1.0, 0.0] if p == 0 else [0.0, 1.0]) for i, (y, p) in enumerate(cells)]
    df = spark.createDataFrame(rows, "checkpoint string, row_id bigint, label int, logits array<double>")
    return metrics.with_prediction(df)


def test_classification_report(spark):
    rep = {r["class"]: r for r in metrics.classification_report(_predicted(spark)).collect()}
    assert rep["0"].precision == pytest.approx(5 / 7) and rep["0"].recall == pytest.approx(5 / 6)
    assert rep["0"].f1 == pytest.approx(0.769231, abs=1e-6) and rep["0"].support == 6
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == pytest.approx(0.5)
    assert rep["1"].f1 == pytest.approx(0.571429, abs=1e-6) and rep["1"].support == 4
    assert rep["macro avg"].f1 == pytest.approx(0.670330, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.690110, abs=1e-6)
    assert rep["macro avg"].support == rep["weighted avg"].support == 10
    acc = metrics.accuracy(_predicted(spark)).collect()[0]
    assert acc.accuracy == pytest.approx(0.7)
    assert metrics.micro_f1(_predicted(spark)).collect()[0].micro_f1 == pytest.approx(0.7)


def test_validation_metrics_swap_precision_and_recall(spark):
    v = metrics.validation_metrics(_predicted(spark)).collect()[0]
    assert v.precision == pytest.approx(0.5) and v.recall == pytest.approx(2 / 3)
    assert v.f1_macro == pytest.approx(0.670330, abs=1e-6)


def test_confusion_matrix_has_zero_cells(spark):
    # Made-up rows: every prediction is 0, so the predicted-1 cells are empty.
    df = spark.createDataFrame([("m", 0, [1.0, 0.0]), ("m", 1, [2.0, 1.0])], "checkpoint string, label int, logits array<double>")
    got = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(metrics.with_prediction(df)).collect()}
    assert got == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}


def test_cross_entropy(spark):
    df = spark.createDataFrame([("c", 0, [0.0, 0.0]), ("c", 1, [0.0, math.log(3)])], "checkpoint string, label int, logits array<double>")
    assert metrics.mean_cross_entropy(df).collect()[0].loss == pytest.approx(0.490415, abs=1e-6)
    assert metrics.mean_cross_entropy(df, w0=1, w1=3).collect()[0].loss == pytest.approx(0.389048, abs=1e-6)
    nan = spark.createDataFrame([("c", 0, [float("nan"), 0.0]), ("c", 1, [0.0, 1.0])], "checkpoint string, label int, logits array<double>")
    assert math.isnan(metrics.mean_cross_entropy(nan).collect()[0].loss)


def test_argmax_ties_and_nan(spark):
    nan = float("nan")
    rows = [(1, [1.0, 1.0]), (2, [nan, 1.0]), (3, [1.0, nan]), (4, [nan, nan]), (5, [0.0, 2.0])]
    df = spark.createDataFrame(rows, "row_id bigint, logits array<double>")
    got = {r.row_id: r.prediction for r in metrics.with_prediction(df).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0, 5: 1}


def test_class_weights(spark):
    labels = [0] * 6 + [1] * 4
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "row_id bigint, label int")
    got = {r.label: r.weight for r in sampling.class_weights(df).collect()}
    assert got[0] == pytest.approx(0.833333, abs=1e-6) and got[1] == pytest.approx(1.25)
    only0 = spark.createDataFrame([(1, 0), (2, 0), (3, 7)], "row_id bigint, label int")
    got = {r.label: (r.n, r.weight) for r in sampling.class_weights(only0).collect()}
    assert got == {0: (2, 0.5), 1: (0, None)}


def test_class_prefix_sample(spark):
    labels = [0, 0, 0, 1, 0, 1, 1, 0]
    df = spark.createDataFrame([(i + 1, f"t{i + 1}", y) for i, y in enumerate(labels)], "row_id bigint, text string, label int")
    got = sorted(r.row_id for r in sampling.class_prefix_sample(df, quota=2).collect())
    assert got == [1, 2, 3, 4, 5, 6]
    short = sorted(r.row_id for r in sampling.class_prefix_sample(df, quota=4).collect())
    assert short == list(range(1, 9))
    capped = sorted(r.row_id for r in sampling.class_prefix_sample(df, quota=2, cap=True).collect())
    assert capped == [1, 2, 4, 6]


def test_split_sizes_and_repeatability(spark):
    df = spark.range(399).select(F.col("id").alias("row_id"))
    a = sampling.train_validation_split(df)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"validation": 80, "train": 319}
    b = sampling.train_validation_split(df.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    other = sampling.train_validation_split(df, seed=21)
    assert sorted(a.collect()) != sorted(other.collect())


def test_dense_index_over_many_ranges(spark):
    ids = [*range(1, 2000), 1 << 50]  # one id far from the others
    rows = [(i, "en" if i % 3 else "ru", "positive" if i % 5 == 0 else "negative") for i in ids]
    df = spark.createDataFrame(rows, "row_id bigint, language string, polarity string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = sampling.dense_index(df, ["language", "polarity"])
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert len(sizes) > 4 and max(sizes) < 2 * 2000 / len(sizes)
    w = Window.partitionBy("language", "polarity").orderBy("row_id")
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("bigint"))
    assert sorted(got.select("row_id", "idx").collect()) == sorted(want.select("row_id", "idx").collect())


def test_leaderboard_small(spark):
    # Made-up report rows.
    rows = [("a", 0.9, 0.5, 0), ("b", 0.9, 0.7, 1), ("c", 0.8, 0.6, 0), ("a", 0.7, 0.3, 0)]
    df = spark.createDataFrame(rows, "model_name string, accuracy double, label_1_f1 double, use_generation int")
    assert [r.model_name for r in leaderboard.best_models(df, 2).orderBy("rank").collect()] == ["b", "a"]
    assert [r.model_name for r in leaderboard.worst_models(df, 2).orderBy("rank").collect()] == ["a", "c"]
    means = {r.model_name: r.mean_label_1_f1 for r in leaderboard.compare_models(df).collect()}
    assert means == pytest.approx({"a": 0.4, "b": 0.7, "c": 0.6})
    ci = {r.model_name: r for r in leaderboard.compare_models_ci(df, replicates=200).collect()}
    assert ci["b"].ci_low == pytest.approx(0.7) and ci["b"].ci_high == pytest.approx(0.7)
    assert 0.3 <= ci["a"].ci_low <= 0.4 <= ci["a"].ci_high <= 0.5


def test_length_stats_and_format_counts(texts):
    st = profile.length_stats(texts).collect()[0]
    assert (st.total_texts, st.max_length, st.min_length) == (11, 22, 2)
    assert st.avg_length == pytest.approx(106 / 11)
    fc = profile.format_counts(texts).collect()[0]
    assert tuple(fc) == (1, 3, 3, 2)


def test_array_helpers(spark):
    from postscope.functions import text as T

    # Made-up token arrays for the test.
    df = spark.createDataFrame([(["😀", "ok", "x²", "a_b", "Голова", "❤", "1"],)], "toks array<string>")
    r = df.select(T.emoji_tokens("toks").alias("e"), T.word_lengths("toks").alias("w")).collect()[0]
    assert list(r.e) == ["😀", "❤"]
    assert list(r.w) == [2, 6]


def test_split_by_label_leaves_odd_labels_out(spark):
    from postscope.operators.prepare import extract_language, split_by_label

    rows = [(1, "en", 1), (2, "en", 0), (3, "en", None), (4, "en", 2), (5, "ru", 1), (6, "EN", 0)]
    df = spark.createDataFrame(rows, "row_id bigint, language string, label int")
    pos, neg = split_by_label(extract_language(df, "en"))
    assert [r.row_id for r in pos.collect()] == [1] and [r.row_id for r in neg.collect()] == [2]
    assert "language" not in pos.columns


def test_split_accepts_int_ids(spark):
    df = spark.range(50).select(F.col("id").cast("int").alias("row_id"))
    got = sampling.train_validation_split(df)
    assert got.where("split = 'validation'").count() == 10
    assert sorted(got.collect()) == sorted(sampling.train_validation_split(df.select(F.col("row_id").cast("bigint"))).collect())


def test_table_summary_with_awkward_column_names(spark):
    from postscope.operators import explore

    # Made-up table whose column names need quoting.
    df = spark.createDataFrame([("a", 1), ("NA", None)], "`it's` string, `a b` int")
    got = {r.column_name: (r.ordinal, r.data_type, r.non_missing, r.row_count) for r in explore.table_summary(df).collect()}
    assert got == {"it's": (1, "string", 1, 2), "a b": (2, "int", 1, 2)}


def test_first_occurrence_for_any_row_id(spark):
    ids = [2**39 + 1, 2**62, -(2**62), 2**63 - 1, -(2**63), -1]
    for row_id in ids:
        df = spark.createDataFrame([(row_id, "alpha beta beta")], "row_id bigint, text string")
        got = tokens.token_frequencies(tokens.post_tokens(df)).collect()
        assert {(r.token, r.n, r.first_row_id, r.first_position) for r in got} == {("alpha", 1, row_id, 0), ("beta", 2, row_id, 1)}
