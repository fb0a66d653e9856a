"""Comparisons of models agree with SQL, exact arithmetic and plain counting."""

import math
import os
from collections import defaultdict
from fractions import Fraction

import pytest
from conftest import assert_same_rows

from postscope.operators import comparison
from postscope.plans import jobs
from postscope.sources.report import read_report
from postscope.sources.tables import read_table

CASES = [
    (jobs.leakage_evaluation, comparison.LEAKAGE_EVALUATION_SQL),
    (jobs.paired_model_test, comparison.PAIRED_MODEL_TEST_SQL),
    (jobs.ensemble_predictions, comparison.ENSEMBLE_PREDICTIONS_SQL),
]
SCORED = "checkpoint string, row_id long, label int, logits array<double>"


def scores(spark, *rows):
    return spark.createDataFrame([(f"results/{model}/checkpoint-2000", i, label, z) for model, i, label, z in rows], SCORED)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("fewer,more", [(0, 0), (1, 5), (5, 5), (0, 40), (37, 64), (480, 520), (100, 3000)])
def test_sign_test_is_exact(fewer, more):
    n = fewer + more
    exact = min(Fraction(1), Fraction(2 * sum(math.comb(n, i) for i in range(fewer + 1)), 2**n))
    assert comparison.sign_test(fewer, more) == pytest.approx(float(exact), rel=1e-9, abs=1e-300)


def test_repeated_scores_count_once_in_pairs(spark):
    right, wrong = [0.0, 1.0], [1.0, 0.0]
    df = scores(spark, ("b", 1, 1, right), ("b", 1, 1, wrong), ("a", 1, 1, right), ("a", 1, 1, right), ("a", 2, 1, right), ("c", 3, 1, right))
    assert [tuple(r) for r in comparison.paired_model_test(df).collect()] == [("a", "b", 1, 0, 1, 0, 0, 1.0)]


def test_each_model_has_one_voice(spark):
    df = scores(
        spark, ("a", 1, 0, [0.0, 0.0]), ("a", 1, 0, [0.0, 0.0]), ("b", 1, 0, [0.0, math.log(3)]), ("a", 2, 1, [0.0, 2000.0]),
        ("b", 2, 1, [0.0, float("nan")]), ("a", 3, 1, [5000.0, -5000.0]), ("a", 4, 1, [1.0, 1.0]), ("a", 5, 1, [float("inf"), 0.0]),
    )
    got = {r.row_id: tuple(r)[2:] for r in comparison.ensemble_predictions(df).collect()}
    assert got == {1: (2, pytest.approx(0.625), 1), 2: (1, 1.0, 1), 3: (1, 0.0, 0), 4: (1, 0.5, 0)}


def test_ensemble_joins_an_existing_report(spark, sf_small, scratch):
    path = os.path.join(scratch, "report")
    for runs in (1, 2):
        jobs.ensemble_predictions(spark, sf_small, path)
        assert [r.model_name for r in read_report(spark, path).collect()] == ["ensemble"] * runs


def test_posts_are_seen_by_id_or_text(spark):
    posts = spark.createDataFrame(
        [(1, "a", "en", "x"), (2, "b", "en", "same"), (3, "c", "en", "NA"), (4, "d", "en", None), (5, "e", "en", "only French"),
         (6, "a", "en", "y"), (7, "f", "en", "same"), (8, "g", "en", "NA"), (9, "h", "en", None), (10, "e", "fr", "only French")],
        "row_id long, id string, language string, text string",
    )
    held = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 99)], "row_id long")
    assert sorted(r.row_id for r in comparison.seen_in_training(posts, held).collect()) == [1, 2]


def test_text_kinds_add_up(spark, sf_mid):
    """Counted again in Python from the rows' features and tokens."""
    kinds = {r.row_id: r.format_class for r in jobs.text_features(spark, sf_mid).collect()}
    tokens = {r.row_id: r["count"] for r in jobs.post_tokens(spark, sf_mid).groupBy("row_id").count().collect()}
    want = defaultdict(list)
    for r in comparison._predicted(read_table(spark, sf_mid, "predictions"), "checkpoint-2000").collect():
        if r.row_id in kinds:
            want[r.model_name, kinds[r.row_id], tokens.get(r.row_id, 0) > 256].append((r.label, r.prediction))
    got = {(r.model_name, r.format, r.is_long): r for r in jobs.evaluation_by_text_kind(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        hits, said, true = rows.count((1, 1)), sum(p for _, p in rows), sum(y for y, _ in rows)
        row = got[key]
        assert (row.n_rows, row.n_positive) == (len(rows), true)
        assert row.accuracy == pytest.approx(sum(y == p for y, p in rows) / len(rows))
        assert row.label_1_precision == pytest.approx(hits / said if said else 0)
        assert row.label_1_recall == pytest.approx(hits / true if true else 0)
        assert row.label_1_f1 == pytest.approx(2 * hits / (said + true) if said + true else 0)
