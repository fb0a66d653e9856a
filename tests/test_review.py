"""Review lists and threshold curves agree with equivalent SQL run by DuckDB."""

import os

import pytest
from conftest import assert_same_rows

from postscope.operators import review, thresholds
from postscope.plans import jobs

CASES = [
    (jobs.label_conflicts, review.LABEL_CONFLICTS_SQL),
    (jobs.duplicate_posts, review.DUPLICATE_POSTS_SQL),
    (jobs.misclassified_posts, review.MISCLASSIFIED_POSTS_SQL),
    (jobs.precision_recall_curve, thresholds.PRECISION_RECALL_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_curve_runs_on_across_ranges(spark):
    """Scores dealt to many tasks still count everything above them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("a", i % 3 // 2, [0.0, float(i)]) for i in range(100)] + [("b", 0, [0.0, float("nan")])]
        scored = spark.createDataFrame(rows, "checkpoint string, label int, logits array<double>")
        got = {(r.checkpoint, r.threshold): r for r in thresholds.precision_recall_curve(scored).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 101
    for i in range(100):
        row = got["a", float(i)]
        assert (row.n_predicted, row.n_correct) == (100 - i, sum(k % 3 == 2 for k in range(i, 100)))
    assert got["b", float("inf")].recall == 0
