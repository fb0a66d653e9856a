"""Prediction metrics, leaderboards and training-log curves agree with SQL."""

import os

import pytest
from conftest import assert_same_rows

from postscope.operators import leaderboard, metrics, training_logs
from postscope.plans import jobs

CASES = [
    (jobs.argmax_label, metrics.ARGMAX_LABEL_SQL),
    (jobs.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    (jobs.accuracy, metrics.ACCURACY_SQL),
    (jobs.classification_report, metrics.CLASSIFICATION_REPORT_SQL),
    (jobs.micro_f1, metrics.MICRO_F1_SQL),
    (jobs.validation_metrics, metrics.VALIDATION_METRICS_SQL),
    (jobs.cross_entropy, metrics.CROSS_ENTROPY_SQL),
    (jobs.evaluation_report, metrics.EVALUATION_REPORT_SQL),
    (jobs.best_models, leaderboard.BEST_MODELS_SQL),
    (jobs.worst_models, leaderboard.WORST_MODELS_SQL),
    (jobs.model_leaderboard, leaderboard.MODEL_LEADERBOARD_SQL),
    (jobs.compare_models, leaderboard.COMPARE_MODELS_SQL),
    (jobs.training_log_curve, training_logs.TRAINING_LOG_CURVE_SQL),
    (jobs.run_summary, training_logs.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
