"""Splits, samples, cleaning outputs and grouped profiles agree with SQL."""

import os

import pytest
from conftest import assert_same_rows

from postscope.operators import profile, sampling
from postscope.plans import jobs

CASES = [
    (jobs.train_validation_split, sampling.TRAIN_VALIDATION_SPLIT_SQL),
    (jobs.class_weights, sampling.CLASS_WEIGHTS_SQL),
    (jobs.augment_train, sampling.AUGMENT_TRAIN_SQL),
    (jobs.class_prefix_sample, sampling.CLASS_PREFIX_SAMPLE_SQL),
    (jobs.class_prefix_samples_all_languages, sampling.CLASS_PREFIX_SAMPLES_ALL_LANGUAGES_SQL),
    (jobs.split_class_files, sampling.SPLIT_CLASS_FILES_SQL),
    (jobs.top_tokens_by_language_label, profile.TOP_TOKENS_BY_LANGUAGE_LABEL_SQL),
    (jobs.format_by_language_label, profile.FORMAT_BY_LANGUAGE_LABEL_SQL),
    (jobs.profile_by_language, profile.PROFILE_BY_LANGUAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
