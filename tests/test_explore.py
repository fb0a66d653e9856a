"""Exploration counts agree with equivalent SQL run by DuckDB."""

import os

import pytest
from conftest import assert_same_rows

from postscope.operators import explore
from postscope.plans import jobs

CASES = [
    (jobs.table_summary, explore.TABLE_SUMMARY_SQL),
    (jobs.head_rows, explore.HEAD_ROWS_SQL),
    (jobs.label_counts, explore.LABEL_COUNTS_SQL),
    (jobs.language_counts, explore.LANGUAGE_COUNTS_SQL),
    (jobs.distinct_languages, explore.DISTINCT_LANGUAGES_SQL),
    (jobs.language_label_counts, explore.LANGUAGE_LABEL_COUNTS_SQL),
    (jobs.language_label_lengths, explore.LANGUAGE_LABEL_LENGTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
