"""Physical plans: built-in expressions only, filters and columns pushed
into the Parquet scan, and aggregations that combine before shuffling."""


import pytest

from postscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PURE_JOBS = [
    "table_summary", "label_counts", "language_counts", "distinct_languages", "language_label_counts",
    "language_label_lengths", "label_histogram", "text_features", "post_tokens", "token_frequencies",
    "top_tokens", "rare_tokens", "top_emojis", "format_distribution", "length_histogram", "length_density",
    "word_length_histogram", "profile_corpus", "profile_by_language", "top_tokens_by_language_label",
    "format_by_language_label", "class_prefix_sample", "class_prefix_samples_all_languages",
    "train_validation_split", "class_weights", "augment_train", "argmax_label", "confusion_matrix",
    "accuracy", "classification_report", "micro_f1", "validation_metrics", "cross_entropy",
    "evaluation_report", "best_models", "worst_models", "model_leaderboard", "compare_models",
    "compare_models_ci", "training_log_curve", "run_summary", "approx_vocabulary_size",
    "heavy_hitter_tokens", "approx_length_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_language_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.class_prefix_sample(spark, sf_small))
    assert "PushedFilters: [IsNotNull(language), EqualTo(language,ru)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.label_counts(spark, sf_small))
    assert "ReadSchema: struct<label:int>" in plan


def test_token_counts_combine_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.token_frequencies(spark, sf_small))
    assert "partial_count" in plan and "partial_min" in plan


def test_grouped_top_tokens_limit_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.top_tokens_by_language_label(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_prefix_samples_do_not_shuffle_posts_by_language(spark, sf_small):
    plan = _plan(jobs.class_prefix_samples_all_languages(spark, sf_small))
    join = plan[plan.index("Join") :]
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(language" not in join
