"""Token, histogram and profile jobs agree with equivalent SQL run by DuckDB."""

import os

import pytest
from conftest import assert_same_rows

from postscope.operators import profile, tokens
from postscope.plans import jobs

CASES = [
    (jobs.text_features, tokens.TEXT_FEATURES_SQL),
    (jobs.post_tokens, tokens.POST_TOKENS_SQL),
    (jobs.token_frequencies, tokens.TOKEN_FREQUENCIES_SQL),
    (jobs.top_tokens, tokens.TOP_TOKENS_SQL),
    (jobs.rare_tokens, tokens.RARE_TOKENS_SQL),
    (jobs.top_emojis, tokens.TOP_EMOJIS_SQL),
    (jobs.format_distribution, tokens.FORMAT_DISTRIBUTION_SQL),
    (jobs.length_histogram, profile.LENGTH_HISTOGRAM_SQL),
    (jobs.length_density, profile.LENGTH_DENSITY_SQL),
    (jobs.word_length_histogram, profile.WORD_LENGTH_HISTOGRAM_SQL),
    (jobs.label_histogram, profile.LABEL_HISTOGRAM_SQL),
    (jobs.profile_corpus, profile.PROFILE_CORPUS_SQL),
    (jobs.overview_report, profile.OVERVIEW_REPORT_SQL),
    (jobs.profile_generated_texts, profile.PROFILE_GENERATED_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_overview_sections_equal_their_own_jobs(spark, data_root):
    from conftest import rows_of_spark
    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "sf0.01")
    over = jobs.overview_report(spark, data_dir).cache()

    def section(name, *cols):
        return rows_of_spark(over.where(F.col("section") == name).select(*cols))

    hist = jobs.length_histogram(spark, data_dir)
    assert section("length_histogram", "item", "lo", "hi", "value") == rows_of_spark(
        hist.select("bin", "lo", "hi", F.col("n").cast("double"))
    )
    dens = jobs.length_density(spark, data_dir)
    assert section("length_density", "item", "lo", "value") == rows_of_spark(dens.select("point", "x", "scaled"))
    top = jobs.top_tokens(spark, data_dir)
    assert section("top_tokens", "item", "label", "value") == rows_of_spark(top.select("rank", "token", F.col("n").cast("double")))
    emo = jobs.top_emojis(spark, data_dir)
    assert section("top_emojis", "item", "label", "value") == rows_of_spark(emo.select("rank", "emoji", F.col("n").cast("double")))
    fmt = jobs.format_distribution(spark, data_dir)
    assert sorted(r[1:] for r in section("format_distribution", "item", "label", "value")) == sorted(
        (r[0], float(r[1])) for r in rows_of_spark(fmt)
    )
    wl = jobs.word_length_histogram(spark, data_dir)
    assert section("word_length_histogram", "item", "lo", "hi", "value") == rows_of_spark(
        wl.select("bin", "lo", "hi", F.col("n").cast("double"))
    )
