"""Language identification and toxicity on texts made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_unknown_language
from postscope.llm.language import detect_language, fit_languages
from postscope.llm.toxicity import dense_features, find_insults, fit_toxicity, score_toxicity

SYLLABLES = {"aa": "ba ko mi tu la".split(), "bb": "schr ung eit lich ver".split(), "cc": "ção nha é ões à".split()}


def sentence(rng, lang, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    known = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("baba", None)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model.names == ["aa", "bb", "cc"]
    rows = [(sentence(rng, lang, 12), lang) for lang in SYLLABLES for _ in range(20)]
    rows += [(None, "und"), ("", "und"), ("12 34 !?", "und"), (sentence(rng, "bb", 40_000), "bb"), (sentence(rng, "aa", 60) + sentence(rng, "cc", 20), "aa")]
    df = spark.createDataFrame(rows, "text string, want string")
    got = df.select("want", "text", detect_language(F.col("text"), model, df).alias("found")).collect()
    assert all(r.found.lang == r.want and 0 <= r.found.score <= 1 for r in got)
    assert 0.6 < got[-1].found.score < 0.95


def test_language_without_training_rows(spark):
    df = spark.createDataFrame([("abc", None)], "text string, lang string")
    assert df.select(detect_language(F.col("text"), fit_languages(df), df).alias("x")).first().x.lang == "und"


def test_mixtures_of_languages_are_kept(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(40)]
    leaflet, short = " ".join(sentence(rng, lang, 40) for lang in SYLLABLES), "ba"
    docs = spark.createDataFrame(rows + [(leaflet, None), (short, None), ("12 34 !?", None), (None, None)], "text string, lang string")
    kept = drop_unknown_language(spark, docs, "").filter("lang is null").collect()
    assert {r.text for r in kept} == {leaflet, short}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    insults = ["grobnik", "schlurfo", "plembo"]  # made up for the test

    def text(toxic):
        words = sentence(rng, "aa", 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)] + [(900, None, 0), (901, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.select("doc_id", "text"), df.filter("doc_id < 600").select("doc_id", "toxic"))
    assert set(model.insults) == set(insults)
    got = score_toxicity(df.withColumn("features", F.lit(1)), model).select("document.*", "score").filter("doc_id >= 600").collect()
    assert len(got) == 302
    assert all((r.score >= 0.7) == bool(r.toxic) for r in got)


def test_toxicity_with_one_class_or_none(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(1, 0), (2, None)], 0.0), ([(1, 1)], 1.0)):
        model = fit_toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in score_toxicity(df, model).collect()] == [score, score]


def test_short_insults_are_found_as_whole_words(spark):
    rng = random.Random(3)
    # "zgu" is an insult made up for the test; "zguard" is a harmless word.
    rows = [(" ".join([*rng.choices(["sun", "tree", "river", "cloud", "stone", "is", "a"], k=8), "zgu" if i % 2 else "zguard", "end"]), i % 2) for i in range(400)]
    assert find_insults(spark.createDataFrame(rows, "text string, toxic int")) == ["zgu"]
    texts = spark.createDataFrame([("zgu zgu, Zgu!",), ("zguard, you",), ("you zgu",), ("zgu you plembos",)], "text string")
    got = [r.found for r in texts.select(dense_features(F.col("text"), ["zgu", "plembo"]).alias("found")).collect()]
    assert [(x[0], x[3]) for x in got] == [(3, 0), (0, 0), (1, 1), (2, 1)]
