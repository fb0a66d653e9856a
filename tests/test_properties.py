"""Property tests: the tokenizer against a direct statement of the token
rule, and results that do not depend on partitioning.  The texts fed to
the tokenizer are random strings generated for the test."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postscope.functions import text as T
from postscope.operators import histogram, sampling, tokens

# An alphabet of awkward characters: word characters of several scripts,
# combining marks, superscripts, full-width letters, emoji parts, every
# kind of white space, zero-width characters and punctuation.
ALPHABET = (
    "abcXYZ019_"
    "\u00e9\u00df\u00e7\u00f1"  # accented Latin letters
    "\u0433\u043e\u043b\u043e\u0432\u0430"  # Cyrillic
    "\u0301\u0308"  # combining marks
    "\u00b2\u00b3\u00bd"  # superscripts and a fraction
    "\uff21\uff22"  # full-width letters
    "\U0001f600\u2764\ufe0f\u200d\U0001f3fb\U0001f1eb\U0001f1f7#*"  # emoji parts
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u2028\u2029\u3000"  # white space
    "\u200b\ufeff"  # zero-width characters
    "<>$\\`*!?.,:;()[]{}'\""
)

WHITE = {chr(c) for c in range(0x09, 0x0E)} | {chr(c) for c in range(0x1C, 0x20)} | {"\x85"}


def _is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def _is_space(ch: str) -> bool:
    return ch in WHITE or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def tokens_by_rule(text: str) -> list[str]:
    """Left to right: a maximal run of word characters, else one non-space character."""
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if _is_word(ch):
            j = i
            while j < len(text) and _is_word(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            if not _is_space(ch):
                out.append(ch)
            i += 1
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=30))
def test_tokenizer_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: list(r.toks) for r in df.select("i", T.tokenize("text").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == tokens_by_rule(t), repr(t)


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    posts = spark.read.parquet(f"{sf_mid}/posts.parquet")
    spread = posts.repartition(13, "language")

    def top(df):
        return sorted(tokens.top_tokens(tokens.token_counts(tokens.post_tokens(df)), 20).collect())

    assert top(posts) == top(spread)
    en = posts.where(F.col("language") == "en")
    assert sorted(sampling.train_validation_split(en).collect()) == sorted(
        sampling.train_validation_split(en.repartition(5)).collect()
    )


def test_histogram_bins_sum_to_row_count(spark, sf_mid):
    feats = tokens.text_features(spark.read.parquet(f"{sf_mid}/posts.parquet"))
    total = histogram.histogram(feats, "length", 50).agg(F.sum("n")).first()[0]
    assert total == feats.count()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1)), min_size=1, max_size=60))
def test_micro_f1_equals_accuracy(spark, pairs):
    from postscope.operators import metrics

    # Random made-up (label, prediction) pairs; logits encode the prediction.
    rows = [("c", y, [1.0, 0.0] if p == 0 else [0.0, 1.0]) for y, p in pairs]
    df = metrics.with_prediction(spark.createDataFrame(rows, "checkpoint string, label int, logits array<double>"))
    acc = metrics.accuracy(df).collect()[0].accuracy
    f1 = metrics.micro_f1(df).collect()[0].micro_f1
    assert abs(acc - f1) < 1e-12
    cm = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df).collect()}
    assert sum(cm.values()) == len(pairs) and len(cm) == 4
