"""Toxicity scores from gradient-boosted trees over a few dense text features.

Insults are learned, not listed: words and word beginnings that toxic texts use
in many different contexts and clean texts hardly ever.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import hand_over_texts, keep
from postscope.llm.text_bytes import IS_SPACE, LOWER, cuts, text_bytes

FEATURES = ["insults", "insult_density", "hidden_insults", "near_second_person", "capitals", "punctuation", "exclamations", "obfuscation"]
SECOND_PERSON = "you|your|yours|u|ur|du|dich|dir|dein|deine|ihr|tu|te|toi|ton|ta|tes|vous|votre|ti|tus|usted|ustedes"
#: Word beginnings of these lengths are candidates, besides whole words.  A
#: shorter insult counts only as a whole word: too many others begin like it.
STEMS = (4, 5)
#: An insult occurs in this share of the toxic texts at least, after so many
#: different words, and this many times as often as in clean ones.
SHARE, CONTEXTS, LIFT = 0.005, 5, 20
FOLDS = 3

_ASCII = np.arange(256)
_IS_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_IS_MARK = (_ASCII > 32) & (_ASCII < 127) & ~np.char.isalnum(np.array([chr(i) for i in range(256)]))
#: Digits and signs that stand in for letters in disguised words.
_PLAIN = LOWER.copy()
_PLAIN[[ord(c) for c in "013457@$!"]] = [ord(c) for c in "oieastasi"]


class ToxicityModel(NamedTuple):
    insults: list[str]
    #: None where the labels had one class only; then all scores are ``base``.
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float


def _begins(insult: str, word: str) -> bool:
    """Whether ``insult`` is found in all words that begin with ``word``."""
    return len(insult) >= min(STEMS) and word.startswith(insult)


def find_insults(texts: DataFrame) -> list[str]:
    """Words and word beginnings typical of the toxic rows of (``text``, ``toxic``).
    Contexts are counted, not uses, so copies of one toxic text prove nothing."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    terms = F.array_distinct(F.array("p.word", *[F.substring("p.word", 1, n) for n in STEMS]))
    used = texts.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.before", F.explode(terms).alias("term"))
    used = used.filter("term != ''")
    toxic, clean = (texts.filter(F.col("toxic") == label).count() for label in (1, 0))
    typical = (
        used.filter("toxic = 1")
        .groupBy("term")
        .agg(F.count("*").alias("uses"), F.count_distinct("before").alias("contexts"))
        .filter(F.col("contexts") >= max(CONTEXTS, SHARE * toxic))
    )
    elsewhere = used.filter("toxic = 0").groupBy("term").agg(F.count("*").alias("clean_uses"))
    rows = (
        typical.join(elsewhere, "term", "left")
        .filter(F.col("uses") * (clean + 1) >= LIFT * (toxic + 1) * (F.coalesce("clean_uses", F.lit(0)) + 1))
        .collect()
    )
    insults: list[str] = []
    for row in sorted(rows, key=lambda r: (-r.contexts, -len(r.term), r.term)):
        if not any(_begins(x, row.term) or _begins(row.term, x) for x in insults):
            insults.append(row.term)
    return insults


def dense_features(text: Column, insults: list[str]) -> Column:
    """An array with one number for each of FEATURES.  Null and empty texts get zeros."""
    whole = [x for x in insults if len(x) < min(STEMS)]
    either = "|".join(re.escape(x) + (r"(?:$|[^\pL])" if x in whole else "") for x in insults) or r"[^\s\S]"
    insult = rf"(?i)(?:^|[^\pL])(?:{either})"
    near = rf"(?i)(?:^|[^\pL])(?:(?:{SECOND_PERSON})(?:[^\pL]+\pL+){{0,3}}[^\pL]+(?:{either})|(?:{either})\pL*(?:[^\pL]+\pL+){{0,3}}[^\pL]+(?:{SECOND_PERSON})(?:$|[^\pL]))"

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        parts = [_describe(texts.slice(*cut), insult, near, bool(whole)) for cut in cuts(texts)]
        table = np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))
        return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))

    return describe(F.coalesce(text, F.lit("")))


def _describe(texts: pa.Array, insult: str, near: str, whole: bool) -> np.ndarray:
    raw, bounds = text_bytes(texts)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def apart(among: pa.Array) -> pa.Array:
        """Two spaces between words: a whole word takes one on each side, and the next word needs its own."""
        return pc.replace_substring_regex(among, r"[^\pL]+", "  ") if whole else among

    def found(pattern: str, among: pa.Array) -> np.ndarray:
        return pc.count_substring_regex(among, pattern).to_numpy(zero_copy_only=False).astype(float)

    space = IS_SPACE[raw]
    words = count(np.diff(space.astype(np.int8), prepend=1) == -1) + 1.0
    size = np.diff(bounds) + 1.0
    letter, letters = ((raw | 32) >= 97) & ((raw | 32) <= 122), _PLAIN[raw]
    if whole:  # an exclamation mark after a whole word is no letter of it
        inside = np.append(letter[1:], False)
        inside[bounds[1:] - 1] = False
        letters[(raw == 33) & ~inside[: len(raw)]] = 32
    plain = apart(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)))
    open_hits, hits = found(insult, apart(texts)), found(insult, plain)
    close = np.zeros(len(texts))
    if (some := np.flatnonzero(hits)).size:
        close[some] = found(near, plain.take(pa.array(some)))
    marks = _IS_MARK[raw]
    inner = np.zeros(len(raw), bool)
    disguise = (_PLAIN != LOWER)[raw]
    inner[1:-1] = disguise[1:-1] & letter[:-2] & letter[2:]
    return np.stack(
        [hits, hits / words, np.maximum(hits - open_hits, 0), close, count(_IS_UPPER[raw]) / size, count(marks) / size, count(raw == 33) / size, count(inner) / words],
        axis=1,
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 8000, seed: int = 7) -> ToxicityModel:
    """Learn from the texts of ``documents`` (``doc_id``, ``text``) that
    ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    ``max_rows`` bounds the labelled rows used: beyond it, about that many are
    drawn by a hash of their id.  A third of them only calibrates the scores.
    """
    hand_over_texts(documents.sparkSession)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = labels.filter(draw < max_rows / max(labels.count(), 1))
    marked = keep(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna(), "labelled-texts")
    rate = marked.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel([], None, None, rate)
    insults = find_insults(marked)
    rows = _vectors(marked.select("toxic", draw.alias("draw"), dense_features(F.col("text"), insults).alias("features")))
    rows = keep(rows, "labelled-features").coalesce(2)
    calibrates = F.pmod(F.floor(F.col("draw") * (1 << 30)), F.lit(FOLDS)) == 0
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=seed, subsamplingRate=1.0).fit(rows.filter(~calibrates))
    judged = _raw_scores(trees.transform(rows.filter(calibrates)))
    if judged.isEmpty():
        return ToxicityModel(insults, None, None, rate)
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(judged)
    return ToxicityModel(insults, trees, calibration, rate)


def _vectors(rows: DataFrame) -> DataFrame:
    """Turn the array column ``features`` into the vector that MLlib reads."""
    columns = [F.col("features")[i].alias(f"_{name}") for i, name in enumerate(FEATURES)]
    kept = [F.col(c) for c in rows.columns if c != "features"]
    return VectorAssembler(inputCols=[f"_{x}" for x in FEATURES], outputCol="features").transform(rows.select(*kept, *columns)).drop(*[f"_{x}" for x in FEATURES])


def _raw_scores(rows: DataFrame) -> DataFrame:
    return rows.withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``documents`` as the struct ``document``, with its
    ``score`` (0 to 1).  Only the column ``text`` counts."""
    hand_over_texts(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("document"))
    if model.trees is None:
        return rows.withColumn("score", F.lit(float(model.base)))
    rows = _vectors(rows.withColumn("features", dense_features(F.col("document.text"), model.insults)))
    judged = model.calibration.transform(_raw_scores(model.trees.transform(rows)))
    return judged.select("document", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
