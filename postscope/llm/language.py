"""Language identification that allows for documents in several languages.

Each document is taken as a mixture: every letter n-gram comes from one of its
languages.  Expectation-maximisation finds the shares, and a language counts
only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import hand_over_texts, summed
from postscope.llm.text_bytes import LOWER, cuts, text_bytes

#: Hash cells of byte trigrams, and how many texts are worked on at once.
CELLS, TEXTS = 1 << 12, 512
#: Trigrams overlap, so three of them count as one observation.
OVERLAP = 3
#: Log-likelihood that each further language must gain, times log(observations).
PENALTY = 2.0
STEPS = 12
UNKNOWN = "und"

_SYMBOL = LOWER.copy()
_SYMBOL[:128][~np.char.isalpha(np.array([chr(i) for i in range(128)]))] = 0x20


class LanguageModel(NamedTuple):
    names: list[str]
    #: Probability of each n-gram cell in each language: a row for each cell.
    probabilities: np.ndarray


def _gram_table(texts: pa.Array) -> np.ndarray:
    """N-gram counts: a row for each text, a column for each cell."""
    raw, bounds = text_bytes(texts)
    symbols = _SYMBOL[raw].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    if len(raw) < 3:
        return np.zeros((len(texts), CELLS), np.int64)
    grams = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    inside = (owner[:-2] == owner[2:]) & (grams != 0x202020)
    cells = (grams[inside] * np.uint32(2654435761)) >> np.uint32(20)
    keys = owner[:-2][inside].astype(np.int64) * CELLS + cells
    return np.bincount(keys, minlength=len(texts) * CELLS).reshape(len(texts), CELLS)


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Count the n-grams of every row of (``text``, ``lang``) by language.
    Rows without text or language teach nothing."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, length in cuts(batch["text"], 1 << 20, TEXTS):
                grams = _gram_table(batch["text"].slice(start, length))
                langs = np.array(batch["lang"].slice(start, length).to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = grams[langs == lang].sum(axis=0) + sums.get(lang, 0)
        yield pa.record_batch(
            {"key": pa.array(list(sums), pa.string()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    hand_over_texts(documents.sparkSession)
    known = documents.select("text", "lang").dropna()
    total = summed(known.mapInArrow(count, "key string, counts binary"))
    names = sorted(total)
    counts = np.stack([total[name] for name in names], axis=1) + 0.5 if names else np.ones((CELLS, 0))
    return LanguageModel(names, counts / counts.sum(axis=0))


def _shares(counts: np.ndarray, likely: np.ndarray, firsts: np.ndarray, owner: np.ndarray, allowed: np.ndarray):
    """Expectation-maximisation for many texts at once: each text's language
    shares among the allowed ones, and its log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    sizes = np.add.reduceat(counts, firsts)
    for _ in range(STEPS):
        parts = shares[owner] * likely
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, firsts, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(counts * np.log((shares[owner] * likely).sum(axis=1)), firsts)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The share of each learned language in each text; all 0 where a text has no n-gram."""
    table = _gram_table(texts)
    result = np.zeros((len(texts), len(model.names)))
    if not model.names:
        return result
    rows = np.flatnonzero(table.any(axis=1))
    ranking, best = None, np.full(len(texts), -np.inf)
    for size in [0, *range(1, len(model.names) + 1)]:
        if not len(rows):
            break
        owner, cells = np.nonzero(table[rows])
        counts, likely = table[rows][owner, cells].astype(float), model.probabilities[cells]
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        if not size:  # all languages, to rank them
            shares, _ = _shares(counts, likely, firsts, owner, np.ones((len(rows), len(model.names))))
            ranking = np.zeros_like(result, dtype=int)
            ranking[rows] = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
            continue
        shares, fit = _shares(counts, likely, firsts, owner, (ranking[rows] < size).astype(float))
        seen = np.add.reduceat(counts, firsts) / OVERLAP
        fit = fit / OVERLAP - PENALTY * size * np.log(seen + 1)
        better = fit > best[rows]
        rows = rows[better]
        result[rows], best[rows] = shares[better], fit[better]
    return result


def detect_language(text: Column, model: LanguageModel, documents: DataFrame) -> Column:
    """A struct of ``lang`` (the language with the largest share) and
    ``score`` (that share, 0 to 1).  Null texts and texts without a letter are
    ``und`` with score 0; ties go to the first language by name.

    A letter text of one or two bytes has no n-gram: it gets the first
    language by name and an equal share of the score."""
    hand_over_texts(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def detect(texts: pa.Array) -> pa.Array:
        model, langs, scores = shared.value, [], []
        for start, length in cuts(texts, 1 << 20, TEXTS):
            shares = language_shares(texts.slice(start, length), model)
            shares[~shares.any(axis=1)] = 1 / max(len(model.names), 1)
            langs.extend(np.array(model.names)[shares.argmax(axis=1)])
            scores.extend(np.clip(shares.max(axis=1), 0, 1))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.names:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), detect(text)).otherwise(unknown)
