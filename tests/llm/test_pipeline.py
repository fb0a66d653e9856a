"""Each stage of the corpus pipeline, and all of them together, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"


def text(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)], k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", source, 0, "r", "s") for i, t, source in rows], SCHEMA)


def test_near_duplicates_go_by_text_not_by_id(spark):
    rows = [(1, text(1), "a"), (1, text(2), "a"), (2, text(1) + " end", "b"), (None, text(3), "a"), (None, text(3), "a"), (3, None, "a"), (3, "", "a"), (None, None, "a")]
    kept = pipeline.drop_near_duplicates(spark, table(spark, rows).coalesce(1), "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, text(1)), (1, text(2)), (None, text(3)), (3, None), (3, ""), (None, None)], key=str)


def test_unknown_languages_go(spark):
    rows = [(1, text(1), "a"), (None, text(1), "a"), (2, "123 456", "a"), (3, None, "a"), (4, "", None)]
    assert sorted(pipeline.drop_unknown_language(spark, table(spark, rows), "").collect(), key=str) == sorted(table(spark, rows[:2]).collect(), key=str)


def test_mixed_documents_keep_their_rows(spark):
    rows = [(i % 40 or None, text(i, 10), "ab"[i % 2]) for i in range(200)]
    docs = table(spark, rows)
    mixed = pipeline.mix_to_weights(spark, docs, "").collect()
    assert set(mixed) <= set(docs.collect())
    words = {s: 10 * sum(r.source == s for r in mixed) for s in "ab"}
    assert words["a"] == pytest.approx(667, abs=60) and words["b"] == pytest.approx(1333, abs=60)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_of_an_empty_table(spark, sf_small, name):
    docs = table(spark, [])
    out = dict(pipeline.STAGES)[name](spark, docs, sf_small)
    assert out.count() == 0 and (name == "encoding" or out.columns == docs.columns)


def test_toxic_documents_go_and_others_stay(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(data_dir, "labels.parquet")).collect()}
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, data_dir).select("doc_id").collect()}
    toxic = [d for d, t in labels.items() if t == 1]
    clean = [d for d, t in labels.items() if t == 0]
    assert toxic and sum(d in kept for d in toxic) <= 0.1 * len(toxic)
    assert sum(d in kept for d in clean) >= 0.99 * len(clean)


def test_the_whole_pipeline(spark, sf_small):
    documents = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    out = pipeline.run(spark, sf_small).collect()
    assert 0 < len({r.doc_id for r in out}) < len(documents) and {r.doc_id for r in out} <= set(documents)
    assert all(r.round_trip and r.n_pieces == len(r.pieces) > 0 for r in out)
