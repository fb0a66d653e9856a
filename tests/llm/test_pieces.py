"""SentencePiece columns against the library that made the model."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from postscope.llm.pieces import Pieces, decode_pieces, encode_pieces

ODD = [
    "", " ", "    ", "a", "  Hello   world\n\tx ﬁ é　a ", "▁x ▁", "日本語 テスト 😀😀", "a" * 3000, "===---" * 40,
    "\x00\x01 b", "\x00\x02 b", "don't  stop", "x" + " " * 50 + "y",
]  # made up for the test


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_equals_the_library(model):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abcdeinrst    é日\n.,=-012ingtheüß") for _ in range(rng.randint(0, 80))) for _ in range(2000)]
    ids, bounds = Pieces(model).encode(texts)
    want = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want


def test_long_texts_equal_the_library(model):
    rng = random.Random(5)
    alphabets = ["日本語中文字学生先", "abcdef0123456789", "ab  é\n", "a", " ", "щжю"]
    texts = ["".join(rng.choice(x) for _ in range(40_000)) for x in alphabets] + ["end"]
    ids, bounds = Pieces(model).encode(texts)
    want = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want


def test_round_trip_of_a_column(spark, model):
    texts = [t for t in ODD if "▁" not in t] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("pieces", encode_pieces(F.col("text"), model, spark))
    got = df.select("pieces.exact", decode_pieces(F.col("pieces.ids"), model, spark).alias("back")).collect()
    assert [r.back for r in got] == texts and all(r.exact for r in got)
    odd = spark.createDataFrame([("a▁b",)], "text string").select(encode_pieces(F.col("text"), model, spark).exact)
    assert not odd.first()[0]
