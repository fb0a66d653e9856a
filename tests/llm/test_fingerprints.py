"""SimHash fingerprints against Spark's hash function, and their groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from postscope.llm.fingerprints import _links, fingerprint, similar_fingerprints


def spark_fingerprint(spark, text: str, width: int) -> int:
    words = text.lower().split()
    runs = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
    hashes = [r.h for r in spark.createDataFrame([(x,) for x in runs], "run string").select(F.xxhash64("run").alias("h")).collect()]
    ones = [sum(h >> k & 1 for h in hashes) for k in range(64)]
    value = sum(1 << k for k in range(64) if 2 * ones[k] > len(hashes))
    return value - (value >> 63 << 64)


def test_fingerprints_equal_the_bitwise_majority(spark):
    words = random.Random(3).choices("Able baker CHARLIE d eagle ф日本 \x0b".split(" "), k=4_000)
    for text in ["one", "Two  words", "\tthree\r\nwords here ", " ".join(words)]:
        for width in (1, 3, 5):
            assert fingerprint(text, width) == spark_fingerprint(spark, text, width)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("a\u00a0b c", 3) != fingerprint("a b c", 3)  # a no-break space isn't white space


def grouped(bits: list[int], radius: int) -> list[int]:
    """Each fingerprint's group by comparing all pairs."""
    table = np.array(bits, np.int64)
    close = np.bitwise_count((table[:, None] ^ table).view(np.uint64)) <= radius
    group = np.arange(len(bits))
    while (lower := np.array([group[row].min() for row in close])).tolist() != group.tolist():
        group = lower
    return group.tolist()


def test_links_join_the_same_groups_as_all_pairs(spark):
    chance = random.Random(8)
    bits = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(40):
        value = chance.getrandbits(64)
        for _ in range(chance.choice([1, 2, 60])):  # chains of small steps
            bits.add(value - (value >> 63 << 64))
            for _ in range(chance.randint(1, 4)):
                value ^= 1 << chance.randrange(64)
    bits = sorted(bits)
    want = grouped(bits, 3)
    for parts in (1, 2, 4):
        classes = spark.createDataFrame([(x,) for x in bits], "fingerprint long")
        place, group = {x: i for i, x in enumerate(bits)}, list(range(len(bits)))
        links = [(place[r.a], place[r.b]) for r in _links(classes, 3, parts).collect()]
        for _ in bits:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == want


def test_documents_of_every_kind(spark):
    long = " ".join(random.Random(1).choices([f"w{i}" for i in range(5_000)], k=150_000))
    rows = [(7, long), (3, long + " end"), (9, None), (4, ""), (None, " "), (9, None), (5, "Same text here"), (6, "same  TEXT here")]
    df = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, component_id string")
    found = [(r.doc_id, r.component_id) for r in similar_fingerprints(df, width=3).collect()]
    assert sorted(found, key=str) == sorted([(7, 3), (3, 3), (9, 4), (4, 4), (None, 4), (9, 4), (5, 5), (6, 5)], key=str)
    assert similar_fingerprints(df.limit(0)).count() == 0
