"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from postscope.llm.components import connected_components
from postscope.llm.near_duplicates import PART, _shared_grams, _shingle_table, near_duplicates
from postscope.llm.text_bytes import text_bytes, word_hashes


def all_pairs(rows, width, percent):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {d: (len(sets[d]), component[d]) for d in sets}


def documents():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "  x"), (6, "a b c d e f g h")]
    for base in range(12):
        text = rng.choices(words, k=rng.choice([12, 40, 90]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy) + (f"\n{passage}" if base % 2 else "")))
    return rows


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_equals_all_pairs(spark, width, percent):
    rows = documents()
    df = spark.createDataFrame([(d, t, -d, "x") for d, t in rows], "doc_id long, text string, component_id long, set_key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=width, percent=percent).collect()}
    assert got == all_pairs(rows, width, percent)


def test_common_ngrams_lose_no_link(spark):
    """All documents share ten words, just too few to link them; only some share one or two more."""
    rng, rows = random.Random(12), []
    common = [f"common{i}" for i in range(10)]
    for i in range(1_200):
        own = [f"w{rng.randrange(20_000)}" for _ in range(4)]
        rows.append((i, " ".join([*common, *own])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    lists = _shared_grams(_shingle_table(df, 1, 60))
    assert lists.agg({"members": "max"}).first()[0] > 4 * PART
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=1, percent=60).collect()}
    assert got == all_pairs(rows, 1, 60)
    assert 10 < len({component for _, component in got.values()}) < 1_190


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A B C D E F"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got)[-3:] == [(1, 1), (1, 1), (2, 1)]
    assert len(got) == 5
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 99), (None, 3), (100, 99)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {100: 99}


def test_a_very_long_word_hashes_like_any_other():
    """Words longer than the table of powers, next to short ones."""
    long = "aBcdefg" * 100_000
    texts = pa.array([f"x {long} y", long.lower(), long[:-1] + "h", "y x"])
    words, ends = word_hashes(*text_bytes(texts))
    assert ends.tolist() == [0, 3, 4, 5, 7]
    x, first, y, same, other, y_again, x_again = words.tolist()
    assert (first, x, y) == (same, x_again, y_again) and len({x, y, first, other}) == 4
