"""Sharding and mixing."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from postscope.llm.mixing import mix_sources, route, share_targets, take_mix, word_count
from postscope.llm.sharding import Range, balanced_cuts, shard_documents, smallest_capacity


def fits(sizes, shards, capacity):
    used, filled = 1, 0
    for size in sizes:
        if size > capacity:
            return False
        if filled + size > capacity:
            used, filled = used + 1, 0
        filled += size
    return used <= shards


def test_smallest_capacity_by_trial():
    rng = random.Random(5)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 40))]
        want = next(c for c in range(sum(sizes) + 1) if fits(sizes, 4, c))
        assert smallest_capacity([Range(i, 0, s, True) for i, s in enumerate(sizes)], 4) == want


def test_cuts_keep_the_capacity_and_leave_no_shard_empty():
    rng = random.Random(9)
    for _ in range(300):
        sizes, shards = [rng.choice([1, 5, 30]) for _ in range(rng.randint(0, 30))], rng.randint(1, 8)
        capacity = smallest_capacity([Range(i, 0, s, True) for i, s in enumerate(sizes)], shards)
        ends = [0, *balanced_cuts(sizes, shards, capacity), len(sizes)]
        parts = [sizes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        assert sum(parts, []) == sizes and max(map(sum, parts)) == capacity
        assert sum(map(bool, parts)) == min(shards, len(sizes))


def test_equal_groups_use_all_shards(spark):
    df = spark.createDataFrame([(i, f"text {i % 12:05}") for i in range(1200)], "doc_id long, text string")
    sizes = Counter(r.shard for r in shard_documents(df, shards=8).collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) == 200


def test_shards_are_whole_and_as_small_as_possible(spark):
    rng = random.Random(6)
    texts = [None, "", "é" * 9] + ["x" * rng.randint(0, 60) + str(i % 300) for i in range(900)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shard_documents(df, shards=5).join(df.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("text"), 4).alias("key")), "doc_id").collect()
    assert len(rows) == len(texts)
    slots, groups, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        data = (r.text or "").encode()
        assert r.size == len(data) + 1 and r.text_crc32 == (None if r.text is None else zlib.crc32(data))
        slots[r.shard].append(r.slot)
        groups[r.text].add(r.shard)
        sizes[r.key] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    line = [size for _, size in sorted(sizes.items())]
    largest = max(Counter({s: sum(r.size for r in rows if r.shard == s) for s in slots}).values())
    assert fits(line, 5, largest) and not fits(line, 5, largest - 1)


def test_large_groups_leave_the_other_shards_to_the_others(spark):
    for large in ({"a" * 99: 100}, {"a" * 99: 100, "b" * 99: 40}, {"a" * 99: 100, "b" * 99: 100, "c" * 99: 100}):
        texts = [text for text, n in large.items() for _ in range(n)] + [f"{i:09}" for i in range(2000)]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        sizes, shard_of = Counter(), defaultdict(set)
        for r in shard_documents(df, shards=8).collect():
            sizes[r.shard] += r["size"]
            shard_of[texts[r.doc_id]].add(r.shard)
        own = {s for text in large for s in shard_of[text]}
        assert sorted(sizes) == list(range(8)) and len(own) == len(large)
        assert sorted(sizes[s] for s in own) == sorted(100 * n for n in large.values())
        others = [size for s, size in sizes.items() if s not in own]
        assert sum(others) == 20_000 and max(others) - min(others) <= 100


def test_sharding_an_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_targets_stop_at_the_cap():
    targets = share_targets({"a": 100, "b": 10, None: 1000}, {"a": 1, "b": 2, None: 3}, 3)
    assert targets["b"] == 30 and sum(targets.values()) == pytest.approx(1110)
    assert targets["a"] == pytest.approx(270) and targets[None] == pytest.approx(810)


def test_flow_prefers_unseen_words():
    patterns = {"a": (100, ["a"]), "ab": (50, ["a", "b"]), "b": (10, ["b"])}
    assert route(patterns, {"a": 100, "b": 60}, 3) == {"a": 100, "ab": 50, "b": 10}
    assert route(patterns, {"a": 0, "b": 200}, 3) == {"a": 0, "ab": 150, "b": 30}


def cheapest(patterns, quotas, copies):
    """The least cost of the fullest flow, by trying all amounts."""
    names, best = sorted(patterns), {}
    for amounts in itertools.product(*[range(copies * patterns[p][0] + 1) for p in names]):
        # Each source set must hold enough quota for the patterns that have no other source.
        groups = [set(x) for n in range(1, len(quotas) + 1) for x in itertools.combinations(quotas, n)]
        if all(sum(a for a, p in zip(amounts, names, strict=True) if set(patterns[p][1]) <= g) <= sum(quotas[s] for s in g) for g in groups):
            cost = sum(sum(k // patterns[p][0] + 1 for k in range(a)) for a, p in zip(amounts, names, strict=True) if a)
            best[sum(amounts)] = min(best.get(sum(amounts), cost), cost)
    return max(best), best[max(best)]


def test_flow_equals_trying_all_amounts():
    rng = random.Random(3)
    for _ in range(40):
        patterns = {p: (rng.randint(1, 3), list(p)) for p in ("a", "ab", "b", "bc")}
        quotas = {s: rng.randint(0, 7) for s in "abc"}
        taken = route(patterns, quotas, 3)
        cost = sum(sum(k // patterns[p][0] + 1 for k in range(n)) for p, n in taken.items())
        assert (sum(taken.values()), cost) == cheapest(patterns, quotas, 3)


def test_mix_reaches_targets_past_long_documents(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([3, 7, 20, 400, 3000]), f"s{i % 4}") for i in range(800)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, size int, source string"), F.col("size"), F.array("source"), [1, 2, 3]).collect()
    source, taken, target, left_out = {r[0]: r[2] for r in rows}, Counter(), {}, {}
    for r in mix:
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
        left_out.setdefault(source[r.doc_id], []).append((r.copies, r["size"]))
    for s, t in target.items():
        smallest = min((size for copies, size in left_out[s] if copies == min(c for c, _ in left_out[s])), default=0)
        assert abs(taken[s] - t) <= max(smallest / 2, t / 100) + 1


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["s1", "s2", "s2", "s2", None])) for i in range(3000)] + [(3000, None, "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit("x"))
    mix = mix_sources(df, word_count(F.col("text")), F.array("source"), [1, 2, 3]).collect()
    source = {r[0]: r[2] for r in rows}
    taken, targets = Counter(), {}
    for r in mix:
        assert 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r["size"] * r.copies
        targets[source[r.doc_id]] = r.target
    assert len(mix) == 3001 and all(abs(taken[s] - t) <= 41 for s, t in targets.items())
    rows_taken = take_mix(df, word_count(F.col("text")), F.array("source"), [1, 2, 3])
    assert rows_taken.columns == df.columns
    assert rows_taken.count() == sum(r.copies for r in mix)


def test_mixing_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(df, word_count(F.col("text")), F.array("source"), [1]).count() == 0
