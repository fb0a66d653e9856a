"""Centroid clustering and hard-negative mining against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postscope.llm.centroids import cluster_vectors
from postscope.llm.hard_negatives import hilbert_keys, mine_hard_negatives

# Made-up odd vectors: missing, empty, with missing or non-finite components, and of another length.
ODD = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def vectors(n: int = 600) -> np.ndarray:
    table = np.random.default_rng(4).normal(size=(n, 8)).astype(np.float32) / 3
    table[n // 3 : 2 * n // 3] = table[0]  # a common vector
    return table


def reference_clusters(ids, codes, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = codes[order[:clusters]].copy()
    for _ in range(rounds + 1):
        away = ((codes[:, None] - centres) ** 2).sum(axis=2)
        nearest, before = away.argmin(axis=1), centres.copy()
        for k in set(nearest):
            centres[k] = codes[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, away.min(axis=1), before


def test_clusters_equal_plain_distances(spark):
    table = vectors()
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(table)] + [(1000 + i, v, 0, "x") for i, v in enumerate(ODD)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=6, rounds=3, width=8).collect()
    codes = np.floor(table.astype(float) * 64).astype(int)
    nearest, away, centres = reference_clusters(range(600), codes, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == {i: (nearest[i], away[i]) for i in range(600)}
    assert {r.inertia for r in found} == {away.sum()}
    for r in found:
        assert r.cluster_inertia == away[nearest == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_repeated_and_huge_vectors(spark):
    rows = [(None, [0.0] * 8, 0, ""), (5, [1.0] * 8, 0, ""), (5, [1.0] * 8, 0, ""), (6, [3e38] * 8, 0, "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=9, width=8).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.distance) for r in found) == [(False, 5, 0), (False, 5, 0), (False, 6, 0), (True, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), width=8).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2), (1, 3)])
def test_curve_steps_to_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def reference_negatives(ids, labels, codes, asks, positives, negatives):
    rows = set()
    for q in np.flatnonzero(asks):
        scores = codes @ codes[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q]
        for p in [i for i in order if labels[i] == labels[q]][:positives]:
            fits = [i for i in order if labels[i] != labels[q] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            rows |= {(ids[q], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:negatives])}
    return rows


def test_hard_negatives_equal_brute_force(spark):
    table, ids = vectors(), np.arange(600)
    labels = np.random.default_rng(5).integers(0, 3, 600)
    labels[::200] = 7  # labels with few positives
    rows = [(i, v.tolist(), int(k), "x") for i, v, k in zip(ids.tolist(), table, labels, strict=True)]
    rows += [(1000 + 20 * i, v, 1, "x") for i, v in enumerate(ODD[:5])] + [(2000, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, positives=4, negatives=6, rows_per_block=50).collect()
    want = reference_negatives(ids, labels, np.floor(table.astype(float) * 256).astype(int), ids % 20 == 0, 4, 6)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_of_odd_tables(spark):
    def mined(rows):
        return mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, scale=1).collect()

    assert mined([]) == []
    assert mined([(0, [1.0], 1, ""), (1, [1.0], 2, "")]) == []  # no positive
    # A repeated anchor asks once; a repeated negative counts twice; the vector of another length never counts.
    rows = [(0, [10.0], 1, ""), (0, [10.0], 1, ""), (1, [10.0], 1, ""), (2, [5.0], 2, ""), (2, [5.0], 2, ""), (3, [5.0, 5.0], 2, "")]
    assert [tuple(r) for r in sorted(mined(rows))] == [(0, 1, 1, 2, 100, 50), (0, 1, 2, 2, 100, 50)]
