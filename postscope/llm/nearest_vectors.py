"""Approximate nearest neighbours from a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.vector_blocks import Distinct, best, block_count, is_finite, ranked, search_blocks


class Forest:
    """Trees that halve the vectors again and again at the median of a random
    direction.  Equal vectors are indexed once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, trees: int, leaf: int, inspect: int):
        self.rows, self.inspect = Distinct(ids, vectors, k), inspect
        self.random = np.random.default_rng(5)
        self.normals: list[np.ndarray] = []
        self.limits: list[float] = []
        self.children: list[tuple[int, int]] = []  # at least 0: an inner node; below: a leaf
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(self.rows.vectors)), leaf) for _ in range(trees)]
        self.directions = np.array(self.normals).reshape(-1, vectors.shape[1])

    def _grow(self, members: np.ndarray, leaf: int) -> int:
        if len(members) <= leaf:
            self.leaves.append(members)
            return -len(self.leaves)
        one, other = self.rows.vectors[self.random.choice(members, 2, replace=False)]
        normal = (one - other) / np.linalg.norm(one - other)
        along = self.rows.vectors[members] @ normal
        order, half = np.argsort(along), len(members) // 2
        node = len(self.children)
        self.normals.append(normal)
        self.limits.append((along[order[half - 1]] + along[order[half]]) / 2)
        self.children.append((0, 0))
        self.children[node] = self._grow(members[order[:half]], leaf), self._grow(members[order[half:]], leaf)
        return node

    def search(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        margins = vectors @ self.directions.T - np.array(self.limits)
        for own, vector, margin in zip(ids, vectors, margins.tolist(), strict=True):
            rows = self._candidates(margin)
            apart = np.sqrt(((self.rows.vectors[rows] - vector) ** 2).sum(axis=1))
            yield best(*self.rows.expand(rows, -apart), own, k, self.rows.repeats)

    def _candidates(self, margin: list[float]) -> np.ndarray:
        """Leaves of all trees, nearest to the query's side first, from one queue."""
        queue, found, seen = [(-np.inf, root) for root in self.roots], [], 0
        heapq.heapify(queue)
        while queue and seen < self.inspect:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                left, right = self.children[node]
                near, far = (right, left) if margin[node] > 0 else (left, right)
                heapq.heappush(queue, (max(distance, abs(margin[node])), far))
                node = near
            found.append(self.leaves[-node - 1])
            seen += len(found[-1])
        return np.unique(np.concatenate(found))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, *, rows_per_block: int = 16_384, trees: int = 8, leaf: int = 32, inspect: int = 14_000
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows with ``is_query`` are searched
    against all others.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the exact distance; ties go to the smaller id.  Vectors that are null,
    empty, zero, or hold null or non-finite components take no part, nor do rows without an
    id.  Rows that share an id are one item with several vectors, as near as its nearest pair.

    Every block of about ``rows_per_block`` rows has a forest of its own.  A query reads
    leaves there until it has seen ``inspect`` entries, counted once per tree.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    blocks = block_count(rows, rows_per_block)
    queries = rows.filter("asked").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("bound", F.lit(float("-inf")))
    found = search_blocks(rows, queries, blocks, lambda ids, x: Forest(ids, x, k, trees, leaf, inspect), k)
    return ranked(found, k).select("query_id", "rank", "vec_id", (-F.col("score")).alias("score"))
