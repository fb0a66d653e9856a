"""Exact search for the highest inner products with ball trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import keep
from postscope.llm.vector_blocks import Distinct, best, block_count, block_of, is_finite, ranked, search_blocks


class BallTree:
    """Nested balls around the vectors.  No vector of a ball has an inner product
    with a query above the centre's plus radius times the query's length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, leaf: int):
        self.rows = Distinct(ids, vectors, k)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | np.ndarray] = []
        self._grow(np.arange(len(self.rows.vectors)), leaf)
        self.balls, self.sizes = np.array(self.centres), np.array(self.radii)

    def _grow(self, members: np.ndarray, leaf: int) -> int:
        inside, node = self.rows.vectors[members], len(self.children)
        centre = inside.mean(axis=0)
        away = np.linalg.norm(inside - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        self.children.append(members)
        if len(members) > leaf:
            one = inside[away.argmax()]
            other = inside[np.linalg.norm(inside - one, axis=1).argmax()]
            order, half = np.argsort(inside @ (other - one)), len(members) // 2
            self.children[node] = self._grow(members[order[:half]], leaf), self._grow(members[order[half:]], leaf)
        return node

    def search(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.linalg.norm(vectors, axis=1)
        most = vectors @ self.balls.T + lengths[:, None] * self.sizes
        most += 1e-9 * (np.abs(most) + 1)  # rounding must not hide a vector
        for own, vector, limits, bound in zip(ids, vectors, most.tolist(), bounds, strict=True):
            yield self._search(own, vector, limits, bound, k)

    def _search(self, own: int, vector: np.ndarray, limits: list[float], bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Open balls by falling upper bound until none can reach the k-th score."""
        top, scores = np.zeros(0, np.int64), np.zeros(0)
        queue = [(-limits[0], 0)]
        while queue and -queue[0][0] >= bound:
            node = self.children[heapq.heappop(queue)[1]]
            if isinstance(node, tuple):
                for child in node:
                    if limits[child] >= bound:
                        heapq.heappush(queue, (-limits[child], child))
                continue
            products = self.rows.vectors[node] @ vector
            if len(node := node[products >= bound]):
                more, values = self.rows.expand(node, products[products >= bound])
                top, scores = best(np.concatenate([top, more]), np.concatenate([scores, values]), own, k, self.rows.repeats)
                if len(top) == k:
                    bound = max(bound, scores[-1])
        return top, scores


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, *, scale: int = 256, rows_per_block: int = 8_192, leaf: int = 64) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components x count as the integer floor(``scale`` * x), so scores are exact
    integers (below 2^53).  ``vectors`` has ``vec_id`` and ``embedding``; rows with
    ``is_query`` are searched against all others.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.  Vectors that are null, empty, or
    hold null or non-finite components take no part, nor do rows without an id.  Rows that share
    an id are one item with several vectors, which scores as its best pair does.

    A query first searches the block it lies in.  Its k-th score there goes
    with it to all other blocks, which skip every ball that can't reach it.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("vector"))).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    blocks = block_count(rows, rows_per_block)
    queries = rows.filter("asked").withColumn("home", block_of("vec_id", blocks))

    def search(asked: DataFrame) -> DataFrame:
        return search_blocks(rows, asked, blocks, lambda ids, x: BallTree(ids, x, k, leaf), k)

    found = keep(search(queries.select("vec_id", "vector", F.col("home").alias("block"), F.lit(float("-inf")).alias("bound"))), "home-products")
    if blocks > 1:
        reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count_distinct("vec_id").alias("n")).filter(F.col("n") >= k)
        bound = F.coalesce("least", F.lit(float("-inf"))).alias("bound")
        away = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = found.union(search(away.filter("block != home").select("vec_id", "vector", "block", bound)))
    return ranked(found, k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
