"""Search vectors in blocks: each block is indexed once, by one task, and the
queries stream past its index."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries searched at a time.
QUERIES = 256


class Index(Protocol):
    def search(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its best vectors, but for its own.
        Scores below a query's bound (higher is better) may be left out."""


def is_finite(vector: Column) -> Column:
    """True for vectors with components, none of them null, NaN or infinite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def block_count(vectors: DataFrame, rows_per_block: int) -> int:
    return max(-(-vectors.count() // rows_per_block), 1)


def block_of(vec_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int")


def search_blocks(
    vectors: DataFrame, queries: DataFrame, blocks: int, build: Callable[[np.ndarray, np.ndarray], Index], k: int
) -> DataFrame:
    """Search each query's ``block`` for its ``k`` best vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (doubles), ``queries`` also ``block`` and
    ``bound``, the least score still of use.  Returns ``query_id``, ``vec_id`` and
    ``score``.  Vectors are compared only with vectors of the same length.
    Memory: one block of vectors and its index.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index = None, None
        ids: list[np.ndarray] = []
        rows: list[np.ndarray] = []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("size", "block", "is_query")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                if start == stop:
                    continue
                size, block, is_query = keys[start]
                if (size, block) != key:
                    key, index, ids, rows = (size, block), None, [], []
                part = batch.slice(start, stop - start)
                own, values = part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(-1, size)
                if not is_query:
                    ids.append(own)
                    rows.append(values)
                    continue
                if not rows:
                    continue
                index = index or build(np.concatenate(ids), np.concatenate(rows))
                bounds = part["bound"].to_numpy()
                for i in range(0, len(own), QUERIES):
                    some = slice(i, i + QUERIES)
                    found = list(index.search(own[some], values[some], bounds[some], k))
                    yield pa.record_batch(
                        {
                            "query_id": np.repeat(own[some], [len(x) for x, _ in found]),
                            "vec_id": np.concatenate([x for x, _ in found]).astype(np.int64),
                            "score": np.concatenate([y for _, y in found]).astype(np.float64),
                        }
                    )

    stored = vectors.select("vec_id", "vector", block_of("vec_id", blocks).alias("block"), F.lit(0).alias("is_query"), F.lit(0.0).alias("bound"))
    asked = queries.select("vec_id", "vector", "block", F.lit(1).alias("is_query"), "bound")
    together = stored.union(asked).withColumn("size", F.size("vector"))
    dealt = together.repartitionById(blocks, F.col("block")).sortWithinPartitions("size", "block", "is_query")
    return dealt.mapInArrow(search, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ids of each query by score, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    same_pair = Window.partitionBy("query_id", "vec_id").orderBy(F.desc("score"))
    found = found.repartition("query_id").withColumn("copy", F.row_number().over(same_pair)).filter("copy = 1").drop("copy")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class Distinct:
    """The distinct vectors of a block.  Of equal vectors only the ``k`` + 1
    smallest ids can be among the ``k`` best of any query, so only they are kept."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        vectors = np.ascontiguousarray(vectors) + 0.0  # -0.0 equals 0.0
        order = vectors.view(f"V{vectors.shape[1] * 8}").ravel().argsort()
        rows = vectors[order]
        first = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
        self.vectors = rows[first]
        group = np.cumsum(first) - 1
        self.repeats = len(np.unique(ids)) < len(ids)
        ids, group = ids[order][by_id := np.lexsort((ids[order], group))], group[by_id]
        if self.repeats:
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (group[1:] != group[:-1])])
            ids, group = ids[new], group[new]
        keep = np.arange(len(ids)) - np.searchsorted(group, group) <= k
        self.ids = ids[keep]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(group[keep]))])

    def expand(self, rows: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all kept copies of the given distinct vectors."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.ends[rows] - before, sizes) + np.arange(sizes.sum())], np.repeat(scores, sizes)


def best(ids: np.ndarray, scores: np.ndarray, own: int, k: int, repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id, without the query itself.
    With ``repeats``, an id may come more than once; its highest score counts."""
    other = ids != own
    ids, scores = ids[other], scores[other]
    order = np.lexsort((ids, -scores))
    if repeats:
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order[:k]], scores[order[:k]]
