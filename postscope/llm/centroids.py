"""Clustering of integer-scaled vectors around centroids, with lookup tables for distances."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import keep
from postscope.llm.vector_blocks import is_finite

#: Scaled components beyond this bound count as the bound, so that distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors whose distances are looked up at a time.
ROWS = 4_096


def distances(codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors to all centroids.

    Each dimension holds few different integers.  The squared difference of
    every one that occurs there to every centroid is worked out once, in a
    table; a distance is then the sum of one table entry a dimension.
    """
    total = np.zeros((len(codes), len(centroids)), np.int64)
    for values, centres in zip(codes.T, centroids.T, strict=True):
        occurring, entry = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - centres[None, :]) ** 2
        total += table[entry]
    return total


def _codes(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        yield part, part["codes"].flatten().to_numpy().astype(np.int64).reshape(len(part), -1)


def _sums(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the number of vectors nearest to each centroid, and their sum by dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        totals, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, codes in _codes(batch):
                nearest = distances(codes, centroids).argmin(axis=1)
                counts += np.bincount(nearest, minlength=k)
                np.add.at(totals, nearest, codes)
        cluster, dimension = np.indices((k, width), np.int32)
        yield pa.record_batch(
            {"cluster": cluster.ravel(), "dimension": dimension.ravel(), "total": totals.ravel(), "n": np.repeat(counts, width)}
        )

    return add


def _assigned(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in _codes(batch):
                away = distances(codes, centroids)
                nearest = away.argmin(axis=1)
                yield pa.record_batch(
                    {"vec_id": part["vec_id"], "cluster": nearest.astype(np.int32), "distance": away[np.arange(len(codes)), nearest]}
                )

    return assign


def cluster_vectors(vectors: DataFrame, *, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` moves of the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that don't have ``width``
    components, or hold null or non-finite ones, take no part.  Components x
    count as the integer floor(``scale`` * x), between -2^27 and 2^27, so every
    machine and every order of rows gives the same result.

    The vectors with the smallest SHA-256 of ``seed:vec_id`` are the first
    centroids (a null id reads as empty; of a repeated id, smaller vectors come
    first).  With fewer vectors there are fewer centroids.  Each round moves every
    centroid to the mean of the vectors nearest to it, rounded down; one without
    vectors stays.  Equally near centroids: the smaller number gets the vector.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia``, the sums of ``distance`` over the cluster and
    over all (null beyond 64 bits), and ``centroid_sha256`` of the centroid's
    components joined by commas.

    The driver holds the centroids and one sum a centroid and dimension, at any number of vectors.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    codes = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.filter(is_finite(vector) & (F.size("embedding") == width)).select(F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes"))
    rows = keep(rows, "vector-codes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "codes").limit(clusters).collect()
    centroids = np.array([row.codes for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        sums = rows.mapInArrow(_sums(centroids), "cluster int, dimension int, total long, n long")
        for row in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
            centroids[row.cluster, row.dimension] = row.total // row.n

    found = keep(rows.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "assigned-vectors")
    own = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids.tolist()]
    every = None if None in own.values() or sum(own.values()) >= 1 << 63 else sum(own.values())
    described = spark.createDataFrame(
        [(k, own.get(k), every, name) for k, name in enumerate(names)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
