"""Hard negatives: vectors of other labels that score somewhat below an anchor's positives.

Vectors lie in blocks along a Hilbert curve.  Each block has a zone map, the
least and greatest value in each dimension, from which interval arithmetic tells
the scores that an anchor can meet there.  Only blocks that can hold results are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.llm.shared import arrow_batches, keep
from postscope.llm.vector_blocks import is_finite

#: The curve runs through the dimensions with the largest variance, this many of them, with this many bits each.
DIMENSIONS, BITS = 16, 4
#: Anchors and zone maps that are handled together.
ANCHORS, ZONES = 256, 1_024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with ``bits``-bit coordinates, one
    row a point (Skilling's method).  Points next to each other on the curve are neighbours."""
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = (one << np.uint64(level)) - one
        for axis in x:
            turned = (axis >> np.uint64(level)) & one == one
            swapped = np.where(turned, 0, (x[0] ^ axis) & low).astype(np.uint64)
            axis ^= swapped
            x[0] ^= np.where(turned, low, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= ((x[-1] >> np.uint64(level)) & one) * ((one << np.uint64(level)) - one)
    x ^= flips
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << one) | ((axis >> np.uint64(level)) & one)
    return keys


def _ordered(rows: DataFrame) -> DataFrame:
    """``rows`` in the order of the curve; vectors of each length for themselves."""
    values = rows.select("size", F.posexplode("vector").alias("dimension", "x")).groupBy("size", "dimension")
    spread = values.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("spread"))
    widest = Window.partitionBy("size").orderBy(F.desc("spread"), "dimension")
    axes: dict[int, list[tuple[int, float, float]]] = {}
    for row in spread.withColumn("rank", F.row_number().over(widest)).filter(F.col("rank") <= DIMENSIONS).orderBy("rank").collect():
        axes.setdefault(row.size, []).append((row.dimension, row.low, row.high))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = batch["size"].to_numpy(), np.zeros(len(batch), np.uint64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = batch["vector"].take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                at, low, high = (np.array(x) for x in zip(*axes[size], strict=True))
                share = (vectors[:, at] - low) / np.maximum(high - low, 1)
                keys[own] = hilbert_keys(np.minimum(share * (1 << BITS), (1 << BITS) - 1), BITS)
            yield batch.append_column("curve", pa.array((keys ^ np.uint64(1 << 63)).view(np.int64)))

    placed = rows.mapInArrow(place, f"{_ddl(rows)}, curve long")
    return placed.repartitionByRange("size", "curve", "vec_id").sortWithinPartitions("size", "curve", "vec_id").drop("curve")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def _packed(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Pack neighbouring rows with vectors of one length together, at most ``most`` of them.
    Each pack has a number and, for each column, the bytes of all its values."""
    columns = [c for c in rows.columns if c != "size"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = batch["size"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)] if len(sizes) else []
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                packed = {name: [number], "size": pa.array([sizes[start]], pa.int32())}
                for column in columns:
                    values = batch[column].slice(start, stop - start)
                    values = values.flatten() if pa.types.is_list(values.type) else values
                    packed[column] = [values.to_numpy().tobytes()]
                yield pa.record_batch(packed)
                number += 1

    with arrow_batches(rows.sparkSession, most):
        return keep(rows.mapInArrow(pack, f"{name} long, size int, {', '.join(f'{c} binary' for c in columns)}"), f"{name}-packs")


def _unpacked(row: dict, column: str, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(row[column], kind)


def _zone_maps(blocks: DataFrame) -> DataFrame:
    """The least and greatest value of each block in each dimension, in groups of about ZONES blocks."""

    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = _unpacked(row, "vector").reshape(-1, row["size"])
                zone = {c: pa.array([x], pa.list_(pa.float64())) for c, x in (("least", vectors.min(axis=0)), ("most", vectors.max(axis=0)))}
                yield pa.record_batch({"block": [row["block"]], "size": pa.array([row["size"]], pa.int32()), **zone})

    with arrow_batches(blocks.sparkSession, 8):
        zones = keep(blocks.select("block", "size", "vector").mapInArrow(bound, "block long, size int, least array<double>, most array<double>"), "zones")
    groups = max(-(-zones.count() // ZONES), 1)
    group = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("part")
    packed = zones.groupBy(group, "size").agg(F.collect_list(F.struct("block", "least", "most")).alias("zones"))
    return keep(packed.withColumn("parts", F.lit(groups)), "zone-maps")


def _chosen(asks: DataFrame, zones: DataFrame, windows: int, promising: bool) -> DataFrame:
    """The ``block``s that each pack of ``asks`` must read, and ``who`` of the pack reads them:
    those with a window that the block's scores can meet.  With ``promising``, only
    the block of each group that can have the highest scores."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = _unpacked(row, "vector").reshape(-1, row["size"])
                least, most = (np.array([zone[c] for zone in row["zones"]]) for c in ("least", "most"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                highest, lowest = up @ most.T + down @ least.T, up @ least.T + down @ most.T
                low, high = (_unpacked(row, c).reshape(-1, 1, windows) for c in ("low", "high"))
                reads = ((highest[:, :, None] >= low) & (lowest[:, :, None] <= high) & (low <= high)).any(axis=2)
                if promising:
                    best = np.where(reads, highest, -np.inf).argmax(axis=1)
                    reads &= np.arange(len(row["zones"])) == best[:, None]
                used = np.flatnonzero(reads.any(axis=0))
                who = pa.array([np.flatnonzero(reads[:, k]).astype(np.int32).tobytes() for k in used], pa.binary())
                blocks = np.array([zone["block"] for zone in row["zones"]], np.int64)[used]
                yield pa.record_batch({"ask": np.full(len(used), row["ask"]), "block": blocks, "who": who})

    parts = zones.agg(F.coalesce(F.max("parts"), F.lit(1))).first()[0]
    spread = asks.select("ask", "size", "vector", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    with arrow_batches(asks.sparkSession, 4):
        return keep(spread.join(zones, ["part", "size"]).mapInArrow(choose, "ask long, block long, who binary"), "chosen-blocks")


def _read(reads: DataFrame, asks: DataFrame, blocks: DataFrame, windows: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors of each chosen block for each anchor and window."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                who = _unpacked(row, "who", np.int32)
                anchors, labels = (_unpacked(row, c, np.int64)[who] for c in ("anchor", "own_label"))
                ids, others = (_unpacked(row, c, np.int64) for c in ("vec_id", "label"))
                vectors = _unpacked(row, "asked").reshape(-1, row["size"])[who]
                low, high = (_unpacked(row, c).reshape(-1, windows)[who] for c in ("low", "high"))
                scores = vectors @ _unpacked(row, "vector").reshape(-1, row["size"]).T
                fits = ((labels[:, None] == others) == same_label) & (anchors[:, None] != ids)
                for window in range(windows):
                    inside = fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None])
                    a, b = _top(np.where(inside, scores, -np.inf), ids, k)
                    yield pa.record_batch(
                        {"anchor": anchors[a], "window": np.full(len(a), window, np.int32), "vec_id": ids[b], "score": scores[a, b]}
                    )

    asked = asks.select("ask", F.col("vec_id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("asked"), "low", "high")
    with arrow_batches(asks.sparkSession, 8):
        found = reads.join(asked, "ask").join(blocks, "block")
        return keep(found.mapInArrow(search, "anchor long, window int, vec_id long, score double"), "window-scores")


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, ties to the smaller id."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
    a, b = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((ids[b], -scores[a, b], a))
    a, b = a[order], b[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[first], b[first]


def _search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, windows: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors in each window ``low`` to ``high`` of each anchor: ``anchor``,
    ``window``, ``rank``, ``vec_id``, ``score``.

    First each anchor reads the most promising blocks.  The k-th score found there
    raises the lower end of its window, which then leaves fewer blocks to read.
    """
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")

    def answers(asked: DataFrame, promising: bool) -> DataFrame:
        packs = _packed(asked, ANCHORS, "ask")
        found = _read(_chosen(packs, zones, windows, promising), packs, blocks, windows, same_label, k)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    reached = answers(anchors, True).filter(F.col("rank") == k).groupBy("anchor")
    raised = reached.agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
    better = F.transform("low", lambda x, i: F.coalesce(F.greatest(x, F.try_element_at("reached", i)), x))
    narrowed = anchors.join(raised, F.col("vec_id") == F.col("anchor"), "left").withColumn("low", better)
    return answers(narrowed.select(anchors.columns), False)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
    scale: int = 256,
    rows_per_block: int = 1_024,
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels
    that score between ``from_percent`` and ``to_percent`` of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows with ``is_anchor`` are the
    anchors.  A score is the inner product with the anchor.  Components x count as
    the integer floor(``scale`` * x), so scores are exact (below 2^53 / 100).  An
    anchor's positives are its ``positives`` best vectors of the same label.  Higher
    scores come first, ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  An anchor without positives, or a
    positive without vectors in its window, has no rows; nor has a positive with a negative score.

    Rows with a null id or label take no part, nor do vectors that are null, empty or hold
    null or non-finite components.  Vectors are compared with vectors of the same
    length.  Rows that repeat an id all count, but never for an anchor of that id; of
    repeated anchors the one with the smallest label and vector asks.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.withColumn("asks", F.coalesce(is_anchor, F.lit(False))).filter(is_finite(vector) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    codes = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), codes.alias("vector"), F.size("embedding").alias("size"), "asks")
    rows = keep(_ordered(rows), "ordered-vectors")
    blocks = _packed(rows.drop("asks"), rows_per_block, "block")
    zones = _zone_maps(blocks)

    smallest = F.min(F.struct("label", "vector", "size")).alias("row")
    anchors = rows.filter("asks").groupBy("vec_id").agg(smallest).select("vec_id", "row.*")
    open_ended = [F.array(F.lit(x).cast("double")).alias(c) for c, x in (("low", "-inf"), ("high", "inf"))]
    near = _search(keep(anchors.select("*", *open_ended), "anchors"), blocks, zones, 1, True, positives)
    near = keep(near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A quotient that isn't whole lies at least 0.01 off the next whole number, far more than it is rounded by.
    low, high = F.ceil(F.col("positive_score") * from_percent / 100), F.floor(F.col("positive_score") * to_percent / 100)
    ends = F.array_sort(F.collect_list(F.struct("window", low.cast("double").alias("low"), high.cast("double").alias("high"))))
    windows = near.groupBy("anchor").agg(ends.alias("ends"))
    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor")).select(anchors.columns + [_filled("ends.low", "inf", positives), _filled("ends.high", "-inf", positives)])
    found = _search(keep(asked, "anchor-windows"), blocks, zones, positives, False, negatives)
    return found.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


def _filled(column: str, value: str, length: int) -> Column:
    """An array lengthened to ``length``; the ends added are of windows that hold nothing."""
    rest = F.array_repeat(F.lit(value).cast("double"), F.lit(length) - F.size(column))
    return F.concat(column, rest).alias(column.partition(".")[2])
