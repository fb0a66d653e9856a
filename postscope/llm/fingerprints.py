"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.components import connected_components
from postscope.llm.shared import arrow_batches, keep
from postscope.llm.text_bytes import LOWER, WHITE_SPACE, slices

SEED = 42
#: Shingles hashed at a time, so that a long text takes no more memory than its bytes.
SHINGLES = 1 << 16
#: Fingerprints in a tile at most, and those compared with a tile at a time.
TILE, STRIPE = 4_096, 128

_PLAIN = bytes(0x20 if byte in WHITE_SPACE else int(LOWER[byte]) for byte in range(256))
_GAPS = re.compile(rb"  +")


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text as a signed 64-bit integer: a bit is 1 if more than
    half of the hashes of all runs of ``width`` words have it."""
    line = _GAPS.sub(b" ", (text or "").encode().translate(_PLAIN)).strip(b" ")
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    if len(starts) > width:
        starts, ends = starts[: 1 - width or None], ends[width - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES):
        spans = zip(starts[i : i + SHINGLES].tolist(), ends[i : i + SHINGLES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def similar_fingerprints(
    documents: DataFrame, *, width: int = 5, radius: int = 3, parts: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` of 64 bits.

    Words are runs of characters other than space, tab and line ends, with A-Z
    lower-cased.  A text of fewer than ``width`` words counts as one shingle.  A
    text that is null or has no words has fingerprint 0 and links like any other.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64 bits as a signed
    integer) and ``component_id``, the smallest id reachable over links (null only
    if no row there has an id).  Other columns of ``documents`` are ignored.

    Equal fingerprints count once.  The others are compared all with all, in tiles
    of fingerprints with the same number of ones in each of ``parts`` parts of the 64
    bits.  Two tiles whose numbers differ by more than ``radius`` in all are skipped.
    More parts skip more tiles, but send each tile to more others.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(text.as_py(), width) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())})

    with arrow_batches(spark, rows=1_000):
        prints = keep(texts.mapInArrow(describe, "doc_id long, fingerprint long"), "fingerprints")
    classes = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprint-classes")
    linked = connected_components(_links(classes, radius, parts))
    classes = classes.join(linked, F.col("fingerprint") == F.col("node"), "left")
    classes = keep(classes.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "lowest"), "linked-classes")
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = classes.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _cell(bits: Column, parts: int) -> Column:
    """The numbers of ones in each part, seven binary digits for each."""
    size = 64 // parts
    part = [F.shiftrightunsigned(F.shiftleft(bits, 64 - (k + 1) * size), 64 - size) for k in range(parts)]
    ones = [F.bit_count(x) for x in part]
    return reduce(add, [F.shiftleft(count.cast("long"), 7 * k) for k, count in enumerate(ones)])


def _offsets(radius: int, parts: int) -> list[int]:
    """How far apart two cells can be whose fingerprints differ in ``radius``
    bits; each pair of cells in one direction only."""
    steps = [x for x in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, x)) <= radius]
    return sorted(x for x in (sum(step << 7 * k for k, step in enumerate(one)) for one in steps) if x >= 0)


def _links(classes: DataFrame, radius: int, parts: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within the radius, directly or over others."""
    if parts not in (1, 2, 4, 8):
        raise ValueError(f"parts must be 1, 2, 4 or 8, not {parts}")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()
            edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1, append=cells[-1:] + 1))
            spans = [(i, min(i + TILE, b)) for a, b in zip(edges[:-1], edges[1:], strict=True) for i in range(a, b, TILE)]
            tiles = [bits[a:b].tobytes() for a, b in spans]
            yield pa.record_batch({"cell": cells[[a for a, _ in spans]], "tile": bits[[a for a, _ in spans]], "bits": pa.array(tiles, pa.binary())})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_forest(*(np.frombuffer(x.as_buffer(), np.int64) for x in pair), radius) for pair in zip(batch["one"], batch["other"], strict=True)]
            ends = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pa.record_batch({"a": ends[:, 0], "b": ends[:, 1]})

    ordered = classes.select(_cell(F.col("fingerprint"), parts).alias("cell"), "fingerprint")
    ordered = ordered.repartitionByRange("cell", "fingerprint").sortWithinPartitions("cell", "fingerprint")
    tiles = keep(ordered.mapInArrow(cut, "cell long, tile long, bits binary"), "fingerprint-tiles")
    near = F.explode(F.array([F.lit(x).cast("long") for x in _offsets(radius, parts)])).alias("away")
    sent = tiles.select(F.col("cell").alias("own"), F.col("tile").alias("own_tile"), F.col("bits").alias("one"), near)
    pairs = sent.join(tiles, F.col("own") + F.col("away") == F.col("cell")).filter("away > 0 or own_tile <= tile")
    with arrow_batches(classes.sparkSession, rows=1_000):
        return keep(pairs.select("one", F.col("bits").alias("other")).mapInArrow(compare, "a long, b long"), "fingerprint-links")


def _forest(one: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles.  Of all close pairs, a row for each fingerprint that isn't
    the first of its group is enough: it links it to that first one."""
    nodes = np.concatenate([one, other])
    group = np.arange(len(nodes))
    for start in range(0, len(one), STRIPE):
        apart = np.bitwise_count((one[start : start + STRIPE, None] ^ other[None, :]).view(np.uint64))
        a, b = np.nonzero(apart <= radius)
        group = _merge(group, a + start, b + len(one))
    joined = np.flatnonzero(group != np.arange(len(nodes)))
    ends = np.stack([nodes[joined], nodes[group[joined]]], axis=1)
    return ends[ends[:, 0] != ends[:, 1]]


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups that the links ``a``-``b`` connect; a group is named after its smallest member."""
    while True:
        x, y = group[a], group[b]
        if not (apart := x != y).any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (shorter := group[group] != group).any():
            group = np.where(shorter, group[group], group)
