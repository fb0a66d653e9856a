"""Cut documents into shards of nearly equal size without splitting groups.

Groups are laid out by a hash of their text.  The smallest shard capacity with
which that line fits into the shards is found by binary search, each try
filling shards greedily.  Groups above a fair share are taken out of the line
before.  The driver never sees all groups: it starts from sums over wide hash
ranges and splits further only those in which a cut or such a group may lie.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.llm.shared import keep

KEY_BITS, STEP_BITS = 60, 10


class Range(NamedTuple):
    """Groups whose keys start at ``low`` and agree but for the last ``bits``."""

    low: int
    bits: int
    size: int
    single: bool


def _fill(ranges: list[Range], shards: int, capacity: int, loose: bool) -> list[int]:
    """Fill shards greedily and return where each ends, in bytes from the
    start.  A shard ends where a range does; if ``loose``, anywhere in a range
    of several groups."""
    ends, cuts, at = np.cumsum([0] + [r.size for r in ranges]), [], 0
    for _ in range(shards):
        i = int(np.searchsorted(ends, at + capacity, "right")) - 1
        at = at + capacity if loose and i < len(ranges) and not ranges[i].single else int(ends[i])
        cuts.append(at)
    return cuts


def smallest_capacity(ranges: list[Range], shards: int, loose: bool = False) -> int:
    """The least capacity with which the ranges, in this order, fit into the shards."""
    low, high = 0, sum(r.size for r in ranges)
    total = high
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, shards, middle, loose)[-1] < total:
            low = middle + 1
        else:
            high = middle
    return low


def _split(rows: DataFrame, wide: list[Range]) -> list[Range]:
    """Sums over the parts of the given ranges, which all have the same width."""
    bits = wide[0].bits
    step = max(bits - STEP_BITS, 0)
    chosen = rows.sparkSession.createDataFrame([(r.low >> bits,) for r in wide], "range long")
    inside = rows.withColumn("range", F.shiftright("key", bits)).join(F.broadcast(chosen), "range")
    parts = inside.groupBy(F.shiftright("key", step).alias("part")).agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
    return [Range(r.part << step, step, r["size"], r.first == r.last) for r in parts.collect()]


def _large_groups(rows: DataFrame, shards: int) -> tuple[list[Range], list[Range]]:
    """Groups larger than a fair share of what they leave to the other shards,
    and the ranges of all other groups."""
    large, ranges = [], _split(rows, [Range(0, KEY_BITS, 0, False)])
    while True:
        ranges.sort(key=lambda r: r.size)
        share = sum(r.size for r in ranges) / (shards - len(large))
        if not ranges or ranges[-1].size <= share:
            return large, ranges
        if ranges[-1].single:
            large.append(ranges.pop())
            continue
        wide = [r for r in ranges if r.size > share and r.bits == ranges[-1].bits and not r.single]
        ranges = [r for r in ranges if r not in wide] + _split(rows, wide)


def _smallest_capacity(rows: DataFrame, ranges: list[Range], shards: int) -> tuple[int, list[Range]]:
    """The least capacity for whole groups, and the ranges cut finely enough to tell."""
    while True:
        ranges.sort()
        # The capacity sought lies between these two, and so do its cuts.
        least, most = smallest_capacity(ranges, shards, loose=True), smallest_capacity(ranges, shards)
        ends = np.cumsum([r.size for r in ranges])
        open_ = {
            i
            for low, high in zip(_fill(ranges, shards, least, False), _fill(ranges, shards, most, True), strict=True)
            for i in range(int(np.searchsorted(ends, low, "right")), len(ranges))
            if ends[i] - ranges[i].size < high and not ranges[i].single
        }
        if not open_:
            return most, ranges
        ranges = _refined(rows, ranges, open_)


def _refined(rows: DataFrame, ranges: list[Range], open_: set[int]) -> list[Range]:
    """Split the widest of the ranges with the given places."""
    width = max(ranges[i].bits for i in open_)
    wide = {ranges[i] for i in open_ if ranges[i].bits == width}
    return [r for r in ranges if r not in wide] + _split(rows, sorted(wide))


def balanced_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """How many of the groups or ranges of the given ``sizes`` come before the end of each
    shard but the last: as near to equal shares as the capacity allows, with
    something in every shard if there are enough."""
    ends, cuts = np.cumsum([0, *sizes]), [0]
    # The later shards, filled from the end, can take no more than this.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity)))
    for shard in range(1, shards):
        low = max(earliest[shards - shard], min(cuts[-1] + 1, len(sizes)))
        high = min(int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1, max(len(sizes) - shards + shard, low))
        near = np.abs(ends[low : high + 1] - ends[-1] * shard / shards)
        cuts.append(low + int(near.argmin()))
    return cuts[1:]


def _shard_starts(rows: DataFrame, ranges: list[Range], shards: int) -> list[int]:
    """The key at which each shard but the first starts."""
    capacity, ranges = _smallest_capacity(rows, ranges, shards)
    while True:
        ranges.sort()
        sizes = [r.size for r in ranges]
        ends = np.cumsum([0, *sizes])
        # Cuts lie next to these places: equal shares, and where shards filled from the end start.
        equal = {int(np.searchsorted(ends, ends[-1] * k / shards, "right")) - 1 for k in range(1, shards)}
        open_ = {i for i in equal if i < len(ranges) and not ranges[i].single and 1_000 * shards * sizes[i] > ends[-1]}
        start = len(sizes)
        for _ in range(shards - 1):
            start = int(np.searchsorted(ends, ends[start] - capacity))
            if start and not ranges[start - 1].single:
                open_.add(start - 1)
        if not open_:
            keys = [r.low for r in ranges] + [1 << KEY_BITS]
            return [keys[cut] for cut in balanced_cuts(sizes, shards, capacity)]
        ranges = _refined(rows, ranges, open_)


def shard_documents(documents: DataFrame, shards: int = 8, rows_per_count: int = 20_000) -> DataFrame:
    """Put every row of (``doc_id``, ``text``) into one of ``shards`` shards.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1.  Rows of
    equal text stay together; null texts are a group too.  The largest
    shard is as small as an order of whole groups allows, and the others are near equal shares.  A group larger than a fair share is
    not split: it gets a shard of its own, one of the last, and the other
    groups share the other shards.

    Returns ``doc_id``, ``size``, ``text_crc32`` (null for null), ``shard`` and
    ``slot``, the row's number within its shard from 0.  Repeated rows each
    get a slot.
    """
    key = F.shiftrightunsigned(F.xxhash64("text"), 64 - KEY_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = documents.select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), key.alias("key"))
    rows = keep(rows, "document-keys")
    large, ranges = _large_groups(rows, shards)
    shard = sum((F.col("key") >= start).cast("int") for start in _shard_starts(rows, ranges, shards - len(large))) + F.lit(0)
    for number, group in enumerate(large, shards - len(large)):
        shard = F.when(F.shiftright("key", group.bits) == group.low >> group.bits, number).otherwise(shard)

    # Rows are numbered in parts dealt by id, each after the rows of the parts before.
    parts = max(rows.count() // (shards * rows_per_count), 1)
    dealt = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "key"))
    numbered = dealt.withColumn("number", number).join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
