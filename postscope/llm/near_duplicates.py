"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join compares only documents that share one of their rarest n-grams.
Rarity comes from n-gram counts over the whole corpus, held in a table of
fixed size, so the order is approximate but the same for every document; that
is all that exact results need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.llm.components import connected_components
from postscope.llm.shared import hand_over_texts, keep, summed
from postscope.llm.text_bytes import shingle_sets, slices

#: Cells of the hash tables of n-grams and of ids, and the blocks in which tasks send it.
CELLS, BLOCKS = 1 << 20, 16
#: The first members of a list of documents that share an n-gram are all
#: compared with each other; later ones are first compared with its head.
COMPARED = 8
#: The rest of a long list is compared in pairs of parts of about this many members, each pair in a task of its own.
PART = 256
#: Parts of the hash range whose counts bound the overlap of two sets.
PARTS = 64


def near_duplicates(
    documents: DataFrame, *, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike.

    Words are runs of characters other than space, tab and line ends, with A-Z
    lower-cased.  Two documents link when their shared shingles make up at
    least ``percent`` per cent of all shingles of both.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable over links.

    A text of fewer words is one shingle.  A text that is null or has no words
    has none and links with nothing.  Equal sets are one class from the start,
    so copies cost one comparison in all.  Rows that repeat an id count as one
    document.  Other columns of ``documents`` are ignored.
    """
    hand_over_texts(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    sets = keep(_shingle_table(texts, width, percent), "shingle-sets")
    classes = keep(
        sets.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("member"), F.min("parts").alias("parts")),
        "shingle-classes",
    )
    lists = keep(_shared_grams(sets.join(classes.select(F.col("member").alias("doc_id")), "doc_id", "left_semi")), "shared-grams")
    pairs = keep(_first_pairs(lists, classes, percent), "candidate-pairs")
    links = keep(_verified(pairs, texts, width, percent), "links")
    found = connected_components(links)

    rest = keep(_remaining_pairs(lists, classes, found, pairs, percent), "remaining-pairs")
    if not rest.isEmpty():
        found = connected_components(links.union(_verified(rest, texts, width, percent)))
    component = (
        classes.join(found, F.col("member") == F.col("node"), "left")
        .select("set_key", F.col("n_shingles").alias("size"), F.coalesce("component", "member").alias("component"))
    )
    same_set = (F.col("d.set_key") == F.col("c.set_key")) & (F.col("n_shingles") == F.col("size"))
    return sets.alias("d").join(component.alias("c"), same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _gram_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold an n-gram of each hash cell.  Every task sends
    one table of fixed size, so the driver gets 8 MB at any corpus size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "text"):
            if sets := shingle_sets(batch.column("text"), width):
                cells += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        blocks = [block.tobytes() for block in np.split(cells, BLOCKS)]
        yield pa.record_batch({"key": [f"{k:02d}" for k in range(BLOCKS)], "counts": blocks})

    total = summed(texts.select("text").mapInArrow(count, "key string, counts binary"))
    return np.concatenate([x for _, x in sorted(total.items())] or [np.zeros(CELLS, np.int64)]).astype(np.float32)


def _shingle_table(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's shingle set as a key, a size, its rarest shingles (as
    many as two similar sets can't both lack) and counts by hash range."""
    counts = texts.sparkSession.sparkContext.broadcast(_gram_counts(texts, width))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sizes, rare, parts = [], [], [], []
            for grams in shingle_sets(batch.column("text"), width):
                n = len(grams)
                order = np.lexsort((grams, counts.value[(grams % np.uint64(CELLS)).astype(np.int64)]))
                keys.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "big", signed=True))
                sizes.append(n)
                rare.append(grams[order[: n + (-percent * n // 100) + 1]].view(np.int64) if n else [])
                spread = np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=PARTS)
                parts.append(np.minimum(spread, 255).astype(np.uint8).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.int64()),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "parts": pa.array(parts, pa.binary()),
                }
            )

    return texts.mapInArrow(
        describe, "doc_id long, n_shingles long, set_key long, rare array<long>, parts binary"
    )


def _shared_grams(sets: DataFrame) -> DataFrame:
    """A row for each rare n-gram of a set that another set has among its own
    rare ones, with the sets of the same list to compare it with first."""
    postings = sets.select("set_key", "n_shingles", F.posexplode("rare").alias("position", "gram"))
    ordered = Window.partitionBy("gram").orderBy("position", "n_shingles", "set_key")
    entry = F.struct("set_key", "n_shingles", "position")
    earlier = F.array(*[F.lag(entry, k).over(ordered) for k in range(1, COMPARED)])
    return (
        postings.withColumn("members", F.count("*").over(Window.partitionBy("gram")))
        .filter("members > 1")
        .withColumn("rank", F.row_number().over(ordered))
        .withColumn("head", F.array(F.first(entry).over(ordered)))
        .withColumn("earlier", earlier)
        .select(
            "gram", "set_key", "n_shingles", "position", "members",
            F.when(F.col("rank") > COMPARED, F.col("head")).otherwise(F.filter("earlier", lambda x: x.isNotNull())).alias("others"),
        )
    )


def _may_link(n: Column, m: Column, i: Column, j: Column, percent: int) -> Column:
    """Length and position filters: can sets of n and m shingles reach the
    similarity if the one at i and j is the first they share?  Every similar
    pair meets in the list of its first shared n-gram, so no list needs more."""
    most = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def _first_pairs(lists: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    pairs = lists.select("set_key", "n_shingles", "position", F.explode("others").alias("o")).filter(
        _may_link(F.col("n_shingles"), F.col("o.n_shingles"), F.col("position"), F.col("o.position"), percent)
    )
    return _close_enough(
        pairs.select(F.least("set_key", "o.set_key").alias("x"), F.greatest("set_key", "o.set_key").alias("y")), classes, percent
    )


def _remaining_pairs(lists: DataFrame, classes: DataFrame, found: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Pairs from long lists that no comparison has yet put into one
    component.  Most long lists are groups of copies and have none left."""
    component = classes.join(found, F.col("member") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "member").alias("component")
    )
    entries = lists.filter(F.col("members") > COMPARED).join(component, "set_key")
    mixed = entries.groupBy("gram").agg(F.min("component").alias("one"), F.max("component").alias("other")).filter("one < other")
    parts = F.ceil(F.col("members") / PART).cast("int")
    entries = entries.join(mixed, "gram", "left_semi").withColumn("parts", parts).withColumn("part", F.pmod(F.hash("set_key"), "parts"))
    entries = keep(entries.select("gram", "set_key", "n_shingles", "position", "component", "parts", "part"), "mixed-lists")
    # Every pair of parts is a key: the first part's members meet the second's there.
    one = entries.select("*", F.col("part").alias("low"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("high")).alias("a")
    other = entries.select("*", F.explode(F.sequence(F.lit(0), "part")).alias("low"), F.col("part").alias("high")).alias("b")
    pairs = one.join(
        other,
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.low") == F.col("b.low"))
        & (F.col("a.high") == F.col("b.high"))
        & ((F.col("a.low") < F.col("a.high")) | (F.col("a.set_key") < F.col("b.set_key")))
        & (F.col("a.component") != F.col("b.component"))
        & _may_link(*[F.col(c) for c in ("a.n_shingles", "b.n_shingles", "a.position", "b.position")], percent),
    ).select(F.least("a.set_key", "b.set_key").alias("x"), F.greatest("a.set_key", "b.set_key").alias("y"))
    return _close_enough(pairs, classes, percent).join(tested, ["a", "b"], "left_anti")


def _close_enough(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: drop pairs of sets whose counts by hash range already
    differ by more than the similarity allows.  Returns pairs of documents."""

    def differ(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, q = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16) for c in ("p", "q"))
            apart = np.abs(p - q).sum(axis=1, dtype=np.int64)
            total = batch.column("total").to_numpy()
            fits = (100 + percent) * (total - apart) >= 2 * percent * total
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    one, other = (
        classes.select(F.col("set_key").alias(key), F.col("member").alias(name), F.col("parts").alias(parts), F.col("n_shingles").alias(n))
        for key, name, parts, n in (("x", "one", "p", "n"), ("y", "other", "q", "m"))
    )
    both = pairs.distinct().join(one, "x").join(other, "y")
    return both.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "p", "q", (F.col("n") + F.col("m")).alias("total")
    ).mapInArrow(differ, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of documents whose whole shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            similar = []
            for p, q in zip(*(shingle_sets(batch.column(c), width) for c in ("text_a", "text_b")), strict=True):
                shared = len(np.intersect1d(p, q, assume_unique=True))
                similar.append(100 * shared >= percent * (len(p) + len(q) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    # Most texts are in no pair.  Hash cells of the ids, at most CELLS of them, sort those out before texts are shuffled.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    cells = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).select(cell).distinct()
    needed = texts.withColumn("cell", cell).join(F.broadcast(cells), "cell", "left_semi").drop("cell")
    both = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
