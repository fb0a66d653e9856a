"""Mix documents of overlapping sources to target amounts of words.

Documents that belong to the same set of sources are alike to the mix, so the
amounts are settled for these sets: a min-cost flow sends their words to the
sources' quotas, each repetition dearer than the last.  Only then are single
documents drawn.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import keep

#: Draws are narrowed down by this many bits at a time, so often.
BITS, LEVELS = 10, 4

PICKS = "picks array<struct<first:long,last:long,most:long>>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line ends (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Share out the total of ``sizes`` by weight.  No source gets over
    ``most`` times its size; what that leaves goes to the others by weight."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / whole > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / whole
        left -= sum(targets[s] for s in full)
        open_ -= full or open_
    return targets


def route(patterns: dict[str, tuple[int, list]], quotas: dict[str | None, int], copies: int) -> dict[str, int]:
    """Words that the mix takes from each membership pattern.

    ``patterns`` gives each one's size and sources.  Words flow from patterns
    to the quotas of their sources; the k-th use of a pattern's words costs k,
    so unseen words go first and repeats spread evenly.  Solved by successive
    cheapest paths over the few patterns and sources.
    """
    arcs: list[list] = []  # to, capacity left, cost
    at: dict[object, list[int]] = {}

    def link(a: object, b: object, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            at.setdefault(x, []).append(len(arcs))
            arcs.append([y, room, price])

    first = {}
    for key, (size, sources) in patterns.items():
        first[key] = len(arcs)
        for k in range(copies):
            link("all", ("pattern", key), size, k + 1)
        for source in sources:
            link(("pattern", key), ("source", source), size * copies, 0)
    for source, quota in quotas.items():
        link(("source", source), "mix", quota, 0)
    while True:
        cost, came, queue = {"all": 0}, {}, ["all"]
        for node in queue:
            for i in at.get(node, []):
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, math.inf):
                    cost[to], came[to] = cost[node] + price, i
                    queue.append(to)
        if "mix" not in came:
            break
        path, node = [], "mix"
        while node != "all":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {key: sum(arcs[i + 1][1] for i in range(first[key], first[key] + 2 * copies, 2)) for key in patterns}


class Mix(NamedTuple):
    #: ``doc_id``, ``size``, ``pattern`` and ``draw`` of every document.
    sizes: DataFrame
    #: One row per membership pattern: uses of all its documents, the ranges of draws
    #: whose documents up to a size are used once more, size and target of its first source.
    plan: DataFrame


def _pattern(sources: Column) -> Column:
    """Sources of a document as text; no source at all is the null source."""
    members = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.to_json(F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None).cast("string"))))


def _draw(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << BITS * LEVELS) - 1))


def _once_more() -> Column:
    return F.exists("picks", lambda x: F.col("draw").between(x["first"], x["last"]) & (F.col("size") <= x["most"]))


def _copies() -> Column:
    return F.col("whole") + _once_more().cast("long")


def plan_mix(documents: DataFrame, size: Column, sources: Column, weights: list[float], copies: int = 3, seed: int = 11) -> Mix:
    """Settle how much of each membership pattern the mix takes.

    ``size`` is a document's number of words (null: 0), ``sources`` the array
    of sources it belongs to.  Sources in code point order, null last, weigh
    ``weights`` in turn.  Their targets share 100% of all words, up to
    ``copies`` times what a source has.  The driver sees one row per pattern.
    """
    rows = documents.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"), _pattern(sources).alias("pattern"), _draw(seed).alias("draw"))
    rows = keep(rows, "document-sizes")
    patterns = {r.pattern: (r["size"], json.loads(r.pattern)) for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for amount, members in patterns.values():
        for source in members:
            sizes[source] = sizes.get(source, 0) + amount
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total = sum(amount for amount, _ in patterns.values())
    targets = share_targets(sizes, weight, copies) if total == sum(sizes.values()) else _overlapping_targets(sizes, weight, copies, total)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, copies)
    whole = {p: taken[p] // amount if amount else 1 for p, (amount, _) in patterns.items()}
    picks = _picks(rows, {p: taken[p] - whole[p] * amount for p, (amount, _) in patterns.items()})
    plan = [(p, whole[p], picks[p], sizes[m[0]], targets[m[0]]) for p, (_, m) in patterns.items()]
    schema = f"pattern string, whole long, {PICKS}, source_size long, target double"
    return Mix(rows, documents.sparkSession.createDataFrame(plan, schema))


def mix_sources(documents: DataFrame, size: Column, sources: Column, weights: list[float], copies: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``copies``
    (0 to the most), and ``source_size`` and ``target`` of its first source.

    See ``plan_mix`` for the arguments.  The choice depends on ``doc_id`` and
    ``seed`` alone, so reruns agree and rows that repeat an id share its fate.
    """
    mix = plan_mix(documents, size, sources, weights, copies, seed)
    return mix.sizes.join(F.broadcast(mix.plan), "pattern").select("doc_id", "size", _copies().alias("copies"), "source_size", "target")


def take_mix(documents: DataFrame, size: Column, sources: Column, weights: list[float], copies: int = 3, seed: int = 11) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it takes it."""
    mix = plan_mix(documents, size, sources, weights, copies, seed)
    rows = documents.select(F.struct("*").alias("document"), _pattern(sources).alias("pattern"), _draw(seed).alias("draw"), F.coalesce(size, F.lit(0)).alias("size"))
    taken = rows.join(F.broadcast(mix.plan), "pattern").withColumn("copies", _copies()).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def _overlapping_targets(sizes: dict, weights: dict, most: float, total: int) -> dict:
    """Targets where sources share documents: the words exist once, so the
    sources' sizes are scaled to share the true total."""
    scale = total / max(sum(sizes.values()), 1)
    return share_targets({s: n * scale for s, n in sizes.items()}, weights, most)


def _picks(rows: DataFrame, wanted: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """For each pattern, ranges of draws (first, last) and the size up to which their
    documents are picked, so that these have the wanted words.

    Documents are picked in the order of their draws, until one doesn't fit.  Then the
    later ones that fit into what is left are picked in the same way, until next to
    nothing is left or none fits.  The smallest document left comes last, if it brings the sum nearer."""
    picks: dict[str, list[tuple[int, int, int]]] = {p: [] for p in wanted}
    left, first = dict(wanted), dict.fromkeys(wanted, 0)
    open_ = {p for p in wanted if left[p] > 0}
    while open_:
        most = {p: left[p] for p in open_}
        end, rest = _draw_limits(rows, {p: first[p] for p in open_}, most)
        for p in open_:
            picks[p].append((first[p], end[p] - 1, most[p]))
            left[p], first[p] = rest[p], end[p]
        open_ = {p for p in open_ if left[p] < most[p] and 1_000 * left[p] > wanted[p]}

    spark = rows.sparkSession
    now = spark.createDataFrame([(p, picks[p], left[p]) for p in wanted if left[p]], f"pattern string, {PICKS}, left long")
    others = rows.join(F.broadcast(now), "pattern").filter(~_once_more() & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
    for row in others.groupBy("pattern").agg(F.min(F.struct("size", "draw")).alias("next")).collect():
        picks[row.pattern].append((row.next.draw, row.next.draw, row.next["size"]))
    return picks


def _draw_limits(rows: DataFrame, first: dict[str, int], most: dict[str, int]) -> tuple[dict[str, int], dict[str, int]]:
    """For each pattern the draw before which its documents from the draw ``first`` on, of
    up to ``most`` words each, add up to ``most`` words at most, and the words still left then.  Each pass splits
    one range of draws into many, so no pattern is ever sorted or collected."""
    low, left = dict.fromkeys(first, 0), dict(most)
    for level in reversed(range(LEVELS)):
        step = 1 << BITS * level
        ranges = rows.sparkSession.createDataFrame([(p, low[p], first[p], most[p]) for p in first], "pattern string, low long, first long, most long")
        part = F.floor((F.col("draw") - F.col("low")) / step).alias("part")
        fits = f"draw >= first and size <= most and draw >= low and draw < low + {step << BITS}"
        inside = rows.join(F.broadcast(ranges), "pattern").filter(fits)
        sums: dict[str, dict[int, int]] = {}
        for row in inside.groupBy("pattern", part).agg(F.sum("size").alias("size")).collect():
            sums.setdefault(row.pattern, {})[row.part] = row["size"]
        for pattern in first:
            k = 0
            while k < (1 << BITS) - 1 and sums.get(pattern, {}).get(k, 0) <= left[pattern]:
                left[pattern] -= sums.get(pattern, {}).get(k, 0)
                k += 1
            low[pattern] += k * step
    return low, left
