"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.shared import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats,
    loops and nulls don't matter.  Returns ``node`` and ``component`` for every
    node but the smallest of each component.

    Alternates the large-star and small-star steps: each node hands its
    neighbours on to the smallest node it knows, until every component is a
    star.  The number of passes grows with the logarithm of its length.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node > low")
    before = None
    while True:
        edges = keep(edges.distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select("node", F.col("low").alias("component"))
        before = now
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("low", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("lowest"))
    return (
        both.join(lowest, "node").filter("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "node").filter("low > lowest").select(F.col("low").alias("node"), "lowest")
    return moved.union(lowest).toDF("node", "low")
