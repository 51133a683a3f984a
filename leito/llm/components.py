"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node, component.

    ``links`` has columns ``a`` and ``b``; direction, repeated links, links of a
    node to itself and null ends don't matter. Nodes are re-linked to the
    smallest neighbour they see, first upwards, then downwards, until each
    component is a star around its smallest node. The number of rounds grows with
    the logarithm of the longest path. A node with very many links is never
    gathered: each round takes minima, which are combined before the shuffle.
    """
    current = store(_downward(links.where("a <> b")), "links")
    while not _only_stars(current):
        both = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = store(_downward(smaller.union(lowest.select("a", F.col("low").alias("b")))), "links")
    own = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or only links from larger ones."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").isEmpty()
