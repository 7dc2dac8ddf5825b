"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another; ``root`` is the smallest
    node reachable from it.

    ``links`` has columns ``a`` and ``b``.  Alternates two rewrites that keep
    connectivity and never add links: every larger neighbour of a node is linked
    to the node's smallest neighbour, then every smaller one is.  Both aggregate
    before they shuffle and join on the node, so a node with very many links is
    split by adaptive execution.  It ends when only stars around roots are left,
    after a number of steps that grows with the logarithm of the longest path.
    """
    links = stored(_ordered(links), "component-links")
    state = _summary(links)
    while True:
        links = stored(_small_star(_large_star(links)), "component-links")
        before, state = state, _summary(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(links: DataFrame) -> tuple:
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")) \
        .select("a", F.least("a", "low").alias("low"))
    return _ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                                 F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
    return _ordered(moved.union(lowest.select("a", F.col("low").alias("b"))))
