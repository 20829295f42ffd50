"""Connected components of a link table, by repeated joins.

Alternating "large star" and "small star" steps hang every node below a
smaller neighbour until each component is a star around its smallest node.
The number of rounds grows with the logarithm of a component's size.  Each
round is written to the shared checkpoint folder, so a lost executor costs
only the round at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both).select("u", F.least("u", "m").alias("m"))
    large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    large = cut_lineage(large)
    low = _lowest(large)
    small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return cut_lineage(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every linked node that is not its component's smallest.

    ``links`` holds pairs of nodes in any order and number; links with a null
    end or from a node to itself join nothing.  A node missing from the result
    is its own component.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                  .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
                  .distinct())
    edges = cut_lineage(edges)
    before, now = None, _digest(edges)
    while now != before and now[0]:
        edges = _round(edges)
        before, now = now, _digest(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
