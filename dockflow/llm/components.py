"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved


def _stars(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of every node to the least node near it, then the lesser ones too.

    A node with very many links costs one partial minimum a task and an equi-join, which adaptive
    execution splits.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    near = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for nodes that aren't their own root.

    ``links`` has two long columns, ``a`` and ``b``; direction, order and repetition don't matter.
    The links become stars around the roots in about as many rounds as the logarithm of the largest
    component; each round is a written table.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = saved(_stars(links), "links"), state
