"""Positions of rows in a whole data set, from running positions inside each shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shard_starts(rows: DataFrame, length: str) -> DataFrame:
    """For each ``shard``, the sum of ``length`` over all shards before it, as ``shard_start``.

    The second of the two passes of a distributed prefix sum.  It orders one row per shard, and a
    shard is what one task wrote, so the rows grow with the number of tasks, not of documents.
    """
    totals = rows.groupBy("shard").agg(F.sum(length).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
