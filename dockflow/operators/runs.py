"""Maximal runs of equal consecutive values per key, without a window over all rows of a key.

Spells, name and capacity histories and alert changes are all runs: a new
run starts where a key's value differs from the previous row's.  A plain
``Window.partitionBy(key)`` would put every row of one station, across all
time, into a single task, which fails when one station holds a large share
of the rows.  Instead:

1. Rows are split into *buckets* (a coarse time column, such as the day or
   the minute).  Within each key's bucket, equal neighbours become one piece.
2. The pieces of a key are ordered by time, and equal neighbours merge again.
   There is one piece for each bucket and each change, however many rows.

Nothing is joined back, so the source is read once.  The bucket must bound
the rows of one key in one bucket: use the day for one-row-per-minute data
and the minute for raw observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merge_equal(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal ``value`` within ``keys``; adds up ``n`` from ``start`` to ``last``."""
    along = Window.partitionBy(*keys).orderBy("start")
    opens = F.lag("start").over(along).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(along))
    numbered = rows.withColumn("opens", opens.cast("long")).withColumn("run", F.sum("opens").over(along))
    return numbered.groupBy(*keys, "run").agg(F.first("value").alias("value"), F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n"))


def value_runs(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column) -> DataFrame:
    """Runs of equal consecutive ``value`` per ``keys``, in ``order``.

    Returns one row per run with ``keys``, ``value``, ``start`` and ``last``
    (structs of the ``order`` columns of the run's first and last rows),
    ``n`` (rows in the run), ``next_start`` (the next run's first row, null
    for the key's last run) and ``prev_value`` (the previous run's value,
    null for the first run).  Values compare null-safely.
    """
    at = F.struct(*order)
    rows = df.select(*keys, bucket.alias("bucket"), value.alias("value"), at.alias("start"), at.alias("last"), F.lit(1).cast("long").alias("n"))
    runs = _merge_equal(_merge_equal(rows, [*keys, "bucket"]).drop("run"), keys)
    along = Window.partitionBy(*keys).orderBy("start")
    return runs.select(*keys, "value", "start", "last", "n", F.lead("start").over(along).alias("next_start"), F.lag("value").over(along).alias("prev_value"))
