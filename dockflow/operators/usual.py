"""How full stations usually are at each hour, and where a reading ranks among the past ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import classify


def hourly_fill(dedup: DataFrame) -> DataFrame:
    """Per station and hour of the day, a histogram of percent full with running counts.

    ``levels`` holds each percentage that occurred and how many readings are ``upto`` it, in ascending
    order; ``n`` and ``mean`` are over all readings.  Only open stations with a percentage count.
    Counts are added up before the shuffle, so a station with very many readings is no burden.
    """
    usable = dedup.where(classify.is_active(F.col("status")) & F.col("pct_full").isNotNull())
    counts = usable.groupBy("station_id", F.hour("ts").alias("hour"), "pct_full").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("station_id", "hour").orderBy("pct_full"))  # a row for each percentage
    return counts.withColumn("upto", upto).groupBy("station_id", "hour").agg(
        F.sum("n").alias("n"), (F.sum(F.col("pct_full") * F.col("n")) / F.sum("n")).alias("mean"), F.sort_array(F.collect_list(F.struct("pct_full", "upto"))).alias("levels")
    )


def fill_vs_usual(live: DataFrame, usual: DataFrame) -> DataFrame:
    """Each live snapshot of an open station against :func:`hourly_fill` of its station and hour.

    ``lower_share`` is the share of usual readings that were less full.  Without any, ``usual_readings``
    is 0 and the rest null.
    """
    usable = live.where(classify.is_active(F.col("status")) & F.col("pct_full").isNotNull()).withColumn("hour", F.hour("ts"))
    below = F.array_max(F.transform(F.filter("levels", lambda level: level["pct_full"] < F.col("pct_full")), lambda level: level["upto"]))
    return usable.join(usual, ["station_id", "hour"], "left").select(
        "source_path", "feature_pos", "station_id", "ts", "pct_full",
        F.coalesce("n", F.lit(0)).alias("usual_readings"), F.col("mean").alias("usual_pct"),
        F.when(F.col("n").isNotNull(), F.coalesce(below, F.lit(0)) / F.col("n")).alias("lower_share"),
    )
