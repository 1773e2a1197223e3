"""Tables published as a whole: readers see the last complete version, never a part of one.

Each version is written to a folder of its own.  Only when it is complete, one small file that names it
joins the list of versions; a run that fails before leaves the earlier version as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(rows: DataFrame, root: str) -> str:
    """Write ``rows``, one folder for each ``day``, as the next version of the table at ``root``; returns its folder.

    Old versions stay until their owner removes them, so that readers can finish.
    """
    spark, name = rows.sparkSession, f"version-{uuid.uuid4().hex}"
    slices = rows.repartitionByRange("day", "ts").sortWithinPartitions("day", "ts")
    slices.write.mode("error").partitionBy("day").parquet(f"{root}/{name}")
    entry = spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").json(f"{root}/versions")
    return f"{root}/{name}"


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at ``root`` that was published last."""
    versions = spark.read.schema("version string, published_at timestamp").json(f"{root}/versions")
    newest = versions.orderBy(F.desc("published_at"), "version").first()
    return spark.read.parquet(f"{root}/{newest['version']}")
