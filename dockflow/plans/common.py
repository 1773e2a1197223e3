"""Building blocks shared by the jobs: typed inputs read from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators import snapshots as snap_ops
from dockflow.session import ensure_utc
from dockflow.sources import tables


def snapshots(spark: SparkSession, root: str, zone: str = T.DEFAULT_OFFSET, strict: bool = False) -> DataFrame:
    """Typed snapshots of every usable stored document under ``root`` (``strict`` fails on a refused one)."""
    ensure_utc(spark)
    return snap_ops.store_snapshots(tables.station_docs(spark, root), zone, strict)


def docs(spark: SparkSession, root: str) -> DataFrame:
    """The stored station documents under ``root``."""
    ensure_utc(spark)
    return tables.station_docs(spark, root)


def snapshots_of_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                      zone: str = T.DEFAULT_OFFSET) -> DataFrame:
    """Typed snapshots of the UTC days in [start, end] (ISO dates or ``yyyy.MM.dd``; None is open).

    The bounds are applied to ``event_time`` as a half-open instant range,
    which Parquet can use to skip row groups, rather than to the derived day.
    """
    ensure_utc(spark)
    docs_df = tables.station_docs(spark, root)
    if start is not None:
        docs_df = docs_df.where(F.col("event_time") >= F.to_timestamp(F.lit(start.replace(".", "-"))))
    if end is not None:
        upper = F.to_timestamp(F.lit(end.replace(".", "-"))) + F.expr("INTERVAL 1 DAY")
        docs_df = docs_df.where(F.col("event_time") < upper)
    return snap_ops.store_snapshots(docs_df, zone)
