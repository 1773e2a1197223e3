"""The day-partitioned snapshot store: append by UTC day, scan a range of days.

Partitioning by ``day`` makes a day range a partition filter: only the
folders of the chosen days are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.snapshots import SNAPSHOT_COLUMNS


# Upper bound on rows per written file, so files stay a manageable size.
MAX_RECORDS_PER_FILE = 5_000_000
# Columns that are looked up by exact values.
LOOKUP_COLUMNS = ("name", "address_street")


def _bloom_filters(rows: DataFrame) -> dict[str, str]:
    """Write options for Bloom filters, by which a lookup skips row groups that lack its value.

    Parquet leaves them out where a column's dictionary is whole, as that answers the same question.
    """
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in LOOKUP_COLUMNS if c in rows.columns}


def write_daily_store(rows: DataFrame, root: str, mode: str = "append") -> None:
    """Append rows (with a ``day`` column) to the store under ``root``, one folder per UTC day.

    Each task sorts its own rows by day and writes them without a shuffle,
    so no task ever holds a whole day; input that arrives in time order
    gives each task one or two days and few files.
    """
    (rows.sortWithinPartitions("day").write.mode(mode)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).options(**_bloom_filters(rows)).partitionBy("day").parquet(root))


def scan_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of the days in [start, end] (ISO dates or ``yyyy.MM.dd``; None leaves a side open).

    The bounds are literals on the partition column, so Spark prunes the
    folders of other days before reading.
    """
    df = spark.read.parquet(root)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(_as_date(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(_as_date(end)).cast("date"))
    return df


def scan_snapshot_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Snapshots of the days in [start, end] from a snapshot store, in snapshot column order."""
    return scan_days(spark, root, start, end).select(*SNAPSHOT_COLUMNS)


def _as_date(text: str) -> str:
    return text.replace(".", "-")


def compact_days(spark: SparkSession, source: str, target: str, before: str) -> None:
    """Rewrite the days before ``before`` (an ISO date) from a streaming store into a compacted store.

    The streaming sink writes at least one small file per micro-batch; closed
    days are rewritten here as few large files per day.  Only the days
    present are replaced in the target (dynamic partition overwrite), so a
    rerun gives the same result, and the streaming folder is never touched.
    """
    closed = spark.read.parquet(source).where(F.col("day") < F.lit(_as_date(before)).cast("date"))
    order = ["day", next(c for c in ("minute_utc", "event_time") if c in closed.columns)]  # so that a day is no single task
    (closed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .options(**_bloom_filters(closed)).partitionBy("day").parquet(target))
