"""Jobs over landed feed files: split events, rejects, live totals and landing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import summaries
from dockflow.operators.replay import dedupe_snapshots
from dockflow.operators.snapshots import store_snapshots
from dockflow.operators.usual import fill_vs_usual, hourly_fill
from dockflow.plans.common import snapshots
from dockflow.session import ensure_utc, new_work_dir, saved
from dockflow.sources import feed, tables
from dockflow.sources.store import write_daily_store


def feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of every landed file as a stored-document event."""
    ensure_utc(spark)
    return feed.split_features(tables.feed_polls(spark, root))


def feed_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Batch ingest: append the landed files' events to a day-partitioned store; returns the stored events."""
    store = store or new_work_dir(spark, "feed-store")
    write_daily_store(feed_events(spark, root), store)
    return spark.read.parquet(store).select(*feed.EVENT_COLUMNS)


def feed_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine landed features that cannot become snapshots, with a reason; returns the table at ``out``."""
    return saved(feed.feed_rejects(feed_events(spark, root)), "feed-rejects", out)


def feed_system_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute system totals straight from landed files (retry copies count again)."""
    return summaries.system_summary(store_snapshots(feed_events(spark, root)))


def live_fill_vs_usual(spark: SparkSession, root: str) -> DataFrame:
    """Each landed reading of an open station against how full the station usually is at that hour."""
    past = dedupe_snapshots(snapshots(spark, root), ["status", "pct_full"])
    return fill_vs_usual(feed.feed_snapshots(feed_events(spark, root)), hourly_fill(past))


def late_landed_polls(spark: SparkSession, root: str, max_delay_seconds: int = 600) -> DataFrame:
    """Landed files whose modification time exceeds their poll time by more than the threshold."""
    ensure_utc(spark)
    polls = tables.feed_polls(spark, root)
    delay_micros = F.unix_micros("modified_at") - F.unix_micros("polled_at")
    return (
        polls.where(F.col("polled_at").isNotNull() & (delay_micros > F.lit(max_delay_seconds * 1_000_000)))
        .select("path", "polled_at", "modified_at",
                F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
                F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("features_count"))
    )


def repeated_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Groups of landed files with the same poll time and identical features.

    Files are grouped on the poll time and a SHA-256 digest of the features'
    JSON text.  The JSON text is a lossless encoding of the array (fixed
    schema, exact doubles, nulls equal), so equal digests mean equal
    features barring a hash collision; the shuffle carries a 32-byte key
    instead of whole responses.
    """
    ensure_utc(spark)
    polls = tables.feed_polls(spark, root).where(F.col("polled_at").isNotNull())
    keyed = polls.select(
        "path", "polled_at",
        F.sha2(F.coalesce(F.to_json(F.struct("features")), F.lit("")), 256).alias("digest"),
    )
    return (
        keyed.groupBy("polled_at", "digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("first_path"),
             F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("n") > 1)
        .select("first_path", "polled_at", "n", "paths")
    )
