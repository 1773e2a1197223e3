"""Streaming jobs run to completion over the tables under ``root``.

Each job starts its stream with an ``availableNow`` trigger over the input
table, waits for it to drain, and returns what the sink committed.  Work and
checkpoint folders are fresh folders under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import ensure_utc, new_work_dir
from dockflow.sources import feed, tables
from dockflow.streaming import jobs


# Files taken per micro-batch: bounds the rows of one batch when a table has many files.
FILES_PER_TRIGGER = 64
# Tasks that look up the raw files of a micro-batch; by default, each file has its own.
LISTING_TASKS = "64"


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return jobs.read_stream(spark, tables.table_path(root, name), FILES_PER_TRIGGER)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream landed feed files into the day-partitioned store; returns the stored events."""
    work = work or new_work_dir(spark, "ingest-stream")
    _drain(jobs.stream_ingest(_source(spark, root, tables.FEED_POLLS), f"{work}/store", f"{work}/checkpoint",
                              available_now=True))
    return spark.read.parquet(f"{work}/store").select(*feed.EVENT_COLUMNS)


def raw_feed_ingest(spark: SparkSession, landing: str, work: str | None = None) -> DataFrame:
    """Stream the raw GeoJSON responses in a landing folder into the day-partitioned store; returns the stored events.

    ``work`` keeps the store and the stream's progress: a later run with the
    same one adds the files that have landed since.
    """
    ensure_utc(spark)
    work = work or new_work_dir(spark, "raw-ingest")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, LISTING_TASKS)
    try:
        _drain(jobs.stream_ingest(feed.stream_feed_files(spark, landing), f"{work}/store", f"{work}/checkpoint", available_now=True))
    finally:
        spark.conf.set(key, before)
    return spark.read.parquet(f"{work}/store").select(*feed.EVENT_COLUMNS)


def event_echo_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Echo every event of the ingest stream (own checkpoint, separate from the store sink)."""
    work = work or new_work_dir(spark, "echo-stream")
    polls = _source(spark, root, tables.FEED_POLLS)
    _drain(jobs.stream_ingest(polls, f"{work}/store", f"{work}/store-checkpoint", available_now=True))
    _drain(jobs.stream_echo(polls, f"{work}/echo", f"{work}/echo-checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/echo").select(*jobs.ECHO_COLUMNS)


def frames_stream(spark: SparkSession, root: str, delay: str = "10 minutes", work: str | None = None) -> DataFrame:
    """Per-minute totals computed as documents stream in, windows closed by the watermark."""
    work = work or new_work_dir(spark, "frames-stream")
    _drain(jobs.stream_frames(_source(spark, root, tables.STATION_DOCS), f"{work}/out", f"{work}/checkpoint",
                              delay=delay, available_now=True))
    return spark.read.parquet(f"{work}/out")


def station_state_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each station's current snapshot, maintained as documents stream in."""
    work = work or new_work_dir(spark, "state-stream")
    _drain(jobs.stream_station_state(_source(spark, root, tables.STATION_DOCS), f"{work}/out",
                                     f"{work}/checkpoint", available_now=True))
    return jobs.read_station_state(spark, f"{work}/out")


def alert_changes_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stock-alert changes per station as documents stream in, whatever order they arrive in."""
    work = work or new_work_dir(spark, "alert-stream")
    _drain(jobs.stream_alerts(_source(spark, root, tables.STATION_DOCS), f"{work}/alerts", f"{work}/checkpoint", available_now=True))
    return jobs.read_alert_changes(spark, f"{work}/alerts")


def feed_total_revisions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each minute's totals after every landing of feed files, kept as the files stream in."""
    work = work or new_work_dir(spark, "revisions-stream")
    _drain(jobs.stream_landings(_source(spark, root, tables.FEED_POLLS), f"{work}/totals", f"{work}/checkpoint", available_now=True))
    return jobs.read_total_revisions(spark, f"{work}/totals")
