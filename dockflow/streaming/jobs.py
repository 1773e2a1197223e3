"""Structured Streaming jobs: feed ingest, event echo, minute totals, station state and alert changes.

Every query has its own checkpoint folder, so a restart resumes from the
last committed micro-batch without loss or duplicates.  Sinks are either
the file sink (exactly once through its commit log) or ``foreachBatch``
writing a folder per batch id, which a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from dockflow.functions import classify
from dockflow.functions import time as T
from dockflow.operators import summaries
from dockflow.operators.snapshots import SNAPSHOT_COLUMNS, frame_snap_struct, store_snapshots
from dockflow.sources import feed

ECHO_COLUMNS = ["source_path", "feature_pos", "event_time", "kiosk_id"]
# Files that one micro-batch of the ingest stream adds to a day's folder, at most.
FILES_PER_DAY = 8


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of files, as a stream of its files; new files join it."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")  # a stream takes one file only as a pattern


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def stream_ingest(polls: DataFrame, store: str, checkpoint: str, available_now: bool = False,
                  interval: str = "300 seconds") -> StreamingQuery:
    """Split landed feed files into station events and append them to the day-partitioned store.

    A batch may hold files of many days; each day's events are brought
    together first, so that it adds at most ``FILES_PER_DAY`` files to a day.
    """
    events = feed.split_features(polls).select(*feed.EVENT_COLUMNS)
    events = events.repartition("day", F.pmod(F.xxhash64("source_path"), F.lit(FILES_PER_DAY)))
    writer = (events.writeStream.format("parquet").option("path", store)
              .option("checkpointLocation", checkpoint).partitionBy("day").outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def stream_echo(polls: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                interval: str = "300 seconds") -> StreamingQuery:
    """Echo every ingested event to the console, as a second output with its own checkpoint.

    Each executor prints its own rows to its standard output (nothing is
    gathered on the driver), and the batch is also kept under
    ``<out>/batch=<id>`` so the echo can be audited; a replayed batch
    overwrites its own folder.
    """
    events = feed.split_features(polls).select(
        "source_path", "feature_pos", "event_time", F.col("properties.kioskId").alias("kiosk_id"))

    def print_partition(rows: Iterator) -> None:
        while lines := ["\t".join("" if v is None else str(v) for v in row) for row in islice(rows, 1000)]:
            print("\n".join(lines))

    def echo(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.foreachPartition(print_partition)
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        batch.unpersist()

    writer = events.writeStream.foreachBatch(echo).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_frames(docs: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                  zone: str = T.DEFAULT_OFFSET, available_now: bool = False,
                  interval: str = "60 seconds", with_snapshots: bool = False) -> StreamingQuery:
    """Per-minute system totals over one-minute windows, emitted once each in append mode.

    The watermark trails the greatest observed time by ``delay``; a minute
    is emitted when its end passes the watermark, and later rows for it
    are dropped.  With ``with_snapshots`` each minute also carries its
    snapshots (``snaps``, ordered by station, time and document), as map
    frames.
    """
    snaps = store_snapshots(docs, zone)
    aggs = summaries.summary_aggregates()
    if with_snapshots:
        aggs.append(F.sort_array(F.collect_list(frame_snap_struct())).alias("snaps"))
    totals = (snaps.withWatermark("observed_at", delay)
              .groupBy(F.window("observed_at", "1 minute").alias("w"))
              .agg(*aggs))
    minute = F.col("w.start")
    rows = totals.select(
        T.utc_day(minute).alias("day"), minute.alias("minute_utc"), T.wall_clock(minute, zone).alias("ts"),
        "kiosks_active", "total_kiosks", "bikes_available", "docks_available", "total_docks",
        *(["snaps"] if with_snapshots else []))
    writer = (rows.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def stream_station_state(docs: DataFrame, out: str, checkpoint: str, zone: str = T.DEFAULT_OFFSET,
                         available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Each station's current snapshot: its latest minute, and the first row within that minute.

    A streaming aggregation keeps one state row per station; in update mode
    each micro-batch yields the stations that changed, which are written
    under ``<out>/batch=<id>``.  :func:`read_station_state` resolves the
    newest row per station.
    """
    snaps = store_snapshots(docs, zone)
    rank = F.struct((-F.unix_micros("minute_utc")).alias("m"), F.col("observed_at"), F.col("doc_id"))
    state = snaps.groupBy("station_id").agg(F.min_by(F.struct(*SNAPSHOT_COLUMNS), rank).alias("s"))

    def persist(batch: DataFrame, batch_id: int) -> None:
        batch.select("s.*").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(persist)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_station_state(spark: SparkSession, out: str) -> DataFrame:
    """Current state per station from the per-batch updates: the newest batch's row wins."""
    log = spark.read.parquet(out)
    return (log.groupBy("station_id").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.col("batch")).alias("s"))
            .select("s.*"))


LANDINGS = ("minute_utc timestamp, landed_at timestamp, kiosks_active long, total_kiosks long, bikes_available long, "
            "docks_available long, total_docks long, batch long, day date")
CURRENT_TOTALS = LANDINGS.replace("landed_at timestamp, ", "revisions long, ")


def stream_landings(polls: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                    interval: str = "60 seconds") -> StreamingQuery:
    """Minute totals of landed feed files, kept right however late a file lands.

    Each micro-batch adds what its files contribute to every minute and landing
    time, under ``<out>/landings``, and then writes the current totals of the
    days it touched anew, one row per minute, under ``<out>/current``.  Both
    folders are named by the batch, so a replayed batch overwrites its own.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = feed.feed_snapshots(feed.split_features(batch, keep=("modified_at",)), keep=("modified_at",))
        added = rows.groupBy("day", "minute_utc", F.col("modified_at").alias("landed_at")).agg(*summaries.summary_aggregates())
        added.write.mode("overwrite").partitionBy("day").parquet(f"{out}/landings/batch={batch_id}")
        landings = spark.read.schema(LANDINGS).parquet(f"{out}/landings").where(F.col("batch") <= batch_id)
        days = [row.day for row in landings.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        totals = landings.where(F.col("day").isin(days)).groupBy("day", "minute_utc").agg(
            F.count_distinct("landed_at").alias("revisions"), *(F.sum(c).alias(c) for c in summaries.SUMMED_COLUMNS))
        totals.write.mode("overwrite").partitionBy("day").parquet(f"{out}/current/batch={batch_id}")

    writer = polls.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals of every minute and how many revisions they had, from what :func:`stream_landings` wrote."""
    log = spark.read.schema(CURRENT_TOTALS).parquet(f"{out}/current")
    newest = log.groupBy("day").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["day", "batch"]).select("minute_utc", "revisions", *summaries.SUMMED_COLUMNS)


def read_total_revisions(spark: SparkSession, out: str) -> DataFrame:
    """Each minute's totals after every landing that changed them, from what :func:`stream_landings` wrote."""
    landings = spark.read.schema(LANDINGS).parquet(f"{out}/landings")
    landings = landings.groupBy("minute_utc", "landed_at").agg(*(F.sum(c).alias(c) for c in summaries.SUMMED_COLUMNS))
    sofar = Window.partitionBy("minute_utc").orderBy("landed_at")
    return landings.select("minute_utc", F.row_number().over(sofar).cast("long").alias("revision"), "landed_at",
                           *(F.sum(c).over(sofar).alias(c) for c in summaries.SUMMED_COLUMNS))


class DailyAlerts(StatefulProcessor):
    """Keeps the first alert of every minute of one station and day, and returns the changes among them.

    Rows may arrive in any order: a late one takes its place, and the changes
    around it come out anew.  The state has at most 1440 minutes.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "minutes array<long>, observed array<long>, docs array<string>, alerts array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        first: dict[int, tuple[int, str, str]] = {}
        if self.seen.exists():
            minutes, *values = self.seen.get()
            first = dict(zip(minutes, zip(*values, strict=True), strict=True))
        for batch in rows:
            found = zip(*(batch[c].tolist() for c in ("observed", "doc_id", "alert")), strict=True)
            for minute, row in zip(batch["minute"].tolist(), found, strict=True):
                if minute not in first or row < first[minute]:
                    first[minute] = row
        minutes = sorted(first)
        self.seen.update((minutes, *(list(column) for column in zip(*(first[m] for m in minutes), strict=True))))
        alerts = [first[m][2] for m in minutes]
        # Plain lists up to here: there is one table for each station and day, so only its changes become one.
        changes = [(*key, minute, alert, before, alerts[-1]) for minute, alert, before in zip(minutes, alerts, [None, *alerts[:-1]], strict=True) if alert != before]
        yield pd.DataFrame(changes, columns=["station_id", "day", "minute", "alert", "previous_alert", "last_alert"])

    def close(self) -> None:
        pass


DAILY_CHANGES = "station_id long, day long, minute long, alert string, previous_alert string, last_alert string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_alerts(docs: DataFrame, out: str, checkpoint: str, zone: str = T.DEFAULT_OFFSET,
                  available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Each station's stock-alert changes, day by day, as documents stream in.

    Spark's state store keeps what :class:`DailyAlerts` needs for every
    station and day.  Days that got documents are written anew under
    ``<out>/batch=<id>``; a replayed batch overwrites its own folder.
    :func:`read_alert_changes` links the days.
    """
    alert = classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks"))
    rows = store_snapshots(docs, zone).select(
        "station_id", F.unix_date("day").cast("long").alias("day"), F.unix_micros("minute_utc").alias("minute"), F.unix_micros("observed_at").alias("observed"), F.coalesce("doc_id", F.lit("")).alias("doc_id"), alert.alias("alert"))
    changes = rows.groupBy("station_id", "day").transformWithStateInPandas(DailyAlerts(), DAILY_CHANGES, "Update", "None")

    def persist(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(persist).option("checkpointLocation", checkpoint)
    conf, key = docs.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, ROCKSDB)  # the only store for such state; a query keeps the setting it starts with
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        conf.set(key, before)


def read_alert_changes(spark: SparkSession, out: str) -> DataFrame:
    """Each station's first alert and every change since, from what :func:`stream_alerts` wrote.

    The last batch with a station's day has all its changes.  A day's first
    alert is a change only if the day before, of those with documents, ended
    with another one.
    """
    log = spark.read.parquet(out)
    days = log.groupBy("station_id", "day").agg(F.max(F.struct("batch", "last_alert")).alias("newest"))
    before = F.lag("newest.last_alert").over(Window.partitionBy("station_id").orderBy("day"))  # a row for each day
    days = days.select("station_id", "day", F.col("newest.batch").alias("batch"), before.alias("before"))
    linked = log.join(days, ["station_id", "day", "batch"]).withColumn("previous_alert", F.coalesce("previous_alert", "before"))
    return linked.where(~F.col("alert").eqNullSafe(F.col("previous_alert"))).select("station_id", F.timestamp_micros("minute").alias("minute_utc"), "alert", "previous_alert")
