"""Streams against their batch definitions, over several micro-batches and a restart."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.operators import history, replay, summaries
from dockflow.operators.snapshots import store_snapshots
from dockflow.plans import streams
from dockflow.sources import feed
from dockflow.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, root_mid):
    """The station documents split into one Parquet file per index day, and the feed files into four."""
    folder = tempfile.mkdtemp(prefix="dockflow-stream-src-")
    docs = spark.read.parquet(f"{root_mid}/station_docs.parquet")
    days = [r[0] for r in docs.select("index_name").distinct().orderBy("index_name").collect()]
    for i, day in enumerate(days):
        docs.where(F.col("index_name") == day).coalesce(1).write.parquet(f"{folder}/docs/part{i}")
    polls = spark.read.parquet(f"{root_mid}/feed_polls.parquet")
    for i in range(4):
        polls.where(F.pmod(F.xxhash64("path"), F.lit(4)) == i).coalesce(1).write.parquet(f"{folder}/polls/part{i}")
    return folder, len(days)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _stage(spark, src, n_first):
    """A landing folder holding the first ``n_first`` parts; returns it and a function adding the rest."""
    staged = tempfile.mkdtemp(prefix="dockflow-stream-in-")
    parts = sorted(p for p in spark.read.parquet(f"{src}/part*").inputFiles())

    def copy(selected):
        for path in selected:
            df = spark.read.parquet(path)
            df.coalesce(1).write.mode("append").parquet(staged)

    copy(parts[:n_first])
    return staged, lambda: copy(parts[n_first:])


def test_frames_stream_restart_equals_batch(spark, landed):
    folder, _ = landed
    staged, add_rest = _stage(spark, f"{folder}/docs", 1)
    out, ck = tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    _run(jobs.stream_frames(jobs.read_stream(spark, staged, max_files_per_trigger=1), out, ck, available_now=True))
    add_rest()
    _run(jobs.stream_frames(jobs.read_stream(spark, staged, max_files_per_trigger=1), out, ck, available_now=True))
    got = spark.read.parquet(out)
    docs = spark.read.parquet(staged)
    top = docs.agg(F.max("event_time")).first()[0]
    want = summaries.system_summary(store_snapshots(docs)).where(
        F.expr("minute_utc + INTERVAL 1 MINUTE") <= F.lit(top) - F.expr("INTERVAL 10 MINUTES"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_station_state_restart_equals_batch(spark, landed):
    folder, _ = landed
    staged, add_rest = _stage(spark, f"{folder}/docs", 1)
    out, ck = tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    _run(jobs.stream_station_state(jobs.read_stream(spark, staged, max_files_per_trigger=1), out, ck,
                                   available_now=True))
    add_rest()
    _run(jobs.stream_station_state(jobs.read_stream(spark, staged, max_files_per_trigger=1), out, ck,
                                   available_now=True))
    got = jobs.read_station_state(spark, out)
    snaps = store_snapshots(spark.read.parquet(staged))
    rank = F.struct((-F.unix_micros("minute_utc")).alias("m"), "observed_at", "doc_id")
    want = snaps.groupBy("station_id").agg(F.min_by(F.struct(*snaps.columns), rank).alias("s")).select("s.*")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_ingest_and_echo_once_each_after_restart(spark, landed):
    folder, _ = landed
    staged, add_rest = _stage(spark, f"{folder}/polls", 2)
    work = tempfile.mkdtemp()
    for run in range(2):
        if run == 1:
            add_rest()
        polls = jobs.read_stream(spark, staged, max_files_per_trigger=1)
        _run(jobs.stream_ingest(polls, f"{work}/store", f"{work}/store-ck", available_now=True))
        _run(jobs.stream_echo(polls, f"{work}/echo", f"{work}/echo-ck", available_now=True))
    want = feed.split_features(spark.read.parquet(staged)).select(
        "source_path", "feature_pos", "event_time", F.col("properties.kioskId").alias("kiosk_id"))
    echo = spark.read.parquet(f"{work}/echo").select(*jobs.ECHO_COLUMNS)
    stored = spark.read.parquet(f"{work}/store").select(
        "source_path", "feature_pos", "event_time", F.col("properties.kioskId").alias("kiosk_id"))
    for got in (echo, stored):
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_frames_stream_with_snapshots_matches_batch_frames(spark, landed):
    folder, _ = landed
    staged, add_rest = _stage(spark, f"{folder}/docs", 1)
    add_rest()
    out, ck = tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    _run(jobs.stream_frames(jobs.read_stream(spark, staged, max_files_per_trigger=1), out, ck,
                            available_now=True, with_snapshots=True))
    got = spark.read.parquet(out)
    want = summaries.minute_frames(store_snapshots(spark.read.parquet(staged)))
    joined = got.join(want.select("minute_utc", F.col("snaps").alias("want_snaps")), "minute_utc")
    assert joined.count() == got.count() > 0
    assert joined.where(F.col("snaps") != F.col("want_snaps")).count() == 0


def test_compaction_of_closed_days_is_idempotent(spark, root_mid):
    from dockflow.sources.store import compact_days, write_daily_store

    work = tempfile.mkdtemp()
    snaps = store_snapshots(spark.read.parquet(f"{root_mid}/station_docs.parquet"))
    for i in range(4):
        write_daily_store(snaps.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == i), f"{work}/store")
    stored = spark.read.parquet(f"{work}/store")
    last_day = stored.agg(F.max("day")).first()[0]
    for _ in range(2):
        compact_days(spark, f"{work}/store", f"{work}/compacted", last_day.isoformat())
    compacted = spark.read.parquet(f"{work}/compacted")
    want = stored.where(F.col("day") < F.lit(last_day))
    assert compacted.count() == want.count() > 0
    assert compacted.select(*want.columns).exceptAll(want).count() == 0


def test_alert_changes_do_not_depend_on_arrival(spark, landed):
    """Days arrive newest first, one a batch, with a restart between."""
    folder, n = landed
    work, staged = tempfile.mkdtemp(), tempfile.mkdtemp(prefix="dockflow-stream-in-")
    for i in reversed(range(n)):
        spark.read.parquet(f"{folder}/docs/part{i}").coalesce(1).write.mode("append").parquet(staged)
        _run(jobs.stream_alerts(jobs.read_stream(spark, staged, max_files_per_trigger=1), f"{work}/out", f"{work}/ck",
                                available_now=True))
    got = jobs.read_alert_changes(spark, f"{work}/out")
    want = history.alert_changes(replay.dedupe_snapshots(store_snapshots(spark.read.parquet(staged))))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_of_a_day_take_late_rows_and_only_changes_become_a_table(monkeypatch):
    class Kept:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    def batch(*rows):
        return table(rows, columns=["station_id", "day", "minute", "observed", "doc_id", "alert"])

    table, sizes = pd.DataFrame, []

    def noted(data, **more):
        made = table(data, **more)
        sizes.append(len(made))
        return made

    daily = jobs.DailyAlerts()
    daily.seen = Kept()
    first = [batch((7, 1, 60, 61, "b", "ok"), (7, 1, 60, 61, "a", "closed"), (7, 1, 180, 181, "", "ok")), batch((7, 1, 180, 185, "c", "closed"), (7, 1, 240, 240, "d", "ok"))]
    late = [batch((7, 1, 0, 1, "e", "closed"), (7, 1, 180, 180, "f", "low_bikes"), (7, 1, 240, 240, "d", "ok"))]
    monkeypatch.setattr(jobs.pd, "DataFrame", noted)
    [got] = daily.handleInputRows((7, 1), iter(first), None)
    assert got.values.tolist() == [[7, 1, 60, "closed", None, "ok"], [7, 1, 180, "ok", "closed", "ok"]]
    [got] = daily.handleInputRows((7, 1), iter(late), None)
    assert got.values.tolist() == [[7, 1, 0, "closed", None, "ok"], [7, 1, 180, "low_bikes", "closed", "ok"], [7, 1, 240, "ok", "low_bikes", "ok"]]
    assert daily.seen.value[0] == [0, 60, 180, 240]
    assert sizes == [2, 3]


def test_total_revisions_do_not_depend_on_arrival(spark, landed):
    """Files arrive in two orders, with a restart between; the last revision is the minute's total."""
    folder, _ = landed
    found = []
    for order in (range(4), reversed(range(4))):
        work, staged = tempfile.mkdtemp(), tempfile.mkdtemp(prefix="dockflow-stream-in-")
        for i in order:
            spark.read.parquet(f"{folder}/polls/part{i}").coalesce(1).write.mode("append").parquet(staged)
            _run(jobs.stream_landings(jobs.read_stream(spark, staged, max_files_per_trigger=1), f"{work}/out", f"{work}/ck", available_now=True))
        found.append((jobs.read_total_revisions(spark, f"{work}/out"), jobs.read_current_totals(spark, f"{work}/out")))
    (revisions, current), (others, _) = found
    assert revisions.count() == others.count() > 0 and revisions.exceptAll(others).isEmpty()
    columns = ["minute_utc", *summaries.SUMMED_COLUMNS]
    totals = summaries.system_summary(store_snapshots(feed.split_features(spark.read.parquet(staged)))).select(*columns)
    last = revisions.join(current.select("minute_utc", F.col("revisions").alias("revision")), ["minute_utc", "revision"])
    for got in (current, last):
        assert got.count() == totals.count() and got.select(*columns).exceptAll(totals).isEmpty()


@pytest.mark.parametrize("job", [streams.feed_total_revisions, streams.feed_ingest_stream, streams.event_echo_stream, streams.frames_stream,
                                 streams.station_state_stream, streams.alert_changes_stream])
def test_streams_read_tables_of_several_files(spark, root_small, job):
    root = tempfile.mkdtemp(prefix="dockflow-tables-")
    for name in ("station_docs", "feed_polls"):
        spark.read.parquet(f"{root_small}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    got, want = job(spark, root), job(spark, root_small)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
