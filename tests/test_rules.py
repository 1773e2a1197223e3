"""Hand-built rows for the exact rules: percent, classes, labels, time, parsing, replay and runs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.functions import classify, measures
from dockflow.functions import time as T
from dockflow.operators import history, replay, summaries
from dockflow.operators.runs import value_runs
from dockflow.operators.snapshots import store_snapshots
from dockflow.sources import dumps

UTC = dt.timezone.utc


def test_percent_full_matches_float32_for_all_small_pairs(spark):
    pairs = spark.range(1, 201).select(F.col("id").alias("t")).crossJoin(
        spark.range(0, 201).select(F.col("id").alias("b"))).where("b <= t")
    got = {(r.b, r.t): r.p for r in pairs.select("b", "t", measures.percent_full(F.col("b"), F.col("t")).alias("p"))
           .collect()}
    for (b, t), p in got.items():
        x = np.float32(np.float32(b) / np.float32(t)) * np.float32(100)
        assert p == int(np.floor(np.float64(x) + 0.5)), (b, t, p)
    assert got[(21, 40)] == 52 and got[(23, 40)] == 58


# (status, bikes, docks, total, pct, state, alert, message) from the boundary table.
BOUNDARY = [
    ("Active", 21, 19, 40, 52, "ok", "ok", "52% full"),
    ("Active", 23, 17, 40, 58, "ok", "ok", "58% full"),
    ("Active", 1, 7, 8, 13, "ok", "low_bikes", "13% full"),
    ("Active", 0, 15, 15, 0, "empty", "low_bikes", "NO BIKES!"),
    ("Active", 15, 0, 15, 100, "full", "low_docks", "NO FREE DOCKS!"),
    ("Active", 14, 0, 15, 93, "full", "low_docks", "93% full"),
    ("Active", 3, 2, 5, 60, "ok", "ok", "60% full"),
    ("Active", 2, 1, 3, 67, "ok", "low_bikes", "67% full"),
    ("Active", 3, 3, 2, 150, "ok", "ok", ""),
    ("Active", 0, 0, 0, 0, "empty", "low_bikes", "NO BIKES!"),
    ("Active", 1, 0, 0, None, "full", "low_bikes", ""),
    ("Active", None, 10, 10, 0, "empty", "low_bikes", "NO BIKES!"),
    ("Unavailable", 5, 5, 10, 50, "closed", "closed", "50% full"),
    ("active", 5, 5, 10, 50, "closed", "closed", "50% full"),
    ("Active ", 5, 5, 10, 50, "closed", "closed", "50% full"),
]


def _docs(spark, rows):
    """Station documents built for the test: (doc_id, event_time, kiosk, status, bikes, docks, total, name)."""
    schema = ("doc_id string, event_time timestamp, properties struct<kioskId: bigint, kioskPublicStatus: string, "
              "bikesAvailable: bigint, docksAvailable: bigint, totalDocks: bigint, name: string, "
              "addressStreet: string>, geometry struct<coordinates: array<double>>")
    data = [(d, t, (k, s, b, dk, td, n, "1 Elm St"), ([-75.16, 39.95],)) for d, t, k, s, b, dk, td, n in rows]
    return spark.createDataFrame(data, schema)


def test_boundary_cases(spark):
    t0 = dt.datetime(2015, 7, 10, 0, 2, 21, 603000, tzinfo=UTC)
    rows = [(f"d{i:02d}", t0, i, s, b, d, t, "Oak St") for i, (s, b, d, t, *_) in enumerate(BOUNDARY)]
    snaps = store_snapshots(_docs(spark, rows))
    out = snaps.select(
        "doc_id", "pct_full", "status", "bikes", "docks",
        classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks")).alias("state"),
        classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks")).alias("alert"),
        classify.fill_message(F.col("pct_full")).alias("message"),
        classify.station_label(F.col("name"), F.col("status"), F.col("bikes"), F.col("docks"),
                               F.col("pct_full")).alias("label"),
    ).orderBy("doc_id").collect()
    for row, (status, _, _, _, pct, state, alert, message) in zip(out, BOUNDARY):
        assert (row.pct_full, row.state, row.alert, row.message) == (pct, state, alert, message), row
        if status == "Active":
            assert row.label == f"Oak St<br>{message}<br>{row.bikes} bikes | {row.docks} docks<br>"
        else:
            assert row.label == f"Oak St<br/>{status}"


def test_minute_truncation_shift_and_summary(spark):
    # Made-up polls: one straddling a minute edge, one hour later, one with no open station.
    base = dt.datetime(2015, 5, 28, 1, 12, 59, 999000, tzinfo=UTC)
    rows = [
        ("a", base, 1, "Active", 4, 13, 17, "A"),
        ("b", base + dt.timedelta(milliseconds=1), 2, "Active", 5, 5, 10, "B"),
        ("c", base + dt.timedelta(milliseconds=2), 2, "Active", 1, 9, 10, "B"),
        ("d", base + dt.timedelta(hours=1), 3, "Unavailable", 7, 3, 10, "C"),
    ]
    s = summaries.system_summary(store_snapshots(_docs(spark, rows))).orderBy("minute_utc").collect()
    assert [r.minute_utc for r in s] == [dt.datetime(2015, 5, 28, 1, 12), dt.datetime(2015, 5, 28, 1, 13),
                                          dt.datetime(2015, 5, 28, 2, 12)]
    assert s[0].ts == dt.datetime(2015, 5, 27, 21, 12)
    assert [(r.kiosks_active, r.total_kiosks, r.bikes_available, r.docks_available, r.total_docks) for r in s] == [
        (1, 1, 4, 13, 17), (2, 2, 6, 14, 20), (0, 1, 0, 0, 10)]


def test_named_zone_keeps_autumn_minutes_apart(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 11, 1, 5, 30, tzinfo=UTC),),
                                (dt.datetime(2015, 11, 1, 6, 30, tzinfo=UTC),)], "m timestamp")
    got = df.select(T.wall_clock(F.col("m"), "America/New_York").alias("w")).collect()
    assert [r.w for r in got] == [dt.datetime(2015, 11, 1, 1, 30)] * 2


@pytest.mark.parametrize("clock,meridiem,day", [
    ("00:00", "AM", False), ("06:00", "AM", False), ("06:01", "AM", True), ("12:00", "PM", True),
    ("19:59", "PM", True), ("20:00", "PM", False), ("11:59", "AM", True),
])
def test_day_parts(spark, clock, meridiem, day):
    h, m = map(int, clock.split(":"))
    df = spark.createDataFrame([(dt.datetime(2015, 7, 9, h, m),)], "ts timestamp_ntz")
    hf = T.hour_fraction(F.col("ts"))
    r = df.select(hf.alias("h"), T.meridiem(hf).alias("m"), T.is_daytime(hf).alias("d")).first()
    assert (r.m, r.d) == (meridiem, day)
    assert r.h == pytest.approx(h + m / 60)


@pytest.mark.parametrize("text,expected", [
    ("7/4/2015 9:05:00", dt.datetime(2015, 7, 4, 9, 5)),
    ("07/04/2015 19:05:00", dt.datetime(2015, 7, 4, 19, 5)),
    ("2/30/2015 10:00:00", None),
    ("7/4/2015 9:5:00", None),
    ("", None),
    (None, None),
    ("7/4/2015 9:05:00 PM", None),
    ("2015-07-04 09:05:00", None),
])
def test_us_datetime_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(T.parse_us_datetime(F.col("s")).alias("t")).first().t == expected


HIT = ('{"_id":"%s","_source":{"@timestamp":%s,"geometry":{"coordinates":%s},'
       '"properties":{"kioskId":%s,"name":%s,"bikesAvailable":4,"docksAvailable":13,"totalDocks":17,'
       '"kioskPublicStatus":%s}}}')


def _hit(doc="x", stamp='"2015-07-10T00:02:21.603Z"', coords="[-75.16,39.95]", kiosk="1", name='"Elm"',
         status='"Active"'):
    return HIT % (doc, stamp, coords, kiosk, name, status)


def test_dump_line_reasons(spark):
    # Made-up dump lines, one per defect, plus framing and two good hits.
    lines = [
        "[", _hit("a"), "," + _hit("b", stamp='"2015-07-09T20:02:21.000-04:00"'), "",
        "   ", '{"_id":"t","_source":{"@timestamp"', _hit("c", kiosk='"7"'), _hit("d", stamp="null"),
        _hit("e", stamp='"2015-02-30T00:00:00.000Z"'), _hit("f", status="null"), _hit("g", name="null"),
        _hit("h", coords="[-75.1]"), _hit("i", coords="null"), "]",
    ]
    df = spark.createDataFrame([("dump/r/stations-2015.07.10.json", i + 1, v) for i, v in enumerate(lines)],
                               "path string, line_no bigint, value string")
    rejects = {r.line_no: r.reason for r in dumps.dump_rejects(df).collect()}
    assert rejects == {5: "malformed", 6: "malformed", 7: "bad_count", 8: "no_time", 9: "bad_time",
                       10: "no_status", 11: "no_name", 12: "bad_coordinates", 13: "bad_coordinates"}
    snaps = dumps.dump_snapshots(df).orderBy("line_no").collect()
    assert [r.doc_id for r in snaps] == ["a", "b"]
    assert snaps[1].observed_at == dt.datetime(2015, 7, 10, 0, 2, 21)
    assert snaps[0].ts == dt.datetime(2015, 7, 9, 20, 2) and snaps[0].day == dt.date(2015, 7, 10)
    with pytest.raises(Exception):
        dumps.dump_snapshots(df, strict=True).collect()


def test_replay_scenario(spark):
    # Made-up day: three frames, stations 1 and 2 in the first, station 3 joining later.
    t = [dt.datetime(2015, 7, 10, 0, m, 5, tzinfo=UTC) for m in (0, 5, 10)]
    rows = [
        ("p1", t[0], 1, "Active", 5, 5, 20, "S1"), ("p2", t[0], 2, "Active", 7, 5, 20, "S2"),
        ("p3", t[1], 1, "Active", 4, 5, 20, "S1"), ("p4", t[1] + dt.timedelta(seconds=1), 1, "Active", 9, 5, 20, "S1"),
        ("p5", t[1], 3, "Active", 2, 5, 20, "S3"),
        ("p6", t[2], 1, "Active", 3, 5, 20, "S1"), ("p7", t[2], 2, "Active", 6, 5, 20, "S2"),
        ("p8", t[2], 3, "Active", 1, 5, 20, "S3"),
    ]
    snaps = store_snapshots(_docs(spark, rows))
    ros = replay.roster(snaps)
    assert sorted(r.station_id for r in ros.collect()) == [1, 2]
    state = replay.replay_state(replay.dedupe_snapshots(snaps)).orderBy("station_id", "frame_minute_utc")
    got = [(r.station_id, r.bikes, r.is_stale) for r in state.collect()]
    assert got == [(1, 5, False), (1, 4, False), (1, 3, False), (2, 7, False), (2, 7, True), (2, 6, False)]
    assert sorted(r.doc_id for r in replay.unlisted_rows(snaps, ros).collect()) == ["p5", "p8"]
    missing = replay.missing_stations(snaps).collect()
    assert [(r.station_id, r.minute_utc.minute) for r in missing] == [(2, 5)]
    summary = summaries.system_summary(snaps).orderBy("minute_utc").collect()
    assert [r.total_kiosks for r in summary] == [2, 3, 3]
    assert [r.bikes_available for r in summary] == [12, 15, 10]
    tl = replay.timeline(snaps).orderBy("minute_utc").collect()
    assert [(r.frame_index, r.next_minute_utc.minute) for r in tl] == [(0, 5), (1, 10), (2, 0)]
    stale = replay.stale_report(replay.replay_state(replay.dedupe_snapshots(snaps)))
    assert {(r.station_id, r.stale_frames, r.longest_stale_run) for r in stale.collect()} == {(1, 0, 0), (2, 1, 1)}


def _brute_runs(rows):
    out = []
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        seq.sort()
        i = 0
        prev_v = None
        while i < len(seq):
            j = i
            while j + 1 < len(seq) and seq[j + 1][1] == seq[i][1]:
                j += 1
            nxt = seq[j + 1][0] if j + 1 < len(seq) else None
            out.append((k, seq[i][1], seq[i][0], seq[j][0], j - i + 1, nxt, prev_v))
            prev_v = seq[i][1]
            i = j + 1
    return sorted(out, key=repr)


def test_runs_match_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for k in range(6):
        n = 3000 if k == 0 else rng.randint(1, 60)
        for i in range(n):
            rows.append((k, i * 7 + rng.randint(0, 6) * 0, rng.choice(["x", "x", "x", "y", None])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, o long, v string").repartition(7)
    runs = value_runs(df, ["k"], ["o"], F.col("v"), F.floor(F.col("o") / 50))
    got = sorted(((r.k, r.value, r.start.o, r.last.o, r.n, None if r.next_start is None else r.next_start.o,
                   r.prev_value) for r in runs.collect()), key=repr)
    assert got == _brute_runs(rows)


def test_spells_and_changes_on_a_small_history(spark):
    # Made-up station history over two days: empty, empty, ok, empty; the last spell is open.
    t = [dt.datetime(2015, 7, 10, 23, 50, tzinfo=UTC), dt.datetime(2015, 7, 11, 0, 5, tzinfo=UTC),
         dt.datetime(2015, 7, 11, 0, 10, tzinfo=UTC), dt.datetime(2015, 7, 11, 0, 20, tzinfo=UTC)]
    rows = [(f"q{i}", ts, 9, "Active", b, 5, 10, "S") for i, (ts, b) in enumerate(zip(t, [0, 0, 4, 0]))]
    dedup = replay.dedupe_snapshots(store_snapshots(_docs(spark, rows)))
    spells = history.empty_spells(dedup).orderBy("start_minute_utc").collect()
    assert [(r.start_minute_utc, r.last_minute_utc, r.end_minute_utc, r.snapshots) for r in spells] == [
        (dt.datetime(2015, 7, 10, 23, 50), dt.datetime(2015, 7, 11, 0, 5), dt.datetime(2015, 7, 11, 0, 10), 2),
        (dt.datetime(2015, 7, 11, 0, 20), dt.datetime(2015, 7, 11, 0, 20), None, 1),
    ]
    changes = {(r.day, r.gained, r.lost, r.turnover) for r in history.station_bike_changes(dedup).collect()}
    assert changes == {(dt.date(2015, 7, 10), 0, 0, 0), (dt.date(2015, 7, 11), 4, 4, 8)}


def test_row_for_row_independence_of_partitioning(spark, root_mid):
    from dockflow.plans.common import snapshots

    a = summaries.system_summary(snapshots(spark, root_mid))
    b = summaries.system_summary(snapshots(spark, root_mid).repartition(13).sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where("kiosks_active > total_kiosks").count() == 0


def test_raw_dump_files_are_numbered_by_line(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="dockflow-dump-text-")
    # Made-up dump files, one of them large enough to be split across tasks.
    big = ["["] + [("," if i else "") + _hit(f"h{i}") for i in range(4000)] + ["]"]
    small = ["[", _hit("s0"), "," + _hit("s1"), "]"]
    for name, lines in (("stations-2015.07.10.json", big), ("stations-2015.07.11.json", small)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = dumps.read_dump_files(spark, folder)
        rows = {(r.path.rsplit("/", 1)[-1], r.line_no): r.value for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(name, i + 1): v for name, lines in (("stations-2015.07.10.json", big), ("stations-2015.07.11.json", small))
            for i, v in enumerate(lines)}
    assert rows == want


def test_landed_feed_files_read(spark):
    import json
    import tempfile

    folder = tempfile.mkdtemp(prefix="dockflow-feed-")
    # A made-up landed response with one station.
    doc = {"type": "FeatureCollection", "polled_at": "2015-07-10T00:02:21.603Z", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-75.16, 39.95]},
         "properties": {"kioskId": 1, "name": "Elm & 1st", "addressStreet": "1 Elm St", "bikesAvailable": 4,
                        "docksAvailable": 13, "totalDocks": 17, "kioskPublicStatus": "Active"}}]}
    with open(f"{folder}/poll-1.json", "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    from dockflow.sources import feed

    events = feed.split_features(feed.read_feed_files(spark, folder)).collect()
    assert len(events) == 1
    e = events[0]
    assert (e.name, e.address_street, e.geoip.location, e.index_name) == (
        "Elm & 1st", "1 Elm St", "-75.16,39.95", "stations-2015.07.10")
    assert e.event_time == dt.datetime(2015, 7, 10, 0, 2, 21, 603000)


def test_strict_store_typing_fails_on_a_refused_document(spark, root_odd):
    docs = spark.read.parquet(f"{root_odd}/station_docs.parquet")
    with pytest.raises(Exception, match="rejected document"):
        store_snapshots(docs, strict=True).count()
    import tempfile

    from dockflow.operators.snapshots import store_rejects

    folder = tempfile.mkdtemp(prefix="dockflow-clean-docs-") + "/docs"
    docs.join(store_rejects(docs).select("doc_id"), "doc_id", "left_anti").write.parquet(folder)
    clean = spark.read.parquet(folder)
    assert store_snapshots(clean, strict=True).count() == store_snapshots(clean).count() == clean.count()
