"""Jobs that start from raw files: feed responses as they land, and dump files of named days."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from dockflow.plans import dump, streams
from dockflow.sources import dumps, feed
from dockflow.streaming import jobs


def _station(kiosk: int | None, name: str | None = "Dock", bikes: int | None = 3) -> dict:
    """A made-up feature."""
    properties = {"kioskId": kiosk, "name": name, "bikesAvailable": bikes, "docksAvailable": 5, "totalDocks": 8, "kioskPublicStatus": "Active"}
    return {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-75.125, 39.9]}, "properties": properties}


#: Made-up responses by file name: content and modification time.
RESPONSES = {
    "r1/poll-1.json": ({"type": "FeatureCollection", "polled_at": "2026-10-25T23:59:59.999Z", "features": [_station(1), _station(2, None), _station(1)]}, 1_792_972_900),
    "r1/poll-1-retry1.json": ({"type": "FeatureCollection", "polled_at": "2026-10-25T23:59:59.999Z", "features": [_station(1)]}, 1_792_973_000),
    "r2/poll-2.json": ({"type": "FeatureCollection", "features": [_station(None, "Brücke", None), {"type": "Feature", "geometry": None, "properties": None}]}, 1_792_973_100),
    "r2/poll-3.json": ({"type": "FeatureCollection", "polled_at": "2026-10-26T00:05:00Z", "features": []}, 1_792_973_200),
    "r2/poll-4.json": ({"type": "FeatureCollection", "polled_at": None, "features": None}, 1_792_973_300),
    "r2/poll-5.json": ({"polled_at": "2026-10-26T00:10:00Z"}, 1_792_973_400),
}


def _land(folder, names):
    for name in names:
        content, modified = RESPONSES[name]
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(content, indent=2))
        os.utime(path, (modified, modified))


def _events(df) -> list[tuple]:
    p = F.col("properties")
    rows = df.select(F.regexp_extract("source_path", "r[12]/.*", 0), "feature_pos", "event_time", "index_name", "name", "address_street", p["kioskId"], p["bikesAvailable"])
    return sorted((tuple(row) for row in rows.collect()), key=lambda row: row[:2])


def test_responses_are_stored_once_in_any_order_of_arrival(spark, tmp_path):
    def utc(*parts):
        return dt.datetime(*parts, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)

    late, street = utc(2026, 10, 25, 23, 59, 59, 999000), "%{[properties][addressStreet]}"
    landed = utc(2026, 10, 26, 0, 5, 0)
    assert landed == dt.datetime.fromtimestamp(1_792_973_100)
    expected = [
        ("r1/poll-1-retry1.json", 0, late, "stations-2026.10.25", "Dock", street, 1, 3),
        ("r1/poll-1.json", 0, late, "stations-2026.10.25", "Dock", street, 1, 3),
        ("r1/poll-1.json", 1, late, "stations-2026.10.25", "%{[properties][name]}", street, 2, 3),
        ("r1/poll-1.json", 2, late, "stations-2026.10.25", "Dock", street, 1, 3),
        ("r2/poll-2.json", 0, landed, "stations-2026.10.26", "Brücke", street, None, None),
        ("r2/poll-2.json", 1, landed, "stations-2026.10.26", "%{[properties][name]}", street, None, None),
    ]
    for seed in range(2):
        names = random.Random(seed).sample(sorted(RESPONSES), len(RESPONSES))
        landing, work = tmp_path / f"landing{seed}", str(tmp_path / f"work{seed}")
        _land(landing, names[:3])
        streams.raw_feed_ingest(spark, str(landing), work)
        _land(landing, names[3:])  # the stream was stopped meanwhile
        stored = streams.raw_feed_ingest(spark, str(landing), work)
        assert _events(stored) == expected
        assert {f.name for f in (tmp_path / f"work{seed}/store").glob("day=*")} == {"day=2026-10-25", "day=2026-10-26"}
        assert _events(streams.raw_feed_ingest(spark, str(landing), work)) == expected


def test_a_backlog_of_small_responses_takes_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(100):  # made up: polls of two days
        polled_at = f"2026-10-{25 + i % 2}T{i // 5:02}:00:00Z"
        (landing / f"poll-{i}.json").write_text(json.dumps({"polled_at": polled_at, "features": [_station(1), _station(2)]}))
    stored = streams.raw_feed_ingest(spark, str(landing), str(tmp_path / "work"))
    assert stored.count() == 200
    assert [f.name for f in (tmp_path / "work/checkpoint/commits").glob("[0-9]*")] == ["0"]
    assert len(list((tmp_path / "work/store").glob("day=*/*.parquet"))) <= 2 * jobs.FILES_PER_DAY


def test_files_that_are_no_json_are_listed(spark, tmp_path):
    _land(tmp_path, ["r1/poll-1.json"])
    (tmp_path / "r1/poll-9.json").write_text('{"type": "FeatureCollection", "features": [')  # made up: cut off
    (row,) = feed.unreadable_feed_files(spark, str(tmp_path)).collect()
    assert row.path.endswith("r1/poll-9.json") and row.value.startswith('{"type"')


def _dump_files(spark, root, folder) -> None:
    """The dump's lines as three files of two regions and two days, each with a line that was cut off for the test."""
    lines = [r.value for r in spark.read.parquet(f"{root}/dump_lines.parquet").orderBy("path", "line_no").select("value").collect()]
    for i, name in enumerate(["r1/stations-2026.10.24.json", "r1/stations-2026.10.25.json", "r2/stations-2026.10.25.json"]):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["[", *lines[1 + i : -1 : 3], lines[5][:200], "]"]) + "\n")


def test_only_files_of_named_days_are_read(spark, root_small, tmp_path):
    _dump_files(spark, root_small, tmp_path)
    opened = dumps.read_dump_files(spark, str(tmp_path), ["2026.10.25", "2026.10.31"]).inputFiles()
    assert sorted(path[-27:] for path in opened) == ["r1/stations-2026.10.25.json", "r2/stations-2026.10.25.json"]


def test_each_dump_file_has_its_own_frames(spark, root_small, tmp_path):
    _dump_files(spark, root_small, tmp_path / "in")
    got = dump.day_file_frames(spark, str(tmp_path / "in"), ["2026.10.25"], str(tmp_path / "out")).cache()
    assert {row.file_day for row in got.collect()} == {dt.date(2026, 10, 25)}
    usable = dumps.dump_snapshots(dumps.read_dump_files(spark, str(tmp_path / "in"), ["2026.10.25"]))
    counted = {row.path: row.n for row in got.groupBy("path").agg(F.sum("totalKiosks").alias("n")).collect()}
    assert counted == {row.path: row["count"] for row in usable.groupBy("path").count().collect()} and len(counted) == 2
    assert got.count() == usable.select("path", "minute_utc").distinct().count()
    refused = spark.read.parquet(str(tmp_path / "out/rejects"))
    lines = dumps.drop_framing(dumps.read_dump_files(spark, str(tmp_path / "in"), ["2026.10.25"]))
    assert refused.count() == lines.count() - usable.count() >= 2
    for folder in (tmp_path / "out/frames/day=2026.10.25").glob("path=*"):
        frames = json.loads("".join(part.read_text() for part in sorted(folder.glob("part-*"))))
        times = [dt.datetime.strptime(frame["ts"].replace(" ", " "), "%b %d, %Y %I:%M:%S %p") for frame in frames]
        assert times == sorted(set(times)) and len(frames) > 1
