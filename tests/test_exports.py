"""Exports read back equal, ordered as promised, and store scans touch only the chosen days."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from dockflow.operators import summaries
from dockflow.plans import dump, store
from dockflow.plans.common import snapshots
from dockflow.sources import sinks
from dockflow.sources.store import scan_snapshot_days, write_daily_store


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="dockflow-export-") + "/out"


def test_daily_arrays_are_whole_ordered_json_per_day(spark, root_mid):
    out = _fresh()
    frames = dump.dump_frames(spark, root_mid)
    got = dump.daily_frames_export(spark, root_mid, out=out)
    want = frames.drop("minute_utc")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.size("snaps") != F.col("totalKiosks")).count() == 0
    days = sorted(glob.glob(f"{out}/frames/day=*"))
    assert days
    for folder in days:
        parts = sorted(p for p in glob.glob(f"{folder}/part-*") if os.path.getsize(p) > 0)
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        array = json.loads(text)
        stamps = [dt.datetime.strptime(f["ts"], "%b %d, %Y %I:%M:%S %p") for f in array]
        assert stamps == sorted(stamps) and len(set(stamps)) == len(stamps)
        assert all(len(f["snaps"]) == f["totalKiosks"] for f in array)
    assert spark.read.parquet(f"{out}/rejects").count() == dump.dump_rejects(spark, root_mid).count()


def test_frame_lines_read_back_equal(spark, root_mid):
    out = _fresh()
    got = store.store_frames_export(spark, root_mid, out=out)
    want = store.store_frames(spark, root_mid).drop("minute_utc")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/day=*"))[0].startswith("day=20")


def test_frames_recompute_their_totals(spark, root_mid):
    frames = summaries.minute_frames(snapshots(spark, root_mid))
    active = F.filter("snaps", lambda s: s["status"] == "Active")
    check = frames.select(
        (F.size("snaps") == F.col("total_kiosks")).alias("a"),
        (F.size(active) == F.col("kiosks_active")).alias("b"),
        (F.aggregate(active, F.lit(0).cast("bigint"), lambda acc, s: acc + s["bikes"]) == F.col("bikes_available"))
        .alias("c"),
    )
    assert check.where(~(F.col("a") & F.col("b") & F.col("c"))).count() == 0


def test_group_text_is_ordered_and_counts_match(spark, root_mid):
    out = _fresh()
    got = dump.dump_groups_text_export(spark, root_mid, out=out)
    parts = sorted(glob.glob(f"{out}/part-*"))
    lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    stamps = [ln.split("\t", 1)[0] for ln in lines]
    assert stamps == sorted(stamps) and len(lines) == got.count()
    assert all(len(json.loads(ln.split("\t", 1)[1])) > 0 for ln in lines)
    total = got.agg(F.sum("n_snaps")).first()[0]
    assert total == dump.dump_snapshots(spark, root_mid).count()


def test_day_scan_prunes_partitions(spark, root_mid):
    folder = _fresh()
    snaps = snapshots(spark, root_mid)
    write_daily_store(snaps, folder, mode="error")
    days = sorted(r[0] for r in snaps.select("day").distinct().collect())
    pick = days[1].strftime("%Y.%m.%d")
    scan = scan_snapshot_days(spark, folder, pick, pick)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    read_from = [r[0] for r in scan.select(F.input_file_name()).distinct().collect()]
    assert read_from and all(f"day={days[1].isoformat()}" in f for f in read_from)
    assert scan.count() == snaps.where(F.col("day") == F.lit(days[1])).count()
    assert scan_snapshot_days(spark, folder, "2000.01.02", "2000.01.01").count() == 0


def test_rejects_and_snapshots_partition_the_store(spark, root_odd):
    snaps = store.station_snapshots(spark, root_odd).select("doc_id")
    rej = store.store_rejects(spark, root_odd).select("doc_id")
    allids = spark.read.parquet(f"{root_odd}/station_docs.parquet").select("doc_id")
    both = snaps.unionAll(rej)
    assert both.count() == allids.count() and both.distinct().count() == allids.count()


def test_dump_rejects_and_snapshots_partition_the_lines(spark, root_odd):
    keys = ["path", "line_no"]
    snaps = dump.dump_snapshots(spark, root_odd).select(*keys)
    rej = dump.dump_rejects(spark, root_odd).select(*keys)
    lines = spark.read.parquet(f"{root_odd}/dump_lines.parquet").where(F.length("value") > 1).select(*keys)
    assert snaps.unionAll(rej).exceptAll(lines).count() == 0
    assert lines.exceptAll(snaps.unionAll(rej)).count() == 0


def test_time_format_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 24, 20, 5),)], "ts timestamp_ntz")
    text = df.select(F.date_format("ts", sinks.LEGACY_TIME_FORMAT).alias("t")).first().t
    assert text == "Oct 24, 2026 8:05:00 PM"


def test_legacy_bytes_are_one_line_arrays_with_html_escapes(spark, root_mid):
    out = _fresh()
    digests = dump.legacy_frames_json_bytes(spark, root_mid, out=out)
    frames = {r.ts: r for r in dump.dump_frames(spark, root_mid).collect()}
    folders = sorted(glob.glob(f"{out}/day=*"))
    assert folders and digests.count() == sum(len(glob.glob(f"{f}/part-*")) for f in folders)
    seen = 0
    for folder in folders:
        parts = sorted(glob.glob(f"{folder}/part-*"))
        raw = b"".join(open(p, "rb").read() for p in parts)
        assert raw.startswith(b"[{") and raw.endswith(b"]}]") and b"\n" not in raw
        assert b"&" not in raw and b"<" not in raw
        array = json.loads(raw.decode("utf-8"))
        for f in array:
            ts = dt.datetime.strptime(f["ts"], "%b %d, %Y %I:%M:%S %p")
            want = frames[ts]
            assert f["totalKiosks"] == want.totalKiosks and len(f["snaps"]) == len(want.snaps)
            assert [s["name"] for s in f["snaps"]] == [s.name for s in want.snaps]
            assert list(f)[-1] == "snaps"
        seen += len(array)
    assert seen == len(frames)


def test_raw_dump_files_give_the_same_lines_and_snapshots(spark, root_small):
    from dockflow.sources import dumps

    folder = tempfile.mkdtemp(prefix="dockflow-dump-files-")
    table = spark.read.parquet(f"{root_small}/dump_lines.parquet")
    by_file: dict[str, list] = {}
    for r in table.orderBy("path", "line_no").collect():
        by_file.setdefault(r.path, []).append(r.value)
    for path, lines in by_file.items():
        name = path.rsplit("/", 1)[-1]
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    raw = dumps.read_dump_files(spark, folder).withColumn(
        "path", F.concat(F.lit("dump/r000/"), F.element_at(F.split("path", "/"), -1)))
    assert raw.exceptAll(table).count() == 0 and table.exceptAll(raw).count() == 0
    got = dumps.dump_snapshots(raw)
    want = dumps.dump_snapshots(table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_day_range_reads_push_an_instant_range_to_parquet(spark, root_mid):
    from dockflow.plans.common import snapshots_of_days

    snaps = snapshots(spark, root_mid)
    day = sorted(r[0] for r in snaps.select("day").distinct().collect())[1]
    ranged = snapshots_of_days(spark, root_mid, day.isoformat(), day.strftime("%Y.%m.%d"))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan
    want = snaps.where(F.col("day") == F.lit(day))
    assert ranged.exceptAll(want).count() == 0 and want.exceptAll(ranged).count() == 0
