"""Physical-plan checks: built-in expressions only, one shuffle for the totals, filters reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from dockflow.operators.replay import stale_report
from dockflow.plans import catalog, replay, store

# Jobs that write folders or run streams before returning are checked elsewhere.
WRITING = {"daily_frames_export", "store_frames_export", "dump_groups_text_export", "legacy_frames_json_bytes",
           "store_day_scan", "station_details_upsert", "feed_ingest", "feed_ingest_stream", "event_echo_stream",
           "frames_stream", "station_state_stream", "alert_changes_stream"}
DAY = dt.date(2026, 10, 25)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_shuffle_once_with_partial_aggregation(spark, root_small):
    plan = _plan(store.system_summary(spark, root_small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_sum" in plan


def test_snapshot_scan_reads_only_needed_fields(spark, root_small):
    plan = _plan(store.system_summary(spark, root_small))
    assert "publicText" not in plan and "addressCity" not in plan


def test_exact_lookup_is_pushed_to_parquet(spark, root_small):
    plan = _plan(catalog.station_lookup_by_name(spark, root_small, "Oak St"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Oak St)]" in plan


@pytest.mark.parametrize("job", [replay.empty_spells, replay.closed_spells, replay.alert_changes, replay.station_name_history, replay.station_capacity_history])
def test_histories_read_their_source_once_and_join_nothing_back(spark, root_small, job):
    plan = _plan(job(spark, root_small))
    plan = plan.split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") <= 3


def test_missing_stations_build_no_grid(spark, root_small):
    plan = _plan(replay.missing_roster_stations(spark, root_small))
    assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan and "NestedLoop" not in plan


def test_stale_report_reads_its_state_once(spark):
    stale = [(1, False), (1, True), (1, True), (1, None), (1, True), (2, False)]
    rows = [(DAY, station, minute, is_stale) for minute, (station, is_stale) in enumerate(stale)]
    report = stale_report(spark.createDataFrame(rows, "day date, station_id long, frame_minute_utc long, is_stale boolean"))
    plan = _plan(report)
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Aggregate(keys=[day") == plan.count("Aggregate(") == 2  # no groups for single runs
    assert {tuple(r)[1:] for r in report.collect()} == {(1, 5, 3, 2), (2, 1, 0, 0)}


def test_stale_report_moves_no_snapshots_to_its_frames(spark, root_small):
    plan = _plan(replay.stale_station_report(spark, root_small))
    assert "is_stale" in plan and "pct_full" not in plan and "doc_id" not in plan
