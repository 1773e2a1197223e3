"""Frame-shaped outputs and alert changes against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import dump, replay, store, streams
from dockflow.plans import duckdb_sql as Q

CASES = [
    ("minute_frames", store.minute_frames, Q.MINUTE_FRAMES_SQL),
    ("store_frames_export", store.store_frames_export, Q.STORE_FRAMES_EXPORT_SQL),
    ("daily_frames_export", dump.daily_frames_export, Q.DAILY_FRAMES_EXPORT_SQL),
    ("dump_system_summary", dump.dump_summary, Q.DUMP_SYSTEM_SUMMARY_SQL),
    ("alert_changes", replay.alert_changes, Q.ALERT_CHANGES_SQL),
    ("alert_changes_stream", streams.alert_changes_stream, Q.ALERT_CHANGES_SQL),
    ("frames_stream", streams.frames_stream, Q.FRAMES_STREAM_SQL),
    ("station_state_stream", streams.station_state_stream, Q.STATION_STATE_STREAM_SQL),
    ("event_echo_stream", streams.event_echo_stream, Q.EVENT_ECHO_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
