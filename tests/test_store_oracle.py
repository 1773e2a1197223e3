"""Store jobs against independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import duckdb_sql as Q
from dockflow.plans import store

CASES = [
    ("station_snapshots", store.station_snapshots, Q.STATION_SNAPSHOTS_SQL),
    ("store_rejects", store.store_rejects, Q.STORE_REJECTS_SQL),
    ("system_summary", store.system_summary, Q.SYSTEM_SUMMARY_SQL),
    ("active_snapshots", store.active_snapshots, Q.ACTIVE_SNAPSHOTS_SQL),
    ("availability_states", store.availability_states, Q.AVAILABILITY_STATES_SQL),
    ("stock_alerts", store.stock_alerts, Q.STOCK_ALERTS_SQL),
    ("station_labels", store.station_labels, Q.STATION_LABELS_SQL),
    ("frame_state_counts", store.frame_state_counts, Q.FRAME_STATE_COUNTS_SQL),
    ("frame_alert_counts", store.frame_alert_counts, Q.FRAME_ALERT_COUNTS_SQL),
    ("summary_panel", store.summary_panel, Q.SUMMARY_PANEL_SQL),
    ("hourly_availability_profile", store.hourly_availability_profile, Q.HOURLY_AVAILABILITY_PROFILE_SQL),
    ("daily_system_summary", store.daily_system_summary, Q.DAILY_SYSTEM_SUMMARY_SQL),
    ("snapshots_short_keys", store.snapshots_short_keys, Q.SNAPSHOTS_SHORT_KEYS_SQL),
    ("snapshots_spec_keys", store.snapshots_spec_keys, Q.SNAPSHOTS_SPEC_KEYS_SQL),
    ("snapshot_preview", store.snapshot_preview, Q.SNAPSHOT_PREVIEW_SQL),
    ("station_map_positions", store.station_map_positions, Q.STATION_MAP_POSITIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
