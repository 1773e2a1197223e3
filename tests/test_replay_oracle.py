"""Replay and history jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import duckdb_sql as Q
from dockflow.plans import replay

CASES = [
    ("frame_dedup_snapshots", replay.frame_dedup_snapshots, Q.FRAME_DEDUP_SNAPSHOTS_SQL),
    ("first_frame_roster", replay.first_frame_roster, Q.FIRST_FRAME_ROSTER_SQL),
    ("frame_timeline", replay.frame_timeline, Q.FRAME_TIMELINE_SQL),
    ("roster_updates", replay.roster_updates, Q.ROSTER_UPDATES_SQL),
    ("unlisted_station_rows", replay.unlisted_station_rows, Q.UNLISTED_STATION_ROWS_SQL),
    ("missing_roster_stations", replay.missing_roster_stations, Q.MISSING_ROSTER_STATIONS_SQL),
    ("replay_state", replay.replay_state, Q.REPLAY_STATE_SQL),
    ("daily_station_availability", replay.daily_station_availability, Q.DAILY_STATION_AVAILABILITY_SQL),
    ("station_bike_changes", replay.station_bike_changes, Q.STATION_BIKE_CHANGES_SQL),
    ("busiest_stations_daily", replay.busiest_stations_daily, Q.BUSIEST_STATIONS_DAILY_SQL),
    ("net_flow_hourly", replay.net_flow_hourly, Q.NET_FLOW_HOURLY_SQL),
    ("poll_gaps", replay.poll_gaps, Q.POLL_GAPS_SQL),
    ("pct_full_histogram", replay.pct_full_histogram, Q.PCT_FULL_HISTOGRAM_SQL),
    ("empty_spells", replay.empty_spells, Q.EMPTY_SPELLS_SQL),
    ("closed_spells", replay.closed_spells, Q.CLOSED_SPELLS_SQL),
    ("station_name_history", replay.station_name_history, Q.STATION_NAME_HISTORY_SQL),
    ("station_capacity_history", replay.station_capacity_history, Q.STATION_CAPACITY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
