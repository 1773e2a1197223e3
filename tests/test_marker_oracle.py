"""Marker, zone, day-part, lookup and stale-report jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import catalog, replay, store
from dockflow.plans import duckdb_sql as Q

CASES = [
    ("snapshots_named_zone", store.snapshots_named_zone, Q.SNAPSHOTS_NAMED_ZONE_SQL),
    ("frame_day_parts", replay.frame_day_parts, Q.FRAME_DAY_PARTS_SQL),
    ("station_lookup_by_name", catalog.station_lookup_by_name, Q.STATION_LOOKUP_BY_NAME_SQL),
    ("station_lookup_by_street", catalog.station_lookup_by_street, Q.STATION_LOOKUP_BY_STREET_SQL),
    ("stale_station_report", replay.stale_station_report, Q.STALE_STATION_REPORT_SQL),
    ("circle_markers", replay.circle_markers, Q.CIRCLE_MARKERS_SQL),
    ("bar_markers", replay.bar_markers, Q.BAR_MARKERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
