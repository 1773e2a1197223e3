"""Dump jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import dump
from dockflow.plans import duckdb_sql as Q

CASES = [
    ("dump_rejects", dump.dump_rejects, Q.DUMP_REJECTS_SQL),
    ("dump_snapshots", dump.dump_snapshots, Q.DUMP_SNAPSHOTS_SQL),
    ("dump_day_scan", dump.dump_day_scan, Q.DUMP_DAY_SCAN_SQL),
    ("instant_groups", dump.instant_groups, Q.INSTANT_GROUPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
