"""Dimension, directory, audit and lookup jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import catalog
from dockflow.plans import duckdb_sql as Q

CASES = [
    ("station_details", catalog.station_details, Q.STATION_DETAILS_SQL),
    ("station_details_upsert", catalog.station_details_upsert, Q.STATION_DETAILS_SQL),
    ("directory_latest", catalog.directory_latest, Q.DIRECTORY_LATEST_SQL),
    ("directory_vs_observed", catalog.directory_vs_observed, Q.DIRECTORY_VS_OBSERVED_SQL),
    ("store_day_audit", catalog.store_day_audit, Q.STORE_DAY_AUDIT_SQL),
    ("repeated_documents", catalog.repeated_documents, Q.REPEATED_DOCUMENTS_SQL),
    ("name_counts", catalog.name_counts, Q.NAME_COUNTS_SQL),
    ("street_counts", catalog.street_counts, Q.STREET_COUNTS_SQL),
    ("station_hours_normalized", catalog.station_hours_normalized, Q.STATION_HOURS_NORMALIZED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    got = job(spark, root)
    if name == "station_details_upsert":
        got = got.drop("first_observed_at")
    assert_same_rows(got, duck(root, sql))
