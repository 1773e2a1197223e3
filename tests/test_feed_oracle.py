"""Feed and dump-versus-store jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from dockflow.plans import dump, feed
from dockflow.plans import duckdb_sql as Q

CASES = [
    ("dump_store_reconcile", dump.dump_store_reconcile, Q.DUMP_STORE_RECONCILE_SQL),
    ("dump_store_summary_diff", dump.dump_store_summary_diff, Q.DUMP_STORE_SUMMARY_DIFF_SQL),
    ("feed_rejects", feed.feed_rejects, Q.FEED_REJECTS_SQL),
    ("feed_system_summary", feed.feed_system_summary, Q.FEED_SYSTEM_SUMMARY_SQL),
    ("repeated_feed_files", feed.repeated_feed_files, Q.REPEATED_FEED_FILES_SQL),
    ("late_landed_polls", feed.late_landed_polls, Q.LATE_LANDED_POLLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd", "root_large"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
