"""Exact lookups in the daily store, and characters that exports escape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.operators.catalog import lookup_exact
from dockflow.sources.sinks import html_escaped
from dockflow.sources.store import compact_days, scan_days, write_daily_store


@pytest.mark.parametrize("compacted", [False, True])
def test_lookup_of_an_absent_name_reads_no_rows(spark, tmp_path, compacted):
    """The names are too many for a dictionary, and the absent one lies between the least and the greatest."""
    rows = spark.range(60_000).coalesce(1).select(
        F.col("id").cast("string").alias("doc_id"), F.timestamp_seconds("id").alias("event_time"), F.lit("1970-01-01").cast("date").alias("day"),
        F.sha2(F.col("id").cast("string"), 256).alias("name"), F.struct(F.col("id").alias("kioskId")).alias("properties"))
    root = str(tmp_path / "store")
    write_daily_store(rows, root)
    if compacted:
        compact_days(spark, root, str(tmp_path / "closed"), "1970-01-02")
        root = str(tmp_path / "closed")
    for value, found in (("8" * 64, 0), (rows.first()["name"], 1)):
        result = lookup_exact(scan_days(spark, root), "name", value)
        assert len(result.collect()) == found
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (scan.metrics().apply("numOutputRows").value() > 0) == bool(found)


def test_escaped_characters(spark):
    escaped = "<>&='" + chr(0x2028) + chr(0x2029)
    text = spark.range(1).select(html_escaped(F.lit(f"a{escaped}b")).alias("t")).first().t
    assert text == "a" + "".join(f"\\u{ord(c):04x}" for c in escaped) + "b"
