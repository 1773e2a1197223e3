"""Dump lines that must be refused or read, one for each rule; all are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from dockflow.plans import dump
from dockflow.sources import dumps


def _hit(props=None, source=None, **changes) -> str:
    properties = {"kioskId": 3004, "bikesAvailable": 2, "docksAvailable": 5, "totalDocks": 7,
                  "kioskPublicStatus": "Active", "name": "Oak St"} | (props or {})
    fields = {"@timestamp": "2026-10-25T10:00:01.250Z", "geometry": {"coordinates": [-75.1, 39.9]}, "properties": properties}
    return json.dumps({"_id": "a", "_source": fields | (source or {})} | changes)


LINES = {
    _hit(): None,
    "," + _hit() + "  ": None,
    _hit({"bikesAvailable": None}): None,
    _hit() + ",": "malformed",
    _hit() + " x": "malformed",
    _hit() + _hit(): "malformed",
    _hit() + "," + _hit(): "malformed",
    _hit() + "}": "malformed",
    _hit()[:-1]: "malformed",
    "   ": "malformed",
    _hit({"bikesAvailable": "7"}): "bad_count",
    _hit({"totalDocks": 1.5}): "bad_count",
    _hit({"kioskId": "7"}, {"geometry": {"coordinates": "x"}}): "bad_count",
    _hit(source={"@timestamp": None}): "no_time",
    _hit(source={"@timestamp": "2026-02-30T10:00:00Z"}): "bad_time",
    _hit(source={"@timestamp": "2026-10-25 10:00"}): "bad_time",
    _hit(source={"@timestamp": "2026-10-25T10:00:00.123456Z"}): None,
    _hit(source={"@timestamp": "2026-10-25T06:00:00-0400"}): None,
    _hit(source={"@timestamp": "2026-10-25T12:00:00+02"}): None,
    _hit(source={"properties": "x"}): "no_status",
    _hit({"name": None}): "no_name",
    _hit(source={"geometry": "x"}): "bad_coordinates",
    _hit(source={"geometry": {"coordinates": "x"}}): "bad_coordinates",
    _hit(source={"geometry": {"coordinates": [1.0]}}): "bad_coordinates",
}


def test_every_line_is_read_or_refused_with_its_reason(spark):
    lines = spark.createDataFrame([("f", i, value) for i, value in enumerate(LINES)], "path string, line_no long, value string")
    refused = {r.line_no: r.reason for r in dumps.dump_rejects(lines).collect()}
    read = {r.line_no: r.observed_at for r in dumps.dump_snapshots(lines).collect()}
    assert {i: reason for i, reason in enumerate(LINES.values()) if reason} == refused
    assert set(read) | set(refused) == set(range(len(LINES))) and not set(read) & set(refused)
    assert len({t.replace(second=0, microsecond=0) for t in read.values()}) == 1


def test_text_groups_keep_null_percentages(spark, root_mid):
    groups = dump.dump_groups_text_export(spark, root_mid)
    assert groups.where(~F.col("snaps_json").contains('"percentAva"')).count() == 0
    sizes = F.size(F.split("snaps_json", '"percentAva":')) - 1
    assert groups.where(sizes != F.col("n_snaps")).count() == 0
