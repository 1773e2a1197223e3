"""Changes of dump fields from day to day, on made-up lines and against a plain count."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow as pa

from dockflow.operators import drift
from dockflow.operators.drift import schema_drift
from dockflow.plans import dump

DAYS = [dt.date(2026, 10, 25), dt.date(2026, 10, 27), dt.date(2026, 10, 28)]


def test_fields_that_appear_vanish_or_change_type(spark):
    lines = [
        (DAYS[0], '{"a": 1, "b": {"c": [1, 2.5, null]}, "old": true}'), (DAYS[0], '{"a": 1}'), (DAYS[0], None), (None, '{"lost": 1}'),
        (DAYS[1], '{"a": "1", "b": {"c": []}, "fresh": 1e3}'), (DAYS[2], None),
    ]
    got = {(r.file_day, r.field, r.type): (r.hits, r.change) for r in schema_drift(spark.createDataFrame(lines, "file_day date, body string")).collect()}
    first = {("a", "integer"): 2, ("b", "object"): 1, ("b.c", "array"): 1, ("b.c[]", "integer"): 1, ("b.c[]", "decimal"): 1, ("b.c[]", "null"): 1, ("old", "boolean"): 1}
    second = {
        ("a", "integer"): (0, "retyped"), ("a", "text"): (1, "retyped"), ("b", "object"): (1, "same"), ("b.c", "array"): (1, "same"), ("fresh", "decimal"): (1, "new"),
        ("b.c[]", "integer"): (0, "missing"), ("b.c[]", "decimal"): (0, "missing"), ("b.c[]", "null"): (0, "missing"), ("old", "boolean"): (0, "missing"),
    }
    third = {("a", "text"), ("b", "object"), ("b.c", "array"), ("fresh", "decimal")}
    expected = {(DAYS[0], *k): (n, "new") for k, n in first.items()} | {(DAYS[1], *k): v for k, v in second.items()} | {(DAYS[2], *k): (0, "missing") for k in third}
    assert got == expected


def test_lines_are_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([(day, '{"a": 1}') for day in DAYS], "file_day date, body string")
    assert schema_drift(lines.mapInArrow(counted, lines.schema)).count() == len(DAYS)
    assert parsed.value == len(DAYS)


def test_lines_of_one_shape_are_walked_once(monkeypatch):
    walk, walked = drift.fields_of, []

    def noted(value, path=""):
        walked.append(value)
        return walk(value, path)

    monkeypatch.setattr(drift, "fields_of", noted)
    monkeypatch.setattr(drift, "KEPT_SHAPES", 2, raising=False)
    bodies = ['{"a": 1, "b": [1, 2.5]}', '{"a": 7, "b": [0.5, 3, 4]}', '{"a": true}', None, '{"a": {}}', '{"a": []}', '{}', '{"a": 0, "a": 1, "b": [1, 2.5]}']
    lines = pa.RecordBatch.from_pydict({"file_day": [DAYS[0]] * len(bodies), "body": bodies})
    [counts] = drift._count_fields(iter([lines]))
    assert {(r["field"], r["type"]): r["hits"] for r in counts.to_pylist()} == {
        (None, None): 0, ("a", "integer"): 3, ("b", "array"): 3, ("b[]", "integer"): 3, ("b[]", "decimal"): 3, ("a", "boolean"): 1, ("a", "object"): 1, ("a", "array"): 1}
    assert {"a": 7, "b": [0.5, 3, 4]} not in walked


def test_counts_cover_every_line_of_the_dump(spark, root_mid):
    counts: dict = defaultdict(Counter)
    for row in spark.read.parquet(f"{root_mid}/dump_lines.parquet").collect():
        try:
            hit = json.loads(row.value.removeprefix(","))
        except ValueError:
            continue
        if isinstance(hit, dict):
            counts[row.path[-15:-5]].update(hit.get("_source", {}).keys() if isinstance(hit.get("_source"), dict) else [])
    got: dict = defaultdict(Counter)
    for row in dump.dump_schema_drift(spark, root_mid).where("field LIKE '\\\\_source.%' AND field NOT LIKE '\\\\_source.%.%' AND field NOT LIKE '%[]'").collect():
        got[row.file_day.strftime("%Y.%m.%d")][row.field.removeprefix("_source.")] += row.hits
    assert got == counts and counts
