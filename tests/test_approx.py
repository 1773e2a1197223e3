"""Approximate answers against exact ones, within the promised tolerance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockflow.plans import replay, store
from dockflow.plans.common import snapshots


@pytest.mark.parametrize("which", ["root_mid", "root_odd", "root_large"])
def test_distinct_station_estimate(spark, request, which):
    root = request.getfixturevalue(which)
    est = {r.day: (r.stations_est, r.docs) for r in store.approx_distinct_stations_daily(spark, root).collect()}
    exact = {r.day: (r.s, r.n) for r in snapshots(spark, root).groupBy("day").agg(
        F.count_distinct("station_id").alias("s"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, (s, n) in exact.items():
        got, docs = est[day]
        assert docs == n
        assert got == s if s < 100 else abs(got - s) <= 0.05 * s


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_fill_quantiles_fall_on_allowed_ranks(spark, request, which):
    root = request.getfixturevalue(which)
    from dockflow.operators.replay import dedupe_snapshots

    values = {}
    for r in dedupe_snapshots(snapshots(spark, root)).where(F.col("pct_full").isNotNull()).select(
            "day", "station_id", "pct_full").collect():
        values.setdefault((r.day, r.station_id), []).append(r.pct_full)
    got = {(r.day, r.station_id): r for r in replay.approx_fill_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = 0.01 * n
            allowed = {vals[i - 1] for i in range(1, n + 1) if abs(i - target) <= slack}
            assert v in allowed, (key, q, v, target)
