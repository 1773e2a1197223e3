"""The empty-station forecast: labels against a brute-force lookup, and held-out accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators import forecast, replay
from dockflow.plans.common import snapshots


def test_labels_match_brute_force(spark, root_mid):
    dedup = replay.dedupe_snapshots(snapshots(spark, root_mid)).where(F.col("station_id") < 3010)
    got = {(r.station_id, r.minute_utc): r.empty_later
           for r in forecast.empty_later_labels(dedup).select("station_id", "minute_utc", "empty_later").collect()}
    assert any((m + dt.timedelta(minutes=60)).hour == 23 for _, m in got)
    rows = sorted((r.station_id, r.minute_utc, r.bikes, r.day) for r in dedup.collect())
    by_station: dict[int, list] = {}
    for sid, m, b, d in rows:
        by_station.setdefault(sid, []).append((m, b))
    for (sid, m), label in got.items():
        target = m + dt.timedelta(minutes=60)
        later = [(mm, b) for mm, b in by_station[sid] if mm >= target]
        want = None
        if later and later[0][0] - target <= dt.timedelta(minutes=15):
            want = later[0][1] == 0
        assert label == want, (sid, m, label, want)


def test_holdout_accuracy_beats_majority(spark, root_mid):
    f = forecast.forecast_empty(replay.dedupe_snapshots(snapshots(spark, root_mid)))
    s = forecast.holdout_scores(f).first()
    assert s.n > 100
    assert s.accuracy >= s.majority_accuracy
    assert f.where((F.col("p_empty_later") < 0) | (F.col("p_empty_later") > 1)).count() == 0


def test_labels_join_nothing_back(spark, root_small):
    labels = forecast.empty_later_labels(replay.dedupe_snapshots(snapshots(spark, root_small)))
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
