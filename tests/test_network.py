"""Nearest stations with bikes, usual fill, the combined history and its publication, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from dockflow.operators.combined import combined_history
from dockflow.operators.nearest import EARTH_RADIUS, nearest_with_bikes
from dockflow.plans import catalog, feed, replay, store, streams
from dockflow.plans.network_sql import (
    FEED_TOTAL_REVISIONS_SQL, LIVE_FILL_VS_USUAL_SQL, MAP_TILE_FRAMES_SQL, NEAREST_BIKES_WHEN_EMPTY_SQL, STATION_HISTORY_PUBLISH_SQL,
)
from dockflow.sources.published import publish, read_published

NOW = dt.datetime(2026, 10, 25, 12, 0)


def haversine(a, b) -> float:
    (lat1, lng1), (lat2, lng2) = a, b
    half = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    half += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(half)))


def test_nearest_equals_comparison_of_all_stations(spark):
    """Cities, lone stations, both sides of the date line, the poles, and minutes without any bikes."""
    rng, rows = random.Random(11), []
    for minute in range(6):
        centres = [(39.95, -75.16), (-36.8, 179.999), (-36.8, -179.999), (89.99, 10.0), (-89.99, -170.0), (0.0, 0.0)][: minute + 1]
        for station in range(90):
            lat, lng = rng.choice(centres)
            spread = rng.choice([0.0, 0.001, 0.01, 0.5])
            position = (max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))), lng + rng.uniform(-spread, spread))
            if rng.random() < 0.05:
                position = rng.choice([(None, position[1]), (position[0], None)])
            bikes = 0 if minute == 2 else rng.choice([0, 0, 3, 7])
            rows.append((NOW + dt.timedelta(minutes=minute), station, rng.choice(["Active"] * 9 + ["Unavailable"]), bikes, *position))
    snapshots = spark.createDataFrame(rows, "minute_utc timestamp, station_id long, status string, bikes long, lat double, lng double")
    expected = {}
    for minute, station, status, bikes, *position in rows:
        if status == "Active" and bikes == 0:
            others = [(haversine(position, r[4:]), r[1], r[3]) for r in rows if r[0] == minute and r[2] == "Active" and r[3] > 0 and None not in (*r[4:], *position)]
            expected[minute, station] = min(others, default=(None, None, None))
    got = {(r.minute_utc, r.station_id): (r.distance_m, r.nearest_id, r.nearest_bikes) for r in nearest_with_bikes(snapshots).collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    for key, (distance, station, bikes) in expected.items():
        assert got[key][1:] == (station, bikes) and (distance is None or got[key][0] == pytest.approx(distance, abs=1e-6))


@pytest.mark.parametrize("job, sql", [
    (replay.nearest_bikes_when_empty, NEAREST_BIKES_WHEN_EMPTY_SQL),
    (feed.live_fill_vs_usual, LIVE_FILL_VS_USUAL_SQL),
    (catalog.station_history_publish, STATION_HISTORY_PUBLISH_SQL),
    (store.map_tile_frames, MAP_TILE_FRAMES_SQL),
    (streams.feed_total_revisions, FEED_TOTAL_REVISIONS_SQL),
], ids=["nearest", "usual", "history", "tiles", "revisions"])
@pytest.mark.parametrize("folder", ["root_mid", "root_odd"])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    got, want = job(spark, root), duck(root, sql)
    if "distance_m" in got.columns:
        got = got.withColumn("distance_m", F.round("distance_m", 5))
    if "tile_x" in got.columns:
        shift = 1.2345e-7  # the order of additions shows in the last digits; no mean lies on the edge of such rounding
        got = got.withColumns({c: F.round(F.col(c) + shift, 6) for c in ("lat", "lng")})
        want = want.assign(**{c: (want[c] + shift).round(6) for c in ("lat", "lng")})
    assert_same_rows(got, want)


def test_repeated_dump_lines_change_no_history(spark, root_small):
    from dockflow.plans.common import snapshots
    from dockflow.sources import dumps
    from dockflow.sources.feed import feed_snapshots

    store, lines = snapshots(spark, root_small), spark.read.parquet(f"{root_small}/dump_lines.parquet")
    live = feed_snapshots(feed.feed_events(spark, root_small))
    once, twice = (combined_history(store.limit(0), dumps.dump_snapshots(part), live) for part in (lines, lines.union(lines)))
    assert once.count() == twice.count() > 0 and once.exceptAll(twice).isEmpty()


def test_failed_publication_leaves_the_last_version(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.range(10).select(F.lit(NOW.date()).alias("day"), F.lit(NOW).alias("ts"), "id")
    publish(rows, root)
    with pytest.raises(Exception, match="broken on purpose"):
        publish(rows.withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("id"))), root)
    assert read_published(spark, root).count() == 10
    publish(rows.limit(3), root)
    assert read_published(spark, root).count() == 3
