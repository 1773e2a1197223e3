"""Bikes to move between stations, and groups of stations, against plain versions on made-up stations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from dockflow.operators.rebalancing import rebalancing_moves
from dockflow.operators.usage import daily_profiles, usage_groups
from dockflow.plans import replay
from test_network import NOW, haversine

READING = "minute_utc timestamp, station_id long, status string, bikes long, docks long, lat double, lng double"


def plain_moves(stations: list, min_bikes: int = 3) -> set:
    """The plan by its definition: look at all pairs again before every move."""
    stations = [s for s in stations if s[2] == "Active" and None not in s[5:]]
    spare = {s[1]: s[3] - min_bikes for s in stations if s[3] > min_bikes}
    needs = {s[1]: min(min_bikes - s[3], s[4]) for s in stations if s[3] < min_bikes}
    at, moves = {s[1]: s[5:] for s in stations}, set()
    while pairs := [(int(haversine(at[t], at[g]) + 0.5), t, g) for t in needs for g in spare if needs[t] and spare[g]]:
        distance, taker, giver = min(pairs)
        bikes = min(needs[taker], spare[giver])
        needs[taker] -= bikes
        spare[giver] -= bikes
        moves.add((stations[0][0], giver, taker, bikes, distance))
    return moves


def test_moves_equal_their_definition(spark):
    """Ties in a grid, stations at one place, without a position or free docks, and frames that lack either side."""
    rng, rows, expected = random.Random(5), [], set()
    for minute in range(12):
        frame = []
        for station in rng.sample(range(1000), 40):
            position = rng.choice([(39.9 + rng.randrange(4) / 100, -75.1 + rng.randrange(4) / 100)] * 9 + [(None, 1.0), (-80.0, 179.9)])
            bikes = rng.choice({0: [0, 1], 1: [3, 9]}.get(minute, [0, 1, 2, 3, 4, 5, 9]))
            frame.append((NOW + dt.timedelta(minutes=minute), station, rng.choice(["Active"] * 9 + ["active"]), bikes, rng.randrange(5), *position))
        rows += frame
        expected |= plain_moves(frame)
    got = rebalancing_moves(spark.createDataFrame(rows, READING)).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected


def test_moves_of_the_stored_frames(spark, root_odd):
    assert replay.rebalancing_moves(spark, root_odd).where("bikes <= 0 OR from_id = to_id").isEmpty()


def readings(spark, levels: dict):
    rows = [(s, NOW.replace(hour=hour) + dt.timedelta(days=day), "Active", value) for s, hours in levels.items() for day in (0, 1) for hour, value in hours.items()]
    return spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, status string, pct_full double")


def test_groups_are_settled_and_near_the_best(spark):
    rng, levels = random.Random(3), {}
    for station in range(60):
        peak = (0, 6, 12, 18)[station % 4]
        levels[station] = {hour: 0.8 * (abs(hour - peak) < 5) + rng.random() / 10 for hour in range(24) if hour != station % 24}
    planted = {}
    rows = usage_groups(readings(spark, levels)).collect()
    for row in rows:
        planted.setdefault(row.group_no, set()).add(row.station_id % 4)
    assert len(rows) == 60 and sorted(planted) == [0, 1, 2, 3] and all(len(found) == 1 for found in planted.values())
    points, groups = np.array([r.profile for r in rows]), np.array([r.group_no for r in rows])
    centres = np.array([points[groups == g].mean(axis=0) for g in range(4)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances[np.arange(60), groups] <= distances.min(axis=1) + 1e-9).all()


def test_few_profiles_are_groups_of_their_own(spark):
    rows = usage_groups(readings(spark, {1: {0: 0.5}, 2: {7: 0.5}, 3: {0: 0.25, 1: 0.75}})).collect()
    groups = {r.station_id: r.group_no for r in rows}
    assert groups[1] == groups[2] != groups[3] and set(groups.values()) == {0, 1}
    assert next(r.profile for r in rows if r.station_id == 3) == [0.25, 0.75] + [0.5] * 22
    assert usage_groups(readings(spark, {1: {0: 0.5}}).limit(0)).isEmpty()
    assert daily_profiles(readings(spark, {1: {5: 0.0}})).first().profile == [0.0] * 24
