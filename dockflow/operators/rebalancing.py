"""Plan which bikes to move between stations, so that stations low on bikes are restocked from near by."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.operators.nearest import EARTH_RADIUS

MIN_BIKES = 3
MOVES = "minute_utc timestamp, from_id bigint, to_id bigint, bikes bigint, distance_m bigint"


def _metres(lat: float, lng: float, lats: np.ndarray, lngs: np.ndarray) -> np.ndarray:
    """Great-circle distances of one position to many, all in radians, in whole metres."""
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS * np.arcsin(np.minimum(1.0, np.sqrt(half))) + 0.5)


def _plan_frame(frame: pd.DataFrame) -> pd.DataFrame:
    """The moves of one minute.

    Each station in need waits with its nearest giver; the nearest pair of all moves first.  One whose
    giver has run out meanwhile looks for its next, so no more than one pair a station is held.
    """
    frame = frame.sort_values("station_id", ignore_index=True)  # of equally near givers, the first has the smaller id
    givers, takers = frame[frame.spare > 0], frame[frame.spare < 0]
    ids, lats, lngs = givers.station_id.to_numpy(), np.radians(givers.lat.to_numpy()), np.radians(givers.lng.to_numpy())
    spare = givers.spare.to_numpy(copy=True)
    needs = {t.station_id: [-t.spare, np.radians(t.lat), np.radians(t.lng)] for t in takers.itertuples()}
    waiting, moves = [], []

    def wait(taker: int) -> None:
        distances = np.where(spare > 0, _metres(*needs[taker][1:], lats, lngs), np.inf)
        nearest = int(distances.argmin())
        heapq.heappush(waiting, (int(distances[nearest]), taker, nearest))

    left = int(spare.sum())
    if left:
        for taker in needs:
            wait(taker)
    while waiting and left:
        distance, taker, giver = heapq.heappop(waiting)
        bikes = min(int(spare[giver]), needs[taker][0])
        if bikes:
            moves.append((frame.minute_utc[0], ids[giver], taker, bikes, distance))
            spare[giver] -= bikes
            needs[taker][0] -= bikes
            left -= bikes
        if needs[taker][0] and left:
            wait(taker)
    return pd.DataFrame(moves, columns=["minute_utc", "from_id", "to_id", "bikes", "distance_m"])


def rebalancing_moves(dedup: DataFrame, min_bikes: int = MIN_BIKES) -> DataFrame:
    """For each minute, the bikes to move from one open station to another.

    A station with fewer than ``min_bikes`` needs the difference, as far as it has free docks; one with more
    can spare the rest.  The nearest pair moves first, as many bikes as both allow, until no station needs
    any or none can spare any.  Of equally near pairs, the smaller receiver and then the smaller giver goes
    first.  Stations without a position take no part.

    ``dedup`` has one snapshot for each minute and station, so a task holds a row for each station at most.
    """
    lacking = F.col("bikes") - min_bikes
    spare = F.when(lacking >= 0, lacking).otherwise(-F.least(-lacking, F.greatest("docks", F.lit(0)))).cast("bigint")
    taking_part = dedup.where(classify.is_active(F.col("status")) & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    frames = taking_part.select("minute_utc", "station_id", "lat", "lng", spare.alias("spare")).where("spare <> 0")
    return frames.groupBy("minute_utc").applyInPandas(_plan_frame, MOVES)
