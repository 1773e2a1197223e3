"""Map tiles: hand-worked positions, edges of the map, and totals that add up over zoom levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators.summaries import SUMMED_COLUMNS
from dockflow.operators.tiles import tile_frames
from dockflow.plans import store

NOW = dt.datetime(2026, 10, 25, 12, 0)
COLUMNS = "minute_utc timestamp, status string, bikes long, docks long, total_docks long, lat double, lng double"


def test_tiles_of_known_places(spark):
    """The equator at Greenwich opens the south-eastern quarter; the map's far edges belong to its last tiles."""
    places = {(0.0, 0.0): (2, 2), (0.1, -0.1): (1, 1), (90.0, -180.0): (0, 0), (-90.0, 180.0): (3, 3), (39.95, -75.16): (1, 1), (None, 5.0): (None, None)}
    for (lat, lng), tile in places.items():
        rows = spark.createDataFrame([(NOW, "Active", 1, 2, 3, lat, lng)], COLUMNS)
        found = {r.zoom: (r.tile_x, r.tile_y, r.lat, r.lng) for r in tile_frames(rows, 2).collect()}
        assert found.keys() == {0, 1, 2}
        assert found[2] == (*tile, *((lat, lng) if lat is not None else (None, None)))


def test_every_zoom_adds_up_to_the_next_and_to_the_system(spark, root_small):
    frames = store.map_tile_frames(spark, root_small).persist()
    per_zoom = frames.groupBy("zoom", "minute_utc").agg(*(F.sum(c).alias(c) for c in SUMMED_COLUMNS))
    system = store.system_summary(spark, root_small).select("minute_utc", *SUMMED_COLUMNS)
    assert per_zoom.drop("zoom").distinct().exceptAll(system).isEmpty() and per_zoom.count() == 15 * system.count()
    above = frames.select("minute_utc", (F.col("zoom") - 1).alias("zoom"), F.floor(F.col("tile_x") / 2).alias("tile_x"), F.floor(F.col("tile_y") / 2).alias("tile_y"), *SUMMED_COLUMNS)
    above = above.where("zoom >= 0").groupBy("minute_utc", "zoom", "tile_x", "tile_y").agg(*(F.sum(c).alias(c) for c in SUMMED_COLUMNS))
    assert above.exceptAll(frames.where("zoom < 14").select(*above.columns)).isEmpty()
