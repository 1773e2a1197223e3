"""The nearest station with bikes, by a spatial grid searched in growing rings.

Space is cut into cubes around the globe, so neither the poles nor the date line are special.  A
station without bikes looks into its own cube and the 26 around it.  A station found no further away
than a cube is wide must be the nearest of all, as everything outside those cubes is further.  Those that
found none so near go on with cubes eight times as wide, until one cube holds the globe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.session import saved

EARTH_RADIUS = 6_378_137.0  # metres, as the map measures
FIRST_WIDTH = 1_000.0
GROWTH = 8


def great_circle(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in metres of two positions in degrees (haversine formula)."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cube(lat: Column, lng: Column, width: float) -> list[Column]:
    """The cube of a position, as three whole numbers."""
    phi, lam = F.radians(lat), F.radians(lng)
    return [F.floor(EARTH_RADIUS / width * part).cast("long") for part in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _search(empty: DataFrame, stocked: DataFrame, width: float) -> DataFrame:
    """For each empty station, the nearest stocked one of the same minute in the cubes around it, if any."""
    axes, around = ["x", "y", "z"], F.array(*map(F.lit, (-1, 0, 1)))
    looking = empty.select("*", *(c.alias(a) for c, a in zip(_cube(F.col("lat"), F.col("lng"), width), axes, strict=True)))
    for axis in axes:
        looking = looking.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    found = stocked.select("minute_utc", "other_id", "other_lat", "other_lng", "other_bikes", *(c.alias(a) for c, a in zip(_cube(F.col("other_lat"), F.col("other_lng"), width), axes, strict=True)))
    pairs = looking.join(found, ["minute_utc", *axes])
    distance = great_circle(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
    best = F.min(F.struct(distance.alias("distance_m"), F.col("other_id").alias("nearest_id"), F.col("other_bikes").alias("nearest_bikes")))
    return pairs.groupBy("minute_utc", "station_id").agg(best.alias("best"))


def nearest_with_bikes(dedup: DataFrame) -> DataFrame:
    """For each open station without bikes, the nearest open one that has some in the same minute.

    ``dedup`` has one snapshot for each minute and station.  Of equally near stations, the smaller id
    counts.  The result is null if no other station has bikes then, or if the station's own position
    is null; stations without a position are never found.
    """
    open_now = dedup.where(classify.is_active(F.col("status"))).select("minute_utc", "station_id", "bikes", "lat", "lng")
    rows = saved(open_now, "open-stations")  # read again in every ring
    placed = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    stocked = rows.where((F.col("bikes") > 0) & placed).toDF("minute_utc", "other_id", "other_bikes", "other_lat", "other_lng")
    empty = rows.where(F.col("bikes") == 0)
    searching = empty.where(placed).join(stocked.select("minute_utc").distinct(), "minute_utc", "left_semi").drop("bikes")
    width, rings = FIRST_WIDTH, []
    while True:
        last = width >= 2 * EARTH_RADIUS
        found = searching.join(_search(searching, stocked, width), ["minute_utc", "station_id"], "left")
        found = saved(found.withColumn("certain", F.lit(last) | F.coalesce(F.col("best.distance_m") <= width, F.lit(False))), "ring")
        rings.append(found.where("certain").select("minute_utc", "station_id", "best"))
        searching = found.where("NOT certain").select("minute_utc", "station_id", "lat", "lng")
        if last or searching.isEmpty():
            break
        width *= GROWTH
    nearest = reduce(DataFrame.union, rings)
    return empty.join(nearest, ["minute_utc", "station_id"], "left").select("minute_utc", "station_id", "best.nearest_id", "best.distance_m", "best.nearest_bikes")
