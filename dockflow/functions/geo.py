"""Coordinates and Web Mercator map positions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator latitude limit, degrees.
MAX_LATITUDE = 85.0511287798
DEFAULT_ZOOM = 14
TILE_SIZE = 256


def lng_of(coordinates: Column) -> Column:
    """Longitude: element 0 of a GeoJSON ``[lng, lat]`` point."""
    return F.get(coordinates, 0)


def lat_of(coordinates: Column) -> Column:
    """Latitude: element 1 of a GeoJSON ``[lng, lat]`` point."""
    return F.get(coordinates, 1)


def geo_location_text(coordinates: Column) -> Column:
    """Coordinates as ``lng,lat`` text, as the index's geoip field holds them."""
    return F.array_join(coordinates.cast("array<string>"), ",")


def mercator_position(lat: Column, lng: Column) -> tuple[Column, Column]:
    """Web Mercator position on a world map one unit wide and high, from its north-west corner; latitude is clamped."""
    phi = F.radians(F.greatest(F.least(lat, F.lit(MAX_LATITUDE)), F.lit(-MAX_LATITUDE)))
    x = lng / F.lit(360.0) + F.lit(0.5)
    y = F.lit(0.5) - F.log(F.tan(F.lit(math.pi / 4) + phi / F.lit(2.0))) / F.lit(2 * math.pi)
    return x, y


def mercator_pixels(lat: Column, lng: Column, zoom: int = DEFAULT_ZOOM) -> tuple[Column, Column]:
    """Pixel position on a world map ``256 * 2**zoom`` pixels wide, rounded.

    Latitude is clamped to the Mercator limit; no viewport origin is
    subtracted, so positions are absolute world pixels.
    """
    width = float(TILE_SIZE * (2 ** zoom))
    x, y = mercator_position(lat, lng)
    px = F.floor(F.lit(width) * x + F.lit(0.5)).cast("bigint")
    py = F.floor(F.lit(width) * y + F.lit(0.5)).cast("bigint")
    return px, py
