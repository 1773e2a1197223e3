"""Map frames by tile: each minute's totals for every zoom level of the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import geo
from dockflow.operators.summaries import SUMMED_COLUMNS, summary_aggregates


def tile_frames(snapshots: DataFrame, deepest: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Per minute, zoom from 0 to ``deepest`` and tile with stations: their totals and mean position.

    Snapshots are reduced to the deepest zoom's tiles once.  Every other tile adds up the tiles that
    it covers there, whose numbers begin with the bits of its own.  Stations without a position
    share one row per minute and zoom, with null tile numbers.
    """
    lat, lng = F.col("lat"), F.col("lng")
    placed = lat.isNotNull() & lng.isNotNull()

    def tile(position: Column) -> Column:
        number = F.floor(position * 2**deepest).cast("long")
        return F.when(placed, F.greatest(F.least(number, F.lit(2**deepest - 1)), F.lit(0)))

    x, y = geo.mercator_position(lat, lng)
    tiles = snapshots.groupBy("minute_utc", tile(x).alias("x"), tile(y).alias("y")).agg(
        *summary_aggregates(), F.sum(F.when(placed, lat)).alias("lat"), F.sum(F.when(placed, lng)).alias("lng"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    covering = [F.expr(f"shiftright({axis}, {deepest} - zoom)").alias(f"tile_{axis}") for axis in "xy"]
    means = [(F.sum(c) / F.sum("total_kiosks")).alias(c) for c in ("lat", "lng")]
    return levels.groupBy("minute_utc", "zoom", *covering).agg(*(F.sum(c).alias(c) for c in SUMMED_COLUMNS), *means)
