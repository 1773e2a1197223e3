"""One station history from the store, the dumps and landed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.snapshots import VERBOSE_KEYS, rename_snapshots

SOURCES = ["store", "dump", "feed"]  # of several readings of a station and minute, the first source wins


def combined_history(store: DataFrame, dump: DataFrame, feed: DataFrame) -> DataFrame:
    """One reading for each station and minute that any source has, under full column names.

    Readings of one source are ordered by ``observed_at``, then by document, or file and place in it.
    They are compared before the shuffle, so repeated ones are dropped where they are read.  ``ts`` is
    the UTC minute and ``day`` its date.
    """

    def ranked(snapshots: DataFrame, source: str, names: list[str], place: Column) -> DataFrame:
        keys = [F.col(n) for n in names] + [F.lit("")] * (2 - len(names))
        rank = F.struct(F.lit(SOURCES.index(source)).alias("source"), "observed_at", keys[0].alias("first"), keys[1].alias("second"), place.cast("long").alias("place"))
        return snapshots.select("minute_utc", "station_id", F.struct(rank.alias("rank"), "bikes", "docks", "total_docks", "status", "pct_full").alias("reading"))

    readings = ranked(store, "store", ["doc_id"], F.lit(0)).union(ranked(dump, "dump", ["doc_id", "path"], F.col("line_no")))
    readings = readings.union(ranked(feed, "feed", ["source_path"], F.col("feature_pos")))
    best = readings.groupBy("minute_utc", "station_id").agg(F.min("reading").alias("reading"))
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("reading.rank.source") + 1)
    flat = best.select(F.to_date("minute_utc").alias("day"), F.col("minute_utc").alias("ts"), "station_id", "reading.*", source.alias("source"))
    return rename_snapshots(flat, {"day": "day", **VERBOSE_KEYS, "source": "source"})
