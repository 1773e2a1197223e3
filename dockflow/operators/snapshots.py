"""Typing station documents into per-minute snapshots, with a rejects side output.

A *snapshot* is one station observation with its UTC minute, wall-clock
minute, counts, percent full and position.  It is the central fact table:
summaries, frames, replay and histories all start from it.

The typing is one narrow projection (no shuffle), so it pipelines with the
Parquet scan; only the nested fields named here are read from the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import classify, geo, measures
from dockflow.functions import time as T

SNAPSHOT_COLUMNS = [
    "day", "minute_utc", "ts", "station_id", "observed_at", "doc_id", "bikes", "docks",
    "total_docks", "status", "pct_full", "name", "address_street", "lat", "lng",
]

# Fields of one snapshot carried inside a frame's ``snaps`` array.
FRAME_SNAP_FIELDS = [
    "station_id", "observed_at", "doc_id", "bikes", "docks", "total_docks", "status",
    "pct_full", "name", "lat", "lng",
]

# Column spellings for downstream consumers: canonical name -> exported name.
SHORT_KEYS = {"ts": "ts", "station_id": "id", "bikes": "bikes", "docks": "docks",
              "total_docks": "totalDocks", "status": "status", "pct_full": "percentAva"}
SPEC_KEYS = {"ts": "ts", "station_id": "kioskId", "bikes": "bikesAva", "docks": "docksAva",
             "total_docks": "totalDocks", "status": "kioskStatus", "pct_full": "bikesPercent"}
VERBOSE_KEYS = {"ts": "ts", "station_id": "kioskId", "bikes": "bikesAvailable", "docks": "docksAvailable",
                "total_docks": "totalDocks", "status": "kioskPublicStatus", "pct_full": "bikesAvailablePercent"}
COMPACT_KEYS = {"ts": "ts", "station_id": "id", "bikes": "bi", "docks": "dock", "total_docks": "td",
                "status": "s", "pct_full": "pc", "name": "name", "lat": "lat", "lng": "lng"}


def reject_reason(properties: Column, instant: Column, coordinates: Column,
                  geometry: Column | None = None) -> Column:
    """First reason a document cannot become a snapshot, or null when it can."""
    bad_coords = coordinates.isNull() | (F.size(coordinates) < 2)
    if geometry is not None:
        bad_coords = geometry.isNull() | bad_coords
    return (
        F.when(properties.isNull(), F.lit("no_properties"))
        .when(instant.isNull(), F.lit("no_time"))
        .when(properties["kioskPublicStatus"].isNull(), F.lit("no_status"))
        .when(properties["name"].isNull(), F.lit("no_name"))
        .when(bad_coords, F.lit("bad_coordinates"))
    )


def snapshot_columns(instant: Column, doc_id: Column, properties: Column, coordinates: Column,
                     zone: str = T.DEFAULT_OFFSET) -> list[Column]:
    """The typed snapshot columns from an instant, a document id, feed properties and a point.

    Null ids and counts read as 0; status and name are kept exactly as sent.
    """
    minute = T.minute_bucket(instant)
    bikes = F.coalesce(properties["bikesAvailable"], F.lit(0)).cast("bigint")
    docks = F.coalesce(properties["docksAvailable"], F.lit(0)).cast("bigint")
    total = F.coalesce(properties["totalDocks"], F.lit(0)).cast("bigint")
    return [
        T.utc_day(instant).alias("day"),
        minute.alias("minute_utc"),
        T.wall_clock(minute, zone).alias("ts"),
        F.coalesce(properties["kioskId"], F.lit(0)).cast("bigint").alias("station_id"),
        instant.alias("observed_at"),
        doc_id.alias("doc_id"),
        bikes.alias("bikes"),
        docks.alias("docks"),
        total.alias("total_docks"),
        properties["kioskPublicStatus"].alias("status"),
        measures.percent_full(bikes, total).alias("pct_full"),
        properties["name"].alias("name"),
        properties["addressStreet"].alias("address_street"),
        geo.lat_of(coordinates).cast("double").alias("lat"),
        geo.lng_of(coordinates).cast("double").alias("lng"),
    ]


def _doc_parts(docs: DataFrame):
    return (F.col("properties"), F.col("event_time"), F.col("geometry.coordinates"), F.col("geometry"))


def store_snapshots(docs: DataFrame, zone: str = T.DEFAULT_OFFSET, strict: bool = False) -> DataFrame:
    """Station documents (the store's schema) -> snapshots; rejected rows are absent.

    With ``strict`` the job fails at the first document that would be
    rejected, naming it and the reason, instead of leaving it out.
    """
    props, instant, coords, geometry = _doc_parts(docs)
    reason = reject_reason(props, instant, coords, geometry)
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected document "), F.coalesce(F.col("doc_id"), F.lit("?")),
                                         F.lit(" ("), reason, F.lit(")")))
        keep = F.when(reason.isNotNull(), failure).isNull()
    else:
        keep = reason.isNull()
    return docs.where(keep).select(*snapshot_columns(instant, F.col("doc_id"), props, coords, zone))


def store_rejects(docs: DataFrame) -> DataFrame:
    """Station documents that cannot become snapshots, with the first reason each fails."""
    props, instant, coords, geometry = _doc_parts(docs)
    reason = reject_reason(props, instant, coords, geometry)
    return (
        docs.select(F.col("doc_id"), T.utc_day(instant).alias("day"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def active_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose status is exactly ``Active``."""
    return snapshots.where(classify.is_active(F.col("status")))


def rename_snapshots(snapshots: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Project snapshots under another spelling of the column names."""
    return snapshots.select(*[F.col(src).alias(dst) for src, dst in keys.items()])


def preview_snapshots(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` snapshots by (observed_at, doc_id): a repeatable top-n."""
    return snapshots.orderBy("observed_at", "doc_id").limit(n)


def frame_snap_struct(fields: list[str] = FRAME_SNAP_FIELDS) -> Column:
    """One snapshot packed as a struct; field order makes arrays sort by (station_id, observed_at, doc_id)."""
    return F.struct(*[F.col(c) for c in fields])
