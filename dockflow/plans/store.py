"""Jobs over the stored station documents: snapshots, totals, frames and classes.

Each job takes ``(spark, root)``, where ``root`` holds the input tables, and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import classify, geo
from dockflow.functions import time as T
from dockflow.operators import snapshots as snap_ops
from dockflow.operators import summaries
from dockflow.operators.tiles import tile_frames
from dockflow.plans.common import docs, snapshots, snapshots_of_days
from dockflow.session import new_work_dir, saved
from dockflow.sources import sinks
from dockflow.sources.store import scan_snapshot_days


def station_snapshots(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every usable stored document typed as a per-minute snapshot (``strict`` fails on a refused one)."""
    return snapshots(spark, root, strict=strict)


def store_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine stored documents refused as snapshots, with the first reason; returns the table at ``out``."""
    return saved(snap_ops.store_rejects(docs(spark, root)), "store-rejects", out)


def system_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute system totals: open stations, reporting rows, bikes, docks, capacity."""
    return summaries.system_summary(snapshots(spark, root))


def minute_frames(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute totals with every snapshot of the minute, as map frames."""
    return summaries.minute_frames(snapshots(spark, root))


def active_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of open stations (status exactly ``Active``)."""
    return snap_ops.active_snapshots(snapshots(spark, root))


def snapshots_named_zone(spark: SparkSession, root: str, zone: str = "America/New_York") -> DataFrame:
    """Wall-clock minutes in a named zone (daylight saving applied) next to the fixed shift."""
    snaps = snapshots(spark, root)
    return snaps.select(
        "doc_id", "minute_utc",
        T.wall_clock(F.col("minute_utc"), zone).alias("ts_local"),
        F.col("ts").alias("ts_fixed"),
    )


def snapshots_short_keys(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots under the short column names (id, totalDocks, percentAva)."""
    return snap_ops.rename_snapshots(snapshots(spark, root), snap_ops.SHORT_KEYS)


def snapshots_spec_keys(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots under the specification's names (kioskId, bikesAva, docksAva, ...)."""
    return snap_ops.rename_snapshots(snapshots(spark, root), snap_ops.SPEC_KEYS)


def snapshot_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` snapshots by (observed_at, doc_id)."""
    return snap_ops.preview_snapshots(snapshots(spark, root), n)


def availability_states(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's circle-view class: closed, empty, full or ok."""
    s = snapshots(spark, root)
    return s.select("doc_id", "minute_utc", "station_id",
                    classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks")).alias("state"))


def stock_alerts(spark: SparkSession, root: str, min_bikes: int = classify.MIN_BIKES,
                 min_docks: int = classify.MIN_DOCKS) -> DataFrame:
    """Each snapshot's bar-view alert: closed, low_bikes, low_docks or ok."""
    s = snapshots(spark, root)
    return s.select("doc_id", "minute_utc", "station_id",
                    classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks"),
                                         min_bikes, min_docks).alias("alert"))


def station_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's fill message and tooltip label text."""
    s = snapshots(spark, root)
    return s.select(
        "doc_id",
        classify.fill_message(F.col("pct_full")).alias("message"),
        classify.station_label(F.col("name"), F.col("status"), F.col("bikes"), F.col("docks"),
                               F.col("pct_full")).alias("label"),
    )


def station_map_positions(spark: SparkSession, root: str, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """World pixel position of each snapshot's station at ``zoom``."""
    s = snapshots(spark, root)
    px, py = geo.mercator_pixels(F.col("lat"), F.col("lng"), zoom)
    return s.select("doc_id", "station_id", px.alias("px"), py.alias("py"))


def map_tile_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each frame's totals by map tile, for every zoom level up to the map's own."""
    return tile_frames(snapshots(spark, root))


def summary_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each frame's closed count and one-line text of totals."""
    return summaries.summary_panel(summaries.system_summary(snapshots(spark, root)))


def hourly_availability_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per wall-clock hour: frames and mean/least/greatest availability."""
    return summaries.hourly_profile(summaries.system_summary(snapshots(spark, root)))


def daily_system_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: a digest of the minute totals."""
    snaps = snapshots(spark, root)
    return summaries.daily_digest(summaries.system_summary(snaps), snaps)


def frame_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, rows in each availability state."""
    s = snapshots(spark, root).select(
        "minute_utc", classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks")).alias("state"))
    return summaries.class_counts(s, "state", ["closed", "empty", "full", "ok"])


def frame_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, rows with each stock alert (default thresholds)."""
    s = snapshots(spark, root).select(
        "minute_utc", classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks")).alias("alert"))
    return summaries.class_counts(s, "alert", ["closed", "low_bikes", "low_docks", "ok"])


def approx_distinct_stations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, estimated distinct stations (mergeable sketch) and exact snapshot count."""
    return summaries.approx_distinct_stations(snapshots(spark, root))


def store_day_scan(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   store: str | None = None) -> DataFrame:
    """Snapshots of the UTC days in [start, end], touching only those days.

    With ``store``, a day-partitioned snapshot store, only the folders of the
    chosen days are read.  Otherwise the days reach the scan of the documents
    under ``root`` as a range of event times, which skips row groups.
    """
    if store is None:
        return snapshots_of_days(spark, root, start, end)
    return scan_snapshot_days(spark, store, start, end)


def store_frames(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Export frames built from the stored snapshots of the chosen days."""
    return summaries.export_frames(snapshots_of_days(spark, root, start, end))


def store_frames_export(spark: SparkSession, root: str, out: str | None = None, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Write the store's frames as JSON lines in one folder per UTC day; returns them read back."""
    out = out or new_work_dir(spark, "store-frames")
    sinks.write_frame_lines(store_frames(spark, root, start, end), out)
    return sinks.read_frame_lines(spark, out)

