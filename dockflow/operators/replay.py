"""Map replay as tables: rosters, frame timelines, the as-of replay state and markers.

The map creates one marker per station of a day's first frame (the
*roster*) and updates only those markers; a station that sends nothing in a
frame keeps its last values.  Here the replay is computed for every frame at
once:

* frames are a day's distinct minutes, numbered and linked to a successor;
* the grid is roster x frames of the same day; it is generated with a salted
  join, so one large day is spread over many tasks instead of one;
* the replay state binds each grid cell to the station's latest
  deduplicated snapshot at or before the frame.  This is a backward as-of
  join, expressed as a union of grid cells and snapshots followed by
  ``last(..., ignorenulls)`` over a window partitioned by (day, station),
  which holds at most one day's frames of one station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import classify, geo
from dockflow.functions import time as T
from dockflow.operators.snapshots import SNAPSHOT_COLUMNS

# Salt buckets for the roster x frames grid: each day's roster is split this
# many ways, and the day's frame list (at most 1440 rows) is replicated to match.
GRID_SALT = 16

# What the replay state has of a snapshot besides its minute and station.
BOUND_FIELDS = ["observed_at", "doc_id", "bikes", "docks", "total_docks", "status", "pct_full", "name", "lat", "lng"]
# What the replay state needs of a snapshot besides its time, station and document.
STATE_COLUMNS = [c for c in BOUND_FIELDS if c not in ("observed_at", "doc_id")]


def dedupe_snapshots(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One snapshot per (minute, station): the least (observed_at, doc_id).

    A hash-partitioned aggregation with a map-side partial step: repeated
    listings of one station in a poll are reduced before the shuffle.
    ``columns`` names those needed besides the time, station and document;
    no others are read or moved then.
    """
    kept = SNAPSHOT_COLUMNS if columns is None else ["day", "minute_utc", "ts", "station_id", "observed_at", "doc_id", *columns]
    rest = [c for c in kept if c not in ("minute_utc", "station_id", "observed_at", "doc_id")]
    best = F.min(F.struct("observed_at", "doc_id", *rest)).alias("best")
    return (
        snapshots.groupBy("minute_utc", "station_id").agg(best)
        .select(*[F.col(c) if c in ("minute_utc", "station_id") else F.col("best")[c].alias(c)
                  for c in kept])
    )


def frames_of(snapshots: DataFrame) -> DataFrame:
    """The frames of each day: its distinct minutes with at least one snapshot."""
    return snapshots.select("day", "minute_utc").distinct()


def first_frames(snapshots: DataFrame) -> DataFrame:
    """Each day's earliest minute (one row per day)."""
    return snapshots.groupBy("day").agg(F.min("minute_utc").alias("first_minute_utc"))


def roster(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET) -> DataFrame:
    """The stations of each day's first frame, once each, whatever their status.

    The per-day first minute is one row per day, a table bounded by the
    number of days, so it is broadcast to the snapshot scan.
    """
    first = first_frames(snapshots).withColumnRenamed("first_minute_utc", "minute_utc")
    return (
        snapshots.select("day", "minute_utc", "station_id")
        .join(F.broadcast(first), ["day", "minute_utc"])
        .select("day", "station_id", F.col("minute_utc").alias("first_minute_utc"))
        .distinct()
        .select("day", "station_id", "first_minute_utc",
                T.wall_clock(F.col("first_minute_utc"), zone).alias("first_ts"))
    )


def timeline(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET) -> DataFrame:
    """Frames numbered from 0 within their day, each linked to the next (the last wraps to the first).

    The window holds one day's frames, at most 1440 rows.
    """
    w = Window.partitionBy("day").orderBy("minute_utc")
    whole_day = Window.partitionBy("day")
    nxt = F.coalesce(F.lead("minute_utc").over(w), F.min("minute_utc").over(whole_day))
    return (
        frames_of(snapshots)
        .select("day", "minute_utc", (F.row_number().over(w) - 1).cast("int").alias("frame_index"),
                nxt.alias("next_minute_utc"))
        .select("day", "minute_utc", T.wall_clock(F.col("minute_utc"), zone).alias("ts"), "frame_index",
                "next_minute_utc", T.wall_clock(F.col("next_minute_utc"), zone).alias("next_ts"))
    )


def roster_grid(roster_df: DataFrame, frames: DataFrame, salt: int = GRID_SALT) -> DataFrame:
    """Every (day, frame, roster station) cell.

    Joined on (day, salt): roster rows take a salt from their station id and
    each frame is replicated once per salt value, so the cells of one day are
    produced by ``salt`` tasks rather than one.
    """
    r = roster_df.select("day", "station_id", F.pmod(F.xxhash64("station_id"), F.lit(salt)).alias("salt"))
    f = frames.select("day", F.col("minute_utc").alias("frame_minute_utc"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt - 1).cast("bigint"))).alias("salt"))
    return r.join(f, ["day", "salt"]).select("day", "frame_minute_utc", "station_id")


def roster_updates(snapshots: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Snapshots of roster stations (the rows that update markers)."""
    return snapshots.join(roster_df.select("day", "station_id"), ["day", "station_id"], "left_semi") \
        .select(*SNAPSHOT_COLUMNS)


def unlisted_rows(snapshots: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Snapshots of stations missing from their day's first frame."""
    return snapshots.join(roster_df.select("day", "station_id"), ["day", "station_id"], "left_anti") \
        .select(*SNAPSHOT_COLUMNS)


def missing_stations(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET) -> DataFrame:
    """Each frame without a snapshot of a station that was in the first frame of its day.

    Each station's minutes of a day, at most 1440, are one array, and what is
    missing is the day's frames without them; only missing cells become
    rows.  The day's frames are the union of these arrays.
    """
    seen = snapshots.groupBy("day", "station_id").agg(F.collect_set("minute_utc").alias("seen"))
    frames = seen.select("day", F.explode("seen").alias("minute_utc")).groupBy("day").agg(F.collect_set("minute_utc").alias("frames"))
    # One row for each day, so broadcast.
    listed = seen.join(F.broadcast(frames), "day").where(F.array_contains("seen", F.array_min("frames")))
    missing = listed.select("day", F.explode(F.array_except("frames", "seen")).alias("minute_utc"), "station_id")
    return missing.select("day", "minute_utc", T.wall_clock(F.col("minute_utc"), zone).alias("ts"), "station_id")


def replay_state(dedup: DataFrame, zone: str = T.DEFAULT_OFFSET, salt: int = GRID_SALT) -> DataFrame:
    """For each roster station and frame, the latest deduplicated snapshot at or before the frame.

    Roster and frames are derived from the deduplicated snapshots themselves
    (deduplication keeps every (minute, station) pair), so all branches of the
    plan share one shuffle of the source.  The bound snapshot is carried
    whole, as one struct, so a null field never inherits an older value.
    Its minute is carried apart: a job that only asks for ``is_stale``, which
    marks cells carried forward, neither reads nor moves the rest.
    """
    ros = roster(dedup, zone)
    grid = roster_grid(ros, frames_of(dedup), salt).select(
        "day", "station_id", F.col("frame_minute_utc").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast(_snap_type(dedup)).alias("snap"))
    snaps = dedup.join(ros.select("day", "station_id"), ["day", "station_id"], "left_semi").select(
        "day", "station_id", F.col("minute_utc").alias("at"), F.lit(0).alias("kind"),
        F.struct(*BOUND_FIELDS).alias("snap"))
    w = (Window.partitionBy("day", "station_id").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bound = (
        grid.unionByName(snaps)
        .select("day", "station_id", "at", "kind", F.last("snap", ignorenulls=True).over(w).alias("b"),
                F.last(F.when(F.col("kind") == 0, F.col("at")), ignorenulls=True).over(w).alias("minute_utc"))
        .where(F.col("kind") == 1)
    )
    return bound.select(
        "day", F.col("at").alias("frame_minute_utc"), T.wall_clock(F.col("at"), zone).alias("frame_ts"),
        "station_id", (F.col("minute_utc") < F.col("at")).alias("is_stale"), "minute_utc",
        *[F.col("b")[c].alias(c) for c in BOUND_FIELDS],
    )


def _snap_type(dedup: DataFrame) -> str:
    fields = ", ".join(f"{c}: {dedup.schema[c].dataType.simpleString()}" for c in BOUND_FIELDS)
    return f"struct<{fields}>"


def _marker_base(state: DataFrame, zoom: int):
    px, py = geo.mercator_pixels(F.col("lat"), F.col("lng"), zoom)
    label = classify.station_label(F.col("name"), F.col("status"), F.col("bikes"), F.col("docks"),
                                   F.col("pct_full"))
    return px, py, label


def circle_markers(state: DataFrame, zoom: int = geo.DEFAULT_ZOOM, show_counts: bool = True) -> DataFrame:
    """The circle view: class, colours, text, size, label and position per cell.

    Without ``show_counts`` the text of an open station is empty.
    """
    px, py, label = _marker_base(state, zoom)
    cls = classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks"))
    active = classify.is_active(F.col("status"))
    with_state = state.withColumn("state", cls)
    s = F.col("state")
    return with_state.select(
        "day", "frame_minute_utc", "station_id", "state",
        classify.lookup(s, classify.CIRCLE_FILL).alias("fill"),
        classify.lookup(s, classify.CIRCLE_STROKE).alias("stroke"),
        F.when(s == "closed", F.lit(classify.CLOSED_GLYPH)).otherwise(F.col("bikes").cast("string") if show_counts else F.lit("")).alias("text"),
        F.when(active, F.lit("white")).otherwise(F.lit("grey")).alias("text_fill"),
        F.when(active, F.lit(15)).otherwise(F.lit(35)).cast("int").alias("font_size"),
        F.when(s == "closed", F.lit(float(classify.CIRCLE_MAX_SIZE)))
        .otherwise(classify.scaled_size(F.col("pct_full"), classify.CIRCLE_MAX_SIZE)).alias("size"),
        label.alias("label"), px.alias("px"), py.alias("py"),
    )


def bar_markers(state: DataFrame, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """The bar view: alert class, colours, bikes/capacity text, bar height and position per cell."""
    px, py, label = _marker_base(state, zoom)
    cls = classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks"))
    with_state = state.withColumn("state", cls)
    s = F.col("state")
    return with_state.select(
        "day", "frame_minute_utc", "station_id", "state",
        classify.lookup(s, classify.BAR_FILL).alias("fill"),
        F.lit(classify.BAR_STROKE).alias("stroke"),
        F.when(s == "closed", F.lit("X"))
        .otherwise(F.concat(F.col("bikes").cast("string"), F.lit("/"), F.col("total_docks").cast("string")))
        .alias("text"),
        F.lit("white").alias("text_fill"),
        classify.scaled_size(F.col("pct_full"), classify.BAR_MAX_SIZE).alias("size"),
        label.alias("label"), px.alias("px"), py.alias("py"),
    )


def stale_report(state: DataFrame) -> DataFrame:
    """Per day and roster station: frames, stale frames and the longest run of consecutive stale frames.

    A frame's run is as long as the way back to the latest frame that was not
    stale.  The windows span one station's frames of one day, and the sums
    take the same partitions, so the state is read and moved once.
    """
    w = Window.partitionBy("day", "station_id").orderBy("frame_minute_utc")
    numbered = state.select("day", "station_id", "frame_minute_utc", "is_stale", F.row_number().over(w).alias("pos"))
    fresh = F.when(F.col("is_stale"), F.lit(0)).otherwise(F.col("pos"))
    latest_fresh = F.max(fresh).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.withColumn("run", F.col("pos") - latest_fresh).groupBy("day", "station_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if("is_stale").cast("bigint").alias("stale_frames"),
        F.max("run").cast("bigint").alias("longest_stale_run"),
    )


def marker_changes(markers: DataFrame) -> DataFrame:
    """Markers of each day's first frame, and later ones that differ from the station's marker in the frame before.

    The latest row of a station at or before a frame of its day is its marker
    there.  The window holds one station's frames of one day.
    """
    marker = F.struct(*[c for c in markers.columns if c not in ("day", "frame_minute_utc", "station_id")])
    before = F.lag(marker).over(Window.partitionBy("day", "station_id").orderBy("frame_minute_utc"))
    return markers.withColumn("_same", marker.eqNullSafe(before)).where(~F.col("_same")).drop("_same")
