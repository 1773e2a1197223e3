"""Jobs of the map replay and of station histories, over the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.functions import time as T
from dockflow.operators import forecast, history, rebalancing, replay, summaries, usage
from dockflow.operators.nearest import nearest_with_bikes
from dockflow.plans.common import snapshots
from dockflow.session import saved

# What classes and alerts are read from.
STATE = ["status", "bikes", "docks"]


def frame_dedup_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot per station per frame, the first observed."""
    return replay.dedupe_snapshots(snapshots(spark, root))


def first_frame_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each day's roster: the stations of its first frame."""
    return replay.roster(snapshots(spark, root))


def frame_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each day's frames numbered from 0, with their successor (wrapping)."""
    return replay.timeline(snapshots(spark, root))


def roster_updates(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of roster stations only."""
    s = snapshots(spark, root)
    return replay.roster_updates(s, replay.roster(s))


def unlisted_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of stations absent from their day's first frame."""
    s = snapshots(spark, root)
    return replay.unlisted_rows(s, replay.roster(s))


def missing_roster_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per frame, the roster stations that sent no snapshot."""
    return replay.missing_stations(snapshots(spark, root))


def nearest_bikes_when_empty(spark: SparkSession, root: str) -> DataFrame:
    """For each open station without bikes, at each minute, the nearest open station that has some."""
    return nearest_with_bikes(replay.dedupe_snapshots(snapshots(spark, root), ["status", "bikes", "lat", "lng"]))


def rebalancing_moves(spark: SparkSession, root: str, min_bikes: int = rebalancing.MIN_BIKES) -> DataFrame:
    """For each frame, how many bikes to truck from which station to which, nearest pairs first."""
    dedup = replay.dedupe_snapshots(snapshots(spark, root), ["status", "bikes", "docks", "lat", "lng"])
    return rebalancing.rebalancing_moves(dedup, min_bikes)


def station_usage_groups(spark: SparkSession, root: str, k: int = usage.GROUPS) -> DataFrame:
    """Stations in ``k`` groups by how full they are over the day."""
    return usage.usage_groups(replay.dedupe_snapshots(snapshots(spark, root), ["status", "pct_full"]), k)


def _state(spark: SparkSession, root: str) -> DataFrame:
    """The replay state; roster, frames and updates are read from one written table of first snapshots."""
    first = replay.dedupe_snapshots(snapshots(spark, root), replay.STATE_COLUMNS)
    return replay.replay_state(saved(first, "first-snapshots"))


def replay_state(spark: SparkSession, root: str) -> DataFrame:
    """Every roster station at every frame, bound to its latest snapshot at or before it."""
    return _state(spark, root)


def circle_markers(spark: SparkSession, root: str) -> DataFrame:
    """The circle view's markers for all frames."""
    return replay.circle_markers(_state(spark, root))


def bar_markers(spark: SparkSession, root: str) -> DataFrame:
    """The bar view's markers for all frames."""
    return replay.bar_markers(_state(spark, root))


def stale_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and roster station: stale frames and the longest stale run."""
    return replay.stale_report(_state(spark, root))


def frame_day_parts(spark: SparkSession, root: str, offset_minutes: int = 0) -> DataFrame:
    """Each frame's clock hour fraction, AM/PM and daytime flag."""
    tl = replay.timeline(snapshots(spark, root))
    shifted = T.shift_minutes(F.col("ts"), offset_minutes)
    h = T.hour_fraction(shifted)
    return tl.select("day", "minute_utc", "ts", h.alias("hour_fraction"),
                     T.meridiem(h).alias("meridiem"), T.is_daytime(h).alias("is_daytime"))


def daily_station_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, minutes in each availability state."""
    return history.daily_station_availability(replay.dedupe_snapshots(snapshots(spark, root), STATE))


def empty_spells(spark: SparkSession, root: str) -> DataFrame:
    """Periods when a station had no bikes."""
    return history.empty_spells(replay.dedupe_snapshots(snapshots(spark, root), STATE))


def closed_spells(spark: SparkSession, root: str) -> DataFrame:
    """Periods when a station was not open."""
    return history.closed_spells(replay.dedupe_snapshots(snapshots(spark, root), STATE))


def station_bike_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, bikes gained, lost and turnover between consecutive snapshots."""
    return history.station_bike_changes(replay.dedupe_snapshots(snapshots(spark, root), ["bikes"]))


def busiest_stations_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the greatest turnover on each day."""
    changes = history.station_bike_changes(replay.dedupe_snapshots(snapshots(spark, root), ["bikes"]))
    return history.busiest_stations(changes, k)


def net_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and wall-clock hour, bikes arriving and leaving."""
    return history.net_flow_hourly(replay.dedupe_snapshots(snapshots(spark, root), ["bikes"]))


def poll_gaps(spark: SparkSession, root: str, min_gap_minutes: int = 10) -> DataFrame:
    """Consecutive frames of a day further apart than the threshold."""
    return history.poll_gaps(replay.timeline(snapshots(spark, root)), min_gap_minutes)


def station_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each station's names as intervals."""
    return history.attribute_history(snapshots(spark, root), "name")


def station_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Each station's reported capacity as intervals."""
    return history.attribute_history(snapshots(spark, root), "total_docks")


def pct_full_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per day, open deduplicated snapshots per percent-full band."""
    dedup = replay.dedupe_snapshots(snapshots(spark, root), ["status", "pct_full"])
    return summaries.pct_full_histogram(dedup.where(classify.is_active(F.col("status"))))


def approx_fill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, approximate median and 90th percentile of percent full."""
    return summaries.approx_fill_quantiles(replay.dedupe_snapshots(snapshots(spark, root), ["status", "pct_full"]))


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Batch definition of the alert-change stream: each station's alert transitions in minute order."""
    return history.alert_changes(replay.dedupe_snapshots(snapshots(spark, root), STATE))


def empty_station_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For each open station and minute, the forecast chance of no bikes an hour later."""
    return forecast.forecast_empty(replay.dedupe_snapshots(snapshots(spark, root), ["status", "bikes"]))


def circle_replay_changes(spark: SparkSession, root: str) -> DataFrame:
    """The circle view without bike counts, reduced to the markers that change."""
    return replay.marker_changes(replay.circle_markers(_state(spark, root), show_counts=False))
