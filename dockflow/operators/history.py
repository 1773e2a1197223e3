"""Station histories: spells, renames, capacity changes, bike flows and feed gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.operators.runs import value_runs


def state_spells(dedup: DataFrame, hit: Column) -> DataFrame:
    """Maximal runs of consecutive deduplicated snapshots of a station where ``hit`` holds.

    Order is by minute across days; missing minutes do not break a spell.
    ``end_minute_utc`` is the next snapshot's minute (null when the spell
    lasts to the station's last snapshot).
    """
    runs = value_runs(dedup, ["station_id"], ["minute_utc"], hit, F.col("day"))
    return runs.where(F.col("value")).select(
        "station_id",
        F.col("start.minute_utc").alias("start_minute_utc"),
        F.col("last.minute_utc").alias("last_minute_utc"),
        F.col("next_start.minute_utc").alias("end_minute_utc"),
        F.col("n").alias("snapshots"),
    )


def empty_spells(dedup: DataFrame) -> DataFrame:
    """Spells of an open station with no bikes."""
    state = classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks"))
    return state_spells(dedup, state == "empty")


def closed_spells(dedup: DataFrame) -> DataFrame:
    """Spells of a station not exactly ``Active``."""
    state = classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks"))
    return state_spells(dedup, state == "closed")


def attribute_history(snapshots: DataFrame, column: str) -> DataFrame:
    """Intervals of a station attribute (name, capacity) in (observed_at, doc_id) order.

    Raw snapshots may list one station many times per poll, so rows are
    bucketed by minute.  A value that returns later starts a new interval.
    """
    runs = value_runs(snapshots, ["station_id"], ["observed_at", "doc_id"], F.col(column), F.col("minute_utc"))
    return runs.select(
        "station_id", F.col("value").alias(column),
        F.col("start.observed_at").alias("valid_from"),
        F.col("next_start.observed_at").alias("valid_to"),
        "n",
    )


def alert_changes(dedup: DataFrame, min_bikes: int = classify.MIN_BIKES,
                  min_docks: int = classify.MIN_DOCKS) -> DataFrame:
    """Per station, its first snapshot and each snapshot whose stock alert differs from the previous one."""
    alert = classify.stock_alert(F.col("status"), F.col("bikes"), F.col("docks"), min_bikes, min_docks)
    return alert_transitions(dedup, alert)


def alert_transitions(dedup: DataFrame, alert: Column) -> DataFrame:
    """Each station's first ``alert`` and every change of it, in minute order."""
    runs = value_runs(dedup, ["station_id"], ["minute_utc"], alert, F.col("day"))
    return runs.select("station_id", F.col("start.minute_utc").alias("minute_utc"),
                       F.col("value").alias("alert"), F.col("prev_value").alias("previous_alert"))


def bike_changes(dedup: DataFrame) -> DataFrame:
    """Each deduplicated snapshot with the change in bikes since the station's previous one that day.

    The first snapshot of a day has no change; days do not chain.  The
    window holds one station's minutes of one day.
    """
    w = Window.partitionBy("day", "station_id").orderBy("minute_utc")
    return dedup.select("day", "station_id", "minute_utc", "ts",
                        (F.col("bikes") - F.lag("bikes").over(w)).alias("change"))


def _flows(change: Column) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0)).cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.when(change < 0, -change)), F.lit(0)).cast("bigint").alias("lost"),
    ]


def station_bike_changes(dedup: DataFrame) -> DataFrame:
    """Per station and day: snapshots, bikes gained, lost and turnover."""
    ch = bike_changes(dedup)
    return ch.groupBy("day", "station_id").agg(F.count(F.lit(1)).alias("snapshots"), *_flows(F.col("change"))) \
        .select("day", "station_id", "snapshots", "gained", "lost",
                (F.col("gained") + F.col("lost")).alias("turnover"))


def busiest_stations(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the greatest turnover per day (ties to the smaller id).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per day in each
    task before the shuffle.
    """
    w = Window.partitionBy("day").orderBy(F.col("turnover").desc(), F.col("station_id").asc())
    return (
        changes.select("day", "station_id", "turnover", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "station_id", "turnover")
    )


def net_flow_hourly(dedup: DataFrame) -> DataFrame:
    """Per station and wall-clock hour of the later snapshot: bikes gained, lost and net."""
    ch = bike_changes(dedup).where(F.col("change").isNotNull())
    return (
        ch.groupBy("station_id", F.to_date("ts").alias("local_date"), F.hour("ts").alias("local_hour"))
        .agg(*_flows(F.col("change")))
        .select("station_id", "local_date", "local_hour", "gained", "lost",
                (F.col("gained") - F.col("lost")).alias("net"))
    )


def poll_gaps(timeline: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Consecutive frames of a day more than ``min_gap_minutes`` apart (no wrap)."""
    w = Window.partitionBy("day").orderBy("minute_utc")
    pairs = timeline.select("day", F.col("minute_utc").alias("gap_start"),
                            F.lead("minute_utc").over(w).alias("gap_end"))
    minutes = ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60 * 1000 * 1000))
    return (
        pairs.where(F.col("gap_end").isNotNull())
        .select("day", "gap_start", "gap_end", F.floor(minutes).cast("bigint").alias("gap_minutes"))
        .where(F.col("gap_minutes") > min_gap_minutes)
    )


def daily_station_availability(dedup: DataFrame) -> DataFrame:
    """Per station and day: minutes reported and minutes in each availability state."""
    state = classify.availability_state(F.col("status"), F.col("bikes"), F.col("docks"))
    return dedup.groupBy("day", "station_id").agg(
        F.count(F.lit(1)).alias("minutes"),
        *[F.count_if(state == s).cast("bigint").alias(f"{s}_minutes") for s in ("empty", "full", "closed", "ok")],
    )
