"""System totals per minute, frames, and digests built on them.

The per-minute totals are conditional aggregates in a single hash
aggregation: partial sums are combined map-side, so only one small row per
minute and task crosses the shuffle, however skewed the stations are.
Bikes and docks count open (exactly ``Active``) rows only; capacity and the
station count cover every row, duplicates included.  No total is derived
from another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.functions import time as T
from dockflow.operators.snapshots import COMPACT_KEYS, FRAME_SNAP_FIELDS, frame_snap_struct

SUMMARY_COLUMNS = [
    "day", "minute_utc", "ts", "kiosks_active", "total_kiosks", "bikes_available",
    "docks_available", "total_docks",
]

# Export names of the totals in frame files.
EXPORT_TOTALS = {
    "kiosks_active": "kiosksActive", "total_kiosks": "totalKiosks", "bikes_available": "bikesAva",
    "docks_available": "docksAva", "total_docks": "totalDocks",
}

# The totals, which can be added up over disjoint sets of snapshots.
SUMMED_COLUMNS = list(EXPORT_TOTALS)


def summary_aggregates() -> list[Column]:
    """The five system measures as aggregate expressions over snapshot rows."""
    active = classify.is_active(F.col("status"))
    return [
        F.count_if(active).cast("bigint").alias("kiosks_active"),
        F.count(F.lit(1)).cast("bigint").alias("total_kiosks"),
        F.sum(F.when(active, F.col("bikes")).otherwise(F.lit(0))).cast("bigint").alias("bikes_available"),
        F.sum(F.when(active, F.col("docks")).otherwise(F.lit(0))).cast("bigint").alias("docks_available"),
        F.sum(F.col("total_docks")).cast("bigint").alias("total_docks"),
    ]


def _label_minutes(df: DataFrame, zone: str) -> DataFrame:
    minute = F.col("minute_utc")
    return df.select(
        T.utc_day(minute).alias("day"), minute.alias("minute_utc"), T.wall_clock(minute, zone).alias("ts"),
        *[c for c in df.columns if c != "minute_utc"],
    )


def system_summary(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET) -> DataFrame:
    """One row per minute with at least one snapshot: the five system totals.

    Groups on ``minute_utc`` alone (day and wall-clock label are functions
    of it), then labels the small result.
    """
    totals = snapshots.groupBy("minute_utc").agg(*summary_aggregates())
    return _label_minutes(totals, zone).select(*SUMMARY_COLUMNS)


def minute_frames(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET,
                  snap_fields: list[str] = FRAME_SNAP_FIELDS) -> DataFrame:
    """System totals plus every snapshot of the minute, ordered by (station_id, observed_at, doc_id).

    Totals and the snapshot array come from the same aggregation, so rows are
    shuffled once; the totals stay consistent with ``size(snaps)``.
    """
    snaps = F.sort_array(F.collect_list(frame_snap_struct(snap_fields))).alias("snaps")
    frames = snapshots.groupBy("minute_utc").agg(*summary_aggregates(), snaps)
    return _label_minutes(frames, zone).select(*SUMMARY_COLUMNS, "snaps")


def export_frames(snapshots: DataFrame, zone: str = T.DEFAULT_OFFSET, per: tuple[str, ...] = ()) -> DataFrame:
    """Frames under the export names, with compact snapshot keys; one for each minute and value of ``per``.

    Snapshots are ordered by (station_id, observed_at, doc_id); the sort keys
    that are not exported are dropped after sorting.
    """
    sort_fields = ["station_id", "observed_at", "doc_id"]
    carried = F.struct(*[F.col(c).alias(COMPACT_KEYS[c]) for c in COMPACT_KEYS])
    keyed = F.struct(*[F.col(c) for c in sort_fields], carried.alias("snap"))
    sorted_snaps = F.sort_array(F.collect_list(keyed))
    frames = snapshots.groupBy(*per, "minute_utc").agg(
        *summary_aggregates(), F.transform(sorted_snaps, lambda s: s["snap"]).alias("snaps"),
    )
    labelled = _label_minutes(frames, zone)
    return labelled.select(
        *per, "day", "minute_utc", "ts", *[F.col(k).alias(v) for k, v in EXPORT_TOTALS.items()], "snaps",
    )


def summary_panel(summary: DataFrame) -> DataFrame:
    """Closed station count and the panel's text line for each minute."""
    return summary.select(
        *SUMMARY_COLUMNS,
        (F.col("total_kiosks") - F.col("kiosks_active")).alias("kiosks_closed"),
        classify.summary_text(F.col("kiosks_active"), F.col("bikes_available"),
                              F.col("docks_available"), F.col("total_docks")).alias("summary_text"),
    )


def hourly_profile(summary: DataFrame) -> DataFrame:
    """Per wall-clock hour: frame count and mean/least/greatest availability."""
    return (
        summary.groupBy(F.to_date("ts").alias("local_date"), F.hour("ts").alias("local_hour"))
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.avg(F.col("bikes_available").cast("double")).alias("avg_bikes"),
            F.min("bikes_available").alias("min_bikes"),
            F.max("bikes_available").alias("max_bikes"),
            F.avg(F.col("docks_available").cast("double")).alias("avg_docks"),
            F.avg(F.col("kiosks_active").cast("double")).alias("avg_active"),
        )
    )


def daily_digest(summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per UTC day: frames, low/peak/mean bikes, mean open stations, peak minute, stations seen.

    Both inputs reduce to one row per day before they are joined.
    """
    per_day = summary.groupBy("day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
        F.avg(F.col("bikes_available").cast("double")).alias("avg_bikes"),
        F.avg(F.col("kiosks_active").cast("double")).alias("avg_active"),
        F.min_by("minute_utc", F.struct(-F.col("bikes_available"), F.col("minute_utc"))).alias("peak_minute_utc"),
    )
    stations = snapshots.groupBy("day").agg(F.count_distinct("station_id").alias("stations"))
    return per_day.join(stations, "day", "left").select(
        "day", "frames", "min_bikes", "max_bikes", "avg_bikes", "avg_active", "peak_minute_utc",
        F.coalesce(F.col("stations"), F.lit(0)).cast("bigint").alias("stations"),
    )


def class_counts(classified: DataFrame, column: str, classes: list[str]) -> DataFrame:
    """Per minute, the number of rows in each class of ``column``."""
    return classified.groupBy("minute_utc").agg(
        *[F.count_if(F.col(column) == c).cast("bigint").alias(c) for c in classes]
    )


def pct_full_band(pct: Column) -> Column:
    """Percent-full band: 'null', '0', '1-9', '10-19', ..., '90-99', '100', 'over'."""
    low = (F.floor(pct / 10) * 10).cast("int")
    decile = F.concat(F.when(low == 0, F.lit(1)).otherwise(low).cast("string"), F.lit("-"),
                      (low + 9).cast("string"))
    return (
        F.when(pct.isNull(), F.lit("null"))
        .when(pct == 0, F.lit("0"))
        .when(pct == 100, F.lit("100"))
        .when(pct > 100, F.lit("over"))
        .otherwise(decile)
    )


def pct_full_histogram(snapshots: DataFrame) -> DataFrame:
    """Per UTC day and percent-full band, the number of snapshots."""
    return snapshots.groupBy("day", pct_full_band(F.col("pct_full")).alias("band")).agg(
        F.count(F.lit(1)).alias("n"))


def approx_distinct_stations(snapshots: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day, a mergeable HLL sketch estimate of distinct stations, and exact doc count.

    The sketch (about 1% relative error at ``lg_config_k`` 14) is combined
    map-side, so the shuffle carries one small sketch per day and task.
    """
    return snapshots.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k)).alias("stations_est"),
        F.count(F.lit(1)).alias("docs"),
    )


def approx_fill_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station and day: exact count, approximate median and 90th percentile of percent full."""
    q = F.percentile_approx("pct_full", [0.5, 0.9], accuracy)
    return (
        snapshots.where(F.col("pct_full").isNotNull())
        .groupBy("day", "station_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("day", "station_id", "n", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"))
    )


def summary_diff(store: DataFrame, dump: DataFrame) -> DataFrame:
    """Minutes where two per-minute summaries disagree or one side lacks the minute.

    Only minutes within the dump's least and greatest minute are compared.
    """
    measures = ["kiosks_active", "total_kiosks", "bikes_available", "docks_available", "total_docks"]
    s = store.select("minute_utc", *[F.col(m).alias(f"s_{m}") for m in measures])
    d = dump.select("minute_utc", *[F.col(m).alias(f"d_{m}") for m in measures])
    bounds = dump.agg(F.struct(F.min("minute_utc").alias("lo"), F.max("minute_utc").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    joined = s.where(F.col("minute_utc").between(lo, hi)).join(d, "minute_utc", "full_outer")
    differs = None
    for m in measures:
        cond = ~F.col(f"s_{m}").eqNullSafe(F.col(f"d_{m}"))
        differs = cond if differs is None else differs | cond
    return joined.where(differs & F.col("minute_utc").between(lo, hi)).select(
        "minute_utc",
        F.col("s_kiosks_active").alias("store_active"), F.col("d_kiosks_active").alias("dump_active"),
        F.col("s_total_kiosks").alias("store_kiosks"), F.col("d_total_kiosks").alias("dump_kiosks"),
        F.col("s_bikes_available").alias("store_bikes"), F.col("d_bikes_available").alias("dump_bikes"),
    )
