"""Jobs over the raw index dumps: typed hits, rejects, day selection, exports and checks against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators import summaries
from dockflow.operators.drift import schema_drift
from dockflow.plans.common import docs, snapshots
from dockflow.session import ensure_utc, new_work_dir, saved
from dockflow.sources import dumps, sinks, tables


def _lines(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    ensure_utc(spark)
    lines = tables.dump_lines(spark, root)
    if start is not None or end is not None:
        lines = dumps.select_days(lines, start, end)
    return lines


def dump_snapshots(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every usable dump hit typed as a snapshot, keyed by file and line."""
    return dumps.dump_snapshots(_lines(spark, root), strict=strict)


def dump_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine dump lines that are not usable hits, with the first reason each fails; returns the table at ``out``."""
    return saved(dumps.dump_rejects(_lines(spark, root)), "dump-rejects", out)


def dump_day_scan(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of the dump files named for days in [start, end] (all files when both are None)."""
    return dumps.select_days(_lines(spark, root), start, end).select("path", "line_no", "value")


def instant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Dump snapshots grouped by their exact observation instant."""
    snaps = dump_snapshots(spark, root)
    return snaps.groupBy("observed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list("station_id")).alias("station_ids"),
    )


def minute_groups(dump_snaps: DataFrame) -> DataFrame:
    """Per UTC minute (no shift): snapshot count and the snapshots as a JSON array with short keys."""
    payload = F.struct(
        F.col("minute_utc").cast("timestamp_ntz").alias("ts"), F.col("station_id").alias("id"),
        F.col("bikes"), F.col("docks"), F.col("total_docks").alias("totalDocks"), F.col("status"),
        F.col("pct_full").alias("percentAva"),
    )
    keyed = F.struct("station_id", "observed_at", "doc_id", payload.alias("p"))
    grouped = dump_snaps.groupBy("minute_utc").agg(
        F.count(F.lit(1)).alias("n_snaps"), F.sort_array(F.collect_list(keyed)).alias("snaps"))
    return grouped.select(
        F.col("minute_utc").cast("timestamp_ntz").alias("ts"), "n_snaps",
        F.to_json(F.transform("snaps", lambda s: s["p"]), {"ignoreNullFields": "false"}).alias("snaps_json"),
    )


def dump_groups_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Group dump snapshots by UTC minute and save one text line per minute; returns the file read back."""
    out = out or new_work_dir(spark, "dump-groups")
    sinks.write_group_lines(minute_groups(dump_snapshots(spark, root)), out)
    return sinks.read_group_lines(spark, out)


def dump_frames(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Export frames (totals plus compact snapshots) from the dump files of the chosen days."""
    snaps = dumps.dump_snapshots(_lines(spark, root, start, end))
    return summaries.export_frames(snaps)


def daily_frames_export(spark: SparkSession, root: str, out: str | None = None, start: str | None = None,
                        end: str | None = None, time_format: str = sinks.LEGACY_TIME_FORMAT) -> DataFrame:
    """The batch job: dump lines -> frames -> one time-ordered JSON array per UTC day.

    The lines are parsed once into a typed table (``<out>/parsed``), from
    which the rejects (``<out>/rejects``) and the frames
    (``<out>/frames/day=yyyy.MM.dd``) are both derived, so the JSON is not
    parsed again for each output.  Returns the frames as read back from the
    written files.
    """
    out = out or new_work_dir(spark, "daily-frames")
    dumps.typed_lines(_lines(spark, root, start, end)).write.mode("error").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    dumps.rejects_of(parsed).write.mode("error").parquet(f"{out}/rejects")
    sinks.write_daily_arrays(summaries.export_frames(dumps.snapshots_of(parsed)), f"{out}/frames", time_format)
    return sinks.read_daily_arrays(spark, f"{out}/frames", time_format)


def day_file_frames(spark: SparkSession, folder: str, days: list[str] | None = None, out: str | None = None,
                    time_format: str = sinks.LEGACY_TIME_FORMAT) -> DataFrame:
    """The batch job on raw dump files: each file in ``folder`` that is named for one of ``days`` gives its own frames.

    Files of other days are not opened (``days`` are ``yyyy.MM.dd``; None
    takes all).  Under ``out`` stand the parsed lines (``parsed``), refused
    lines with their reasons (``rejects``) and one JSON array for each file
    (``frames/day=yyyy.MM.dd/path=<file>``).  A late hit stays with its
    file, and files never share a frame.  Returns the frames as read back.
    """
    ensure_utc(spark)
    out = out or new_work_dir(spark, "file-frames")
    lines = dumps.read_dump_files(spark, folder, ["*"] if days is None else days)
    parsed = saved(dumps.typed_lines(lines), "parsed", f"{out}/parsed")
    saved(dumps.rejects_of(parsed), "rejects", f"{out}/rejects")
    sinks.write_file_arrays(summaries.export_frames(dumps.snapshots_of(parsed), per=("path",)), f"{out}/frames", time_format)
    return sinks.read_file_arrays(spark, f"{out}/frames", time_format)


def dump_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each day's dump that are new, missing or of another type than on the day before."""
    hits = dumps.parse_hits(dumps.drop_framing(_lines(spark, root)))
    usable = ~F.col("reason").eqNullSafe("malformed")
    return schema_drift(hits.select(dumps.file_day(F.col("path")).alias("file_day"), F.when(usable, dumps.strip_leading_comma(F.col("value"))).alias("body")))


def dump_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Documents in the store but not the dumps (within the dump's time span), and dump hits not stored."""
    # Used by the span subquery and both anti-joins: written so the dump is parsed once.
    dump_ids = saved(dump_snapshots(spark, root).groupBy("doc_id").agg(F.min("observed_at").alias("event_time")), "dump-ids")
    stored = docs(spark, root).select("doc_id", "event_time")
    span = dump_ids.agg(F.struct(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))).scalar()
    lo, hi = span["lo"], span["hi"]
    store_only = (stored.where(F.col("event_time").between(lo, hi))
                  .join(dump_ids.select("doc_id"), "doc_id", "left_anti")
                  .select("doc_id", F.lit("store_only").alias("side"), "event_time"))
    dump_only = (dump_ids.join(stored.select("doc_id"), "doc_id", "left_anti")
                 .select("doc_id", F.lit("dump_only").alias("side"), "event_time"))
    return store_only.unionByName(dump_only)


def dump_store_summary_diff(spark: SparkSession, root: str) -> DataFrame:
    """Minutes where the store's and the dump's system totals differ, within the dump's span."""
    store_summary = summaries.system_summary(snapshots(spark, root))
    # One row per minute, used by the span subquery and the join: written so the dump is parsed once.
    dump_summary = saved(summaries.system_summary(dumps.dump_snapshots(_lines(spark, root))), "dump-summary")
    return summaries.summary_diff(store_summary, dump_summary)


def dump_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute system totals computed from the dump instead of the store."""
    return summaries.system_summary(dump_snapshots(spark, root), T.DEFAULT_OFFSET)


def legacy_frames_json_bytes(spark: SparkSession, root: str, out: str | None = None,
                             time_format: str = sinks.LEGACY_TIME_FORMAT) -> DataFrame:
    """Write each day's frames byte for byte as the original serializer's one-line JSON array.

    Returns one row per written part file (day, name, byte length, SHA-256);
    a day's files in name order concatenate to its array.
    """
    out = out or new_work_dir(spark, "legacy-frames")
    sinks.write_legacy_daily_files(dump_frames(spark, root), out, time_format)
    return sinks.legacy_file_digests(spark, out)
