"""Jobs for the station dimension, the published directory, document audits and keyword lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators import catalog
from dockflow.operators.combined import combined_history
from dockflow.plans.common import docs, snapshots, snapshots_of_days
from dockflow.session import ensure_utc, new_work_dir
from dockflow.sources import dumps, feed, tables
from dockflow.sources.published import publish, read_published


def station_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per station: name and coordinates of its latest observation."""
    return catalog.station_details(snapshots(spark, root)).select(
        "station_id", "name", "lat", "lng", "last_observed_at")


def station_details_upsert(spark: SparkSession, root: str, table: str | None = None, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Merge the snapshots of the pending days in [start, end] into a persistent station dimension.

    However many days are pending, they take one aggregation and one merge.
    Days may come in any order and again.  Returns the table's new version.
    """
    table = table or new_work_dir(spark, "station-details")
    catalog.upsert_details(spark, table, snapshots_of_days(spark, root, start, end))
    return catalog.read_details_table(spark, table).select(*catalog.DETAIL_COLUMNS)


def station_history_publish(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Publish one history of all stations from store, dumps and landed feeds; returns the published table.

    Readers of ``table`` see the last complete version, also while the next one is written.
    """
    table = table or new_work_dir(spark, "station-history")
    dump = dumps.dump_snapshots(tables.dump_lines(spark, root))
    live = feed.feed_snapshots(feed.split_features(tables.feed_polls(spark, root)))
    history = combined_history(snapshots(spark, root), dump, live)
    publish(history, table)
    return read_published(spark, table).select(history.columns)


def directory_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each kiosk's newest listing in the published directory."""
    ensure_utc(spark)
    return catalog.directory_latest(tables.station_directory(spark, root))


def directory_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Directory against reporting stations: silent, unlisted and capacity disagreements."""
    listed = catalog.directory_latest(tables.station_directory(spark, root))
    return catalog.directory_vs_observed(listed, catalog.station_details(snapshots(spark, root)))


def store_day_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per daily index: counts, time range and consistency defects."""
    return catalog.store_day_audit(docs(spark, root))


def repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Station readings stored more than once (same kiosk and instant)."""
    return catalog.repeated_documents(docs(spark, root))


def name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per exact station name."""
    return catalog.keyword_counts(docs(spark, root), "name")


def street_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per exact street address."""
    return catalog.keyword_counts(docs(spark, root), "address_street")


def _most_common(df: DataFrame, field: str) -> str:
    row = (catalog.keyword_counts(df, field).orderBy(F.col("n").desc(), F.col(field).asc())
           .select(field).first())
    return "" if row is None else row[0]


def station_lookup_by_name(spark: SparkSession, root: str, value: str | None = None) -> DataFrame:
    """Documents whose name equals ``value`` exactly (default: the most common name)."""
    d = docs(spark, root)
    return catalog.lookup_exact(d, "name", _most_common(d, "name") if value is None else value)


def station_lookup_by_street(spark: SparkSession, root: str, value: str | None = None) -> DataFrame:
    """Documents whose street address equals ``value`` exactly (default: the most common one)."""
    d = docs(spark, root)
    return catalog.lookup_exact(d, "address_street", _most_common(d, "address_street") if value is None else value)


def station_hours_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Stations' event start and end texts (month/day/year) parsed to timestamps; invalid text is null."""
    d = docs(spark, root).where(F.col("properties").isNotNull())
    triples = d.select(F.col("properties.kioskId").alias("station_id"),
                       F.col("properties.eventStart").alias("event_start_text"),
                       F.col("properties.eventEnd").alias("event_end_text")).distinct()
    return triples.select("station_id", "event_start_text", "event_end_text",
                          T.parse_us_datetime(F.col("event_start_text")).alias("event_start"),
                          T.parse_us_datetime(F.col("event_end_text")).alias("event_end"))
