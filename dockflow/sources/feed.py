"""Landed feed responses: one GeoJSON FeatureCollection per file, split into station events.

Splitting, enrichment and typing are narrow projections shared by the batch
jobs and the ingest stream:

* one event per element of ``features`` (none for an empty or null array),
  keyed by the file path and the feature's 0-based position;
* each event is stamped once per poll, from ``polled_at`` when the poller
  wrote it, else the file's modification time, so a rerun stamps the same;
* ``name`` and ``address_street`` are promoted to the top level, with the
  indexer's literal placeholder when the property is missing;
* ``geoip.location`` holds the point as ``lng,lat`` text, and the event is
  tagged with a document type, a format version and a daily index name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dockflow.functions import geo
from dockflow.functions import time as T
from dockflow.operators.snapshots import reject_reason, snapshot_columns

DOC_TYPE = "station_doc"
DOC_VERSION = "1"
INDEX_PREFIX = "stations-"
# What the indexer writes when a promoted property is missing.
NAME_PLACEHOLDER = "%{[properties][name]}"
STREET_PLACEHOLDER = "%{[properties][addressStreet]}"

EVENT_COLUMNS = [
    "source_path", "feature_pos", "doc_id", "index_name", "day", "event_time", "version", "doc_type",
    "name", "address_street", "geoip", "geometry", "properties",
]


def poll_time(polls: DataFrame) -> Column:
    """The poll's stamp: the poller's request time, else the landed file's modification time."""
    return F.coalesce(F.col("polled_at"), F.col("modified_at"))


def index_name(instant: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Daily index name: prefix plus the UTC date as ``yyyy.MM.dd``."""
    return F.concat(F.lit(prefix), F.date_format(instant, "yyyy.MM.dd"))


def split_features(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One event per feature of each landed file, enriched as the indexer stores it; ``keep`` names the file's columns to add."""
    exploded = polls.select(
        F.col("path").alias("source_path"), poll_time(polls).alias("event_time"),
        F.posexplode("features").alias("feature_pos", "f"), *keep,
    )
    props = F.col("f.properties")
    coords = F.col("f.geometry.coordinates")
    return exploded.select(
        "source_path",
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.substring(F.sha2(F.concat_ws("#", F.col("source_path"), F.col("feature_pos").cast("string")), 256), 1, 20)
        .alias("doc_id"),
        index_name(F.col("event_time")).alias("index_name"),
        T.utc_day(F.col("event_time")).alias("day"),
        "event_time",
        F.lit(DOC_VERSION).alias("version"),
        F.lit(DOC_TYPE).alias("doc_type"),
        F.coalesce(props["name"], F.lit(NAME_PLACEHOLDER)).alias("name"),
        F.coalesce(props["addressStreet"], F.lit(STREET_PLACEHOLDER)).alias("address_street"),
        F.struct(geo.geo_location_text(coords).alias("location")).alias("geoip"),
        F.col("f.geometry").alias("geometry"),
        props.alias("properties"),
        *keep,
    )


def feed_snapshots(events: DataFrame, zone: str = T.DEFAULT_OFFSET, keep: tuple[str, ...] = ("source_path", "feature_pos")) -> DataFrame:
    """Usable events typed as snapshots, with the columns to ``keep`` before them (file and position); the events of :func:`feed_rejects` are absent."""
    coordinates = F.col("geometry.coordinates")
    reason = reject_reason(F.col("properties"), F.col("event_time"), coordinates, F.col("geometry"))
    columns = snapshot_columns(F.col("event_time"), F.col("doc_id"), F.col("properties"), coordinates, zone)
    return events.where(reason.isNull()).select(*keep, *columns)


def feed_rejects(events: DataFrame) -> DataFrame:
    """Events that cannot become snapshots, with the first reason (null counts are not rejected)."""
    reason = reject_reason(F.col("properties"), F.col("event_time"), F.col("geometry.coordinates"),
                           F.col("geometry"))
    return events.select("source_path", "feature_pos", reason.alias("reason")).where(F.col("reason").isNotNull())


FEED_FILE_SCHEMA = (
    "type string, polled_at timestamp, features array<struct<type: string, "
    "geometry: struct<coordinates: array<double>, type: string>, properties: struct<"
    "addressCity: string, addressState: string, addressStreet: string, addressZipCode: string, "
    "bikesAvailable: bigint, closeTime: string, docksAvailable: bigint, eventEnd: string, eventStart: string, "
    "isEventBased: boolean, isVirtual: boolean, kioskId: bigint, kioskPublicStatus: string, name: string, "
    "openTime: string, publicText: string, timeZone: string, totalDocks: bigint, trikesAvailable: bigint>>>"
)


def _landed_polls(files: DataFrame) -> DataFrame:
    """Parsed feed files as feed polls, stamped in whole milliseconds; the file's own time stands in for a missing stamp."""
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.date_trunc("millisecond", "polled_at").alias("polled_at"), "type", "features",
    )


def _json_files(reader: DataFrameReader | DataStreamReader, schema: str = FEED_FILE_SCHEMA) -> DataFrameReader | DataStreamReader:
    """Each file, also in subfolders, is one JSON value of any number of lines."""
    return reader.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed GeoJSON responses (one FeatureCollection per file) as feed polls.

    The explicit schema avoids an inference pass; the file path and its
    modification time come from the file metadata.
    """
    return _landed_polls(_json_files(spark.read).json(path))


def stream_feed_files(spark: SparkSession, folder: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Landed GeoJSON responses in a folder as a stream of feed polls; files may land in any order.

    Responses are small files, so a micro-batch is bounded by their bytes: a long backlog takes few batches.
    """
    return _landed_polls(_json_files(spark.readStream).option("maxBytesPerTrigger", str(max_bytes_per_trigger)).json(folder))


def unreadable_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files that are no proper JSON object: ``path``, the ``type`` if it could be read, and the text as ``value``."""
    files = _json_files(spark.read, FEED_FILE_SCHEMA + ", value string").option("columnNameOfCorruptRecord", "value").json(path)
    return files.select(F.col("_metadata.file_path").alias("path"), "type", "value").where("value IS NOT NULL")
