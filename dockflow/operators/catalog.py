"""Station dimension, directory and document-level audits.

Everything here reduces with hash aggregations that combine map-side, so a
station or name that dominates the documents costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.sources.feed import NAME_PLACEHOLDER, index_name

DETAIL_COLUMNS = ["station_id", "name", "lat", "lng", "first_observed_at", "last_observed_at"]

DIRECTORY_COLUMNS = ["kiosk_id", "listed_at", "name", "address_street", "latitude", "longitude", "total_docks",
                     "is_virtual"]


def station_details(snapshots: DataFrame) -> DataFrame:
    """One row per station from its latest snapshot by (observed_at, doc_id), with that snapshot's capacity."""
    latest = F.max_by(F.struct("name", "lat", "lng", "observed_at", "total_docks"),
                      F.struct("observed_at", "doc_id")).alias("l")
    return snapshots.groupBy("station_id").agg(latest).select(
        "station_id", F.col("l.name").alias("name"), F.col("l.lat").alias("lat"), F.col("l.lng").alias("lng"),
        F.col("l.observed_at").alias("last_observed_at"), F.col("l.total_docks").alias("total_docks"),
    )


def details_batch(snapshots: DataFrame) -> DataFrame:
    """A batch of snapshots reduced to dimension rows, with the winning doc id kept for merging."""
    latest = F.max_by(F.struct("name", "lat", "lng", "observed_at", "doc_id"),
                      F.struct("observed_at", "doc_id")).alias("l")
    return snapshots.groupBy("station_id").agg(latest, F.min("observed_at").alias("first_observed_at")).select(
        "station_id", F.col("l.name").alias("name"), F.col("l.lat").alias("lat"), F.col("l.lng").alias("lng"),
        "first_observed_at", F.col("l.observed_at").alias("last_observed_at"), F.col("l.doc_id").alias("last_doc_id"),
    )


def merge_details(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge dimension rows: newest (observed_at, doc_id) wins, earliest first sighting kept.

    Idempotent (merging a batch twice changes nothing) and independent of
    batch order, since both reductions are max/min over the union.
    """
    both = current.unionByName(batch)
    latest = F.max_by(F.struct("name", "lat", "lng", "last_observed_at", "last_doc_id"),
                      F.struct("last_observed_at", "last_doc_id")).alias("l")
    return both.groupBy("station_id").agg(latest, F.min("first_observed_at").alias("first_observed_at")).select(
        "station_id", F.col("l.name").alias("name"), F.col("l.lat").alias("lat"), F.col("l.lng").alias("lng"),
        "first_observed_at", F.col("l.last_observed_at").alias("last_observed_at"),
        F.col("l.last_doc_id").alias("last_doc_id"),
    )


DETAILS_TABLE_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("first_observed_at", T.TimestampType()), T.StructField("last_observed_at", T.TimestampType()),
    T.StructField("last_doc_id", T.StringType()),
])


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_details_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a persistent station dimension (empty if it does not exist yet)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], DETAILS_TABLE_SCHEMA)
    return spark.read.schema(DETAILS_TABLE_SCHEMA).parquet(f"{table}/version={versions[-1]}")


def upsert_details(spark: SparkSession, table: str, batch_snapshots: DataFrame) -> int:
    """Merge a batch of snapshots into the dimension at ``table``; returns the new version number.

    Each merge writes a complete new version folder (the dimension holds one
    row per station, so rewriting it is cheap); readers take the newest
    committed version, so a failed merge leaves the previous one intact.
    """
    versions = _versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 1
    merged = merge_details(read_details_table(spark, table), details_batch(batch_snapshots))
    merged.write.mode("error").parquet(f"{table}/version={nxt}")
    return nxt


def directory_latest(directory: DataFrame) -> DataFrame:
    """Each kiosk's newest listing; exact duplicates count once, ties go to the smallest name (nulls last)."""
    rest = [c for c in directory.columns if c not in ("kiosk_id", "listed_at", "name")]
    rank = F.struct((-F.unix_micros("listed_at")).alias("t"), F.col("name").isNull().alias("nn"), F.col("name"),
                    *[F.col(c) for c in rest])
    best = F.min_by(F.struct(*DIRECTORY_COLUMNS), rank).alias("b")
    return directory.groupBy("kiosk_id").agg(best).select("b.*")


def directory_vs_observed(listed: DataFrame, observed: DataFrame) -> DataFrame:
    """Stations listed but silent, reporting but unlisted, or with a different latest capacity."""
    lst = listed.select(F.col("kiosk_id").alias("station_id"), F.col("total_docks").alias("listed_docks"),
                        F.lit(True).alias("listed"))
    obs = observed.select("station_id", F.col("total_docks").alias("observed_docks"), F.lit(True).alias("seen"))
    j = lst.join(obs, "station_id", "full_outer")
    issue = (
        F.when(F.col("seen").isNull(), F.lit("never_reported"))
        .when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(~F.col("listed_docks").eqNullSafe(F.col("observed_docks")), F.lit("capacity_differs"))
    )
    return j.select("station_id", issue.alias("issue"), "listed_docks", "observed_docks") \
        .where(F.col("issue").isNotNull())


def store_day_audit(docs: DataFrame) -> DataFrame:
    """Per daily index: documents, stations, time range, misfiled documents, placeholder names, missing properties."""
    return docs.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_distinct(F.col("properties.kioskId")).alias("stations"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_if(~F.col("index_name").eqNullSafe(index_name(F.col("event_time")))).cast("bigint").alias("misfiled"),
        F.count_if(F.col("name") == F.lit(NAME_PLACEHOLDER)).cast("bigint").alias("placeholder_names"),
        F.count_if(F.col("properties").isNull()).cast("bigint").alias("no_properties"),
    )


def repeated_documents(docs: DataFrame) -> DataFrame:
    """(kiosk, instant) pairs stored more than once, with their document ids sorted."""
    return (
        docs.where(F.col("properties").isNotNull() & F.col("properties.kioskId").isNotNull())
        .groupBy(F.col("properties.kioskId").alias("kiosk_id"), "event_time")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
        .where(F.col("n") > 1)
    )


def keyword_counts(docs: DataFrame, field: str) -> DataFrame:
    """Documents per exact whole value of ``field`` (a keyword facet)."""
    return docs.groupBy(field).agg(F.count(F.lit(1)).alias("n"))


def lookup_exact(docs: DataFrame, field: str, value: str) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly (no trimming or case folding).

    The literal equality reaches the Parquet scan as a pushed filter.
    """
    return docs.where(F.col(field) == F.lit(value)).select(
        "doc_id", "event_time", field, F.col("properties.kioskId").alias("kiosk_id"))
