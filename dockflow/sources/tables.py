"""Readers for the input tables, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_DOCS = "station_docs"
DUMP_LINES = "dump_lines"
FEED_POLLS = "feed_polls"
STATION_DIRECTORY = "station_directory"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; filters and column selections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def station_docs(spark: SparkSession, root: str) -> DataFrame:
    """Indexed station documents: one row per feature per poll, as stored."""
    return read_table(spark, root, STATION_DOCS)


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw index dump files, one row per text line (path, line_no, value)."""
    return read_table(spark, root, DUMP_LINES)


def feed_polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed responses, one row per file."""
    return read_table(spark, root, FEED_POLLS)


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Published station listings."""
    return read_table(spark, root, STATION_DIRECTORY)
