"""Writers for frame exports and text group files, and readers that load them back.

No writer collects to the driver.  Ordered outputs are range-partitioned
on their time key, so each task writes one contiguous, sorted slice; the
part files of a folder, taken in name order, are the whole ordered output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.sources.dumps import drop_framing, file_day, strip_leading_comma

# Default text format of times in daily frame files: the original
# serializer's default date style, e.g. "Oct 24, 2026 8:05:00 PM".
LEGACY_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
ISO_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DAY_FOLDER_FORMAT = "yyyy.MM.dd"

SNAP_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("id", T.LongType()),
    T.StructField("bi", T.LongType()), T.StructField("dock", T.LongType()), T.StructField("td", T.LongType()),
    T.StructField("s", T.StringType()), T.StructField("pc", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
])
FRAME_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kiosksActive", T.LongType()), T.StructField("totalKiosks", T.LongType()),
    T.StructField("bikesAva", T.LongType()), T.StructField("docksAva", T.LongType()),
    T.StructField("totalDocks", T.LongType()),
    T.StructField("snaps", T.ArrayType(SNAP_SCHEMA)),
])
FRAME_COLUMNS = [f.name for f in FRAME_SCHEMA.fields]


def _sorted_slices(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition on ``keys`` and sort each slice.

    The number of slices follows ``spark.sql.shuffle.partitions``; adaptive
    execution may merge neighbouring slices, which keeps the order.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _write_arrays(frames: DataFrame, out: str, folders: list[str], time_format: str) -> None:
    """Write the frames of each value of ``folders`` as one JSON array in a folder of its own.

    The array is written one frame per line, like the dumps it came from:
    the first frame opens it with ``[``, later frames lead with a comma and
    the last one closes it.
    """
    body = F.to_json(F.struct(*FRAME_COLUMNS), {"timestampNTZFormat": time_format})
    edges = frames.groupBy(*folders).agg(F.min("minute_utc").alias("lo"), F.max("minute_utc").alias("hi"))
    # One row for each day or input file, which the session lists anyway, so broadcast.
    lines = frames.join(F.broadcast(edges), folders).select(
        *folders,
        "minute_utc",
        F.concat(
            F.when(F.col("minute_utc") == F.col("lo"), F.lit("[\n")).otherwise(F.lit(",")),
            body,
            F.when(F.col("minute_utc") == F.col("hi"), F.lit("\n]")).otherwise(F.lit("")),
        ).alias("value"),
    )
    _sorted_slices(lines, [*folders, "minute_utc"]).drop("minute_utc").write.mode("error").partitionBy(*folders).text(out)


def write_daily_arrays(frames: DataFrame, out: str, time_format: str = LEGACY_TIME_FORMAT) -> None:
    """Write each UTC day's frames as one JSON array, in ascending time, in a folder named ``day=yyyy.MM.dd``.

    Expects ``day``, ``minute_utc`` and the export frame columns.
    """
    _write_arrays(frames.withColumn("day", F.date_format("day", DAY_FOLDER_FORMAT)), out, ["day"], time_format)


def write_file_arrays(frames: DataFrame, out: str, time_format: str = LEGACY_TIME_FORMAT) -> None:
    """Write the frames of each dump file (``path``) as one JSON array, in ascending time.

    The folders are ``day=yyyy.MM.dd``, the day that the file is named for,
    and in it ``path=<the file>``.
    """
    _write_arrays(frames.withColumn("day", F.date_format(file_day(F.col("path")), DAY_FOLDER_FORMAT)), out, ["day", "path"], time_format)


def read_daily_arrays(spark: SparkSession, out: str, time_format: str = LEGACY_TIME_FORMAT) -> DataFrame:
    """Load frame files written by :func:`write_daily_arrays` back into rows (day, frame columns)."""
    return _read_arrays(spark, out, time_format).select("day", "f.*")


def read_file_arrays(spark: SparkSession, out: str, time_format: str = LEGACY_TIME_FORMAT) -> DataFrame:
    """Load frame files written by :func:`write_file_arrays` back into rows (path, file_day, frame columns)."""
    return _read_arrays(spark, out, time_format).select("path", F.col("day").alias("file_day"), "f.*")


def _read_arrays(spark: SparkSession, out: str, time_format: str) -> DataFrame:
    lines = drop_framing(spark.read.text(out))
    parsed = F.from_json(strip_leading_comma(F.col("value")), FRAME_SCHEMA, {"timestampNTZFormat": time_format})
    return lines.select("*", parsed.alias("f")).withColumn("day", F.to_date(F.col("day").cast("string"), DAY_FOLDER_FORMAT))


def write_frame_lines(frames: DataFrame, out: str) -> None:
    """Write frames as JSON lines, one frame per line, in one folder per UTC day (``day=yyyy-MM-dd``)."""
    (_sorted_slices(frames.select("day", *FRAME_COLUMNS), ["day", "ts"])
     .write.mode("error").option("timestampNTZFormat", ISO_NTZ_FORMAT).partitionBy("day").json(out))


def read_frame_lines(spark: SparkSession, out: str) -> DataFrame:
    """Load frames written by :func:`write_frame_lines`."""
    schema = T.StructType(FRAME_SCHEMA.fields + [T.StructField("day", T.DateType())])
    df = spark.read.schema(schema).option("timestampNTZFormat", ISO_NTZ_FORMAT).json(out)
    return df.select("day", *FRAME_COLUMNS)


def write_group_lines(groups: DataFrame, out: str) -> None:
    """Write minute groups as text, one line per minute in ascending time: the time, a tab, the JSON."""
    lines = groups.select("ts", F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("\t"),
                                         F.col("snaps_json")).alias("value"))
    _sorted_slices(lines, ["ts"]).drop("ts").write.mode("error").text(out)


def read_group_lines(spark: SparkSession, out: str) -> DataFrame:
    """Load a text group file back into (ts, n_snaps, snaps_json)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(out).select(
        F.to_timestamp_ntz(parts[0], F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.json_array_length(parts[1]).cast("bigint").alias("n_snaps"),
        parts[1].alias("snaps_json"),
    )


# Characters the original serializer escapes in strings, with their escapes.
HTML_ESCAPES = [("<", "\\\\u003c"), (">", "\\\\u003e"), ("&", "\\\\u0026"), ("=", "\\\\u003d"), ("'", "\\\\u0027"),
                ("\u2028", "\\\\u2028"), ("\u2029", "\\\\u2029")]


def html_escaped(json_text):
    """Escape ``< > & = '`` and the Unicode line and paragraph separators as ``\\u003c`` style sequences, as the original serializer does."""
    for ch, esc in HTML_ESCAPES:
        json_text = F.regexp_replace(json_text, ch, esc)
    return json_text


def write_legacy_daily_files(frames: DataFrame, out: str, time_format: str = LEGACY_TIME_FORMAT) -> None:
    """Write each UTC day's frames byte for byte as the original single-line JSON array.

    The original wrote ``[frame,frame,...]`` on one line with no trailing
    newline.  The text writer always ends a row with its line separator, so
    the separator is chosen to be ``]`` and each frame is cut just before
    the closing bracket of its ``snaps`` array (``snaps`` is the frame's last
    field, so every frame ends with ``]}``).  Rows are ``[`` + frame head,
    then ``},`` + frame head, and a final ``}`` row per day; with ``]``
    appended after each, the day folder's part files, in name order,
    concatenate to exactly ``[f1,f2,...,fn]``.  No task holds a whole day.
    """
    body = html_escaped(F.to_json(F.struct(*FRAME_COLUMNS), {"timestampNTZFormat": time_format}))
    head = F.expr("substring(j, 1, length(j) - 2)")
    edges = frames.groupBy("day").agg(F.min("minute_utc").alias("lo"), F.max("minute_utc").alias("hi"))
    # One row per UTC day: bounded by the days in the export, so broadcast.
    framed = frames.join(F.broadcast(edges), "day").select(
        "day", "minute_utc", F.lit(0).alias("kind"), body.alias("j"), "lo")
    rows = framed.select(
        F.date_format("day", DAY_FOLDER_FORMAT).alias("folder_day"), "minute_utc", "kind",
        F.concat(F.when(F.col("minute_utc") == F.col("lo"), F.lit("[")).otherwise(F.lit("},")), head).alias("value"),
    )
    closing = edges.select(F.date_format("day", DAY_FOLDER_FORMAT).alias("folder_day"),
                           F.col("hi").alias("minute_utc"), F.lit(1).alias("kind"), F.lit("}").alias("value"))
    (_sorted_slices(rows.unionByName(closing), ["folder_day", "minute_utc", "kind"])
     .drop("minute_utc", "kind").withColumnRenamed("folder_day", "day")
     .write.mode("error").option("lineSep", "]").partitionBy("day").text(out))


def legacy_file_digests(spark: SparkSession, out: str) -> DataFrame:
    """Per written part file of a legacy export: its day, name, byte length and SHA-256."""
    files = spark.read.option("wholetext", "true").text(out)
    return files.select(
        F.to_date(F.col("day").cast("string"), DAY_FOLDER_FORMAT).alias("day"),
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("part_file"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        F.sha2(F.col("value"), 256).alias("sha256"),
    )
