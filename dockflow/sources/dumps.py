"""Index dump files: line cleanup, hit parsing, rejects and day selection.

A dump file is a JSON array written one hit per line: ``[``, then hits,
each after the first with a leading comma, then ``]``.  Cleaning keeps lines
longer than one character and strips one comma in the first position; each
remaining line is parsed with an explicit, narrow schema (only the fields
the snapshots need are materialised, though the whole line is still checked
for syntax).

Lines that cannot become snapshots are not fatal: they go to a rejects
table with the first reason that applies.  ``strict=True`` instead fails the
job at the first rejected line.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions import time as TF
from dockflow.operators.snapshots import SNAPSHOT_COLUMNS, snapshot_columns

COUNT_FIELDS = ["kioskId", "bikesAvailable", "docksAvailable", "totalDocks"]
TEXT_FIELDS = ["kioskPublicStatus", "name", "addressStreet"]
DAY_IN_NAME = r"stations-([0-9]{4}\.[0-9]{2}\.[0-9]{2})\.json$"


def hit_schema(count_type: T.DataType = T.LongType()) -> T.StructType:
    """The part of a dump hit the snapshots use."""
    props = T.StructType(
        [T.StructField(c, count_type) for c in COUNT_FIELDS]
        + [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    )
    geometry = T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])
    source = T.StructType([
        T.StructField("@timestamp", T.StringType()),
        T.StructField("geometry", geometry),
        T.StructField("properties", props),
    ])
    return T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("_source", source),
    ])


def drop_framing(lines: DataFrame) -> DataFrame:
    """Drop array framing: lines of at most one character (blank, ``[`` or ``]``)."""
    return lines.where(F.length("value") > 1)


def strip_leading_comma(value: Column) -> Column:
    """Remove one comma, only in the first position; nothing is trimmed."""
    return F.regexp_replace(value, "^,", "")


def _parse(body: Column, schema: T.StructType) -> Column:
    """The text as an array of itself and null, so that anything after a complete object shows."""
    return F.from_json(F.concat(F.lit("["), body, F.lit(",null]")), T.ArrayType(schema))


def parse_hits(lines: DataFrame) -> DataFrame:
    """Clean and parse non-framing lines; adds ``hit`` and ``reason`` (null when usable).

    A field of the wrong type reads as null.  Only a line with a null count
    is parsed again with counts as text, to tell a count that is no integer
    (``bad_count``) from a null or missing one.
    """
    body = strip_leading_comma(F.col("value"))
    # The parsed hit is produced by a generator over a one-element array:
    # predicates on generator output are not pushed below it, so later
    # filters on the hit do not repeat the JSON parse for every use of it.
    parts = lines.select("*", F.explode(F.array(_parse(body, hit_schema()))).alias("parts"))
    hit = F.get("parts", F.lit(0))
    props = hit["_source"]["properties"]
    as_text = F.get(_parse(body, hit_schema(T.StringType())), F.lit(0))["_source"]["properties"]
    coords = hit["_source"]["geometry"]["coordinates"]
    stamp = hit["_source"]["@timestamp"]
    no_count = reduce(or_, [props[c].isNull() for c in COUNT_FIELDS])
    bad_count = reduce(or_, [props[c].isNull() & as_text[c].isNotNull() for c in COUNT_FIELDS])
    numbers = F.size(F.filter(coords, lambda x: x.isNotNull()))
    reason = (
        F.when(F.col("parts").isNull() | (F.size("parts") != 2) | hit.isNull(), F.lit("malformed"))
        .when(F.when(no_count, bad_count), F.lit("bad_count"))
        .when(stamp.isNull(), F.lit("no_time"))
        .when(TF.parse_iso_instant(stamp).isNull(), F.lit("bad_time"))
        .when(props["kioskPublicStatus"].isNull(), F.lit("no_status"))
        .when(props["name"].isNull(), F.lit("no_name"))
        .when(coords.isNull() | (numbers < 2), F.lit("bad_coordinates"))
    )
    return parts.select("*", hit.alias("hit"), reason.alias("reason")).drop("parts")


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Non-framing lines that are not usable hits, with the first failing reason and the raw line."""
    return parse_hits(drop_framing(lines)).where(F.col("reason").isNotNull()) \
        .select("path", "line_no", "reason", "value")


def dump_snapshots(lines: DataFrame, zone: str = TF.DEFAULT_OFFSET, strict: bool = False) -> DataFrame:
    """Usable hits typed as snapshots, keyed by (path, line_no); repeated lines give repeated rows.

    With ``strict`` the job fails on the first rejected line instead.
    """
    hits = parse_hits(drop_framing(lines))
    if strict:
        guard = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("rejected dump line "), F.col("path"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))),
        )
        hits = hits.where(guard.isNull())
    else:
        hits = hits.where(F.col("reason").isNull())
    src = F.col("hit._source")
    instant = TF.parse_iso_instant(src["@timestamp"])
    cols = snapshot_columns(instant, F.col("hit._id"), src["properties"], src["geometry"]["coordinates"], zone)
    return hits.select("path", "line_no", *cols).select("path", "line_no", *SNAPSHOT_COLUMNS)


def typed_lines(lines: DataFrame, zone: str = TF.DEFAULT_OFFSET) -> DataFrame:
    """Non-framing lines parsed once: key, reason, the raw text of rejected lines, and the snapshot columns.

    Written as a table, it serves both the rejects and the snapshots
    without parsing the JSON twice.
    """
    hits = parse_hits(drop_framing(lines))
    src = F.col("hit._source")
    instant = TF.parse_iso_instant(src["@timestamp"])
    cols = snapshot_columns(instant, F.col("hit._id"), src["properties"], src["geometry"]["coordinates"], zone)
    typed = hits.select("path", "line_no", "reason", "value", *cols)
    return typed.select("path", "line_no", "reason",
                        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), *SNAPSHOT_COLUMNS)


def rejects_of(typed: DataFrame) -> DataFrame:
    """The rejected lines of a typed-lines table."""
    return typed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "value")


def snapshots_of(typed: DataFrame) -> DataFrame:
    """The snapshots of a typed-lines table."""
    return typed.where(F.col("reason").isNull()).select("path", "line_no", *SNAPSHOT_COLUMNS)


def file_day(path: Column) -> Column:
    """The day in a dump file's name (``stations-yyyy.MM.dd.json``), or null."""
    text = F.regexp_extract(path, DAY_IN_NAME, 1)
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit("yyyy.MM.dd")).cast("date")


def select_days(lines: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of the files named for days in [start, end] (``yyyy.MM.dd``, inclusive; None is open).

    Selection is by file name only, so a late hit stays with its file.
    """
    day = file_day(F.col("path"))
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.to_date(F.lit(start), "yyyy.MM.dd"))
    if end is not None:
        cond = cond & (day <= F.to_date(F.lit(end), "yyyy.MM.dd"))
    return lines.where(cond)


_ROW_BITS = 33


def read_dump_files(spark, paths: str | list[str], days: list[str] | None = None) -> DataFrame:
    """Read raw dump text files into (path, line_no, value), numbering lines without reading a file whole.

    With ``days`` (``yyyy.MM.dd``), only files in the folders ``paths``, or
    below them, that are named for one of these days are opened.

    Large files are split across tasks.  Each split's rows keep their file
    order inside the task, and ``monotonically_increasing_id`` carries the
    row's position within its task in its low bits; the split's byte start
    orders splits within a file.  Line numbers are the count of lines in
    earlier splits of the same file (a small per-split table) plus the
    position within the split.
    """
    reader = spark.read
    if days is not None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", f"stations-{{{','.join(days)}}}.json")
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        "value",
    ).withColumn("task", F.shiftright("rid", _ROW_BITS)) \
     .withColumn("pos", F.col("rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    splits = raw.groupBy("path", "block", "task").agg(F.min("pos").alias("first_pos"),
                                                     F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", "task", "first_pos",
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    return raw.join(offsets, ["path", "block", "task"]).select(
        "path", (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"), "value")
