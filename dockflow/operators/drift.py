"""How the fields of daily JSON dumps change from one day to the next."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import saved

TYPES = {dict: "object", list: "array", str: "text", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}
FIELD_COUNTS = pa.schema({"file_day": pa.date32(), "field": pa.string(), "type": pa.string(), "hits": pa.int64()})
# Shapes of lines whose fields a task remembers: few beside the lines of a batch, as lines of a dump are much alike.
KEPT_SHAPES = 256


def fields_of(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of every field below a parsed JSON value; elements of an array add ``[]`` to its path."""
    if isinstance(value, dict):
        inner = [(f"{path}.{name}" if path else name, item) for name, item in value.items()]
    else:
        inner = [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
    for name, item in inner:
        yield name, TYPES[type(item)]
        yield from fields_of(item, name)


def shape_of(value: object) -> object:
    """Names and types in a parsed JSON value, without what it holds; values of one shape have the same fields."""
    if isinstance(value, dict):
        return tuple(value), tuple(map(shape_of, value.values()))
    return frozenset(map(shape_of, value)) if isinstance(value, list) else type(value)


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``file_day`` and ``body``: in how many lines of a day each field has each type, and a row for the day itself."""
    fields: dict = {}
    for batch in batches:
        counts: defaultdict = defaultdict(Counter)
        for day, body in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            counts[day][None, None] += 0
            if body is not None:
                value = json.loads(body)
                shape = shape_of(value)
                if shape not in fields:
                    if len(fields) == KEPT_SHAPES:
                        fields.clear()
                    fields[shape] = set(fields_of(value))
                counts[day].update(fields[shape])
        rows = [{"file_day": day, "field": field, "type": kind, "hits": hits} for day, found in counts.items() for (field, kind), hits in found.items()]
        yield pa.RecordBatch.from_pylist(rows, FIELD_COUNTS)


def schema_drift(hits: DataFrame) -> DataFrame:
    """Each field and type of a day or of the day before it, with the lines that have it and what has changed.

    ``hits`` has ``file_day`` and ``body``, a JSON object as text, or null for a line that is none.
    Tasks add up their fields first, so only distinct fields are shuffled.  ``change`` is ``new`` for a
    field that the day before did not have, ``missing`` for one that is gone, ``retyped`` if only one of
    the two days has it with this type, and ``same`` otherwise.
    """
    counts = hits.where("file_day IS NOT NULL").select("file_day", "body").mapInArrow(_count_fields, "file_day date, field string, type string, hits long")
    # Used by the day's fields, those of the day before and the list of days: written so the lines are parsed once.
    counts = saved(counts.groupBy("file_day", "field", "type").agg(F.sum("hits").alias("hits")), "dump-fields")
    following = F.lead("file_day").over(Window.orderBy("file_day"))  # a row for each day
    days = counts.where("field IS NULL").select("file_day", following.alias("next_day"))
    found = counts.where("field IS NOT NULL")
    now = found.select("file_day", "field", "type", "hits", F.lit(True).alias("now"), F.lit(False).alias("before"))
    before = found.join(days, "file_day").where("next_day IS NOT NULL").select("next_day", "field", "type", F.lit(0).cast("long"), F.lit(False), F.lit(True))
    both = now.union(before).groupBy("file_day", "field", "type").agg(F.sum("hits").alias("hits"), F.max("now").alias("now"), F.max("before").alias("before"))
    same_field = Window.partitionBy("file_day", "field")
    change = (
        F.when(~F.max("before").over(same_field), "new")
        .when(~F.max("now").over(same_field), "missing")
        .when(F.col("now") != F.col("before"), "retyped")
        .otherwise("same")
    )
    return both.select("file_day", "field", "type", "hits", change.alias("change"))
