"""Find benchmark passages in a corpus with suffix arrays.

Each task sorts the suffixes of its documents' words and binary-searches every suffix of the
benchmark items among them.  Only suffixes that begin with enough benchmark words can match, so
only those are sorted, by as many words as a window has.  Neighbouring matches join into the
longest verbatim passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import LETTER_DIGIT_WORDS, hash_words, slices, span_hashes, window_starts
from dockflow.session import saved

WINDOW = 10
BROADCAST_BYTES = 1 << 20

MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("item_start", pa.int64())])
FOUND = "struct<n_words: long, passages: array<struct<item_id: string, start: long, length: long, item_start: long>>>"


@dataclass(frozen=True)
class TestSuffixes:
    """Windows of benchmark items as keys of word numbers; number 0 is any other word."""

    vocabulary: np.ndarray
    items: list[str | None]
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    keys: np.ndarray


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int = 0) -> np.ndarray:
    """Big-endian words from each start, filled up after ``lengths``, so that they sort as sequences."""
    padded = np.append(numbers, np.zeros(WINDOW, np.int64))
    places = np.arange(WINDOW)
    cells = np.where(places < lengths[:, None], padded[starts[:, None] + places], filler)
    return np.ascontiguousarray(cells.astype(">u4")).view(f"V{4 * WINDOW}").ravel().view(f"S{4 * WINDOW}")


def test_suffixes(items: list[tuple[str | None, str | None]]) -> TestSuffixes:
    """Every window of the items; an item with fewer words than a window is one by itself."""
    words = hash_words(pa.array([text for _, text in items], pa.string()), LETTER_DIGIT_WORDS)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero((left >= WINDOW) | (place == 0))
    length = np.minimum(left[at], WINDOW)
    return TestSuffixes(vocabulary, [item for item, _ in items], words.text[at], place[at], length, _keys(numbers + 1, at, length))


def _candidates(texts: pa.Array, suffixes: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Words of each text; then text, place and key of every suffix that begins as a window could."""
    words = hash_words(texts, LETTER_DIGIT_WORDS)
    found = np.searchsorted(suffixes.vocabulary, words.hashes)
    known = np.zeros(len(found), bool)
    inside = found < len(suffixes.vocabulary)
    known[inside] = suffixes.vocabulary[found[inside]] == words.hashes[inside]
    places, stops = np.arange(len(found)), np.union1d(np.flatnonzero(~known), words.first)
    # A run of benchmark words ends before the next other word or the next text.
    left = np.where(known, stops[np.searchsorted(stops, places, "right")] - places, 0)
    at = np.flatnonzero(left >= suffixes.length.min(initial=WINDOW))
    return words.counts, words.text[at], at - words.first[:-1][words.text[at]], _keys(np.where(known, found + 1, 0), at, left[at])


def _passages(texts: pa.Array, suffixes: TestSuffixes) -> pa.Array:
    """For each text its words and its longest passages of every item."""
    counts, text, place, keys, before = [], [], [], [], 0
    for part in slices(texts):
        n, t, p, k = _candidates(part, suffixes)
        counts.append(n), text.append(t + before), place.append(p), keys.append(k)
        before += len(part)
    if not counts:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("passages", pa.list_(MATCH))]))
    text, place, keys = np.concatenate(text), np.concatenate(place), np.concatenate(keys)
    order = np.argsort(keys, kind="stable")  # the suffix array
    low = np.searchsorted(keys, suffixes.keys, "left", sorter=order)
    beyond = suffixes.keys.copy().view(">u4").reshape(-1, WINDOW)
    beyond = np.where(np.arange(WINDOW) < suffixes.length[:, None], beyond, 0xFFFFFFFF).astype(">u4").view(f"S{4 * WINDOW}").ravel()
    times = np.searchsorted(keys, beyond, "right", sorter=order) - low
    window = np.repeat(np.arange(len(times)), times)
    at = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
    text, start, item, item_start = text[at], place[at], suffixes.item[window], suffixes.start[window]
    order = np.lexsort((start, start - item_start, item, text))
    text, start, item, item_start, window = text[order], start[order], item[order], item_start[order], window[order]
    opens = np.ones(len(text), bool)
    opens[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1) | (item_start[1:] != item_start[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(text)) - 1 if len(first) else first
    length = start[last] + suffixes.length[window[last]] - start[first]
    ids = pa.array(suffixes.items, pa.string()).take(pa.array(item[first]))
    matches = pa.StructArray.from_arrays([ids, pa.array(start[first]), pa.array(length), pa.array(item_start[first])], fields=list(MATCH))
    offsets = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(pa.array(offsets), matches)], ["n_words", "passages"])


def benchmark_passages(text: Column | str, benchmark: DataFrame) -> Column:
    """``n_words`` of a text and the ``passages`` it shares with a benchmark that fits into every task."""
    items = [(row["item_id"], row["text"]) for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().collect()]
    suffixes = test_suffixes(items)
    return F.arrow_udf(lambda texts: _passages(texts, suffixes), FOUND)(text)


def _windows(batches: Iterator[pa.RecordBatch], lengths: list[int], of_items: bool) -> Iterator[pa.RecordBatch]:
    """From ``key`` and ``text``: the hash of every window of each length; an item has windows of one length only."""
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1)):
            words, keys = hash_words(texts, LETTER_DIGIT_WORDS), batch.column(0).slice(at, len(texts))
            at += len(texts)
            for length in lengths:
                first = window_starts(words, length)
                if of_items:
                    first = first[np.minimum(words.counts, WINDOW)[words.text[first]] == length]
                hashes = span_hashes(words.hashes, first, first + length).view(np.int64)
                columns = [keys.take(pa.array(words.text[first])), pa.array(np.full(len(first), length, np.int32)), pa.array(hashes)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "length", "window"])


def _items_by_text(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``key`` of every text that shares a window with items, and those ``items``.

    Keys and windows are hashes.  If two of them are equal by chance, a text gets an item too many,
    which the search then doesn't find in it.
    """
    kind = "key long, length int, window long"
    items = saved(items.distinct().withColumn("key", F.xxhash64("item_id", "text")), "benchmark-items")
    of_items = saved(items.select("key", "text").mapInArrow(partial(_windows, lengths=list(range(1, WINDOW + 1)), of_items=True), kind).distinct(), "benchmark-windows")
    lengths = [row[0] for row in of_items.select("length").distinct().collect()]  # ten at most
    of_texts = texts.mapInArrow(partial(_windows, lengths=lengths, of_items=False), kind).distinct()
    pairs = of_texts.join(of_items.withColumnRenamed("key", "item"), ["length", "window"]).select("key", "item").distinct()
    found = pairs.join(items.select(F.col("key").alias("item"), "item_id", "text"), "item")
    return saved(found.groupBy("key").agg(F.collect_list(F.struct("item_id", "text")).alias("items")), "paired-items")


def _paired_passages(texts: pa.Array, items: pa.Array) -> pa.Array:
    """Search texts for the items that any of them was paired with."""
    found = {(item["item_id"], item["text"]) for item in items.flatten().to_pylist()}
    return _passages(texts, test_suffixes(list(found)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, its ``n_words`` and the ``passages`` it shares with items of ``benchmark``.

    Words are runs of digits, letters (A to Z in lower case) and non-ASCII characters.  A passage
    has at least ten words, or all words of a shorter item; one without words never matches, nor
    does a null text.  ``benchmark`` has ``item_id`` and ``text``; equal rows of it count once.

    A benchmark of up to ``broadcast_bytes`` goes to all tasks.  A larger one never leaves the
    executors: a join of window hashes pairs texts with items first, and each text is searched for
    its own items only.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.octet_length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)))).first()[0] or 0
    rows = docs.select(F.struct("*").alias("doc"))
    if size <= broadcast_bytes:
        found = benchmark_passages("doc.text", items)
    else:
        rows = rows.withColumn("key", F.xxhash64("doc.text"))
        rows = rows.join(_items_by_text(rows.select("key", "doc.text"), items), "key", "left")
        found = F.arrow_udf(_paired_passages, FOUND)("doc.text", "items")
    return rows.select("doc", found.alias("found")).select("doc", "found.*")


def words_covered(passages: Column) -> Column:
    """How many words lie in at least one passage."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["length"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(sofar: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], sofar["end"]), F.lit(0).cast("long"))
        return F.struct((sofar["words"] + more).alias("words"), F.greatest(sofar["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda total: total["words"])
