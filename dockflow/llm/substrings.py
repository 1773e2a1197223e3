"""Remove passages that the corpus has had before, by a compacted de Bruijn graph of word windows.

Windows of 20 words are the edges of the graph.  Storing each would take many times the corpus, so
they are compacted: neighbouring windows that share their minimiser, the run of five words with
the least hash, form one path, and paths with a minimiser that occurs once cannot repeat.  Paths of
equal words are one node from then on.  Only where a minimiser has different paths, where copies
begin, end or differ, are single windows compared, from the source texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved
from dockflow.llm.words import WHITESPACE_WORDS, hash_words, slices, span_hashes, window_starts

WINDOW = 20
MINIMISER_WORDS = 5

PATHS = "doc_id long, start int, windows int, minimiser long, words long"
WINDOWS = "doc_id long, start int, window long"


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` values, the place of its least one, the first of equals."""
    least, places, width = values, np.arange(len(values)), 1
    while width < size and len(least):
        step = min(width, size - width)
        later = least[step:] < least[:-step]
        least, places = np.where(later, least[step:], least[:-step]), np.where(later, places[step:], places[:-step])
        width += step
    return places


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``doc_id`` and ``text``: the runs of windows that have the same minimiser in one place."""
    for batch in batches:
        ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
        for texts in slices(batch.column(1)):
            words, own = hash_words(texts, WHITESPACE_WORDS), ids[at : at + len(texts)]
            at += len(texts)
            starts = window_starts(words, WINDOW)
            if not len(starts):
                continue
            short = np.arange(len(words.hashes) - MINIMISER_WORDS + 1)
            short = span_hashes(words.hashes, short, short + MINIMISER_WORDS)
            place = least_places(short, WINDOW - MINIMISER_WORDS + 1)[starts]
            opens = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            windows = np.diff(np.append(opens, len(starts)))
            first, text = starts[opens], words.text[starts[opens]]
            content = span_hashes(words.hashes, first, first + windows + WINDOW - 1)
            columns = [own[text], (first - words.first[text]).astype(np.int32), windows.astype(np.int32), short[place[opens]].view(np.int64), content.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows", "minimiser", "words"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``doc_id``, ``text`` and ``paths``: every window of those paths."""
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1)):
            words = hash_words(texts, WHITESPACE_WORDS)
            ids, paths = batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts))
            at += len(texts)
            count = paths.value_lengths().to_numpy(zero_copy_only=False)
            start, windows = (paths.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            text = np.repeat(np.repeat(np.arange(len(texts)), count), windows)
            start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            first = words.first[text] + start
            hashes = span_hashes(words.hashes, first, first + WINDOW).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(hashes)], ["doc_id", "start", "window"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of word spans whose every window of 20 words occurs earlier.

    Earlier is a smaller ``doc_id``, or an earlier place in the same document.  Spans may overlap.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    paths = texts.mapInArrow(_paths, PATHS)
    # Counts are written before they are joined: only then can Spark split the rows of a hot minimiser or window.
    repeated = saved(paths.groupBy("minimiser").agg(F.count("*").alias("times")).where("times > 1").select("minimiser"), "repeated")
    paths = saved(paths.join(repeated, "minimiser", "left_semi"), "paths")
    here = F.struct("doc_id", "start")
    nodes = saved(paths.groupBy("minimiser", "words").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first")), "nodes")
    copies = paths.join(nodes, ["minimiser", "words"]).where(here != F.struct("first.doc_id", "first.start"))
    copied = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    branching = saved(nodes.groupBy("minimiser").agg(F.count("*").alias("nodes")).where("nodes > 1").select("minimiser"), "branching")
    ends = nodes.join(branching, "minimiser", "left_semi").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "first.windows")).alias("paths"))
    windows = saved(texts.join(ends, "doc_id").select("doc_id", "text", "paths").mapInArrow(_windows, WINDOWS), "windows")
    earliest = saved(windows.groupBy("window").agg(F.min(here).alias("first"), F.count("*").alias("times")).where("times > 1").select("window", "first"), "earliest")
    single = windows.join(earliest, "window").where(here != F.col("first"))
    return copied.union(single.select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``text``: the words outside the spans, joined by one space."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def one(text: str | None, spans: list[dict] | None) -> dict:
        words = (text or "").encode().split()  # of bytes: at ASCII white space only
        kept = words
        if spans:
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, [s["start"] for s in spans], 1)
            np.add.at(edges, [s["end"] for s in spans], -1)
            kept = list(compress(words, np.cumsum(edges[:-1]) == 0))
        return {"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()}

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((one(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)), kind)

    return F.arrow_udf(cut, "struct<n_words: long, n_removed: long, text: string>")(text, spans)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of every document.

    A word goes if it lies in a run of 20 words that occurs earlier in the corpus, so the first copy
    of everything stays.  Words are what stands between ASCII white space; a null text has none.
    ``doc_id`` is unique; a document without one stays whole.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", without_spans("text", "spans").alias("left")).select("doc_id", "left.*")
