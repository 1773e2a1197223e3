"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: runs of five words, each weighing as often as it occurs.  Hashed
darts fall on the region of each element at random ranks, the same for every document that has the
element.  Each dart belongs to one coordinate, and the earliest of a coordinate is its entry, so two
documents agree in a coordinate with the probability of their weighted Jaccard similarity.  Long
documents need few darts an element, which makes this much faster than hashing every element for
every coordinate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.session import saved
from dockflow.llm.words import WHITESPACE_WORDS, Words, hash_words, mix, powers, slices, span_hashes, window_starts

SHINGLE_WORDS = 5
BANDS, ROWS = 36, 7
COORDINATES = BANDS * ROWS
SIMILARITY = 0.8
TEXTS_AT_ONCE = 256  # darts take memory for each text, however short
ELEMENTS_AT_ONCE = 1_000_000  # of each side, where all texts are compared with all
COLUMNS_AT_ONCE = 4096  # elements in a matrix

SIGNATURE = "struct<content: long, weight: long, bands: array<long>, entries: binary>"
STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each unit of weight: the n-th occurrence of a run of words is the n-th unit.

    A text of fewer words than a run is one run by itself.
    """
    starts = window_starts(words, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    starts, ends = np.append(starts, words.first[short]), np.append(starts + SHINGLE_WORDS, words.first[short + 1])
    hashes, text = span_hashes(words.hashes, starts, ends), words.text[starts]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    places = np.arange(len(text))
    occurrence = places - np.maximum.accumulate(np.where(new, places, 0))
    return text, mix(hashes + occurrence.astype(np.uint64) * STEP)


def earliest_darts(text: np.ndarray, elements: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of every coordinate for each text; zeros for a text without elements."""
    earliest = np.zeros((texts, coordinates), np.uint64)
    weight = np.bincount(text, minlength=texts)
    until = coordinates * (np.log(coordinates) + 2) / np.maximum(weight, 1)  # few coordinates stay empty
    while len(text):
        owner, dart, rank, found = text, elements, np.zeros(len(text)), []
        while len(owner):  # the next dart of every element that has one early enough
            dart = mix(dart + STEP)
            rank = rank - np.log1p((dart >> np.uint64(11)) * -(2.0**-53))
            early = rank <= until[owner]
            owner, dart, rank = owner[early], dart[early], rank[early]
            found.append((owner, dart, rank))
        owner, dart, rank = map(np.concatenate, zip(*found, strict=True))
        last = np.argsort(-rank)  # of repeated places, the one assigned last stays
        cell = owner * coordinates + (mix(dart ^ STEP) % np.uint64(coordinates)).astype(np.int64)
        earliest.reshape(-1)[cell[last]] = dart[last]
        missing = (earliest == 0).any(axis=1)
        until[missing] *= 2
        text, elements = text[missing[text]], elements[missing[text]]
    return earliest


def signatures(text: Column | str) -> Column:
    """A hash of a text's words, its weight, one hash of each band of its signature, and 16 bits of each entry."""

    def sign(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, WHITESPACE_WORDS)
        text, elements = weighted_elements(words)
        entries, weight = earliest_darts(text, elements, len(texts)), np.bincount(text, minlength=len(texts))
        rows = entries.reshape(-1, BANDS, ROWS) * powers(int(STEP), ROWS)
        bands = mix(rows.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * STEP).view(np.int64)
        content = span_hashes(words.hashes, words.first[:-1], words.first[1:]).view(np.int64)
        bits = pa.py_buffer((entries & np.uint64(0xFFFF)).astype("<u2"))
        ends = pa.py_buffer(np.arange(len(texts) + 1, dtype=np.int32) * 2 * COORDINATES)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
        return pa.StructArray.from_arrays(
            [pa.array(content), pa.array(weight), lists, pa.Array.from_buffers(pa.binary(), len(texts), [None, ends, bits])], ["content", "weight", "bands", "entries"]
        )

    empty = pa.struct([("content", pa.int64()), ("weight", pa.int64()), ("bands", pa.list_(pa.int64())), ("entries", pa.binary())])
    return F.arrow_udf(lambda texts: pa.concat_arrays([*map(sign, slices(texts, most=TEXTS_AT_ONCE))]) if len(texts) else pa.array([], empty), SIGNATURE)(text)


def estimated_similarity(a: Column | str, b: Column | str) -> Column:
    """The share of equal entries of two signatures."""

    def entries(column: pa.Array) -> np.ndarray:
        return np.array([np.frombuffer(row, "<u2") for row in column.to_pylist()]).reshape(-1, COORDINATES)

    return F.arrow_udf(lambda a, b: pa.array((entries(a) == entries(b)).mean(axis=1)), "double")(a, b)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Each document with the least and the greatest id of every band that it shares.

    That is at most two pairs for each document and band, however many share it, and all pairs of a
    band of up to three; ``remaining_links`` has the rest.
    """
    bands = signed.select("doc_id", F.explode("bands").alias("band"))
    ends = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")).where("least < greatest")
    shared = bands.join(ends, "band").select("doc_id", F.explode(F.array("least", "greatest")).alias("other"))
    return shared.where("doc_id <> other").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def divided_bands(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """Cells of documents to compare: the members of each band of over three that has several classes.

    In each cell, ``outside`` documents, which aren't of the band's largest class, meet members of
    any class.  Both sides are dealt into parts of about ``ELEMENTS_AT_ONCE``, and every two parts
    meet, so a cell stays small however many share a band.
    """
    members = signed.select("doc_id", "weight", F.explode("bands").alias("band")).join(roots.toDF("doc_id", "root"), "doc_id", "left")
    members = members.select("doc_id", "weight", "band", F.coalesce("root", "doc_id").alias("root"))
    classes = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    largest = F.max(F.struct("n", "root", "weight")).alias("largest")
    bands = classes.groupBy("band").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), largest, F.count("*").alias("classes"))

    def parts(weight: Column) -> Column:
        return F.greatest(F.ceil(weight / ELEMENTS_AT_ONCE), F.lit(1))

    divided = bands.where("classes > 1 AND n > 3")
    divided = divided.select("band", F.col("largest.root").alias("main"), parts(F.col("weight") - F.col("largest.weight")).alias("rows"), parts(F.col("weight")).alias("columns"))
    members, dealt = members.join(divided, "band"), F.xxhash64("doc_id")

    def side(outside: bool, row: Column, column: Column) -> DataFrame:
        placed = members.where("root <> main") if outside else members
        return placed.select("band", "doc_id", "root", F.lit(outside).alias("outside"), row.alias("row"), "columns").select("*", column.alias("column")).drop("columns")

    outside = side(True, F.pmod(dealt, "rows"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
    others = side(False, F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)), F.pmod(F.xxhash64("doc_id"), "columns"))
    return outside.union(others)


def shared_elements(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many elements each text of one list shares with each of the other; a text has no element twice."""
    common = np.intersect1d(np.concatenate(one), np.concatenate(other))
    shared = np.zeros((len(one), len(other)), np.float32)
    sides = []
    for texts in (one, other):
        text, elements = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
        place = np.minimum(np.searchsorted(common, elements), max(0, len(common) - 1))
        kept = common[place] == elements if len(common) else np.zeros(len(elements), bool)
        order = np.argsort(place[kept], kind="stable")
        sides.append((text[kept][order], place[kept][order]))
    for start in range(0, len(common), COLUMNS_AT_ONCE):
        blocks = []
        for (text, place), texts in zip(sides, (one, other), strict=True):
            low, high = np.searchsorted(place, [start, start + COLUMNS_AT_ONCE])
            block = np.zeros((len(texts), COLUMNS_AT_ONCE), np.float32)
            block[text[low:high], place[low:high] - start] = 1
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    return shared


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a matrix of links between two sides, as few as keep together what is linked."""
    rows, columns, found = np.zeros(linked.shape[0], bool), np.zeros(linked.shape[1], bool), []
    for first in np.flatnonzero(linked.any(axis=1)):
        if rows[first]:
            continue
        new, rows[first] = np.array([first]), True
        while len(new):
            reached = np.flatnonzero(linked[new].any(axis=0) & ~columns)
            if len(reached):
                found.append((new[linked[np.ix_(new, reached)].argmax(axis=0)], reached))
            columns[reached] = True
            new = np.flatnonzero(linked[:, reached].any(axis=1) & ~rows)
            if len(new):
                found.append((new, reached[linked[np.ix_(new, reached)].argmax(axis=1)]))
            rows[new] = True
    pairs = list(zip(*found, strict=True)) or [[np.zeros(0, int)], [np.zeros(0, int)]]
    return np.concatenate(pairs[0]), np.concatenate(pairs[1])


def remaining_links(cells: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Links of at least ``similarity`` between different classes of a cell.

    All outside documents are compared with all members, but only as many links come out as keep
    together what they join, fewer than a cell has documents.
    """

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        outside = cell["outside"].to_numpy()
        one, other = np.flatnonzero(outside), np.flatnonzero(~outside)
        root = cell["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        units = [np.frombuffer(row, "<u4") for row in cell["units"].to_pylist()]
        a = b = np.zeros(0, int)
        if len(one) and len(other):
            shared, weight = shared_elements([units[i] for i in one], [units[i] for i in other]).astype(float), np.array([len(u) for u in units])
            linked = shared >= similarity * np.maximum(weight[one][:, None] + weight[other] - shared, 1)
            a, b = spanning_links(linked & (root[one][:, None] != root[other]))
        return pa.table({"a": cell["doc_id"].take(pa.array(one[a])), "b": cell["doc_id"].take(pa.array(other[b]))})

    id_type = cells.schema["doc_id"].dataType.simpleString()
    links = cells.join(elements, "doc_id").groupBy("band", "row", "column").applyInArrow(compare, f"a {id_type}, b {id_type}")
    return links.distinct()


def element_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """``doc_id`` and the 32-bit hashes of all elements, as ``units``, of the documents in ``needed``."""

    def units(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            text, elements = weighted_elements(hash_words(part, WHITESPACE_WORDS))
            cells = np.split((elements >> np.uint64(32)).astype("<u4"), np.searchsorted(text, np.arange(1, len(part))))
            found += [np.unique(cell).tobytes() for cell in cells]
        return pa.array(found, pa.binary())

    texts = docs.select("doc_id", "text").join(needed.select("doc_id").distinct(), "doc_id", "left_semi")
    return saved(texts.select("doc_id", F.arrow_udf(units, "binary")("text").alias("units")), "elements")


def exact_similarity(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the weighted Jaccard ``similarity`` of their texts, from 32-bit element hashes."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        def jaccard(one: np.ndarray, other: np.ndarray) -> float:
            shared = len(np.intersect1d(one, other))
            return shared / max(1, len(one) + len(other) - shared)

        rows = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([jaccard(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) for x, y in rows], pa.float64())

    elements = element_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(elements.toDF("a", "units_a"), "a").join(elements.toDF("b", "units_b"), "b")
    return both.select("a", "b", F.arrow_udf(compare, "double")("units_a", "units_b").alias("similarity"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its class, for every document.

    Documents are in one class if a chain of pairs links them whose weighted Jaccard similarity is
    at least ``similarity``.  Signatures estimate it; within four standard errors of the limit the
    texts decide.  Equal word sequences are one class at once, and texts without words are too.
    Most classes are found by comparing the members of a band with two of them.  Of bands that still
    have several classes, all texts are compared that may join them.
    ``docs`` needs ``text`` and a unique ``doc_id``; rows without an id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    signed = docs.select("doc_id", signatures("text").alias("signature"))
    signed = saved(signed.select("doc_id", "signature.*"), "signatures")
    firsts = signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    distinct = saved(signed.drop("content").join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "signatures")
    entries = distinct.select("doc_id", "entries")
    margin = 4 * (similarity * (1 - similarity) / COORDINATES) ** 0.5
    pairs = candidate_pairs(distinct).join(entries.toDF("a", "entries_a"), "a").join(entries.toDF("b", "entries_b"), "b")
    likely = pairs.select("a", "b", estimated_similarity("entries_a", "entries_b").alias("similarity"))
    likely = saved(likely.where(F.col("similarity") >= similarity - margin), "pairs")
    certain = F.col("similarity") > similarity + margin
    checked = exact_similarity(docs, likely.where(~certain).select("a", "b")).where(F.col("similarity") >= similarity)
    roots = connected_components(likely.where(certain).union(checked).select("a", "b"))
    cells = saved(divided_bands(distinct, roots), "cells")
    if not cells.isEmpty():
        more = saved(remaining_links(cells, element_sets(docs, cells), similarity), "links")
        if not more.isEmpty():
            roots = connected_components(roots.toDF("a", "b").union(more))
    roots = roots.toDF("first", "root")
    classes = firsts.join(roots, "first", "left").select("content", F.coalesce("root", "first").alias("class_id"))
    return signed.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")
