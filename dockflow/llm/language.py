"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product of its letters'
vectors, each rotated by its place, and a text is the sum of its trigrams.  Languages are the sums
of their texts; a text has the language at the least angle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import slices, text_bytes

DIMENSIONS = 512
SLOTS = 509  # letters share vectors by code point modulo this prime; slot 0 is the gap between words
TEXTS_AT_ONCE = 128
TRIGRAMS_AT_ONCE = 16_384
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """Per code point, the slot of its lower-case letter, or 0 if it is no letter."""
    slots = np.zeros(sys.maxunicode + 1, np.int16)
    for code in range(sys.maxunicode + 1):
        if (char := chr(code)).isalpha():
            slots[code] = 1 + ord(char.lower()[0]) % SLOTS
    return slots


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors as rotated for the first, second and third place of a trigram."""
    vectors = np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (SLOTS + 1, DIMENSIONS))
    return [np.roll(vectors, place, axis=1) for place in range(3)]


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The vector of each text; all zeros for a text without letters."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    text = np.repeat(np.arange(len(texts)), np.diff(before[offsets]))
    slots = _letter_slots()[codes].astype(np.int64)
    text, slots = np.append(text, np.arange(len(texts))), np.append(slots, np.zeros(len(texts), np.int64))
    order = np.argsort(text, kind="stable")  # a gap after each text
    text, slots = text[order], slots[order]
    kept = np.ones(len(slots), bool)
    kept[1:] = (slots[1:] > 0) | (slots[:-1] > 0)
    text, slots = text[kept], slots[kept]
    inside = (text[2:] == text[:-2]) & (slots[1:-1] > 0)  # trigrams around a letter
    keys = ((text[2:] * 512 + slots[:-2]) * 512 + slots[1:-1]) * 512 + slots[2:]
    keys, counts = np.unique(keys[inside], return_counts=True)
    trigrams, at = np.unique(keys & ((1 << 27) - 1), return_inverse=True)
    first, second, third = _letter_vectors()
    order = np.argsort(at, kind="stable")
    owner, at, counts = (keys >> 27)[order], at[order], counts[order]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(trigrams), TRIGRAMS_AT_ONCE):  # so many vectors are in memory, however many trigrams there are
        part = trigrams[start : start + TRIGRAMS_AT_ONCE]
        low, high = np.searchsorted(at, [start, start + len(part)])
        table = np.zeros((len(texts), len(part)), np.float32)
        table[owner[low:high], at[low:high] - start] = counts[low:high]
        total += table @ (first[part >> 18] * second[(part >> 9) & 511] * third[part & 511]).astype(np.float32)
    return total


def _vectors(texts: pa.Array) -> np.ndarray:
    parts = [text_vectors(part) for part in slices(texts, most=TEXTS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS), np.float32)


def learn_languages(docs: DataFrame, texts_each: int = 2000) -> dict[str, list[float]]:
    """The unit vector of every ``lang`` of ``docs``, from about ``texts_each`` texts of each at most.

    Texts are chosen by a hash of ``doc_id``, and each counts alike, whatever its length.  Rows
    without text or language are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))  # a row for each language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(sizes), "lang").where(share < texts_each / F.col("n")).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1))
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                total = vectors[langs == lang].sum(axis=0).astype(float)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": range(DIMENSIONS), "value": total})

    cells = sample.mapInArrow(bundle, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, list[float]] = {}
    for lang, place, value in cells.orderBy("lang", "place").collect():  # one vector for each language
        profiles.setdefault(lang, [0.0] * DIMENSIONS)[place] = value
    return {lang: (np.array(v) / (np.linalg.norm(v) or 1)).tolist() for lang, v in profiles.items()}


def language_of(text: Column | str, profiles: dict[str, list[float]]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with its profile (0 if negative).

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if there are
    no profiles.  Ties go to the language that comes first in the alphabet.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        vectors = _vectors(texts)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None]
        known = (norms > 0) & (len(names) > 0)
        best = cosines.argmax(axis=1) if names else np.zeros(len(texts), int)
        score = np.where(known, np.clip(cosines[np.arange(len(texts)), best] if names else 0.0, 0, 1), 0.0)
        langs = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score.astype(float))], ["lang", "score"])

    return predict(text)
