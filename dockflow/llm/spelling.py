"""Group the spelling variants of a corpus's words.

Letters are hashed to a few symbols.  A word's symbols with one of them left out or replaced, or
unchanged, are looked up among the symbols of all words, and the words found are compared letter
by letter.  With so few symbols, all single edits of a word are some dozens.  An added letter needs no
edits of its own: it is one left out of the other word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import BASE, mix, powers, slices
from dockflow.session import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 6
WORDS_AT_ONCE = 200_000


def ascii_lower(text: str) -> str:
    """The text with A to Z in lower case and all else unchanged."""
    return text.encode().lower().decode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for texts in slices(batch.column(0)):
            counts.update(LETTERS.findall(ascii_lower("\n".join(filter(None, texts.to_pylist())))))
            if len(counts) >= WORDS_AT_ONCE:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def count_words(docs: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all ``text``, of words that are long and frequent enough.

    Words are runs of letters up to U+00FF, with A to Z in lower case.  A null text has none.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").where(F.length("word") >= least_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all letters, from 1, and the length of each word."""
    words = words.to_pylist()
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mix(codes) % np.uint64(SYMBOLS) + np.uint64(1), np.array([len(word) for word in words], np.int64)


def _keys(symbols: np.ndarray, lengths: np.ndarray, edits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Words and the keys of their symbols: unchanged, or in every form with one left out or replaced too.

    A key is a polynomial in the symbols, so an edit changes it by the terms that it touches.
    """
    word, first = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths) - lengths
    place = np.arange(len(symbols)) - first[word]
    power = powers(BASE, int(lengths.max(initial=0)) + 1)[place]
    before = np.append(np.uint64(0), np.cumsum(symbols * power, dtype=np.uint64))
    whole = before[first + lengths] - before[first]
    if not edits:
        return np.arange(len(lengths)), whole
    later = before[(first + lengths)[word]] - before[1:]
    shorter = before[:-1] - before[first][word] + later * np.uint64(pow(BASE, -1, 1 << 64))
    again = np.append(False, (symbols[1:] == symbols[:-1]) & (word[1:] == word[:-1]))  # leaves the same as the one before
    other = (symbols - np.uint64(1) + np.arange(1, SYMBOLS, dtype=np.uint64)[:, None]) % np.uint64(SYMBOLS) + np.uint64(1)
    replaced = whole[word] + (other - symbols) * power
    return np.concatenate([np.arange(len(lengths)), word[~again], np.tile(word, SYMBOLS - 1)]), np.concatenate([whole, shorter[~again], replaced.ravel()])


def _with_keys(words: DataFrame, edits: bool) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, keys = _keys(*_symbols(batch.column(0)), edits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(c.take(pa.array(word)) for c in batch.columns)], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(keyed, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for each word and each one that differs by one letter.

    One letter is added, left out or replaced.  ``words`` has unique ``word`` with ``n``.
    """
    found = _with_keys(words, True).join(_with_keys(words, False).toDF("key", "other", "other_n"), "key")
    longer = F.length("word") - F.length("other")
    found = found.where(((longer == 1) | ((longer == 0) & (F.col("word") < F.col("other")))) & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms end, for every row of ``word`` and ``form``.

    Each round doubles the steps taken, and is a written table.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        roots = stepped.select("word", "root")


def spelling_variants(words: DataFrame, least_ratio: float = 2.0) -> DataFrame:
    """Every row of ``words`` (``word``, unique, and ``n``) with the more usual spelling next to it.

    ``form`` is the most frequent word that differs by one letter, the first in code point order of
    several, if it is at least ``least_ratio`` times as frequent (more than once); else null.
    ``root`` is where forms lead from word to word, or the word itself; ``n_near`` counts the words
    that differ by one letter.  Rows without a word are left out.
    """
    words = saved(words.select("word", "n").where("word IS NOT NULL"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= least_ratio * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    joined = saved(joined, "variants")
    roots = last_forms(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
