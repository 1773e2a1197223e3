"""Vectorised words and word windows of a batch of texts, for use inside Arrow tasks.

A batch is cut into slices of a few megabytes, so a task's memory does not depend on the batch
size; a single text longer than a slice is one slice.  Words are identified by 64-bit hashes of
their UTF-8 bytes and windows by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and the byte each is read as."""

    member: np.ndarray
    folded: np.ndarray


def _whitespace_words() -> WordClass:
    """Everything between ASCII white space, unchanged."""
    member = np.ones(256, bool)
    member[[0x20, *range(0x09, 0x0E)]] = False
    return WordClass(member, np.arange(256, dtype=np.uint8))


def _letter_digit_words() -> WordClass:
    """Digits, ASCII letters read in lower case, and every non-ASCII character."""
    folded = np.arange(256, dtype=np.uint8)
    folded[ord("A") : ord("Z") + 1] += 32
    member = (folded >= 0x80) | ((folded >= ord("a")) & (folded <= ord("z")))
    member[ord("0") : ord("9") + 1] = True
    return WordClass(member, folded)


WHITESPACE_WORDS = _whitespace_words()
LETTER_DIGIT_WORDS = _letter_digit_words()


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=32)
def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < length``."""
    return _powers(base, max(1 << 16, 1 << (length - 1).bit_length() if length > 1 else 1))[:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for every span, equal for equal contents."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and the offset of each; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES, most: int = 1 << 14) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes and ``most`` texts at most, at least one text each."""
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, min(start + most, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1))
        yield texts.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: WordClass) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end; no word crosses a text's edge."""
    inside = kind.member[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(texts: pa.Array, kind: WordClass) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, kind)
    hashes = span_hashes(kind.folded[data].astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets))


def window_starts(words: Words, size: int) -> np.ndarray:
    """Index of the first word of every window of ``size`` words inside one text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    return np.flatnonzero(left >= size)
