"""Token ids of texts, encoding each distinct word once.

A tokenizer that splits texts at white space and between letters and punctuation gives a text's
ids as those of its pieces, one after another.  Corpora repeat their words, so a task encodes the
distinct pieces with the tokenizers library and looks the rest up.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockflow.llm.words import slices, span_hashes, text_bytes

CACHED_PIECES = 1_000_000

#: Bytes that separate pieces and belong to none, and punctuation that a piece of ASCII letters
#: can be cut from.  Marks that occur in contractions or special tokens aren't among the latter.
SPACES = b" \n"
CUTTING = b'.,!?;:()*#$%&"'


#: Set between pieces that are encoded together; a control character that texts hardly ever hold.
MARK = " \x01 "

#: What special tokens begin with; they are told apart by case, all else isn't.
SPECIAL = b"<|"


def _byte_kinds() -> np.ndarray:
    """Per byte: 0 a space, 1 an ASCII letter, 2 cutting punctuation, 3 anything else."""
    kinds = np.full(256, 3, np.uint8)
    kinds[list(SPACES)] = 0
    kinds[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
    kinds[list(CUTTING)] = 2
    return kinds


BYTE_KINDS = _byte_kinds()


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where pieces start and end."""
    kinds = BYTE_KINDS[data]
    cut = np.ones(len(data) + 1, bool)  # before each byte, and at the end
    cut[1:-1] = (kinds[1:] + kinds[:-1] == 3) & (kinds[1:] != 0) & (kinds[:-1] != 0)
    cut[1:-1] |= (kinds[1:] == 0) != (kinds[:-1] == 0)
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1] & (kinds != 0))
    ends = np.flatnonzero(cut[1:] & (kinds != 0)) + 1
    return starts, ends


class PieceEncoder:
    """Encodes batches of texts; keeps the ids of the pieces seen, up to a bounded number."""

    def __init__(self, path: str, cached: int = CACHED_PIECES):
        self.tokenizer, self.cached = Tokenizer.from_file(path), cached
        self.model = self.tokenizer.model
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        probe = "words"
        self.words_unchanged = self._word_ids([probe])[0].tolist() == self.tokenizer.encode(probe, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids``, for words that normalising and splitting leave as they are."""
        encoded = [[token.id for token in self.model.tokenize(word)] for word in words]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64)

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and how many each has."""
        text = MARK.join(pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        if text.count(MARK.strip()) != len(pieces) - 1 or len(marks) != len(pieces) - 1:  # a piece holds the mark
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64)
        edges = np.concatenate([[-1], marks, [len(ids)]])
        return np.delete(ids, marks), np.diff(edges) - 1

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        start, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        words = np.array([self.words_unchanged and p.isascii() and p.isalpha() and p.islower() for p in pieces])
        for chosen, encode in ((words, self._word_ids), (~words, self._ids)):
            if chosen.any():
                ids, lengths = encode([*compress(pieces, chosen)])
                start[chosen], length[chosen] = len(self.ids) + np.cumsum(lengths) - lengths, lengths
                self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start, self.length = np.insert(self.start, at, start), np.insert(self.length, at, length)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has; null is empty."""
        data, offsets = text_bytes(texts)
        starts, ends = piece_spans(data, offsets)
        raw = data.tobytes()
        if SPECIAL not in raw:
            raw = raw.lower()
        hashes = span_hashes(np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), starts, ends)
        distinct, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.cached:
            self._forget()
        found = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = found < len(self.known)
        new[inside] = self.known[found[inside]] != distinct[inside]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
            found = np.searchsorted(self.known, distinct)
        length, start = self.length[found][piece], self.start[found][piece]
        before = np.cumsum(length) - length
        ids = self.ids[np.repeat(start - before, length) + np.arange(length.sum())]
        totals = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(totals[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def encode_texts(texts: pa.Array, path: str, end_id: int) -> pa.Array:
    """Each text's ids and ``end_id``, as little-endian unsigned 32-bit integers."""
    parts = []
    for part in slices(texts):
        ids, counts = encoder(path).encode(part)
        ends = np.cumsum(counts)
        ids = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
        offsets = np.concatenate([[0], ends + np.arange(1, len(part) + 1)]) * 4
        parts.append(pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.large_binary())
