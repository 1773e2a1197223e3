"""Text vectors against a plain sum over trigrams, and the memory that long texts take."""

from __future__ import annotations

import resource
import sys

import numpy as np
import pyarrow as pa

from dockflow.llm import language


def test_vectors_equal_a_plain_sum_over_trigrams(monkeypatch):
    monkeypatch.setattr(language, "TRIGRAMS_AT_ONCE", 7)
    texts = ["The quick brown fox", None, "", "1 2 3", "Éa b", "日本語 の 文章", "x"]
    slots, (first, second, third) = language._letter_slots(), language._letter_vectors()
    for text, got in zip(texts, language.text_vectors(pa.array(texts)), strict=True):
        own = [0] + [int(slots[ord(char)]) for char in text or ""] + [0]
        own = [s for i, s in enumerate(own) if i == 0 or s or own[i - 1]]
        expected = np.zeros(language.DIMENSIONS)
        for a, b, c in zip(own, own[1:], own[2:]):
            expected += (first[a].astype(int) * second[b] * third[c]) if b else 0
        # A text that starts with a letter has no gap before it.
        plain = expected if not text or not slots[ord(text[0])] else expected - (first[0].astype(int) * second[own[1]] * third[own[2]])
        assert np.array_equal(got, plain)


def test_memory_does_not_grow_with_trigrams():
    letters = np.random.default_rng(1).integers(0x4E00, 0x9FFF, 2_000_000).astype("<u4").tobytes().decode("utf-32-le")
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert np.any(language.text_vectors(pa.array([letters])))
    megabytes = (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / (1 << 10 if sys.platform != "darwin" else 1 << 20)
    assert megabytes < 1000
