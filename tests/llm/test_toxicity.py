"""The grammar of toxic clauses on made-up sentences, and its transducers against a plain reading."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm.toxicity import INSULT, NEGATED_INSULT, NEGATION, NEGATION_REACH, PATTERNS, REPORT, TARGET, CLAUSE, clause_patterns, pattern_counts


@pytest.mark.parametrize("text, pattern", [
    ("what an idiot", "insult"), ("you are an idiot", "targeted insult"), ("an idiot like you", "targeted insult"),
    ("you are not an idiot", "negated insult"), ("not that it matters here but you idiot", "targeted insult"),
    ("he said you are an idiot", "reported insult"), ("you are an idiot, he said", "reported insult"),
    ("He said nothing. You are an idiot", "targeted insult"), ("i will kill you", "targeted threat"), ("never kill them", "negated threat"),
])
def test_clauses_are_read_as_a_whole(text, pattern):
    counts = pattern_counts(pa.array([text]), np.zeros(0, np.uint64))[0]
    assert dict(zip(PATTERNS, counts, strict=True)) == {name: float(name == pattern) for name in PATTERNS}


def test_composed_transducers_equal_a_plain_reading():
    rng = random.Random(1)
    for _ in range(300):
        symbols = rng.choices([0, INSULT, TARGET, NEGATION, REPORT], [6, 3, 1, 2, 1], k=rng.randint(1, 12))
        expected = []
        for place, symbol in enumerate(symbols):
            if symbol == INSULT:
                negated = NEGATION in symbols[max(0, place - NEGATION_REACH) : place]
                expected.append(("reported " if REPORT in symbols else "negated " if negated else "targeted " if TARGET in symbols else "") + "insult")
        assert clause_patterns(symbols) == expected
    assert CLAUSE.output.shape == (4 * (NEGATION_REACH + 1), 8) and NEGATED_INSULT in CLAUSE.output


def test_every_further_match_counts():
    once, thrice, often = pattern_counts(pa.array(["you idiot. " * n for n in (1, 3, 1000)]), np.zeros(0, np.uint64)).sum(axis=1)
    assert (once, thrice) == (1, 2) and often > 9
