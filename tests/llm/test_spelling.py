"""Spelling variants against a comparison of all words with one another."""

from __future__ import annotations

import random

from dockflow.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(word, forms[word], root(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()}


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé÷ÿz", k=rng.randint(1, 7))) for _ in range(700)} | {"aaaaaaa", "aaaaaa", "aaaaa", "日本語", "日本", "𝓐bcd", "𝓑bcd"}
    counts = {word: rng.choice([1, 2, 2, 3, 5, 9, 20, 45, 100]) for word in sorted(words)}
    got = spelling_variants(spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long"))
    got = [tuple(row) for row in got.collect()]
    assert len(got) == len(counts) and set(got) == plain_variants(counts)


def test_forms_lead_to_their_root(spark):
    chain = ["aaaaaaaa", "baaaaaaa", "bbaaaaaa", "bbbaaaaa", "bbbbaaaa", "bbbbbaaa", "bbbbbbaa"]
    got = spelling_variants(spark.createDataFrame([(word, 3 * 2**i) for i, word in enumerate(chain)], "word string, n long"))
    assert {row.word: row.root for row in got.collect()} == dict.fromkeys(chain, chain[-1])


def test_words_are_counted_over_all_texts(spark):
    texts = ["Hello hello-HELLO wörld", None, "", "Wörld wörld\nWÖRLD WÖRLD x", "helŁlo 12345 abcdé2abcdé " + "long " * 5000, "abcdé"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {tuple(row) for row in count_words(docs).collect()} == {("hello", 3), ("wörld", 3), ("abcdé", 3)}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
