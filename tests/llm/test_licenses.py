"""License notices against a plain search, and notices with changed words."""

from __future__ import annotations

import random
import re

from dockflow.llm.licenses import BASE_PHRASES, MORE_PHRASES, NOTICES, license_spans
from dockflow.llm.queries import license_notices

PHRASES = BASE_PHRASES + MORE_PHRASES


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def spans(spark, texts, notices):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return license_spans(docs, notices).collect()


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    words = sorted({word for phrase in PHRASES for word in words_of(phrase.text)}) + ["é", "Çc"]
    texts = [None, "", "mit license", "CC BY-NC " * 300, "cc by nc by nc cc by nc"]
    for _ in range(300):  # made-up texts of phrases, parts of phrases and single words
        parts = [rng.choice([rng.choice(PHRASES).text.upper(), rng.choice(words), rng.choice(PHRASES).text[:12]]) for _ in range(rng.randint(1, 12))]
        texts.append(rng.choice([" ", ".\n", ", "]).join(parts))
    expected = set()
    for doc_id, text in enumerate(texts):
        own = words_of(text)
        for number, phrase in enumerate(PHRASES):
            size = len(words_of(phrase.text))
            expected |= {(doc_id, number, start, start + size) for start in range(len(own)) if own[start : start + size] == words_of(phrase.text)}
    got = [(r.doc_id, r.notice, r.start, r.end) for r in spans(spark, texts, PHRASES)]
    assert len(got) == len(set(got)) and set(got) == expected


def test_notices_with_changed_words_are_found_once_where_they_stand(spark):
    texts = []
    for notice in NOTICES:
        own = words_of(notice.text)
        changed = own[:5] + ["really"] + own[5:9] + own[10:]  # a word added, another left out
        texts += [f"intro words here {notice.text} and the end", " ".join(["so", *changed, "end"]), f"{notice.text}. {notice.text}"]
    got = spans(spark, texts, NOTICES)
    for number, notice in enumerate(NOTICES):
        size = len(words_of(notice.text))
        found = [[(r.start, r.end) for r in got if (r.doc_id, r.notice) == (3 * number + k, number)] for k in range(3)]
        assert found[0] == [(3, 3 + size)]
        ((start, end),) = found[1]
        assert start == 1 and size - 1 <= end <= size + 1  # a last word alone after a change is in no run of three
        assert sorted(found[2]) == [(0, size), (size, 2 * size)]


def test_common_words_of_notices_are_no_notice(spark):
    texts = ["the rights to use a copy of this software", "you can redistribute it and use in source and binary forms", "the license and the mit"]
    assert spans(spark, texts, PHRASES + NOTICES) == []


def test_query_has_a_row_for_every_document(spark, tmp_path):
    texts = [None, "no words of law", "Released under the MIT License. CC BY-NC, GNU General Public License, version 3"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(row) for row in license_notices(spark, str(tmp_path)).collect())
    assert got == [(0, 0, 0, None, None, "", "", 0.0), (1, 4, 0, None, None, "", "", 0.0), (2, 14, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,gpl-3,mit", 1.0)]
