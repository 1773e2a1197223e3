"""Corpus operators against plain versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm import boilerplate, components, contamination, near_duplicates, packing, personal_data, quality, queries, substrings, token_planes, tokens

ALPHABET = list("ab'sS tTrR.,!?<|>é日—“1 \n ;#$") + ["<|endoftext|>", "  ", "\x01"]


def _texts(n: int, longest: int = 40) -> list[str]:
    rng = random.Random(n)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def _words(n: int, longest: int, letters: str = "ab") -> list[str]:
    rng = random.Random(n + longest)
    return [" ".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def _table(spark, texts, source=None):
    rows = [(i, text, source[i] if source else "a") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_pieces_give_the_ids_of_whole_texts():
    texts, plain = _texts(3000), Tokenizer.from_file(queries.tokenizer_path())
    for text, ids in zip(texts, tokens.encode_texts(pa.array(texts), queries.tokenizer_path(), 7).to_pylist(), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7], text


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 9, 4096, 70_001])
def test_planes_round_trip(plane_bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4")
    assert np.array_equal(token_planes.from_planes(token_planes.to_planes(ids, plane_bits), n, plane_bits), ids)


def test_token_tables_and_sequences_hold_every_id_in_place(spark):
    texts, path = _texts(300, 200), queries.tokenizer_path()
    plain = [np.frombuffer(x, "<u4").tolist() for x in tokens.encode_texts(pa.array(texts), path, 2).to_pylist()]
    folder, docs = tempfile.mkdtemp(), _table(spark, texts)
    token_planes.write_token_planes(docs, f"{folder}/planes", path, 2)
    rows = sorted(token_planes.read_token_planes(spark, f"{folder}/planes").collect(), key=lambda r: r.start)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == plain
    pieces = packing.pack_documents(docs, f"{folder}/packed", path, 2, length=64)
    found = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert [found[i] for i in range(len(texts))] == plain
    sequences = [np.frombuffer(r.ids, "<u4") for r in packing.assemble_sequences(pieces, 0, 64).collect()]
    assert {len(s) for s in sequences} == {64} and len(sequences) == -(-sum(map(len, plain)) // 64)


def test_personal_data_equals_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789012..--  +@@aé().()") for _ in range(rng.randint(0, 45)))
        want = set()
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                right = {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                         "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}
                want |= {(kind, *m.span())} if right[kind] else set()
        assert {(s["kind"], s["start"], s["end"]) for s in personal_data.find_spans(text) if s["kind"] in plain} == want


def test_checksums_and_context():
    # Published example numbers, not real accounts.
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    assert [s["kind"] for s in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32 IN USE")] == ["iban"]
    assert personal_data.find_spans("part 078-05-1120") == [] and personal_data.find_spans("SSN 078-05-1120")[0]["kind"] == "national_id"


@pytest.mark.parametrize("short", [True, False])
def test_benchmark_passages_equal_plain_search(short):
    texts, items = _words(80, 60, "abcA"), [t for t in _words(8, 30, "abc") if short or len(t.split()) >= 10]
    suffixes = contamination.test_suffixes([(str(i), t) for i, t in enumerate(items)])
    for text, found in zip(texts, contamination._passages(pa.array(texts), suffixes).to_pylist(), strict=True):
        words, hit = text.lower().split(), {}
        for i, item in enumerate(map(str.split, items)):
            n = min(10, len(item))
            for k in range(len(item) - n + 1):
                hit.setdefault(i, set()).update(p + j for p in range(len(words) - n + 1) if n and words[p : p + n] == item[k : k + n] for j in range(n))
        got = {}
        for m in found["passages"]:
            got.setdefault(int(m["item_id"]), set()).update(range(m["start"], m["start"] + m["length"]))
        assert got == {i: places for i, places in hit.items() if places}


def test_benchmarks_of_any_size_give_the_same_passages(spark):
    """A benchmark joined by windows against one sent to all tasks, with copies, nulls and repeated ids."""
    texts, items = [*_words(200, 60, "abcA"), None, "", "b a"], [*_words(12, 30, "abc"), "b a", "", None]
    docs = _table(spark, [*texts, *texts[:50]]).withColumns({"doc_id": F.col("doc_id") % 200, "key": F.lit("x"), "dotted.name": F.lit("x")})
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, "c b a")], "item_id long, text string")
    small, large = (contamination.find_benchmark_passages(docs, benchmark, size) for size in (1 << 20, 0))
    assert small.select("doc.*").columns == docs.columns

    def rows(found):
        covered = found.select("doc.doc_id", "doc.text", "n_words", contamination.words_covered(F.col("passages")), F.array_sort("passages").cast("string"))
        return sorted(map(tuple, covered.collect()), key=repr)

    assert rows(small) == rows(large)
    for _, text, n_words, n_hit, _ in rows(large):
        words, hit = (text or "").lower().split(), set()
        for item in ((i or "").split() for i in [*items, "c b a"]):
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else ()
            hit.update(p + j for p in range(len(words) - n + 1) if tuple(words[p : p + n]) in windows for j in range(n))
        assert (n_words, n_hit) == (len(words), len(hit))


def test_near_duplicates_are_one_class_and_others_are_not(spark):
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(20)]
    changed = [[*base[:100], "new", *base[101:]] for base in bases]
    texts = [" ".join(words) for words in [*bases, *changed, *bases[:5]]] + ["short text", "short text", None, ""]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_table(spark, texts)).collect()}
    assert got == {i: i % 20 if i < 45 else 45 + 2 * ((i - 45) // 2) for i in range(len(texts))}


def test_edited_copies_join_an_original_in_their_midst(spark):
    rng = random.Random(2)
    original = [f"w{rng.randrange(5000)}" for _ in range(204)]
    texts = []
    for i in range(1001):  # invented copies: 0.82 like the original, but less than 0.8 like one another
        words = list(original)
        for place in rng.sample(range(5, 200, 6), 4) if i != 500 else []:
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(_table(spark, texts)).collect()} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {300: 200}


def test_repeated_passages_equal_plain_removal(spark):
    texts = _words(40, 300) + ["a " * 60, None]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if (window := tuple(words[k : k + 20])) in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    assert {r.doc_id: r.text for r in substrings.remove_repeated_passages(_table(spark, texts)).collect()} == want


def test_text_rules_equal_plain_counts(spark):
    texts = _words(60, 60) + _texts(40, 90)
    for r in quality.text_rules(_table(spark, texts)).collect():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]), [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs, hit = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7)), set()
        for i in range(len(words) - 7):
            hit |= set(range(i, i + 8)) if runs[tuple(words[i : i + 8])] > 1 else set()
        symbols = len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit))


def test_common_lines_count_and_the_first_document_keeps_them(spark):
    docs = _table(spark, [f"menu  home {i}\n" + " ".join("abcdef"[i] * k for k in range(1, 6)) for i in range(6)])
    assert {r.doc_id: r.common_words for r in quality.common_words(docs, "source", 5).collect()} == {i: 3 for i in range(1, 6)}
    assert quality.common_words(docs, "source", 6).count() == 0


def test_documents_of_a_small_host_can_be_depleted(spark):
    menu = " ".join(f"menu{chr(97 + i)}" for i in range(20))
    docs = _table(spark, [f"{menu}\nown {chr(97 + i)}" for i in range(8)])
    assert {r.doc_id: r.kept for r in quality.judge_documents(docs).collect()} == {i: i == 0 for i in range(8)}


def test_common_lines_leave_the_text(spark):
    docs = _table(spark, [f"Page {i} of 9\n\nown {chr(97 + i)}\nlast" if i < 7 else None for i in range(8)])
    got = {r.doc_id: r.text for r in quality.judge_documents(docs).collect()}
    assert got == {0: "Page 0 of 9\n\nown a\nlast", 7: None} | {i: f"\nown {chr(97 + i)}" for i in range(1, 7)}


def test_lines_of_many_sites_go_from_all_documents_but_the_first(spark):
    texts = [f"notice\nown {i}\n" + ("few" if i < 4 else "") for i in range(12)]
    cleaned = boilerplate.remove_boilerplate(_table(spark, texts, [f"s{i % 6}" for i in range(12)]), least_sites=6)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t if i == 0 else t.removeprefix("notice\n") for i, t in enumerate(texts)}


def test_held_out_languages_and_toxic_texts_are_found(spark, root_large):
    labels = spark.read.parquet(f"{root_large}/labels.parquet")
    docs = spark.read.parquet(f"{root_large}/documents.parquet").select("doc_id", "lang").join(labels, "doc_id", "left")
    found = queries.predicted_languages(spark, root_large).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    scored = queries.toxicity_scores(spark, root_large).where("held_out").join(docs, "doc_id").where("toxic IS NOT NULL")
    right = scored.where("predicted = 1 AND toxic = 1").count()
    assert right > 0.9 * scored.where("predicted = 1").count() and right > 0.75 * scored.where("toxic = 1").count()
