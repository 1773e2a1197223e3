"""Near-duplicate classes against the exact similarity of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from dockflow.llm.near_duplicates import divided_bands, element_sets, near_duplicate_classes, remaining_links, shared_elements, signatures, spanning_links


def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def jaccard(a: str, b: str) -> float:
    one, other = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return (one & other).total() / max(1, (one | other).total())


def edited(words: list[str], rng: random.Random, changes: int) -> str:
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"new{rng.random()}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    """Made-up families of texts with few or many changed words, on both sides of the limit."""
    rng, texts = random.Random(5), []
    for family in range(12):
        words = [f"f{family}w{rng.randrange(400)}" for _ in range(rng.choice([30, 120, 300]))]
        texts += [edited(words, rng, rng.choice([0, 1, 2, 3, 5, 9])) for _ in range(12)]
    rng.shuffle(texts)
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if jaccard(texts[a], texts[b]) >= 0.8:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    missed = [i for i in got if got[i] != find(i)]
    assert all(got[i] > find(i) for i in missed)  # nothing is joined that isn't alike
    assert len(missed) <= 0.02 * len(texts)


def test_pages_of_one_template_stay_apart_with_few_links(spark):
    """Pages that differ in five words are 0.77 alike, so none belong together; two of them are copies but for a word."""
    rng = random.Random(6)
    template = [f"t{i}" for i in range(200)]
    texts = [edited(template, rng, 5) for _ in range(700)]
    texts += [edited(texts[350].split(), rng, 1)]
    docs = table(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    joined = [i for i in got if got[i] != i]
    assert 700 in joined and got[700] == 350
    assert all(max(jaccard(texts[i], texts[j]) for j in range(701) if j != i) >= 0.8 for i in joined) and len(joined) < 10
    signed = docs.select("doc_id", signatures("text").alias("s")).select("doc_id", "s.*")
    cells = divided_bands(signed, spark.createDataFrame([], "node long, root long")).cache()
    assert remaining_links(cells, element_sets(docs, cells), 0.8).count() <= 20 < cells.count()


def test_spanning_links_keep_everything_together():
    rng = np.random.default_rng(3)
    for share in (0.0, 0.02, 0.1, 0.9):
        linked = rng.random((40, 60)) < share

        def components(pairs) -> set[frozenset]:
            groups = [{("a", i)} for i in range(40)] + [{("b", i)} for i in range(60)]
            for a, b in pairs:
                one, other = (next(g for g in groups if x in g) for x in (("a", a), ("b", b)))
                if one is not other:
                    groups.remove(other)
                    one |= other
            return {frozenset(g) for g in groups}

        a, b = spanning_links(linked)
        assert linked[a, b].all() and len(a) == 100 - len(components(zip(a, b, strict=True)))
        assert components(zip(a, b, strict=True)) == components(zip(*np.nonzero(linked), strict=True))


def test_shared_elements_equal_intersections():
    rng = np.random.default_rng(4)
    one, other = ([np.unique(rng.integers(0, 30_000, n)).astype(np.uint32) for n in sizes] for sizes in ([0, 5, 9000, 20_000], [7000, 0, 25_000]))
    assert shared_elements(one, other).tolist() == [[len(np.intersect1d(a, b)) for b in other] for a in one]
