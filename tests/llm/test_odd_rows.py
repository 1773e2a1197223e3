"""Every operator over odd rows: nulls, empty and repeated texts, extra columns, and no rows at all."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockflow.llm import queries

LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
ROWS = [
    (1, "One line of text that is long enough.\nshared line\n" * 3, "en", "a"), (2, "One line of text that is long enough.\nshared line\n" * 3, "en", "b"),
    (3, None, "en", "a"), (4, "", None, None), (5, " \n\t ", "de", "a"), (6, "123 456 !!", None, "b"), (7, LONG, "en", "c"),
    (8, "éê 日本語 \U0001d4d0 \x00 <|endoftext|>", "fr", "c"), (9, "word", None, None), (10, "a " * 500, "en", "a"),
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that documents may have besides, named like those that operators add on the way.
EXTRA = ["start", "end", "ids", "first", "found", "spans", "line", "site", "host", "spread", "class_id", "shard", "lines_removed", "words", "toxic", "n", "label", "notice", "dotted.name"]

QUERIES = [queries.token_plane_digests, queries.predicted_languages, queries.packed_pieces, queries.personal_data_spans, queries.benchmark_overlap,
           queries.near_duplicates, queries.document_quality, queries.toxicity_scores, queries.texts_without_repeats, queries.texts_without_boilerplate]


@pytest.fixture(scope="module", params=["rows", "none"])
def folder(spark, request):
    root = tempfile.mkdtemp(prefix="dockflow-odd-")
    rows = [(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in ROWS] if request.param == "rows" else []
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({name: F.lit("x") for name in EXTRA})
    docs.write.parquet(f"{root}/documents.parquet")
    items = [(1, None), (2, ""), (3, "word"), (None, LONG[:200])] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(1, 1, 0), (7, None, None), (8, 0, 1)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, len(rows)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_every_document_has_a_result(spark, folder, query):
    root, rows = folder
    got = query(spark, root)
    assert got.select("doc_id").distinct().count() == rows
    assert query is queries.packed_pieces or got.count() == rows


def test_pipeline_stages_keep_columns_and_drop_texts_without_language(spark, folder):
    root, rows = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = queries.saved(stage(spark, docs, root), "odd")
        if name != "packing":
            assert docs.columns == columns
            assert docs.where("lines_removed <> 'x' OR `dotted.name` <> 'x'").isEmpty()
        if name == "language" and rows:
            assert {r.doc_id for r in docs.collect()} == {1, 2, 7, 8, 9, 10}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == ({1, 8, 10} if rows else set())


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 34", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "plain words", None)]


def test_tokenizer_comes_from_its_folder():
    assert os.path.exists(queries.tokenizer_path())
