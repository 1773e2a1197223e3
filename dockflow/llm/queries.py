"""Corpus queries over the tables of a folder; each applies one operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.boilerplate import remove_boilerplate
from dockflow.llm.contamination import find_benchmark_passages, words_covered
from dockflow.llm.language import language_of, learn_languages
from dockflow.llm.licenses import BASE_PHRASES, MORE_PHRASES, NOTICES, count_words, license_spans
from dockflow.llm.near_duplicates import near_duplicate_classes
from dockflow.llm.packing import pack_documents
from dockflow.llm.personal_data import CERTAIN_KINDS, personal_data
from dockflow.llm.quality import judge_documents
from dockflow.llm.substrings import remove_repeated_passages
from dockflow.llm.token_planes import read_token_planes, write_token_planes
from dockflow.llm.toxicity import learn_toxicity, toxicity
from dockflow.session import new_work_dir, saved

TOKENIZER = "word_bpe_49k.json"


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of few rows, as each row may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents in a folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_path() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_plane_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token planes, read it back, and give each document's position and checksum."""
    path = new_work_dir(spark, "token-planes")
    write_token_planes(documents(spark, root), path, tokenizer_path(), end_id=1)
    tokens = read_token_planes(spark, path)
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 4096 ids, with a checksum of each piece."""
    pieces = pack_documents(documents(spark, root), new_work_dir(spark, "packing"), tokenizer_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def is_remainder(divisor: int, remainder: int) -> Column:
    """Whether a document's id falls into the part that is held out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of learning."""
    docs, held_out = documents(spark, root), is_remainder(4, 2)
    profiles = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain kinds, and all spans."""
    found = documents(spark, root).select("doc_id", personal_data("text").alias("found"))
    certain = F.filter("found", lambda s: s["kind"].isin(CERTAIN_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN_KINDS), F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    docs = find_benchmark_passages(documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"])))
    hit = docs.select("doc.doc_id", "n_words", words_covered(F.col("passages")).alias("n_hit"), items.alias("items"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return hit.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return judge_documents(documents(spark, root)).drop("text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, root))


def texts_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_boilerplate(documents(spark, root)).select("doc_id", "text", "lines_removed")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    left = remove_repeated_passages(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out of learning."""
    docs, held_out = documents(spark, root), is_remainder(3, 1)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or grants; ``n_base`` places name one in a common phrase."""
    docs = documents(spark, root)
    spans = license_spans(docs, BASE_PHRASES + MORE_PHRASES + NOTICES)
    base = F.col("notice") < len(BASE_PHRASES)

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    found = spans.groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("share").alias("score"),
    )
    joined = docs.select("doc_id", count_words("text").alias("n_words")).join(found, "doc_id", "left")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
