"""Prepare a document corpus for training: from raw documents to packed sequences.

Each stage reads the table that the one before it wrote, so a lost executor or a stopped run costs
one stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.boilerplate import remove_boilerplate
from dockflow.llm.contamination import find_benchmark_passages
from dockflow.llm.language import language_of, learn_languages
from dockflow.llm.near_duplicates import near_duplicate_classes
from dockflow.llm.packing import pack_documents
from dockflow.llm.queries import bound_batches, documents, tokenizer_path
from dockflow.session import new_work_dir, saved

END_ID = 2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a letter; ``lang`` becomes the predicted one, also where it was null.

    If no document has both a text and a language, there is nothing to predict from, and ``lang``
    stays as it is.
    """
    bound_batches(spark)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    profiles = learn_languages(docs)
    return docs.withColumn("lang", language_of("text", profiles)["lang"]) if profiles else docs


def remove_spread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of all documents but one; drop documents left blank."""
    count = max(docs.columns, key=len) + "_removed"  # no column of the documents
    cleaned = remove_boilerplate(docs, count_column=count).where((F.col(f"`{count}`") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the least id of every near-duplicate class."""
    bound_batches(spark)
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    bound_batches(spark)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("passages") == 0).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of 4096."""
    bound_batches(spark)
    return pack_documents(docs, new_work_dir(spark, "packing"), tokenizer_path(), END_ID)


STAGES = [
    ("language", identify_language),
    ("lines", remove_spread_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmarks", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
