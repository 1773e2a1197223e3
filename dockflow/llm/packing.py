"""Pack documents into training sequences: concatenate all token ids and cut at fixed lengths.

The first pass encodes every document and notes its position among the ids of its task; the
second adds the ids of all tasks before.  From its position in the whole corpus each document
knows which sequences it falls into, so no ids are moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.offsets import shard_starts
from dockflow.llm.tokens import encode_texts
from dockflow.llm.words import slices

ENCODED = "shard int, doc_id long, first long, n_ids long, ids binary"


def encode_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text`` of all documents into a table at ``path``, with positions inside each shard."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids = encode_texts(texts, tokenizer, end_id)
                ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(texts) + 1] // 4
                columns = [pa.array(np.full(len(texts), shard, np.int32)), batch.column(0).slice(at, len(texts)).cast(pa.int64()),
                           pa.array(first + ends[:-1]), pa.array(np.diff(ends)), ids.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "first", "n_ids", "ids"])
                first, at = first + int(ends[-1]), at + len(texts)

    docs.select("doc_id", "text").mapInArrow(encode, ENCODED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(ENCODED).parquet(path)


def pack_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids; only the last sequence is shorter.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document ends with
    ``end_id``; a null or empty text has only that id.  Rows of equal id are packed one by one.
    Encoded documents are kept at ``path``.  Columns: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, little-endian unsigned 32-bit integers.
    """
    encoded = encode_documents(docs, path, tokenizer, end_id)
    placed = encoded.join(F.broadcast(shard_starts(encoded, "n_ids")), "shard").withColumn("at", F.col("shard_start") + F.col("first"))
    size = F.lit(length)

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * size - F.col("at"), F.col("n_ids"))
        ids = F.col("ids").substr((start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        return F.struct(start.alias("start"), (end - start).alias("length"), F.col("n_ids").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (F.col("at") + start - sequence * size).alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("n_ids") - 1) / size))
    return placed.select("doc_id", F.inline(F.transform(sequences, piece)))


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Whole sequences: ``sequence_id`` and ``ids``, little-endian 32-bit, the last padded with ``pad_id``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(F.array_join(F.transform(ordered, lambda piece: piece["ids"]), "").alias("ids"))
    padding = F.lit(pad_id.to_bytes(4, "little").hex().upper() * length)
    return joined.select("sequence_id", F.unhex(F.substring(F.concat("ids", padding), 1, length * 8)).alias("ids"))
