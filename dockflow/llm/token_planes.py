"""Token ids in a compact binary table: byte or bit planes compressed with Zstandard.

Documents are ordered by id, encoded, and cut into chunks of whole documents.  The ids of a chunk
are cut into blocks of fixed size; each block is transposed into planes, so that the rarely used
high bytes lie together, and every plane is compressed by itself.  Chunks are rows of a Parquet
table, so Spark's commit protocol leaves exactly one copy of each, on any file system Spark
writes, and a reader can pick chunks by document id.  A second table indexes the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.offsets import shard_starts
from dockflow.llm.tokens import encode_texts
from dockflow.llm.words import slices

BLOCK_IDS = 1 << 16

CHUNKS = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, plane_bits int, planes array<binary>"
TOKENS = "doc_id long, start long, ids binary"


def to_planes(ids: np.ndarray, plane_bits: int, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed planes of each block of ids: 4 byte planes or 32 bit planes a block."""
    packer, planes = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), block_ids):
        cells = ids[start : start + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            cells = np.unpackbits(cells, axis=1)
            planes += [packer.compress(np.packbits(plane).tobytes()) for plane in cells.T]
        else:
            planes += [packer.compress(plane.tobytes()) for plane in cells.T]
    return planes


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpacker, width, blocks = zstandard.ZstdDecompressor(), 32 // plane_bits, []
    for k, start in enumerate(range(0, n_ids, block_ids)):
        size = min(block_ids, n_ids - start)
        rows = [np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes[k * width : (k + 1) * width]]
        if plane_bits == 1:
            cells = np.packbits(np.stack([np.unpackbits(row, count=size) for row in rows], axis=1), axis=1)
        else:
            cells = np.stack(rows, axis=1)
        blocks.append(np.ascontiguousarray(cells).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_planes(docs: DataFrame, path: str, tokenizer: str, end_id: int, plane_bits: int = 8) -> None:
    """Encode ``text`` of all documents and write ``path``/chunks and ``path``/index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every document ends with
    ``end_id``; a null or empty text has only that id.  Documents of equal id are kept, next to
    each other in any order; a null id comes first.  ``plane_bits`` is 8 or 1.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                encoded = encode_texts(texts, tokenizer, end_id)
                lengths = np.diff(np.frombuffer(encoded.buffers()[1], np.int64)[: len(texts) + 1]) // 4
                ids = np.frombuffer(encoded.buffers()[2], "<u4")
                row = {"shard": shard, "first": first, "n_ids": len(ids), "lengths": lengths.tolist()}
                row |= {"doc_ids": batch.column(0).slice(at, len(texts)).to_pylist()}
                yield pa.RecordBatch.from_pylist([row | {"plane_bits": plane_bits, "planes": to_planes(ids, plane_bits)}], schema)
                first, at = first + len(ids), at + len(texts)

    schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary()))])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    written = docs.sparkSession.read.schema(CHUNKS).parquet(f"{path}/chunks")
    index = written.select("shard", "first", "n_ids", F.array_min("doc_ids").alias("least_doc_id"), F.array_max("doc_ids").alias("greatest_doc_id"))
    starts = F.broadcast(shard_starts(written, "n_ids"))
    index = index.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("first")).drop("shard_start")
    index.write.parquet(f"{path}/index")


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Chunks are decoded where they are read;
    only the start of each shard is sent to all tasks, one row for each task that wrote.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["plane_bits"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(ids)])
                starts = pa.array(row["shard_start"] + row["first"] + ends - lengths)
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), starts, raw.cast(pa.binary())], ["doc_id", "start", "ids"])

    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index")
    starts = index.where("first = 0").groupBy("shard").agg(F.min("start").alias("shard_start"))
    return chunks.join(F.broadcast(starts), "shard").mapInArrow(documents, TOKENS)
