"""Token-id files: a tokenized corpus in document order, as small as frequent ids allow.

Ids are replaced by their frequency rank over the whole corpus and written in byte-aligned
variable length with separate control bytes (``varbytes``), so most take one byte. A folder
holds two Parquet tables: ``ranks``, the id of each rank, and ``blocks``, runs of documents with
their coded ids. Spark writes them, so a folder can lie in any store and a lost task is redone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm import textblocks, varbytes, vocab
from adtrail.session import materialize

BLOCK_BYTES = 8 << 20
_BLOCKS = "part int, first long, total long, doc_ids array<long>, sizes array<long>, control binary, data binary"


def _id_type(tokenizer: str, end_id: int) -> np.dtype:
    """The smallest integers that hold every id."""
    most = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    return np.dtype("<u2" if most <= 1 << 16 else "<u4")


def _encode(docs: DataFrame, tokenizer: str, end_id: int, kind: np.dtype) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, the end id included, as integers of ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocab.vocabulary(tokenizer)
        for block in textblocks.blocks(batches, limit=BLOCK_BYTES):
            ids, ends = words.encode(block)
            ids = np.insert(ids.astype(kind), ends[1:], end_id)
            ends = (ends + np.arange(len(ends))) * kind.itemsize
            own = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([block.rows.column(0), own], ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids binary")


def _id_counts(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each id occurs in the corpus: ``id``, ``n``; at most as many rows as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for block in textblocks.blocks(batches, "ids"):
            own = np.bincount(block.bytes.view(kind), minlength=len(total))
            own[:len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Write the ids of all documents, each ended by ``end_id``, in ascending ``doc_id`` order to
    the new folder ``folder``. Null ids come first; null and empty texts are the end id alone.

    Texts are encoded once; counting, sorting and writing work on their ids."""
    spark, kind = docs.sparkSession, _id_type(tokenizer, end_id)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = materialize(_encode(docs, tokenizer, end_id, kind))
    ranks = sorted(_id_counts(encoded, kind).collect(), key=lambda r: (-r.n, r.id))
    ids = [r.id for r in ranks]
    spark.createDataFrame(list(enumerate(ids)), "rank int, id int").coalesce(1).write.parquet(f"{folder}/ranks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rank = 0, np.zeros(max(ids, default=0) + 1, np.uint32)
        rank[ids] = np.arange(len(ids))
        for block in textblocks.blocks(batches, "ids"):
            own, sizes = rank[block.bytes.view(kind)], np.diff(block.starts) // kind.itemsize
            control, data = varbytes.pack(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first], pa.int64()), pa.array([len(own)], pa.int64()),
                 pa.array([block.rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                [c.split()[0] for c in _BLOCKS.split(", ")])
            first += len(own)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, the document's ids as little-endian unsigned 32-bit integers."""
    ids = [r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()]
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # One row per written partition, so this window and broadcast stay small at any size.
    parts = blocks.groupBy("part").agg(F.sum("total").alias("own"))
    before = F.sum("own").over(Window.orderBy("part")) - F.col("own")
    blocks = blocks.join(F.broadcast(parts.select("part", before.alias("before"))), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(ids, "<u4")
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                own = table[varbytes.unpack(row["control"], row["data"], row["total"])].tobytes()
                ends = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first"] + row["before"]), pa.array(row["sizes"], pa.int64()),
                     pa.array([own[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("first", "total", "before", "doc_ids", "sizes", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
