"""Packing of tokenized examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many loss-bearing tokens. Each
task keeps a window of pending examples and fills one sequence after another: of the examples
that fit in every limit, it takes the one whose needs have the largest dot product with the room
that is left. When none fits, it cuts one to fill the sequence. What can't be filled up is cut
into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import textblocks, vocab

BLOCK_BYTES = 8 << 20
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


@dataclass(frozen=True)
class Limits:
    """Room of one sequence. ``window``: examples that a task weighs against each other."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    window: int = 256


class Packer:
    """Fills sequences from a stream of examples and keeps the rows of finished ones."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        #: Pending examples: id, ids, next position, first position that bears loss.
        self.pending: list[list] = []
        self.needs = np.zeros((limits.window, 3))
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, loss_from: int = 0) -> None:
        """Take an example; whole sequences of a long one are cut off at once."""
        at, size = 0, self.limits.tokens
        while len(ids) - at >= size and self._loss(at, at + size, loss_from) <= self.limits.loss_tokens:
            self._close([(doc_id, ids, at, at + size, loss_from)])
            at += size
        if at < len(ids):
            self.needs[len(self.pending)] = len(ids) - at, 1, self._loss(at, len(ids), loss_from)
            self.pending.append([doc_id, ids, at, loss_from])
            if len(self.pending) == self.limits.window:
                self._fill()

    def finish(self) -> None:
        while self.pending:
            self._fill()

    @staticmethod
    def _loss(start: int, end: int, loss_from: int) -> int:
        return max(0, end - max(start, loss_from))

    def _fill(self) -> None:
        """Fill one sequence from the pending examples."""
        left, pieces = self.room.copy(), []
        while self.pending and left[0] and left[1]:
            needs = self.needs[:len(self.pending)]
            score = (needs / self.room) @ (left / self.room)
            fits = (needs <= left).all(axis=1)
            i = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
            doc_id, ids, start, loss_from = self.pending[i]
            end = min(len(ids), start + int(left[0]), max(start, loss_from) + int(left[2]))
            if end == start:
                break
            pieces.append((doc_id, ids, start, end, loss_from))
            left -= (end - start, 1, self._loss(start, end, loss_from))
            if end < len(ids):
                self.pending[i][2] = end
                self.needs[i] = len(ids) - end, 1, self._loss(end, len(ids), loss_from)
            else:
                last = self.pending.pop()
                if i < len(self.pending):
                    self.pending[i] = last
                    self.needs[i] = self.needs[len(self.pending)]
        self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        """Write a sequence, or as many as its length has powers of two if it isn't full."""
        total = sum(end - start for _, _, start, end, _ in pieces)
        full = total == self.limits.tokens
        offset, room = 0, total if full else 1 << total.bit_length() - 1
        for doc_id, ids, start, end, loss_from in pieces:
            while start < end:
                stop = min(end, start + room - offset)
                part = np.ascontiguousarray(ids[start:stop], "<u4")
                self.rows.append((doc_id, start, stop - start, zlib.crc32(part), len(ids), self.sequence, offset,
                                  self._loss(start, stop, loss_from)))
                offset += stop - start
                start = stop
                if offset == room:
                    total -= room
                    self.sequence += 1
                    offset, room = 0, 1 << max(total, 1).bit_length() - 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in SCHEMA.split(", ")])


def _packed(examples: Iterator[Iterator[tuple]], limits: Limits) -> Iterator[pa.RecordBatch]:
    packer = Packer(limits, TaskContext.get().partitionId() << 40)
    for group in examples:
        for example in group:
            packer.add(*example)
        yield packer.batch()
    packer.finish()
    yield packer.batch()


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenized examples: ``doc_id``, ``ids`` (array) and, if there, ``loss_from``, the
    first position that bears loss, as after a prompt (missing or null: 0).

    Returns one row per piece: its document and place there, the CRC-32 of its ids, its sequence
    and place there, and its loss-bearing tokens. Each id lies in exactly one piece. Examples
    with null or no ids give no piece. Tasks pack their own rows, without a shuffle.
    """
    loss_from = F.col("loss_from") if "loss_from" in examples.columns else F.lit(0)
    examples = examples.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"), F.coalesce(loss_from, F.lit(0)).cast("int"))

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids, start in zip(*(batch.column(i) for i in range(3))):
            if ids.is_valid:
                yield doc_id.as_py(), ids.values.to_numpy(zero_copy_only=False), start.as_py()

    return examples.mapInArrow(lambda batches: _packed(map(read, batches), limits), SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, limits: Limits = Limits()) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file, end each with ``end_id``, and pack them as
    ``pack`` does, in one pass. Null and empty texts are the end token alone; every token bears
    loss."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def read(block: textblocks.Block) -> Iterator[tuple]:
        ids, ends = vocab.vocabulary(tokenizer).encode(block)
        for doc_id, a, b in zip(block.rows.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
            yield doc_id, np.append(ids[a:b], np.int32(end_id))

    return docs.mapInArrow(lambda batches: _packed(map(read, textblocks.blocks(batches, limit=BLOCK_BYTES)), limits), SCHEMA)
