"""Token counts under a SentencePiece BPE model without encoding every word.

No piece of the vocabulary continues past a space, so texts can be cut before spaces and their
words counted apart. Most words are whole pieces: for those that encode alone as one token,
proven once per worker with the model itself, the count is 1 by lookup. Only the rest is merged,
once per distinct word and block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import textblocks

SPACE_MARK = "▁"
BLOCK_BYTES = 8 << 20


@cache
def whole_tokens(model: str):
    """The model and the words, each with a space before it, that it encodes as one token."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
        raise ValueError("this vocabulary has pieces that run past a space")
    words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and SPACE_MARK not in p[1:] and len(p) > 1]
    proven = [w for w, ids in zip(words, library.encode(words, num_threads=1)) if len(ids) == 1]
    return library, pa.array([b" " + w.encode() for w in proven], pa.binary())


def _count(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, proven = whole_tokens(model)
        for block in textblocks.blocks(batches, limit=BLOCK_BYTES):
            bounds = textblocks.word_starts(block.bytes, block.starts)
            codes, words = textblocks.distinct(block.bytes, bounds)
            counts = np.ones(len(words), np.int64)
            rest = np.flatnonzero(~pc.is_in(words, value_set=proven).to_numpy(zero_copy_only=False))
            # The model puts a space before what it encodes, which stands for the word's own.
            texts = [w.decode("utf-8", "replace")[1:] for w in words.take(pa.array(rest)).to_pylist()]
            counts[rest] = [len(ids) if text else 1 for text, ids in zip(texts, library.encode(texts, num_threads=1))]
            each = counts[codes]
            first = textblocks.per_document(bounds, block.starts)
            # A document's first word keeps all its characters.
            filled = np.flatnonzero(np.diff(first))
            at = first[filled]
            starts = [block.bytes[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace") for i in at]
            each[at] = [len(ids) for ids in library.encode(starts, num_threads=1)]
            total = np.diff(np.concatenate([[0], np.cumsum(each)])[first])
            # Where a text holds the mark itself, the model takes it for a space.
            for i in textblocks.holding(block, SPACE_MARK.encode()):
                total[i] = len(library.encode(block.text(i)))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array(np.diff(block.starts)), pa.array(total)],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Counts are those of encoding the whole text without begin or end tokens. Null and empty
    texts have none. Every input row gives one row, in one pass without a shuffle.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = docs.mapInArrow(_count(model), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
