"""Byte-level BPE encoding and decoding of a corpus.

Encoding pays once per distinct word of the corpus, not once per occurrence:

1. Each task splits its documents into pre-tokens and notes, block by block, which distinct
   piece stands at each position.
2. The distinct pieces of every block are shuffled by their hash. The task that owns a piece
   encodes it once and answers every block that asked.
3. Answers and positions meet again by block, where ids are put back in order.

Only distinct pieces and packed positions are shuffled, never texts. A frequent word costs one
entry per block, however often it occurs, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import textblocks, varbytes, vocab

#: Bytes of text whose positions are coded together.
BLOCK_BYTES = 8 << 20
#: Distinct pieces that a task remembers; beyond it, it starts afresh and encodes some again.
REMEMBERED = 1_000_000

_FRAME = "block binary, doc_ids array<long>, sizes array<long>, owners binary, control binary, data binary"
_REQUEST = "block binary, owner int, sizes binary, pieces binary"
_ANSWER = "block binary, owner int, count long, control binary, data binary"


def _blocks(batches: Iterator[pa.RecordBatch], owners: int):
    """Blocks with their key, boundaries, positions as codes (frequent first), the distinct pieces'
    bytes and offsets in the order of codes, and the pieces' owners."""
    for block in textblocks.blocks(batches, limit=BLOCK_BYTES):
        bounds = textblocks.piece_starts(block.bytes, block.starts)
        codes, pieces = textblocks.distinct(block.bytes, bounds)
        order = np.argsort(-np.bincount(codes, minlength=len(pieces)), kind="stable")
        rank = np.empty(len(pieces), np.int32)
        rank[order] = np.arange(len(pieces))
        raw, stops = textblocks.string_buffer(pieces.take(pa.array(order)))
        owner = (textblocks.SliceHashes(raw)(stops[:-1], stops[1:]) % np.uint64(owners)).astype(np.int32)
        key = blake2b(block.bytes, digest_size=16)
        key.update(block.starts)
        yield block, key.digest(), bounds, rank[codes], raw, stops, owner


def _frames(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, key, bounds, codes, _, _, owner in _blocks(batches, owners):
            control, data = varbytes.pack(codes)
            sizes = np.diff(textblocks.per_document(bounds, block.starts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.binary()), pa.array([block.rows.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([owner.astype(np.uint16).tobytes()], pa.binary()),
                 pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["block", "doc_ids", "sizes", "owners", "control", "data"])
    return run


def _requests(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key, _, _, raw, offsets, owner in _blocks(batches, owners):
            order = np.argsort(owner, kind="stable")
            data, stops = textblocks.gather(raw, offsets, order)
            data, size = data.tobytes(), np.diff(stops)
            cut = np.flatnonzero(np.diff(owner[order], prepend=-1, append=owners))
            spans = list(zip(cut[:-1], cut[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(spans), pa.binary()), pa.array(owner[order][cut[:-1]], pa.int32()),
                 pa.array([size[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()),
                 pa.array([data[stops[a]:stops[b]] for a, b in spans], pa.binary())],
                ["block", "owner", "sizes", "pieces"])
    return run


def _answers(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = vocab.byte_level(ranks), {}
        for batch in batches:
            for row in batch.to_pylist():
                stops = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int32))]).tolist()
                pieces = [row["pieces"][a:b] for a, b in zip(stops, stops[1:])]
                if len(known) > REMEMBERED:
                    known.clear()
                if new := [p for p in pieces if p not in known]:
                    ids, offsets = encoder.encode(pa.array(new, pa.binary()))
                    # Each piece's number of ids comes before its ids.
                    flat = np.insert(ids, offsets[:-1], np.diff(offsets)).astype("<u4").tobytes()
                    ends = ((offsets + np.arange(len(offsets))) * 4).tolist()
                    known.update(zip(new, (flat[a:b] for a, b in zip(ends, ends[1:]))))
                values = np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")
                control, data = varbytes.pack(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.binary()), pa.array([row["owner"]], pa.int32()), pa.array([len(values)], pa.int64()),
                     pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                    ["block", "owner", "count", "control", "data"])
    return run


def _split_counts(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets of ``n`` pieces from ids with a count before each piece's."""
    at, places, plain = 0, [], values.tolist()
    for _ in range(n):
        places.append(at)
        at += plain[at] + 1
    places = np.array(places, np.int64)
    return np.delete(values, places), np.concatenate([[0], np.cumsum(values[places], dtype=np.int64)])


def _reassemble(frames: pa.Table, answers: pa.Table) -> pa.Table:
    """Put the ids of one block's pieces back at their positions. Equal blocks share a key;
    each frame then gives its own documents."""
    found = {row["owner"]: row for row in answers.to_pylist()}
    ids, doc_ids, sizes = [], [], []
    for frame in frames.to_pylist():
        owner = np.frombuffer(frame["owners"], np.uint16)
        order, counts = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=1)
        flat, stops = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for i in np.flatnonzero(counts):
            row = found[int(i)]
            own, offsets = _split_counts(varbytes.unpack(row["control"], row["data"], row["count"]), int(counts[i]))
            flat.append(own)
            stops.append(offsets[1:] + stops[-1][-1])
        place = np.empty(len(owner), np.int64)
        place[order] = np.arange(len(owner))
        n = sum(frame["sizes"])
        codes = place[varbytes.unpack(frame["control"], frame["data"], n)]
        own, ends = textblocks.gather(np.concatenate(flat), np.concatenate(stops), codes)
        ids.append(own)
        doc_ids += frame["doc_ids"]
        sizes.append(np.diff(ends[np.concatenate([[0], np.cumsum(frame["sizes"], dtype=np.int64)])]))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    values = pa.array(np.concatenate(ids).astype(np.int32))
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(offsets), values)})


def encode(docs: DataFrame, ranks: str, owners: int | None = None) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids``.

    ``ranks`` is the path of a ``.tiktoken`` file that all executors can read. ``owners`` is the
    number of groups that distinct pieces are dealt to, four for each shuffle partition unless
    given. Null and empty texts get no ids; every input row gives one row, also if its id is
    null or repeated. ``docs`` is read twice and must give the same rows in the same order each
    time, as a stored table does; the job fails rather than mix up rows if it doesn't.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = min(owners or 4 * parts, 1 << 16)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    requests = docs.mapInArrow(_requests(owners), _REQUEST)
    answers = requests.repartition(parts, "owner").mapInArrow(_answers(ranks), _ANSWER)
    frames = docs.mapInArrow(_frames(owners), _FRAME)
    return frames.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the bytes that they stand for, by looking every id up in
    the table of token bytes, which is as large as the vocabulary. Null ids give null; an id
    outside the vocabulary fails."""
    others = [c for c in encoded.columns if c != "ids"]
    schema = encoded.select(*others, F.lit(b"").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(vocab.read_ranks(ranks).items(), key=lambda x: x[1])
        table = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        size = np.zeros(tokens[-1][1] + 1, np.int64)
        size[[i for _, i in tokens]] = [len(t) for t, _ in tokens]
        offsets = np.concatenate([[0], np.cumsum(size)])
        for batch in batches:
            lists = batch.column(len(others))
            for row in range(0, len(batch), 1000):
                part = lists.slice(row, 1000)
                count = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                raw, ends = textblocks.gather(table, offsets, part.flatten().to_numpy(zero_copy_only=False))
                stops = ends[np.concatenate([[0], np.cumsum(count)])]
                raw = raw.tobytes()
                texts = [raw[a:b] if ok else None for a, b, ok in zip(stops, stops[1:], part.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, 1000) for i in range(len(others))), pa.array(texts, pa.binary())],
                    [*others, "decoded"])

    return encoded.select(*others, "ids").mapInArrow(run, schema)
