"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Sets that alike
share an n-gram among the first few of each, whatever the order, as long as all use the same;
ordered from rare to frequent, few documents meet by chance. The join works in these steps:

1. Every document's set is reduced to its size and a key; equal sets are one node from here on.
   The same pass counts n-grams in a table of fixed size, which gives the order.
2. Each node posts the prefix of its ordered set, by class of length. All nodes that share an
   n-gram there gather under the smallest of them, so a pair that shares fifty n-grams still meets once or twice, and a group
   of a thousand copies costs a thousand rows, not half a million pairs.
3. Gathered nodes are compared, first by a few bytes each: their sizes and how many n-grams fall into
   each of some bins. Two sets that differ more there than the threshold allows can't link. Texts are
   fetched only for nodes that still have a partner, and compared by positional and suffix filters,
   then by their sets. Large gatherings are cut into tiles, each pair of tiles a task of its own.
4. Links become components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm import textblocks
from adtrail.llm.components import components
from adtrail.session import materialize

#: Counters of the n-gram order: 4 MB for each task and for the driver, at any size of corpus.
SLOTS, SLOT_PARTS = 1 << 20, 64
_SHIFT = np.uint64(64 - 20)
#: Most n-grams and nodes of one side of a tile.
TILE_GRAMS, TILE_NODES = 400_000, 1500
#: Bins that n-grams are counted in to tell sets apart.
BINS = 64


@dataclass(frozen=True)
class Rule:
    """Word n-grams of ``words`` words; link at a similarity of ``percent`` per cent or more."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """How many of the first n-grams a linked set must share one of."""
        return size - -(-self.percent * size // 100) + 1

    def sets(self, block: textblocks.Block) -> list[np.ndarray]:
        """Sorted distinct hashes that stand for each document of a block."""
        return gram_sets(block, self.words)


def gram_sets(block: textblocks.Block, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's word n-grams; a text of fewer words is one."""
    raw, begin, end, first = textblocks.words_of(block)
    hashes = textblocks.SliceHashes(raw)(begin, end)
    last = max(len(hashes) - words + 1, 0)
    grams = np.zeros(last, np.uint64)
    for i in range(words):
        grams = textblocks.mix(grams + hashes[i:i + last])
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a:b - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            one = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                one = textblocks.mix(one * np.uint64(31) + h)
            out.append(one)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _node_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets."""
    size = np.array([len(s) for s in sets])
    total = np.concatenate([[0], np.cumsum(textblocks.mix(np.concatenate(sets)), dtype=np.uint64)]).astype(np.uint64)
    ends = np.concatenate([[0], np.cumsum(size)])
    return textblocks.mix(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64)).view(np.int64)


def _bins(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of each set fall into each bin, up to 65,535; that bound never makes two sets
    differ more than they do."""
    owner, flat = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    counts = np.bincount(owner * BINS + (flat % np.uint64(BINS)).astype(np.int64), minlength=len(sets) * BINS)
    return np.minimum(counts, 0xFFFF).astype("<u2").reshape(-1, BINS)


def _summarise(rule: Rule):
    """One row per document with its set's ``size``, ``node`` key and ``counts`` by bin; at the end of a
    task, rows with ``part`` and the ``counts`` of n-grams in that part of the common order's table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "size", "node", "part", "counts"], np.zeros(SLOTS, np.int64)
        for block in textblocks.blocks(batches):
            sets = rule.sets(block)
            counts += np.bincount((np.concatenate(sets) >> _SHIFT).astype(np.int64), minlength=SLOTS)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(_node_keys(sets)), pa.nulls(n, pa.int32()),
                 pa.array([b.tobytes() for b in _bins(sets)], pa.binary())], names)
        parts = [np.minimum(c, 0xFFFFFFFF).astype("<u4").tobytes() for c in np.split(counts, SLOT_PARTS)]
        none = pa.nulls(SLOT_PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(SLOT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([t.astype("<f4").tobytes() for t in total.values()], pa.binary())], ["part", "counts"])


def _ordered(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set from rare to frequent; hashes decide between equal counts."""
    return own[np.argsort(counts[(own >> _SHIFT).astype(np.int64)], kind="stable")]


def _post(rule: Rule, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in textblocks.blocks(batches):
            sets = rule.sets(block)
            nodes, size = _node_keys(sets), np.array([len(s) for s in sets])
            # Copies within a block post once.
            kept = np.unique(nodes, return_index=True)[1]
            kept = kept[size[kept] > 0]
            if len(kept):
                length = rule.prefix(size[kept])
                grams = np.concatenate([_ordered(sets[i], counts)[:n] for i, n in zip(kept, length)])
                # Linked sets lie in the same class of length or in neighbouring ones, so each
                # posts under its own and the next.
                classes = np.repeat(np.log(size[kept]) // -np.log(rule.percent / 100.1), length).astype(np.uint64)
                for step in (0, 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((grams ^ textblocks.mix(classes + np.uint64(step + 1))).view(np.int64)),
                         pa.array(np.repeat(nodes[kept], length)), pa.array(np.repeat(size[kept], length).astype(np.int32))],
                        ["gram", "node", "size"])
    return run


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked sets, each pair once: of one list, or across two. Sets are in the
    common order."""
    sets = left + (right or [])
    size = np.array([len(s) for s in sets])
    n, across = len(sets), right is not None
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    head = place < rule.prefix(size)[owner]

    def incidence(chosen: np.ndarray) -> Iterator[np.ndarray]:
        """Which set has which n-gram, for n-grams of two sets or more, some columns at a time."""
        _, column, count = np.unique(flat[chosen], return_inverse=True, return_counts=True)
        shared = count[column] > 1
        columns, rows = (np.cumsum(count > 1) - 1)[column][shared], owner[chosen][shared]
        order = np.argsort(columns, kind="stable")
        columns, rows = columns[order], rows[order]
        wide = 2048
        for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, wide):
            a, b = np.searchsorted(columns, (start, start + wide))
            part = np.zeros((n, wide if len(columns) > wide else int(columns[-1]) + 1), np.float32)
            part[rows[a:b], columns[a:b] - start] = 1
            yield part

    meeting = np.zeros((n, n), np.float32)
    for part in incidence(head):
        meeting += part @ part.T
    meeting = np.triu(meeting, 1)
    if across:
        meeting[:len(left), :len(left)] = meeting[len(left):, len(left):] = 0
    a, b = np.nonzero(meeting)
    both = size[a] + size[b]
    # At this overlap or more, the similarity reaches the threshold.
    needed = -(-rule.percent * both // (100 + rule.percent))
    # Length: the smaller set must be able to hold the overlap. Position: so must the n-grams
    # met in the prefixes and all that come after them.
    rest = size - rule.prefix(size)
    fits = (np.minimum(size[a], size[b]) >= needed) & (meeting[a, b] + np.minimum(rest[a], rest[b]) + np.minimum(
        rule.prefix(size)[a], rule.prefix(size)[b]) >= needed)
    a, b, needed, both = a[fits], b[fits], needed[fits], both[fits]
    # Suffix: sets that differ more within hashed bins than the threshold allows can't link.
    bins = _bins(sets).astype(np.int32)
    fits = np.concatenate([np.abs(bins[a[i:i + 50_000]] - bins[b[i:i + 50_000]]).sum(axis=1) for i in range(0, len(a), 50_000)] or [both]) <= both - 2 * needed
    a, b, needed = a[fits], b[fits], needed[fits]
    if not len(a):
        return a, b
    overlap = np.zeros((n, n), np.float32)
    for part in incidence(np.isin(owner, np.union1d(a, b))):
        overlap += part @ part.T
    linked = overlap[a, b] >= needed
    return a[linked], b[linked]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Enough of the links to connect what they connect."""
    root, kept = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if (p := find(x)) != (q := find(y)):
            root[p] = q
            kept.append((x, y))
    return kept


def may_link(size: np.ndarray, bins: np.ndarray, side: np.ndarray, crossed: bool, rule: Rule) -> np.ndarray:
    """Which sets of a tile could link with another one, or in a ``crossed`` tile with one of the other
    side, by their sizes and bins alone."""
    hopeful = np.zeros(len(size), bool)
    for i in range(0, len(size), 64):
        rows = slice(i, i + 64)
        both = size[rows, None] + size
        needed = -(-rule.percent * both // (100 + rule.percent))
        fits = np.minimum(size[rows, None], size) >= needed
        fits &= side[rows, None] != side if crossed else np.arange(len(size))[rows, None] != np.arange(len(size))
        a, b = np.nonzero(fits)
        near = np.abs(bins[a + i] - bins[b]).sum(axis=1) <= (both - 2 * needed)[a, b]
        hopeful[a[near] + i] = True
    return hopeful


def _hopeful(rule: Rule):
    """Rows of each tile that could link with another one; rows come sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, (None,)):
            parts = [t for t in (rest, None if batch is None else pa.table(batch)) if t is not None]
            if not parts:
                return
            rows = pa.concat_tables(parts).combine_chunks()
            tiles = rows["tile"].combine_chunks().dictionary_encode()
            code = tiles.indices.to_numpy()
            cuts = np.flatnonzero(np.diff(code, prepend=-1, append=-1))
            # The last tile may go on in the next batch.
            done = cuts if batch is None else cuts[:-1]
            size, side = rows["size"].to_numpy(), rows["side"].to_numpy()
            bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), "<u2").reshape(-1, BINS).astype(np.int32)
            kept = [np.flatnonzero(may_link(size[a:b], bins[a:b], side[a:b], tiles.dictionary[code[a]].as_py()[-1] == "x", rule)) + a
                    for a, b in zip(done.tolist(), done[1:].tolist())]
            found = rows.select(["tile", "node", "side", "doc_id"]).take(pa.array(np.concatenate(kept) if kept else np.empty(0, np.int64)))
            yield from found.to_batches()
            rest = rows.slice(int(done[-1])) if len(done) else rows

    return run


def _verify(rule: Rule, counts: np.ndarray):
    """Links within tiles; rows come sorted by tile."""

    def links(rows: list[tuple], crossed: bool) -> list[tuple[int, int]]:
        sides = [[r for r in rows if r[2] == side] for side in ((0, 1) if crossed else (0,))]
        if not all(sides):
            return []
        a, b = linked_pairs(*([r[3] for r in side] for side in sides), *([] if crossed else [None]), rule)
        nodes = [r[1] for side in sides for r in side]
        return [(nodes[x], nodes[y]) for x, y in _forest(a, b, len(nodes))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows, found = None, [], []
        for block in textblocks.blocks(batches):
            sets = rule.sets(block)
            for row in zip(*(block.rows.column(i).to_pylist() for i in range(3)), sets):
                if row[0] != tile:
                    found += links(rows, tile[-1] == "x") if rows else []
                    tile, rows = row[0], []
                rows.append((*row[:3], _ordered(row[3], counts)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), ()))], ["a", "b"])
            found = []
        found = links(rows, tile[-1] == "x") if rows else []
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), ()))], ["a", "b"])
    return run


def _tiles(postings: DataFrame) -> DataFrame:
    """Nodes that must be compared: ``tile``, ``node``, ``side``. A tile that ends in x compares its
    two sides, any other one the nodes of its only side."""
    first = Window.partitionBy("gram").orderBy("size", "node").rowsBetween(Window.unboundedPreceding, 0)
    met = postings.select("node", "size", F.first("node").over(first).alias("centre"), F.first("size").over(first).alias("centre_size"))
    met = materialize(met.where("node <> centre").distinct())
    met = met.select("centre", "node", "size").union(met.select("centre", F.col("centre").alias("node"), F.col("centre_size").alias("size")).distinct())
    room = F.greatest(F.sum("size") / TILE_GRAMS, F.count("*") / TILE_NODES)
    met = met.join(met.groupBy("centre").agg(F.ceil(room).cast("int").alias("cuts")), "centre")
    met = met.withColumn("own", F.pmod(F.xxhash64("node"), "cuts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return met.select(F.concat_ws(" ", "centre", low, high, F.when(low != high, "x").otherwise("")).alias("tile"), "node", (F.col("own") != low).cast("int").alias("side"))


def similar_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Groups of documents linked by similar n-gram sets: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest ``doc_id`` that links reach, itself included.

    Words are split at ASCII white space, with A-Z in lower case. Documents without words (null or
    empty texts) link with nothing. Every row gives a row; rows with a null ``doc_id`` are left
    out of the search and are alone. No pair is lost, whatever its group's size.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summary = materialize(docs.mapInArrow(_summarise(rule), "doc_id long, size long, node long, part int, counts binary"))
    counted = summary.where("part IS NOT NULL").select("part", "counts").repartition(min(parts, SLOT_PARTS), "part").mapInArrow(_add_up, "part int, counts binary")
    counts = np.concatenate([np.frombuffer(r.counts, "<f4") for r in sorted(counted.collect())])
    sizes = summary.where("part IS NULL").select("doc_id", "size", "node", F.col("counts").alias("bins"))

    filled = docs.where("doc_id IS NOT NULL")
    tiles = _tiles(filled.mapInArrow(_post(rule, counts), "gram long, node long, size int"))
    nodes = sizes.where("size > 0 AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("bins").alias("bins"))
    near = tiles.join(nodes, "node").select("tile", "node", "side", "size", "bins", F.col("first").alias("doc_id"))
    near = near.repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(_hopeful(rule), "tile string, node long, side int, doc_id long")
    near = materialize(near)
    # Most documents are near to none. They are told by a hash of their id, of SLOTS values at most, so
    # the broadcast is bounded; a document kept by chance drops out in the join.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    wanted = filled.select("*", slot).join(F.broadcast(near.select(slot).distinct()), "slot", "left_semi").drop("slot")
    texts = near.join(wanted, "doc_id")
    nodes = nodes.select("node", "first")
    links = texts.select("tile", "node", "side", "text").repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(_verify(rule, counts), "a long, b long")
    named = components(links).join(nodes, "node")
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    named = nodes.join(named.join(least, "component").select("node", "least"), "node", "left").select("node", F.coalesce("least", "first").alias("found"))
    return sizes.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id")).alias("component_id"))
