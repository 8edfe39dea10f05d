"""Document fingerprints from word chains at common words.

Where a common word such as "the" occurs, the next few content words after it form a signature.
Such spots lie in running text rather than in menus or lists, so a document keeps most of its
signatures when its surroundings change. Where a stretch of text has no common word, as in other
languages, words picked by their hash take that part. The fingerprint is the sorted set of them in hexadecimal
digits; two fingerprints are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import textblocks
from adtrail.llm.ngram_join import Rule, similar_groups

#: Words that start a chain.
ANCHORS = "the a is was of and le un est une de et der ein ist war von und el es una y".split()
#: Other common words; like anchors, they are no content and are skipped in chains.
COMMON = ("an are as at be by for from he in it on or that this to with la les des du en au aux dans pour par "
          "sur que qui die das den dem des und in zu von mit auf für im los las del por con para se su que al").split()
CHAIN = 2
#: One in so many content words starts a chain if no anchor is among the ``LONELY`` words before it.
#: This depends on near words only, so an edit elsewhere in the text changes no pick.
PICKED, LONELY = 4, 16


@cache
def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    block = next(textblocks.blocks(iter([pa.record_batch([pa.array([" ".join(words)])], ["text"])])))
    raw, begin, end, _ = textblocks.words_of(block)
    return np.unique(textblocks.SliceHashes(raw)(begin, end))


def _bare(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words without the punctuation around them; those of nothing else stay as they are."""
    solid = np.flatnonzero(np.isin(textblocks.byte_classes(raw), (textblocks.LETTER, textblocks.NUMBER)))
    if not len(solid):
        return begin, end
    first, last = np.searchsorted(solid, begin), np.searchsorted(solid, end)
    return (np.where(last > first, solid[np.minimum(first, len(solid) - 1)], begin),
            np.where(last > first, solid[last - 1] + 1, end))


def signatures(block: textblocks.Block) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of each document. The start of a text counts as a common
    word, so every text with a word has one; chains end with their document."""
    raw, begin, end, first = textblocks.words_of(block)
    slices = textblocks.SliceHashes(raw)
    hashes, bare = slices(begin, end), slices(*_bare(raw, begin, end))
    anchor = np.isin(bare, _word_hashes(tuple(ANCHORS)))
    common = anchor | np.isin(bare, _word_hashes(tuple(COMMON)))
    content, place = np.flatnonzero(~common), np.arange(len(hashes))
    before = np.maximum.accumulate(np.where(anchor, place, -1))
    lonely = (before < np.repeat(first[:-1], np.diff(first))) | (place - before > LONELY)
    anchor |= lonely & ~common & (bare % np.uint64(PICKED) == 0)
    starts = first[:-1][np.diff(first) > 0]
    spots = np.concatenate([np.flatnonzero(anchor), starts])
    following = np.searchsorted(content, np.concatenate([np.flatnonzero(anchor) + 1, starts]))
    stop = first[np.searchsorted(first, spots, "right")]
    chain = np.zeros(len(spots), np.uint64)
    padded = np.append(content, len(hashes))
    for i in range(CHAIN):
        word = padded[np.minimum(following + i, len(content))]
        chain = textblocks.mix(chain + np.where(word < stop, np.append(hashes, np.uint64(0))[word], np.uint64(i)))
    owner = np.searchsorted(first, spots, "right") - 1
    keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | chain >> np.uint64(32))
    return np.split((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(1, len(block))))


def in_digits(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; 1 for two empty ones. Sets that don't overlap in
    range are told apart without comparing them."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a[-1] < b[0] or b[-1] < a[0]:
        return 0.0
    merged = np.sort(np.concatenate([a, b]))
    shared = int((merged[1:] == merged[:-1]).sum())
    return shared / (len(merged) - shared)


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null and empty texts have an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in textblocks.blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(map(in_digits, signatures(block)), pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


@dataclass(frozen=True)
class SpotRule(Rule):
    """Documents link by their signatures instead of their word n-grams."""

    def sets(self, block: textblocks.Block) -> list[np.ndarray]:
        return [np.sort(textblocks.mix(found.astype(np.uint64))) for found in signatures(block)]


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose fingerprints are alike by ``percent`` or more, each pair compared
    only if set lengths and rare signatures allow it; columns as of ``similar_groups``."""
    return similar_groups(docs, SpotRule(percent=percent))


def with_successors(docs: DataFrame) -> DataFrame:
    """Documents dealt into ranges of ``doc_id`` and sorted there: ``range``, ``extra``, ``doc_id``,
    ``text``. Each range ends with a copy of the next range's first document (``extra``), the last
    one with the very first, so every document's successor follows it in the same task."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("doc_id IS NOT NULL").withColumn("place", F.col("doc_id").cast("double"))
    # As many cuts as ranges and one row per range come to the driver.
    cuts = sorted(set(docs.approxQuantile("place", [i / (3 * parts) for i in range(1, 3 * parts)], 0.1 / parts)))
    ranged = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="range").transform(docs) if cuts else docs.withColumn("range", F.lit(0.0))
    ranged = ranged.select("range", F.lit(0).alias("extra"), "doc_id", "text")
    firsts = sorted(ranged.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    before = [(firsts[i - 1]["range"], 1, row["first"]) for i, row in enumerate(firsts)]
    extra = docs.sparkSession.createDataFrame(before, "range double, extra int, doc_id long")
    extra = docs.select("doc_id", "text").join(F.broadcast(extra), "doc_id").select("range", "extra", "doc_id", "text")
    return ranged.union(extra).repartition(parts, "range").sortWithinPartitions("range", "extra", "doc_id")


_EDITED = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def against_edits(docs: DataFrame, part: int = 4) -> DataFrame:
    """How fingerprints stand an edit and tell neighbours apart.

    Each text's last ``1 / part`` of code points, rounded down, is replaced by as many first ones
    of the next document in ascending ``doc_id`` (after the last: the first). Returns both
    fingerprints and the likeness of the document's to the edited text's and to the next
    document's. Null texts count as empty; rows with a null ``doc_id`` have no place in the order
    and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for block in textblocks.blocks(batches, limit=4 << 20):
            texts = [block.text(i) for i in range(len(block))]
            rows = kept + list(zip(*(block.rows.column(i).to_pylist() for i in range(3)), texts, signatures(block)))
            kept = rows[-1:]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
            if not pairs:
                continue
            edited = [a[3][:len(a[3]) - len(a[3]) // part] + b[3][:len(a[3]) // part] for a, b in pairs]
            column = pa.array(edited, pa.string())
            found = signatures(textblocks.Block(None, *textblocks.string_buffer(column)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()), column,
                 pa.array([in_digits(a[4]) for a, _ in pairs]), pa.array(map(in_digits, found), pa.string()),
                 pa.array([likeness(a[4], f) for (a, _), f in zip(pairs, found)]), pa.array([likeness(a[4], b[4]) for a, b in pairs])],
                [c.split()[0] for c in _EDITED.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_successors(docs).mapInArrow(run, _EDITED)
