"""Ranked lexical search of a set of queries over a whole corpus.

1. One pass over the texts counts, per document, the terms that any query asks for.
2. The corpus's totals and the terms' document frequencies follow from these counts.
3. Each task keeps, for every term, a list of its documents in order of impact, and reads the lists
   of a query from the top, never looking a document up. What was read of a document is its lower
   bound; the next impact of every list in which it hasn't come up yet could still be added, which
   gives the upper bound. Reading ends when nothing that could be among the best is still open, so
   members, ties and scores are exact.
4. The best of all tasks are ranked together.

What a task knows from its earlier documents raises the bar for the later ones. Tasks send at most
``k`` rows for each query, however many documents match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm import textblocks
from adtrail.session import work_dir

#: Bytes of query text that are sent to all tasks at once; more queries take further passes.
QUERY_BYTES = 16 << 20
#: Postings read from each list in the first round; every further round reads twice as many.
FIRST_READ = 128
_COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def _count(wanted: list[bytes]):
    """Per document, the number of its terms and how often each of the ``wanted`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(wanted, pa.binary())
        for block in textblocks.blocks(batches):
            codes, terms, first = textblocks.terms_of(block)
            own = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()[codes]
            pairs = (np.repeat(np.arange(len(block)), np.diff(first)) * len(known) + own)[own >= 0]
            pairs, counts = np.unique(pairs, return_counts=True)
            doc, term = np.divmod(pairs, max(len(known), 1))
            offsets = pa.array(np.searchsorted(doc, np.arange(len(block) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array(np.diff(first), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                ["doc_id", "n_terms", "terms", "counts"])

    return run


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, bar: int = 1) -> list[tuple[int, int]]:
    """The ``k`` documents with the largest sums of impacts, ``bar`` or more, as pairs of score and
    id; smaller ids come first among equals.

    Each list holds positions in ``ids`` and their impacts, the largest first, and is only read in
    that order.
    """
    lower, seen = np.zeros(len(ids), np.int64), np.zeros((len(lists), len(ids)), bool)
    left, at, step = np.arange(len(ids)), 0, FIRST_READ
    while True:
        following = np.zeros(len(lists), np.int64)
        for i, (docs, impacts) in enumerate(lists):
            part = docs[at:at + step]
            lower[part] += impacts[at:at + step]
            seen[i, part] = True
            if at + step < len(docs):
                following[i] = impacts[at + step]
        at, step = at + step, 2 * step
        if len(ids) > k:
            bar = max(bar, int(np.partition(lower, -k)[-k]))
        upper = lower[left] + following @ ~seen[:, left]
        left, upper = left[upper >= bar], upper[upper >= bar]
        if np.array_equal(upper, lower[left]):
            break
    best = left[np.lexsort((ids[left], -lower[left]))][:k]
    return list(zip(lower[best].tolist(), ids[best].tolist()))


def _rank(items: dict[int, list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Best documents of a task for each item, which is a list of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: [] for item in items}
        for batch in batches:
            ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            term, tf = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            share = 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms)[doc])
            # A share is less than a million, so term and share sort as one number.
            order = np.argsort((term.astype(np.int64) << 20) - share, kind="stable")
            doc, share = doc[order], share[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for item, terms in items.items():
                lists = [(doc[ends[t]:ends[t + 1]], weights[t] * share[ends[t]:ends[t + 1]]) for t in terms if weights[t] and ends[t] < ends[t + 1]]
                if lists:
                    bar = best[item][-1][0] if len(best[item]) == k else 1
                    best[item] = sorted(best[item] + best_of(lists, ids, k, bar), key=lambda x: (-x[0], x[1]))[:k]
        rows = [(item, doc_id, score) for item, found in best.items() for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], ["item_id", "doc_id", "score"])

    return run


def _terms(text: str | None) -> set[bytes]:
    raw = np.frombuffer((text or "").encode(), np.uint8)
    return set(textblocks.terms_of(textblocks.Block(None, raw, np.array([0, len(raw)])))[1].to_pylist())


def _search(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """One pass for queries that all tasks can hold."""
    spark, wanted = docs.sparkSession, sorted(set().union(*queries.values()))
    folder = work_dir(spark, "search") + "/counts"
    docs.mapInArrow(_count(wanted), _COUNTS).write.parquet(folder)
    counts = spark.read.schema(_COUNTS).parquet(folder)
    n_docs, n_terms = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row for each term of the queries.
    holding = {r.term: r.n for r in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(wanted))], np.int64)
    place = {t: i for i, t in enumerate(wanted)}
    items = {item: sorted(map(place.get, terms)) for item, terms in queries.items()}
    matching = counts.where("doc_id IS NOT NULL AND size(terms) > 0")
    return matching.mapInArrow(_rank(items, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A query's terms count once each. A term weighs more the fewer documents hold it; within a
    document it counts for more the more often it occurs and the shorter the document is. All but
    the weights is 64-bit integer arithmetic, so scores don't depend on the order of rows. Documents
    without a shared term of positive weight aren't returned, nor are those without an id, though
    their terms count. Equal scores go by id. Null texts hold no terms; rows of ``queries`` with the
    same id are one query, those without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    found = []
    for i in range(passes):
        own: dict[int, set[bytes]] = {}
        for r in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            own[r.item_id] = own.get(r.item_id, set()) | _terms(r.text)
        found.append(_search(docs, own, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
