"""How far the sources of a corpus differ in their choice of words, within each language.

1. Texts are reduced to counts by language, source and term: first within each task, then by a
   shuffle. Only terms that enough documents of the language hold are kept.
2. Counts become smoothed shares of the source, in whole parts per billion, so all sums are exact.
3. Sources are compared in a cube of cells (block of sources, block of sources, block of terms).
   A block's shares are copied to every cell that it meets in, each cell sums the differences of its
   pairs over its terms, and these parts are added up along the terms.

A cell holds a bounded number of sources and terms, whatever the corpus has of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm import textblocks
from adtrail.session import materialize

#: Sources and terms of one side of a cell, on average.
CELL_SOURCES, CELL_TERMS = 64, 4096
BLOCK_BYTES = 16 << 20
GROUP = ["lang", "source"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, how often each source uses each term and in how many documents."""
    for block in textblocks.blocks(batches, limit=BLOCK_BYTES):
        codes, terms, first = textblocks.terms_of(block, digits=False)
        langs, sources = (block.rows.column(i).dictionary_encode() for i in (1, 2))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        size = max(len(terms), 1)
        held, n = np.unique(np.repeat(np.arange(len(block)), np.diff(first)) * size + codes, return_counts=True)
        doc, term = np.divmod(held, size)
        pairs, place, n_docs = np.unique(group[doc] * size + term, return_inverse=True, return_counts=True)
        group, term = np.divmod(pairs, size)
        lang, source = np.divmod(group, len(sources.dictionary))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), pc.cast(terms, pa.string()).take(pa.array(term)),
             pa.array(np.bincount(place, n, len(pairs)).astype(np.int64)), pa.array(n_docs)],
            ["lang", "source", "term", "n", "n_docs"])


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of ``n`` occurrences in ``total``, in parts per billion, from 1. Decimals hold
    counts of any corpus."""
    whole = lambda c: c.cast("decimal(19,0)")
    parts = F.lit(1_000_000_000).cast("decimal(10,0)") * (whole(n) + 5)
    return F.when(n_terms > 0, F.call_function("div", parts, whole(total) + whole(n_terms) * 5) + 1)


def kept_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences ``n`` of each term by language and source, for terms in at least ``least_docs``
    documents of the language."""
    rows = docs.select("text", *GROUP).mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
    rows = rows.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    held = F.sum("n_docs").over(Window.partitionBy("lang", "term"))
    return rows.withColumn("held", held).where(F.col("held") >= least_docs).select(*GROUP, "term", "n")


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of differences between the sources of one cell, over its terms. Rows without a term give
    a source's share of terms that it doesn't use, and how many terms the cell has."""
    _, low, high, _ = (k.as_py() for k in key)
    is_base = pc.is_null(rows["term"])
    base, used = rows.filter(is_base), rows.filter(pc.invert(is_base))
    names, side = base["source"].combine_chunks(), base["side"].to_numpy()
    rest, n_terms = base["share"].to_numpy(), base["n_terms"][0].as_py()
    terms = used["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(rest[:, None], len(terms.dictionary), axis=1)
    owner = pc.index_in(used["source"].combine_chunks(), value_set=names).to_numpy(zero_copy_only=False)
    shares[owner, terms.indices.to_numpy()] = used["share"].to_numpy()
    unused, found = n_terms - len(terms.dictionary), []
    for i in np.flatnonzero(side == low):
        others = np.arange(i + 1, len(names)) if low == high else np.flatnonzero(side == high)
        apart = np.abs(shares[others] - shares[i]).sum(axis=1) + unused * np.abs(rest[others] - rest[i])
        found.append((np.full(len(others), i), others, apart))
    a, b, apart = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "apart": pa.array(apart, pa.int64())})


def _between_sources(shares: DataFrame, groups: DataFrame, vocabulary: DataFrame, cell_sources: int, cell_terms: int) -> DataFrame:
    """Summed differences of all pairs of sources of a language, each in both directions."""
    most_sources = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    most_terms = vocabulary.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    source_blocks, term_blocks = -(-most_sources // cell_sources), -(-most_terms // cell_terms)
    place = F.pmod(F.xxhash64("term"), F.lit(term_blocks))
    sizes = vocabulary.groupBy("lang", place.alias("terms")).agg(F.count("*").alias("n_terms"))
    nothing = F.lit(0).cast("long")
    base = groups.join(sizes, "lang", "left").select(
        *GROUP, F.lit(None).cast("string").alias("term"), F.coalesce("unused", nothing).alias("share"),
        F.coalesce("terms", nothing).alias("terms"), F.coalesce(sizes["n_terms"], nothing).alias("n_terms"))
    slices = shares.select(*GROUP, "term", "share", place.alias("terms"), nothing.alias("n_terms")).union(base)
    slices = slices.withColumn("side", F.pmod(F.xxhash64("source"), F.lit(source_blocks)))
    slices = slices.withColumn("other", F.explode(F.sequence(nothing, F.lit(source_blocks - 1).cast("long"))))
    cell = [F.col("lang"), F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), F.col("terms")]
    parts = slices.select(*cell, "source", "term", "share", "n_terms", "side").groupBy("lang", "low", "high", "terms").applyInArrow(
        _compare, "lang string, a string, b string, apart long")
    whole = parts.groupBy("lang", "a", "b").agg(F.sum("apart").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return whole.select("lang", ends.alias("ends"), "value").select("lang", "ends.*", "value")


def audit(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, cell_sources: int = CELL_SOURCES, cell_terms: int = CELL_TERMS) -> DataFrame:
    """Differences in word use between the sources of each language: ``lang``, ``source``, ``part``,
    ``item``, ``value``, ``rank``.

    Part ``pair`` gives every other source of the language with the summed difference of both
    sources' shares over all kept terms, part ``term`` the ``top_terms`` terms that the source uses
    most above the language's share. Ranks run from 1 by descending value, then ``item``.

    Nulls in ``text``, ``lang`` and ``source`` count as empty. A source without any term still has its
    pairs; in a language without kept terms they are 0 apart. Repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    counts = materialize(kept_counts(docs, least_docs))
    vocabulary = materialize(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")))
    totals = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(*GROUP).distinct().join(totals, "lang", "left").join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
    total = F.coalesce("total", F.lit(0))
    groups = materialize(groups.select(*GROUP, "n_terms", "lang_total", total.alias("total"), _share(F.lit(0), total, F.col("n_terms")).alias("unused")))
    shares = counts.join(groups, GROUP).withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    pairs = _between_sources(shares, groups.select(*GROUP, "unused"), vocabulary, cell_sources, cell_terms)
    above = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = shares.join(vocabulary, ["lang", "term"]).select(*GROUP, F.col("term").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = [("pair", pairs.withColumn("rank", rank)), ("term", terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))]
    pair, term = (rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, rows in ranked)
    return pair.union(term)
