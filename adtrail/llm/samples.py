"""Bounded samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, size: int, seed: int = 7) -> DataFrame:
    """``size`` rows, or all if fewer, spread by a hash of ``doc_id``: the same ones each time."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(size)


def labelled(docs: DataFrame, labels: DataFrame, label: str, each: int, most_bytes: int, usable: Column | None = None) -> DataFrame:
    """Documents to learn ``label`` (0 or 1) from, with the columns of ``docs`` and ``label``: at
    most ``each`` per class, of at most ``most_bytes`` bytes of text. ``usable`` restricts the
    labelled ids. Rows with a null id, text or label are left out."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias(label)).where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.where(usable) if usable is not None else labels
    short = docs.where(F.octet_length("text") <= most_bytes).select(F.col("doc_id").cast("long"))
    known = labels.groupBy("doc_id").agg(F.max(label).alias(label)).join(short, "doc_id", "left_semi")
    # At most 2 * each rows of two numbers.
    chosen = sample_ids(known.where(F.col(label) == 0), each).union(sample_ids(known.where(F.col(label) == 1), each))
    others = [c for c in docs.columns if c not in ("doc_id", label)]
    return docs.select(F.col("doc_id").cast("long"), *others).join(F.broadcast(chosen), "doc_id")
