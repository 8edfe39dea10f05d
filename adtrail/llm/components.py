"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import materialize


def _least(pairs: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and the nodes that it is paired with (``least``),
    joined to all its pairs."""
    return pairs.join(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a")


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs below one root, and no root below another node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ends.where("below + above > 1 AND below > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Components of the links between ``a`` and ``b``: ``node``, ``component``, its smallest node.

    Distributed union-find: every round hangs each node's neighbours below its smallest one, first
    the larger neighbours, then the smaller, until nothing moves. Rounds grow with the logarithm
    of the longest chain, and a node with many links costs its links once a round. Nulls, repeated
    links and links to oneself are ignored.
    """
    links = links.select("a", "b").where("a <> b")
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _least(larger)
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        links = materialize(hung.where("a > b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
