"""Approximate nearest neighbours by how vectors see a few pivots.

Every vector is represented by the order in which it has the pivots nearest. Vectors are dealt
into segments; each segment posts its vectors in the inverted files of their nearest pivots.
A query reads the files of its own nearest pivots, ranks what it finds by the footrule distance
between the two orders (how far each pivot moved), and compares the best share exactly.

Queries stream through every segment, whose size is fixed, so memory doesn't grow with the data.
Where vectors have no close neighbours, as in random directions, orders tell little, and the
share to compare exactly must be large; the defaults are set for that case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 8192


@dataclass(frozen=True)
class Index:
    """``pivots``: how many vectors serve as pivots, sampled by a hash of their ids. ``order``:
    how many nearest pivots an order tells apart. A vector is posted under its ``posted`` nearest
    pivots, a query reads the files of its ``read`` nearest. ``least`` vectors and ``share`` of a
    segment are compared exactly, and in dense groups, where orders hardly differ, all whose
    footrule distance is under ``close``, a part of the largest possible."""

    pivots: int = 128
    order: int = 128
    posted: int = 12
    read: int = 64
    least: int = 400
    share: float = 0.3
    close: float = 0.06


class Segment:
    """The inverted files of one segment."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, index: Index):
        self.ids, self.vectors, self.pivots, self.index = ids, vectors, pivots, index
        nearest, self.places = self._order(vectors)
        rows = np.argsort(nearest[:, :index.posted].ravel(), kind="stable")
        stops = np.searchsorted(nearest[:, :index.posted].ravel()[rows], np.arange(len(pivots) + 1))
        self.files = [rows[a:b] // min(index.posted, len(pivots)) for a, b in zip(stops, stops[1:])]

    def _order(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pivots from near to far, and each pivot's place there, up to the order's length."""
        nearest = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")
        places = np.empty(nearest.shape, np.int16)
        np.put_along_axis(places, nearest, np.minimum(np.arange(len(self.pivots)), self.index.order).astype(np.int16)[None, :], axis=1)
        return nearest, places

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        nearest, places = self._order(queries)
        compared = self.index.least + int(self.index.share * len(self.ids))
        for query_id, query, own, place in zip(ids, queries, nearest, places):
            found = np.zeros(len(self.ids), bool)
            for pivot in own[:self.index.read]:
                found[self.files[pivot]] = True
            rows = np.flatnonzero(found & (self.ids != query_id))
            if len(rows) > compared:
                footrule = np.abs(self.places[rows] - place).sum(axis=1, dtype=np.int32)
                last = np.partition(footrule, compared)[compared]
                rows = rows[footrule <= max(last, self.index.close * self.index.order * len(self.pivots))]
            score = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -score))[:k]
            yield from zip([int(query_id)] * len(best), self.ids[rows[best]].tolist(), score[best].tolist())


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(table: DataFrame, queries: Column, k: int = 20, index: Index = Index(), vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row that ``queries`` selects, by largest inner product:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A row isn't its own neighbour; ties go to the smaller id. Vectors that are null, zero, not
    finite or of another length than most take no part, nor do rows with a null ``vec_id``.
    """
    spark = table.sparkSession
    rows = table.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.where(F.size("vector") == lengths["length"])
    sample = rows.orderBy(F.xxhash64(F.lit(3), "vec_id"), "vec_id").limit(index.pivots).collect()
    pivots = np.array([r.vector for r in sample])

    segments = -(-lengths["count"] // SEGMENT_ROWS)
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(segments)).cast("int").alias("segment"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), F.lit(1).alias("asks"), "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, ready = None, [], [], None
        for batch in batches:
            kinds = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            own_ids, own = batch.column(2).to_numpy(), batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(kinds)) + 1, [len(kinds)]])
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if kinds[a] // 2 != current:
                    current, ids, vectors, ready = kinds[a] // 2, [], [], None
                if kinds[a] % 2 == 0:
                    ids.append(own_ids[a:b])
                    vectors.append(own[a:b])
                elif ids:
                    ready = ready or Segment(np.concatenate(ids), np.concatenate(vectors), pivots, index)
                    found += ready.search(own_ids[a:b], own[a:b], k)
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored.union(asked).repartition(parts, "segment").sortWithinPartitions("segment", "asks").mapInArrow(run, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
