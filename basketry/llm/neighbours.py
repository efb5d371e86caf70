"""Nearest neighbours by a vantage-point tree in each shard of the vectors.

A tree halves the vectors of a shard by their distance to a vantage point, again
and again.  With the nearest found so far at distance r, the triangle inequality
rules out a half whose border is further than r from the query.  A factor above
one shrinks r in that test: more is ruled out, at the price of a missed neighbour
now and then.  Factor one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.shared import read_table, stored

SHARD_ROWS = 20_000
LEAF = 512
QUERY_BATCH = 1_000


class VantageTree:
    """Vectors of one shard, halved by distance to vantage points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        far = self._distances(self.vectors[rows[:1]], rows)[0].argmax()  # an outer point separates best
        point = self.vectors[rows[far]][None]
        distances = self._distances(point, rows)[0]
        border = np.median(distances)
        inner = distances <= border
        if inner.all():  # ties: nothing to halve
            return (rows,)
        return point, border, self._split(rows[inner]), self._split(rows[~inner])

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Summed one dimension at a time: equal vectors are equally far, to the last bit."""
        squares = np.zeros((len(queries), len(rows)))
        for q, v in zip(queries.T, self.vectors[rows].T):
            squares += (q[:, None] - v) ** 2
        return np.sqrt(squares)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``k`` nearest found for each query, itself left out."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                rows = node[0]
                distances = self._distances(queries[who], rows)
                own = ids[who][:, None] == self.ids[rows]
                distances[own] = np.inf
                every = np.concatenate([best[who], distances], axis=1)
                names = np.concatenate([found[who], np.where(own, -1, rows)], axis=1)
                keys = np.where(names < 0, np.iinfo(np.int64).max, self.ids[names])
                order = np.lexsort((keys, every), axis=1)[:, :k]
                best[who] = np.take_along_axis(every, order, 1)
                found[who] = np.take_along_axis(names, order, 1)
                return
            point, border, inner, outer = node
            gap = np.sqrt(((queries[who] - point) ** 2).sum(1)) - border
            inside = gap <= 0
            visit(inner, who[inside])
            visit(outer, who[~inside])
            crossing = np.abs(gap) <= best[who, -1] / factor + 1e-9
            visit(outer, who[inside & crossing])
            visit(inner, who[~inside & crossing])

        visit(self.root, np.arange(len(queries)))
        return found, best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id.  A row is no neighbour of its own
    vec_id.  Vectors that are null, zero, or hold null or non-finite values take no
    part; queries find only vectors of their own length.  Each task holds one
    shard's tree and passes a batch of queries through at a time; it hands on ``k``
    rows for each query.
    """
    sound = stored(_sound(vectors).distinct(), "vectors")
    asked = stored(_sound(queries).distinct(), "queries")
    shards = max(1, -(-sound.count() // shard_rows))
    dealt = sound.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = dealt.withColumn("asks", F.lit(False)).unionByName(visits.withColumn("asks", F.lit(True)))
    both = both.withColumn("size", F.size("embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and size, the vectors before the queries."""
        group, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("shard", "size", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(keys)]):
                *own, asks = keys[at].tolist()
                if own != group:
                    group, held, tree = own, [], None
                ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[at:to]
                values = batch.column("embedding").slice(at, to - at).flatten().to_numpy(zero_copy_only=False)
                values = values.reshape(to - at, own[1])
                if not asks:
                    held.append((ids, values))
                    continue
                if held:
                    tree, held = VantageTree(*map(np.concatenate, zip(*held))), []
                for i in range(0, len(ids) if tree else 0, QUERY_BATCH):
                    some, points = ids[i:i + QUERY_BATCH], values[i:i + QUERY_BATCH]
                    rows, _ = tree.nearest(some, points, k, factor)
                    query, place = np.nonzero(rows >= 0)
                    rows = rows[query, place]
                    score = np.sqrt(((points[query] - tree.vectors[rows]) ** 2).sum(1))
                    yield pa.record_batch({"query_id": some[query], "vec_id": tree.ids[rows], "score": score})

    found = (both.repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")  # k rows from each shard
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _sound(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, as doubles."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
