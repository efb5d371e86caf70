"""Groups of vectors around centroids, on whole numbers and with stored dot products.

The distance of a vector to a centroid needs their dot product.  Every vector keeps
its dot products with all centroids from round to round; when a centroid moves, only
the components that changed are multiplied again.  All sums are exact, so the groups
do not depend on how rows were dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.shared import Rounds, read_table, stored

SCALE = 256
#: Whole components stay below this, so that squared distances of 64 of them fit a long.
_LARGEST = 2 ** 27


def whole_vectors(vectors: DataFrame, size: int = 64, scale: int = SCALE) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component, for vectors of ``size`` finite components.

    Other vectors are left out.  Components too large for exact distances are an error.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(values, lambda x: F.floor(
        F.when(F.abs(x * scale) < _LARGEST, x * scale)
        .otherwise(F.raise_error(F.lit("a component is too large for exact distances")).cast("double"))).cast("int"))
    return (vectors.filter((F.size("embedding") == size) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids come first by hash, one a row; fewer if there are fewer vectors."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Bring the stored dot products from the old centroids to the new and take the nearest."""
    change = [(np.flatnonzero(d), d[d != 0]) for d in new - old]
    squares = (new ** 2).sum(axis=1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for j, (places, by) in enumerate(change):
                if len(places):
                    dots[:, j] += vectors[:, places] @ by
            gaps = squares - 2 * dots  # the vector's own square is the same for every centroid
            cluster = gaps.argmin(axis=1)
            distance = gaps[np.arange(len(gaps)), cluster] + (vectors ** 2).sum(axis=1)
            ends = np.arange(len(dots) + 1, dtype=np.int32) * dots.shape[1]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                   "dots": pa.ListArray.from_arrays(ends, dots.ravel()),
                                   "cluster": cluster.astype(np.int32), "distance": distance})

    return state.select("vec_id", "vector", "dots").mapInArrow(
        each, "vec_id long, vector array<int>, dots array<long>, cluster int, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each group's mean; a group without vectors keeps its centroid."""
    size = centroids.shape[1]
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(size)]
    means = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():  # one row a centroid
        means[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return means


def centroid_groups(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = SCALE,
                    seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``k`` centroids: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Centroids start as the vectors that come first by hash of ``seed`` and id.  In each
    round every vector goes to the nearest (ties: the smaller number), then centroids
    move to the floor of their vectors' mean.  A last assignment follows.  Distances are
    squared and taken between whole numbers, ``floor(scale * x)``.

    Vectors that are null, of another size, or hold null or non-finite components take
    no part.  Repeated rows each count and each appear.  With fewer than ``k`` vectors
    there are as many centroids as vectors; a table without any gives no rows.  Other
    columns are not read.

    The driver holds the centroids only.  The table of dot products is written anew in
    each round, and the one before it is removed.
    """
    whole = stored(whole_vectors(vectors, size, scale), "whole-vectors")
    new = first_centroids(whole, k, seed).reshape(-1, size)
    old = np.zeros_like(new)  # every dot product with zero is zero
    state = whole.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(new)))
    # version 2 of the file format stores small whole numbers in few bits
    kept = Rounds("dot-products", **{"parquet.writer.version": "v2"})
    for _ in range(rounds if len(new) else 0):
        state = kept.store(_moved(state, old, new))
        old, new = new, _means(state, new)
    final = stored(_moved(state, old, new).drop("vector", "dots"), "groups")
    names = whole.sparkSession.createDataFrame(
        [(i, ",".join(map(str, c))) for i, c in enumerate(new.tolist())], "cluster int, centroid string")
    totals = final.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    report = (totals.join(names, "cluster")
              .select("cluster", "cluster_inertia", F.sha2("centroid", 256).alias("centroid_sha256")))
    inertia = final.agg(F.sum("distance").alias("inertia")).scalar()
    return final.join(F.broadcast(report), "cluster").select(  # k rows at most
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all embeddings around forty centroids."""
    return centroid_groups(read_table(spark, root, "embeddings"))
