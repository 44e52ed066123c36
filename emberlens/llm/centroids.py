"""Grouping vectors around centroids, with exact results and few distances measured.

Each vector keeps a lower bound on its distance to every other centroid than its
own.  When the centroids move, all vectors of a cluster lie in a sphere around
its old centroid.  How much nearer another centroid can come to any point of that
sphere follows from the plane through the sphere's centre and the centroid's old
and new place, and is mostly far less than the way it moved.  Only vectors whose
bound no longer separates them are compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.storage import saved

# Integer components stay below this, so that squared distances fit into 64 bits.
LARGEST = 2 ** 27
# Bounds are floating-point numbers; vectors as near to them as this are compared exactly.
MARGIN = 1e-9


def shrinkage(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which another centroid came nearer to any point of its sphere.

    A centroid moves from a to b by d, and m lies halfway.  For every point x,
    ``|x - a| + |x - b| >= 2 |x - m|``, so the distance shrinks by no more than d times
    the cosine of the angle at m between x and the move.  Over a sphere, that
    angle is smallest in the plane through its centre.
    """
    out = np.zeros(len(old))
    for i, (centre, r) in enumerate(zip(old, radius)):
        others = np.arange(len(old)) != i
        move, middle = (new - old)[others], (new + old)[others] / 2
        way, away = np.linalg.norm(move, axis=1), np.linalg.norm(centre - middle, axis=1)
        way, away, move, middle = (v[way > 0] for v in (way, away, move, middle))
        outside = away > r
        most = way.copy()
        way, away, move, middle = (v[outside] for v in (way, away, move, middle))
        cosine = np.einsum("ij,ij->i", centre - middle, move) / (way * away)
        angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(r / away)
        most[outside] = way * np.maximum(np.cos(np.maximum(angle, 0)), 0)
        out[i] = most.max(initial=0)
    return out


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def _assigned(state: DataFrame, old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> DataFrame:
    """``state`` with every vector at its nearest centroid of ``new``; the smaller number wins a tie."""
    nearer = shrinkage(old.astype(float), new.astype(float), radius)
    between = np.sqrt([[float(np.sum((a - b) ** 2)) if i != j else np.inf for j, b in enumerate(new)] for i, a in enumerate(new)])
    # Within half the way to the next centroid, no other centroid can be nearer.
    half = between.min(axis=1) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            cluster, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "lower"))
            distance = _squared(vectors, new[cluster])
            lower -= nearer[cluster]
            unsure = np.flatnonzero(np.sqrt(distance) * (1 + MARGIN) >= np.maximum(lower, half[cluster]) * (1 - MARGIN))
            if len(unsure):
                every = np.stack([_squared(vectors[unsure], c) for c in new], axis=1)
                nearest = every.argmin(axis=1)
                cluster[unsure], distance[unsure] = nearest, every[np.arange(len(unsure)), nearest]
                every[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
                lower[unsure] = np.sqrt(every.min(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(lower),
                                              pa.array(distance)], ["id", "vector", "cluster", "lower", "distance"])

    return state.mapInArrow(assign, "id long, vector array<int>, cluster int, lower double, distance long")


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` for every component; null unless all ``size`` of them are finite and fit."""
    wide = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * float(scale)))
    usable = F.forall(vector.cast("array<double>"), lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    return F.when((F.size(vector) == size) & usable, wide.cast("array<int>"))


def centroid_clusters(vectors: DataFrame, n_clusters: int, rounds: int, size: int, vec_id: str = "vec_id",
                      vector: str = "embedding", scale: int = 1024, seed: str = "") -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each vector.

    Components become the whole numbers ``floor(scale * x)``.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  Each round assigns every
    vector to the nearest centroid and moves the centroids to the floored means of their
    vectors; one without vectors stays.  Then vectors are assigned once more.  Every
    assignment is exact, and ties go to the smaller number.  Vectors that are null, of
    another size, or hold null, non-finite or huge components (from 2**27 / ``scale``) are
    left out.  Repeated rows count each; fewer vectors than clusters make fewer clusters.
    """
    spark = vectors.sparkSession
    start = vectors.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(F.col(vector), size, scale).alias("vector"))
    start = start.where("vector is not null")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = start.orderBy(name.asc_nulls_last(), "vector").limit(n_clusters).collect()
    shape = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not chosen:
        return spark.createDataFrame([], shape)
    centroids = np.array([row.vector for row in chosen], np.int64)
    old, radius = centroids, np.zeros(len(centroids))
    # The state of a round is a cached step from the one before, so a lost part is computed anew from the vectors.
    state = start.select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("lower"))
    for turn in range(rounds + 1):
        before, state = state, _assigned(state, old, centroids, radius).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("widest"), F.sum("distance").alias("inertia"),
                                            *[F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(size)]).collect()
        before.unpersist()
        old, centroids, radius = centroids, centroids.copy(), np.zeros(len(centroids))
        for row in sums:
            radius[row.cluster] = row.widest ** 0.5 * (1 + MARGIN)
            centroids[row.cluster] = [row[f"sum_{i}"] // row.n for i in range(size)]
    whole = sum(row.inertia for row in sums)
    # One row for each cluster.
    figures = spark.createDataFrame([(row.cluster, row.inertia, whole, old[row.cluster].tolist()) for row in sums],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    result = saved(state.select(F.col("id").alias("vec_id"), "cluster", "distance"))
    state.unpersist()
    return result.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
