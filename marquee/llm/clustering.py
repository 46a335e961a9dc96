"""Grouping vectors around centroids, with distances bounded by Ptolemy's inequality.

Coordinates are rounded down to integers, so distances, means and ties are exact and a
rerun on any partitioning gives the same clusters.

Each vector's distances to a few fixed pivots are computed once and stored with it.  For
any two pivots p and q, Ptolemy's inequality bounds the distance of vector v and centroid c:

    d(v, c) * d(p, q) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)|

Every round first measures a vector against the centroid of the least bound.  Centroids
whose bound is beyond that distance cannot be nearer; the rest are measured exactly.

Only centroids and the sums of their clusters reach the driver: as many numbers as there
are centroids and dimensions, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shingle_join import parts
from marquee.llm.tables import corpus_table
from marquee.session import materialize

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
# Steps per unit that coordinates are rounded to.
STEPS = 256
PIVOTS = 5
# Coordinates beyond this many steps are an error: squared distances would not fit 64 bits.
LARGEST = 2 ** 27
# Bounds are lowered by this share of their terms, far more than rounding can add to them.
SLACK = 1e-12


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``vectors`` to the row of ``others`` beside it."""
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


def _distances_to(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Distances of each vector (a row) to each point (a column), correct to rounding."""
    apart = vectors[:, None] - points
    return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart).astype(np.float64))


def spread_pivots(centroids: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different centroids, each as far as can be from those before it."""
    chosen = centroids[:1]
    while len(chosen) < min(count, len(centroids)):
        nearest = _distances_to(chosen, centroids).min(axis=1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, centroids[nearest.argmax()]])
    return chosen


class Centroids:
    """Finds the nearest of some centroids, the smaller number if several are as near."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.pivots = centroids, len(pivots)
        between = _distances_to(pivots, pivots)
        to_pivots = _distances_to(pivots, centroids)
        self.pairs = [(p, q, to_pivots[:, q] / between[p, q], to_pivots[:, p] / between[p, q])
                      for p, q in combinations(range(len(pivots)), 2)]

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """No more than the distance of each vector (a row) to each centroid, given its distances to the pivots."""
        bounds = np.zeros((len(to_pivots), len(self.centroids)))
        for p, q, to_q, to_p in self.pairs:
            one, two = np.outer(to_pivots[:, p], to_q), np.outer(to_pivots[:, q], to_p)
            np.maximum(bounds, np.abs(one - two) - SLACK * (one + two), out=bounds)
        return bounds

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of the nearest centroid of each vector."""
        bounds = self.lower_bounds(to_pivots)
        first = bounds.argmin(axis=1)
        reach = squared_distances(vectors, self.centroids[first])
        possible = bounds <= np.sqrt(reach.astype(np.float64))[:, None] * (1 + SLACK)
        rows, columns = np.nonzero(possible)
        measured = np.full(bounds.shape, np.iinfo(np.int64).max)
        measured[rows, columns] = squared_distances(vectors[rows], self.centroids[columns])
        cluster = measured.argmin(axis=1)
        return cluster, measured[np.arange(len(vectors)), cluster]


def _grid_vectors(vectors: DataFrame, dimensions: int, steps: int) -> DataFrame:
    """Vectors of this many finite components, rounded down to whole steps."""
    checked = (f"if({steps} * abs(double(x)) < {LARGEST}, int(floor({steps} * double(x))), "
               f"raise_error(concat('component too large to measure exactly: ', x)))")
    return vectors.where(
        f"size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) "
        "AND abs(x) < double('Infinity'))").select("vec_id", F.expr(f"transform(vector, x -> {checked})").alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return _matrix(column, width).astype(np.int64)


def _sums(stored: DataFrame, centroids: Centroids) -> DataFrame:
    """Sum and number of vectors for every cluster and dimension, summed by each task first."""
    k, width = centroids.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for part in parts(batches, 1024):
            vectors = _vectors(part.column(0), width)
            cluster, _ = centroids.nearest(vectors, _matrix(part.column(1), centroids.pivots))
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=k)
        place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place[0].ravel()), pa.array(place[1].ravel()), pa.array(total.ravel()), pa.array(np.repeat(count, width))],
            names=["cluster", "dimension", "total", "vectors"])

    sums = stored.select("vector", "to_pivots").mapInArrow(
        add_up, "cluster bigint, dimension bigint, total bigint, vectors bigint")
    # Sums over all tasks may need more than 64 bits.
    return sums.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"),
                                                    F.sum("vectors").alias("vectors"))


def _moved(centroids: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    moved = centroids.copy()
    for row in sums.where("vectors > 0").collect():
        moved[row.cluster, row.dimension] = int(row.total) // row.vectors
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2,
                    dimensions: int = DIMENSIONS, steps: int = STEPS, key: str = "vec_id",
                    column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of every vector after ``rounds`` rounds, and the centroids.

    The table has vec_id, cluster (from 0) and distance (squared, in steps).  Centroids start
    as the vectors whose keys have the least digests, so there are fewer of them if there are
    fewer vectors.  Vectors that are null, of another length, or hold null or non-finite
    components are left out; an empty table gives no rows.  Rows that repeat a key count
    each, and a null key is digested like an empty one.  Other columns are ignored.
    """
    grid = _grid_vectors(vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(column).alias("vector")),
                         dimensions, steps)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = grid.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
    pivots = spread_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 1024):
            distances = _distances_to(pivots, _vectors(part.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(list(distances), pa.list_(pa.float64()))],
                                             names=["vec_id", "vector", "to_pivots"])

    stored, _ = materialize(grid.mapInArrow(measure, "vec_id bigint, vector array<int>, to_pivots array<double>"),
                            "measured-vectors")
    for _ in range(rounds):
        centroids = _moved(centroids, _sums(stored, Centroids(centroids, pivots)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final = Centroids(centroids, pivots)
        for part in parts(batches, 1024):
            cluster, distance = final.nearest(_vectors(part.column(1), dimensions), _matrix(part.column(2), len(pivots)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with how far its cluster and all vectors are spread."""
    assigned, centroids = cluster_vectors(corpus_table(spark, root, "embeddings"))
    assigned, _ = materialize(assigned, "assigned-vectors")
    # One row per centroid, whatever the number of vectors.
    inertia = {row.cluster: row.inertia
               for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(n, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for n, centroid in enumerate(centroids.tolist()) if n in inertia]
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(about, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
