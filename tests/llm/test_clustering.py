"""Exact clusters against a plain computation with Python's integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from marquee.llm import clustering

VECTORS = "vec_id long, embedding array<float>, cluster int, vector string"


def table(spark, vectors):
    """Vectors with columns whose names the operator uses itself."""
    return spark.createDataFrame([(n, v, 7, "x") for n, v in enumerate(vectors)], VECTORS)


def plain_clusters(vectors, clusters, rounds, width, seed=2):
    """vec_id: (cluster, distance), and the centroids."""
    grid = {n: [math.floor(256 * x) for x in v] for n, v in enumerate(vectors)
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [grid[n] for n in sorted(grid, key=lambda n: hashlib.sha256(f"{seed}:{n}".encode()).hexdigest())[:clusters]]

    def assign():
        return {n: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))[::-1]
                for n, v in grid.items()}

    for _ in range(rounds):
        cluster = assign()
        for k in range(len(centroids)):
            if mine := [grid[n] for n in grid if cluster[n][0] == k]:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return assign(), centroids


@pytest.mark.parametrize("width, clusters", [(3, 7), (64, 40)])
def test_clusters_match_plain_computation(spark, width, clusters):
    draw = np.random.default_rng(width)
    # Few different values make ties and repeated vectors; the rest lies around a few centres.
    vectors = [*(draw.integers(-2, 2, size=(60, width)) / 256).tolist(),
               *(draw.normal(size=(5, width))[draw.integers(5, size=150)] + draw.normal(size=(150, width)) * 0.1)
               .astype(np.float32).astype(float).tolist(),
               *[[1.0] * width] * 40, None, [], [0.5] * (width - 1), [None] + [1.0] * (width - 1),
               [math.nan] * width, [math.inf] * width]
    want, centroids = plain_clusters(vectors, clusters, 3, width)
    assigned, found = clustering.cluster_vectors(table(spark, vectors), clusters, 3, dimensions=width)
    assert found.tolist() == centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == want


def test_bounds_never_exceed_distances_and_spare_work():
    draw = np.random.default_rng(0)
    centres = draw.integers(-3000, 3000, size=(40, 8))
    vectors = centres[draw.integers(40, size=500)] + draw.integers(-50, 50, size=(500, 8))
    pivots = clustering.spread_pivots(centres)
    bounds = clustering.Centroids(centres, pivots).lower_bounds(clustering._distances_to(pivots, vectors))
    exact = clustering._distances_to(centres, vectors)
    assert (bounds <= exact).all()
    assert (bounds <= exact.min(axis=1)[:, None]).mean() < 0.5


def test_clusters_of_few_or_no_vectors(spark):
    assert clustering.cluster_vectors(table(spark, []))[0].isEmpty()
    assert clustering.cluster_vectors(table(spark, [None]))[0].isEmpty()
    rows = clustering.cluster_vectors(table(spark, [[0.5] * 64] * 3))[0].collect()
    assert [(r.cluster, r.distance) for r in rows] == [(0, 0)] * 3


def test_components_beyond_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        clustering.cluster_vectors(table(spark, [[1e30] * 64]))
