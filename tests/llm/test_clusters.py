"""Vector clustering against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from basketlens.llm.clusters import cluster_vectors, nearest_centroids

#: Made up: vectors that take part, with ties and a repeated row, and five that do not.
GOOD = [(i, [((i * 7 + j * 3) % 11) / 8 - 0.5 for j in range(4)]) for i in range(60)] + [(3, [0.1, 0.2, 0.3, 0.4])] * 2
BAD = [(90, None), (91, [1.0] * 3), (92, [1.0, None, 1.0, 1.0]), (93, [float("nan")] * 4), (94, [float("inf"), 0.0, 0.0, 0.0])]
SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, clusters, rounds, seed):
    x = np.array([[math.floor(1024 * v) for v in e] for _, e in rows])
    start = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = x[start[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest) if left else ():
            centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted((r[0], int(c), int(d)) for r, c, d in zip(rows, nearest, distance.min(axis=1))), centroids.tolist()


@pytest.mark.parametrize("k, d, span", [(1, 3, 5), (8, 4, 3), (8, 64, 1000), (30, 2, 4), (5, 1, 2)])
def test_walking_the_lists_finds_the_nearest(k, d, span):
    r = np.random.default_rng(k)
    x, centroids = r.integers(-span, span, (300, d)), r.integers(-span, span, (k, d))
    distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
    nearest, least = nearest_centroids(x, centroids)
    assert (nearest == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("clusters, rounds", [(5, 3), (1, 0), (100, 2)])
def test_clusters_equal_the_plain_version(spark, clusters, rounds):
    vectors = spark.createDataFrame([(*r, "mine") for r in GOOD + BAD], SCHEMA).repartition(3)
    rows, centroids = cluster_vectors(vectors, clusters, 4, rounds, seed=3)
    assert rows.columns == ["vec_id", "embedding", "cluster", "cluster_", "distance"]
    rows = rows.collect()
    assert {r.cluster for r in rows} == {"mine"}
    assert (sorted((r.vec_id, r.cluster_, r.distance) for r in rows), centroids) == plain(GOOD, clusters, rounds, 3)


def test_no_usable_vector_gives_no_rows(spark):
    rows, centroids = cluster_vectors(spark.createDataFrame([(*r, None) for r in BAD], SCHEMA), 5, 4, 3, seed=3)
    assert rows.count() == 0 and centroids == []
