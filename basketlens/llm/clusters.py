"""Centroid clustering of vectors with exact integer arithmetic; the nearest centroid is found by the threshold algorithm.

For each dimension the centroids are listed in order of their component.  From
a vector's own component the list is walked outward, nearest entry first; a
centroid met in any dimension gets its exact distance.  One met in none is at
least as far as the frontier: the sum of the squared steps last taken in each
dimension.  The walk stops when that sum exceeds the best exact distance.

Components and centroids are integers, so sums do not depend on the order in
which Spark adds them, and reruns agree to the last digit.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import free_names, read, schema_of, stored

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Components become integers in units of 1 / SCALE.
SCALE = 1024
#: Vector components, times the number of centroids, that are compared at once.
BLOCK_VALUES = 4_000_000
_FAR = np.int64(2**62)


def largest_component(dimension: int) -> int:
    """Scaled components stay below this, so that a squared distance fits 64 bits."""
    return math.isqrt(2**62 // dimension) // 2


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row of ``x`` (the smallest of several), and its squared distance."""
    (n, d), k = x.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    # Both ends of each list hold an entry that is farther than any centroid.
    end = 4 * largest_component(d)
    lists = np.full((k + 2, d), end, np.int64)
    lists[0], lists[1:-1] = -end, np.take_along_axis(centroids, order, 0)
    dims = np.arange(d)
    above = np.stack([np.searchsorted(lists[:, j], x[:, j]) for j in range(d)], axis=1)
    below = above - 1
    exact = np.full((n, k), _FAR)
    rows = np.arange(n)
    for _ in range(k):
        down, up = x[rows] - lists[below, dims], lists[above, dims] - x[rows]
        lower = down <= up
        met = np.zeros((len(rows), k), bool)
        met[np.arange(len(rows))[:, None], order[np.where(lower, below, above) - 1, dims]] = True
        row, centroid = np.nonzero(met & (exact[rows] == _FAR))
        exact[rows[row], centroid] = ((x[rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        # A centroid at exactly the frontier's distance may still tie with a smaller number.
        on = (frontier <= exact[rows].min(axis=1)) & (exact[rows] == _FAR).any(axis=1)
        rows, below, above = rows[on], (below - lower)[on], (above + ~lower)[on]
        if not len(rows):
            break
    return exact.argmin(axis=1), exact.min(axis=1)


def _each_block(centroids: np.ndarray, result: Callable) -> Callable:
    """For ``mapInArrow``: calls ``result(batch, x, cluster, distance)`` for blocks of rows with vectors in ``_v``."""
    k, d = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, BLOCK_VALUES // (k * d))):
                part = batch.slice(at, max(1, BLOCK_VALUES // (k * d)))
                x = part.column("_v").flatten().to_numpy(zero_copy_only=False).reshape(-1, d).astype(np.int64)
                yield result(part, x, *nearest_centroids(x, centroids))

    return run


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """By cluster and dimension the sum of the components of its vectors; at dimension -1 their number."""
    k, d = centroids.shape
    parts = _each_block(centroids, lambda _, x, cluster, distance: (cluster, x))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, d + 1), np.int64)
        for cluster, x in parts(batches):
            total[:, 0] += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                total[c, 1:] += x[cluster == c].sum(axis=0)
        if total[:, 0].any():
            cells = np.repeat(np.arange(k), d + 1), np.tile(np.arange(-1, d), k), total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], names=["cluster", "part", "total"])

    sums = vectors.select("_v").mapInArrow(add, "cluster long, part long, total long")
    return {(r.cluster, r.part): r.total for r in sums.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect()}


def cluster_vectors(vectors: DataFrame, clusters: int, dimension: int, rounds: int, seed: int) -> tuple[DataFrame, list[list[int]]]:
    """Assign ``vectors`` (``vec_id``, ``embedding``) to ``clusters`` centroids; returns the rows and the centroids.

    Components count in units of 1/1024, rounded down.  The first centroids
    are the vectors whose ids have the smallest hashes with ``seed``.  Each
    round assigns every vector to its nearest centroid, the smallest number
    of several, and moves centroids to the mean of their vectors, rounded
    down; one without vectors stays.  The rows come back with ``cluster`` and
    the squared ``distance`` after the last round.

    Vectors of another length, NULL, or with NULL, non-finite or very large
    components (131,072 and more at 64 components) are left out.  Repeated rows count each
    time; a NULL id is hashed as an empty one.  With fewer vectors than
    ``clusters`` there are as many centroids as vectors, with none no rows.
    Other columns come back unchanged; if one is called ``cluster`` or
    ``distance``, the new column gets ``_`` appended to its name.

    Only the centroids are held by the driver and sent to the tasks: ``clusters`` times ``dimension`` numbers.
    """
    names, columns = free_names(vectors, "cluster", "distance"), vectors.columns
    scaled = F.transform("embedding", lambda v: v.cast("double") * SCALE)
    limit = largest_component(dimension)
    usable = F.forall(scaled, lambda v: F.coalesce((v >= -limit) & (v < limit), F.lit(False)))
    fits = (F.size("embedding") == dimension) & usable
    whole = F.when(fits, F.transform(scaled, lambda v: F.floor(v).cast("int")))
    vectors = stored(vectors.withColumn("_v", whole).where("_v IS NOT NULL"), "cluster_vectors")

    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(start.alias("start"), "_v").orderBy("start", "_v").limit(clusters).collect()
    if not first:
        return vectors.drop("_v").selectExpr("*", f"0 AS `{names[0]}`", f"0L AS `{names[1]}`"), []
    centroids = np.array([r._v for r in first], np.int64)
    for _ in range(rounds):
        sums = _sums(vectors, centroids)
        for c in {c for c, part in sums if part == -1 and sums[c, -1]}:
            centroids[c] = [sums[c, j] // sums[c, -1] for j in range(dimension)]

    def assigned(part: pa.RecordBatch, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        new = [pa.array(cluster.astype(np.int32)), pa.array(distance)]
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *new], names=[*columns, *names])

    schema = f"{schema_of(vectors.drop('_v'))}, `{names[0]}` int, `{names[1]}` bigint"
    return vectors.mapInArrow(_each_block(centroids, assigned), schema), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components into 8; per vector its cluster, distances and the centroid's digest."""
    rows, centroids = cluster_vectors(read(spark, data_dir, "embeddings").select("vec_id", "embedding"), 8, 64, 10, seed=3)
    rows = stored(rows.drop("embedding"), "embedding_clusters")
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    known = [(c, inertia[c], total, digests[c]) for c in inertia]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
