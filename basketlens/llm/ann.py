"""Nearest vectors by inner product: multiprobe p-stable hashing with exact reranking.

Each table cuts a few random projections of the directions into strips; a
bucket is one combination of strips.  A query visits its own bucket and
then neighbouring ones in the order in which they are expected to hold close
vectors.  Buckets are dealt out on shelves of bounded size, where a query's
candidates are scored exactly; the best of all tables and shelves are merged.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import read, stored

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@dataclass(frozen=True)
class HashTables:
    """``tables`` hash tables of ``projections`` strips of ``width`` each; buckets visited per table: ``probes``.

    The defaults find over 0.95 of the nearest 20 among random directions in 64
    dimensions, the hardest case; clustered vectors need fewer probes.
    """

    tables: int = 4
    projections: int = 4
    width: float = 1.5
    probes: int = 40
    seed: int = 11

    def random(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        return rng.normal(size=(*shape, dim)), rng.random(shape) * self.width

    def strips(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strip numbers and places inside the strips, per vector, table and projection."""
        a, b = self.random(x.shape[1])
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        place = (np.einsum("nd,tpd->ntp", unit, a) + b) / self.width
        strip = np.floor(place)
        return strip.astype(np.int64), place - strip

    def codes(self, strips: np.ndarray) -> np.ndarray:
        return (strips * (1_000 ** np.arange(self.projections))).sum(-1)

    def sequence(self) -> list[tuple[int, ...]]:
        """Sets of strip borders to cross, by rank of their distance, likeliest buckets first.

        A set's score is the expected sum of squared distances to its borders; a
        heap extends sets by the next border or replaces their last one.
        """
        m = self.projections
        near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
        far = [1 - (k + 1) / (m + 1) + k_ for k, k_ in ((k, (k + 1) * (k + 2) / (4 * (m + 1) * (m + 2))) for k in reversed(range(m)))]
        score = near + far
        out, heap = [()], [(score[0], (0,))]
        while heap and len(out) < self.probes:
            s, borders = heapq.heappop(heap)
            last = borders[-1]
            if len({min(j, 2 * m - 1 - j) for j in borders}) == len(borders):
                out.append(borders)
            if last + 1 < 2 * m:
                heapq.heappush(heap, (s + score[last + 1], (*borders, last + 1)))
                heapq.heappush(heap, (s + score[last + 1] - score[last], (*borders[:-1], last + 1)))
        return out

    def probed(self, x: np.ndarray) -> np.ndarray:
        """Bucket codes that each vector visits, per table."""
        strips, place = self.strips(x)
        step = 1_000 ** np.arange(self.projections)
        distance = np.concatenate([place, 1 - place], -1)
        by_rank = np.take_along_axis(
            np.broadcast_to(np.concatenate([-step, step]), distance.shape), np.argsort(distance, -1), -1
        )
        base = self.codes(strips)
        return np.stack([base + by_rank[..., list(b)].sum(-1) for b in self.sequence()], -1).astype(np.int64)


#: Vectors on one shelf, about.
SHELF_ROWS = 20_000


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without NULL or non-finite components that are not zero."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda v: v != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of each query, best first, ties to the smaller id; repeated pairs count once."""
    order = np.lexsort((vec, -score, query))
    q, v = query[order], vec[order]
    new = np.ones(len(order), bool)
    new[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1])
    order, q = order[new], q[new]
    first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.zeros(0, int)
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
    return order[rank < k]


def _score_shelf(k: int):
    """Score the vectors of one shelf for the queries that visit its buckets."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if vectors.empty or queries.empty:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in zip(columns, ("int64", "int64", "float64"))})
        x, ids = _matrix(vectors["embedding"]), vectors["vec_id"].to_numpy()
        out = []
        places = {c: np.asarray(p) for c, p in vectors.groupby("code").indices.items()}
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            y, own = _matrix(part["embedding"]), part["vec_id"].to_numpy()
            score = y @ x.T
            visited = np.zeros(score.shape, bool)
            for i, codes in enumerate(part["codes"]):
                for c in codes:
                    if c in places:
                        visited[i, places[c]] = True
            visited &= ids != own[:, None]
            if len(ids) > 4 * k:  # scores below the k-th best of a query cannot be among its best
                low = np.where(visited, score, -np.inf)
                least = -np.partition(-low, k - 1, axis=1)[:, k - 1 : k]
                visited &= score >= least
            q, v = np.nonzero(visited)
            found = own[q], ids[v], score[q, v]
            best = _best(*found, k)
            out.append(pd.DataFrame(dict(zip(columns, (f[best] for f in found)))))
        return pd.concat(out)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: HashTables | None = None) -> DataFrame:
    """The ``k`` found vectors with the largest inner product for every query, itself left out.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller vec_id.
    Vectors that are NULL, zero or not finite take no part.  Of equal vectors
    only the k + 1 smallest ids can be among the nearest, so only they are
    kept.  A query that finds fewer than ``k`` in its buckets visits all of them.
    """
    spark = vectors.sparkSession
    tables = tables or HashTables()
    vectors, queries = (_usable(df.select("vec_id", "embedding").where("vec_id IS NOT NULL")) for df in (vectors, queries))
    first = vectors.select(F.size("embedding").alias("n")).first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.distinct().withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1)
    vectors = stored(vectors.drop("_copy"), "ann_vectors")
    queries = queries.dropDuplicates(["vec_id"])
    shelves = max(1, -(-vectors.count() // SHELF_ROWS))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                codes = tables.codes(tables.strips(_matrix(b["embedding"]))[0])
                for t in range(tables.tables):
                    yield b.assign(table=t, code=codes[:, t])

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                codes = tables.probed(_matrix(b["embedding"]))
                for t in range(tables.tables):
                    yield b.assign(table=t, codes=list(codes[:, t]))

    fields = "vec_id long, embedding array<float>"
    index = stored(vectors.mapInPandas(hashed, f"{fields}, table int, code long"), "ann_index")
    # A bucket above the size of a shelf is spread over several; its visitors go to each.
    full = index.groupBy("table", "code").count().withColumn("parts", F.ceil(F.col("count") / SHELF_ROWS)).drop("count")
    full = stored(full, "ann_buckets")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    shelf = F.pmod(F.xxhash64("code", "part"), F.lit(shelves)).alias("shelf")
    index = index.join(full, ["table", "code"]).withColumn("part", part).select("vec_id", "embedding", "table", "code", shelf)
    probes = queries.mapInPandas(probing, f"{fields}, table int, codes array<long>")

    def search(probes: DataFrame) -> DataFrame:
        visits = (
            probes.select("vec_id", "table", F.explode("codes").alias("code"))
            .join(full, ["table", "code"])
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .groupBy("vec_id", "table", shelf)
            .agg(F.collect_set("code").alias("codes"))
            .join(queries, "vec_id")
        )
        found = (
            index.groupBy("table", "shelf")
            .cogroup(visits.groupBy("table", "shelf"))
            .applyInPandas(_score_shelf(k), "query_id long, vec_id long, score double")
        )
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = stored(search(probes), "ann_found")
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(served, "vec_id", "left_anti").select("vec_id")
    everything = full.where("table = 0").select("table", F.array("code").alias("codes"))
    again = search(short.join(everything, F.lit(True)))
    kept = found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return kept.unionByName(again).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
