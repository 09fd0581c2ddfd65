"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Equal texts are joined to one representative first.  Representatives that
share a bucket of MinHash values are candidate pairs.  Their values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance.  What is left is
verified on the whole shingle sets.  Pairs exist only inside tasks, as arrays;
what leaves a task is a link count and one edge per document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import bound_batches, keeps_columns, read, stored, words
from basketlens.sources.tables import small_side

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: The similarity threshold, 8 / 10.
NUMERATOR, DENOMINATOR = 8, 10
#: 32 bands of 4 values miss a pair at the threshold once in 20 million.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
#: MinHash values compared per round, and the posterior probability below which a pair is dropped.
ROUND, TOLERANCE = 16, 1e-6
#: Members of a bucket compared with each other at once, and rows per group of buckets, about.
TILE_ROWS, SHELF_ROWS = 1_000, 10_000


def shingles(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of several documents in one array, and where each document starts.

    A document with fewer than five words has one shingle of all its words.
    """
    n = np.array([len(h) for h in hashes])
    padded = np.maximum(n, SHINGLE_WORDS)
    flat = np.zeros(padded.sum(), np.uint64)
    starts = np.cumsum(padded) - padded
    at = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    flat[at] = np.concatenate(hashes).view(np.uint64)
    out = flat[: len(flat) - SHINGLE_WORDS + 1].copy()
    for k in range(1, SHINGLE_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + flat[k : len(out) + k]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    counts = padded - SHINGLE_WORDS + 1
    inside = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return out[inside], np.cumsum(counts) - counts


def minhash(hashes: list[np.ndarray]) -> np.ndarray:
    """``VALUES`` MinHash values per document."""
    flat, starts = shingles(hashes)
    odd = np.random.default_rng(5).integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(hashes), VALUES), np.uint32)
    for k, a in enumerate(odd):
        out[:, k] = np.minimum.reduceat(((flat * a) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def least_matches() -> np.ndarray:
    """Per number of compared values, the fewest equal ones with which a pair stays.

    The similarity given m equal values of n follows a Beta(m + 1, n - m + 1)
    distribution under a uniform prior; its upper tail is summed on a grid.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    above = s >= NUMERATOR / DENOMINATOR
    least = np.zeros(VALUES + 1, int)
    for n in range(ROUND, VALUES + 1, ROUND):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[above].sum() / weight.sum() >= TOLERANCE:
                break
        least[n] = m
    return least


def _pairs(group: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers and band of candidate pairs, bucket by bucket, in pieces of bounded size."""
    left, right, bands, size = [], [], [], 0
    tile, first, second = (group[c].to_numpy() for c in ("tile", "first", "second"))
    for (band, *_), rows in group.groupby(["band", "bucket", "first", "second"]).indices.items():
        if len(rows) < 2:
            continue
        if first[rows[0]] == second[rows[0]]:
            i, j = np.triu_indices(len(rows), 1)
            i, j = rows[i], rows[j]
        else:
            a, b = (rows[tile[rows] == t] for t in (first[rows[0]], second[rows[0]]))
            i, j = np.repeat(a, len(b)), np.tile(b, len(a))
        left.append(i), right.append(j), bands.append(np.full(len(i), band))
        size += len(i)
        if size > 200_000:
            yield np.concatenate(left), np.concatenate(right), np.concatenate(bands)
            left, right, bands, size = [], [], [], 0
    if size:
        yield np.concatenate(left), np.concatenate(right), np.concatenate(bands)


def likely_pairs(group: pd.DataFrame, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate pairs that keep a chance, each in the first band that they share."""
    values = np.stack([np.frombuffer(v, np.uint32) for v in group["minhash"]])
    for i, j, band in _pairs(group):
        equal = np.zeros(len(i), int)
        for n in range(ROUND, VALUES + 1, ROUND):
            equal += (values[i, n - ROUND : n] == values[j, n - ROUND : n]).sum(1)
            keep = equal >= least[n]
            i, j, band, equal = i[keep], j[keep], band[keep], equal[keep]
        for a in range(0, len(i), 50_000):
            p, q, b = i[a : a + 50_000], j[a : a + 50_000], band[a : a + 50_000]
            shared = (values[p] == values[q]).reshape(-1, BANDS, BAND_VALUES).all(2)
            new = shared.argmax(1) == b
            yield p[new], q[new]


def _find_active(least: np.ndarray):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        active = np.zeros(len(group), bool)
        for i, j in likely_pairs(group, least):
            active[i] = active[j] = True
        return group.loc[active, ["shelf", "id", "band", "bucket", "tile", "first", "second"]]

    return run


def _roots(hub: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Follow ``hub`` from ``rows`` to where it ends."""
    while (hub[rows] != rows).any():
        rows = hub[rows]
    return rows


def _verify(least: np.ndarray):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(shingles([np.asarray(h)])[0]) for h in group["hashes"]]
        size = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        numbered = np.split(flat, np.cumsum(size)[:-1])
        marked = np.zeros(flat.max() + 1, bool)
        links, hub, copies = np.zeros(len(group), int), np.arange(len(group)), group["copies"].to_numpy()
        for i, j in likely_pairs(group, least):
            order = np.argsort(i, kind="stable")
            i, j = i[order], j[order]
            for rows in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1):
                if not len(rows):
                    continue
                a, others = i[rows[0]], j[rows]
                marked[numbered[a]] = True
                both = np.array([np.count_nonzero(marked[numbered[b]]) for b in others])
                marked[numbered[a]] = False
                near = others[both * DENOMINATOR >= (size[a] + size[others] - both) * NUMERATOR]
                links[a] += copies[near].sum()
                links[near] += copies[a]
                joined = np.append(near, a)
                roots = _roots(hub, joined)
                hub[roots] = hub[joined] = roots.min()
        hub = _roots(hub, hub)
        ids = group["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "hub": ids[hub], "links": links})
        return out[out["links"] > 0]

    return run


def connected(edges: DataFrame) -> DataFrame:
    """Smallest id (``label``) of the component of each ``id`` in edges (``id``, ``hub``).

    Every round links the neighbours of an id to its smallest neighbour, first
    the larger and then the smaller ones, so chains halve; edges never outnumber the first ones.
    """
    edges = edges.where("id <> hub").select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct()
    edges, before = stored(edges, "near_copy_edges"), None
    while True:
        both = edges.union(edges.select("hub", "id"))
        low = both.groupBy("id").agg(F.min("hub").alias("low")).select("id", F.least("id", "low").alias("low"))
        larger = both.join(low, "id").where("hub > id").select(F.col("hub").alias("id"), F.col("low").alias("hub"))
        low = larger.groupBy("id").agg(F.min("hub").alias("low"))
        smaller = larger.join(low, "id")
        edges = smaller.select(F.col("hub").alias("id"), F.col("low").alias("hub")).union(low)
        edges = stored(edges.where("id <> hub").distinct(), "near_copy_edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "hub").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("hub").alias("label"))
        before = state


def _shelved(members: DataFrame, rows: int) -> DataFrame:
    shelf = F.pmod(F.xxhash64("band", "bucket", "first", "second"), F.lit(max(1, -(-rows // SHELF_ROWS))))
    return members.withColumn("shelf", shelf)


@keeps_columns("doc_id", "text")
def link_copies(docs: DataFrame) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``n_copies`` to documents (``doc_id``, ``text``).

    ``class_id`` is the smallest doc_id that links of similarity 0.8 or more
    lead to, ``n_links`` the number of other documents that near, equal texts
    included, and ``n_copies`` the number of documents with this very text.
    Words are compared in lower case.  Texts without a word link to
    nothing: their class is their own doc_id.
    """
    return _linked(docs).drop("_class")


@keeps_columns("doc_id", "text")
def first_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies: that of its smallest doc_id.

    Rows that repeat this doc_id, delivered twice or with a slightly changed text, go as well.
    """
    first = _linked(docs).where("doc_id <=> class_id")
    # Rows without a class have no copy, so only the others are shuffled.
    same = Window.partitionBy("_class").orderBy(F.md5("text"))
    shared = first.where("_class IS NOT NULL").withColumn("_row", F.row_number().over(same)).where("_row = 1").drop("_row")
    return first.where("_class IS NULL").unionByName(shared).select(*docs.columns)


def _linked(docs: DataFrame) -> DataFrame:
    """What ``link_copies`` returns, and ``_class``, which rows of one class share; NULL where there is no other row."""
    bound_batches(docs)
    docs = docs.drop("class_id", "n_links", "n_copies")
    key = F.unhex(F.md5(F.col("text"))).alias("text_key")
    hashes = F.transform(words(F.lower("text")), lambda w: F.xxhash64(w)).alias("hashes")
    hashed = docs.select("doc_id", key, hashes).where(F.size("hashes") > 0)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = np.cumsum([len(h) for h in batch["hashes"]]) // 100_000
            for _, part in batch.groupby(cuts):
                values = minhash([np.asarray(h) for h in part["hashes"]])
                yield part[["doc_id", "text_key"]].assign(minhash=[v.tobytes() for v in values])

    texts = hashed.mapInPandas(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, minhash binary")
    texts = texts.groupBy("text_key").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("minhash").alias("minhash")
    )
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "near_copy_texts")

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack([np.frombuffer(v, np.uint32) for v in batch["minhash"]]).astype(np.uint64)
                for band in range(BANDS):
                    part = values[:, band * BAND_VALUES : (band + 1) * BAND_VALUES]
                    bucket = np.zeros(len(part), np.uint64)
                    for k in range(BAND_VALUES):
                        bucket = (bucket ^ part[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                        bucket ^= bucket >> np.uint64(31)
                    yield pd.DataFrame({"id": batch["id"], "band": band, "bucket": bucket.view(np.int64)})

    placed = texts.select("id", "minhash").mapInPandas(buckets, "id long, band int, bucket long")
    crowded = placed.groupBy("band", "bucket").count().where("count > 1")
    crowded = stored(crowded.withColumn("tiles", F.ceil(F.col("count") / TILE_ROWS).cast("int")), "near_copy_buckets")
    rows = crowded.agg(F.sum(F.col("count") * F.col("tiles"))).first()[0] or 0
    # A large bucket is compared tile by tile: each member goes to every pair of tiles with its own.
    members = placed.join(small_side(crowded.drop("count")), ["band", "bucket"])
    members = members.withColumn("tile", F.pmod(F.hash("id"), F.col("tiles")))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.withColumns({"first": F.least("tile", "_other"), "second": F.greatest("tile", "_other")})
    members = _shelved(members.select("id", "band", "bucket", "tile", "first", "second"), rows)
    least, fields = least_matches(), "shelf long, id long, band int, bucket long, tile int, first int, second int"
    active = members.join(texts.select("id", "minhash"), "id").groupBy("shelf").applyInPandas(_find_active(least), fields)
    active = stored(active, "near_copy_active")
    wanted = active.select("id").distinct().join(texts, "id").select("id", "text_key", "first_doc", "copies", "minhash")
    wanted = stored(wanted, "near_copy_wanted")
    chosen = small_side(wanted.select("id", F.col("text_key").alias("_key"), "first_doc"))
    whole = hashed.join(chosen, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("first_doc")))
    whole = stored(whole.select("id", "hashes").dropDuplicates(["id"]), "near_copy_sets")
    links = (
        active.join(whole, "id")
        .join(wanted.select("id", "copies", "minhash"), "id")
        .groupBy("shelf")
        .applyInPandas(_verify(least), "id long, hub long, links long")
    )
    links = stored(links, "near_copy_links")
    labels = connected(links.select("id", "hub"))
    linked = texts.select("id", "text_key", "first_doc", "copies").join(labels, "id", "left")
    linked = linked.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").where("copies > 1 OR links > 0")
    linked = stored(linked.withColumn("label", F.coalesce("label", "id")), "near_copy_linked")
    classes = linked.groupBy("label").agg(F.min("first_doc").alias("class_id"))
    linked = linked.join(classes, "label").select(
        F.col("text_key").alias("_key"), "label", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies"
    )
    out = docs.withColumn("_text_key", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), key))
    out = out.join(small_side(linked), F.col("_text_key") == F.col("_key"), "left")
    # Texts without a word are copies only of rows with the same doc_id.
    blank = F.concat_ws("|", F.lit("blank"), F.col("doc_id").cast("string"), F.md5("text"))
    return out.select(
        *docs.columns,
        F.coalesce(F.col("label").cast("string"), F.when(F.col("_text_key").isNull(), blank)).alias("_class"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document and the number of documents it is linked to."""
    return link_copies(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
