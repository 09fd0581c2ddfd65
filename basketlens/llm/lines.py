"""Repeated lines: those found in several documents stay only in the newest.

Line hashes are kept in levelled sorted runs, tables bucketed and sorted by
hash.  Documents come in batches, the newest first.  A batch is reduced to one
row per line, merge-anti-joined with the runs to leave out lines that are known
to be repeated often enough, and added as a run of its own.  Each level holds
one run; a second one is merged with it into a run of the next level.  Runs are
read bucket by bucket in order, so only the new batch is shuffled.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import SPACE_CHARS, bound_batches, discard, free_names, read, schema_of, stored
from basketlens.session import output_dir

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Batches that a table of documents is taken in.
BATCHES = 4
KEY = ["h", "g"]


class LineRuns:
    """Levelled sorted runs of line hashes (``h``, ``g``) with the number of documents and the newest one.

    Batches must come newest first: the newest document of a line is then known from its first batch.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.runs: list[DataFrame | None] = []

    def _written(self, lines: DataFrame) -> DataFrame:
        name, path = f"line_run_{uuid.uuid4().hex}", output_dir(self.spark, "line_runs")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(name)
        run = self.spark.table(name)
        run.stored_at, run.name = path, name
        return run

    def _merged(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        both = older.alias("a").join(newer.alias("b").hint("merge"), KEY, "full")
        docs = F.coalesce("a.docs", F.lit(0)) + F.coalesce("b.docs", F.lit(0))
        return both.select(*KEY, docs.alias("docs"), F.greatest("a.newest", "b.newest").alias("newest"))

    def _drop(self, run: DataFrame) -> None:
        self.spark.sql(f"DROP TABLE {run.name}")
        discard(run)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``h``, ``g`` and ``doc``, one row per line and document."""
        new = lines.groupBy(KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("newest"))
        for run in self.runs:
            if run is not None:
                known = run.where(F.col("docs") >= self.min_docs).select(*KEY).alias("known").hint("merge")
                # With the count in the condition, Spark adds up the batch before it joins it, not after.
                same = (F.col("new.h") == F.col("known.h")) & (F.col("new.g") == F.col("known.g")) & (F.col("new.docs") > 0)
                new = new.alias("new").join(known, same, "left_anti")
        self._place(self._written(new))

    def _place(self, run: DataFrame) -> None:
        """Put ``run`` at the first free level, merged with the runs of all levels below."""
        for level, other in enumerate(self.runs):
            if other is None:
                self.runs[level] = run
                return
            merged = self._written(self._merged(other, run))
            self._drop(other)
            self._drop(run)
            self.runs[level], run = None, merged
        self.runs.append(run)

    def repeated(self) -> DataFrame:
        """Lines of at least ``min_docs`` documents, with the ``newest``; the runs are dropped."""
        first, *others = [run for run in self.runs if run is not None]
        for run in others:
            merged = self._written(self._merged(first, run))
            self._drop(first)
            self._drop(run)
            first = merged
        found = stored(first.where(F.col("docs") >= self.min_docs).drop("docs"), "repeated_lines")
        self._drop(first)
        self.runs = []
        return found


def line_keys(text: str, min_chars: int) -> list[bytes]:
    """For each line its key's hash; empty where the key has fewer than ``min_chars`` characters."""
    keys = [line.strip(SPACE_CHARS) if len(line) >= min_chars else "" for line in text.split("\n")]
    # bytes.lower() changes A to Z only.
    return [blake2b(k.encode().lower(), digest_size=16).digest() if len(k) >= min_chars else b"" for k in keys]


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc``, ``h`` and ``g``: the distinct long lines of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                keys = set(line_keys(text.as_py() or "", min_chars)) - {b""}
                found.extend(keys)
                sizes.append(len(keys))
            both = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            doc = np.repeat(batch.column("doc").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, both[:, 0], both[:, 1])], names=["doc", *KEY])

    return docs.select("doc", "text").mapInArrow(run, "doc long, h long, g long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Cut lines that several documents hold out of ``text``, and add ``n_lines`` and ``n_dropped``.

    Texts are split at line feeds; NULL and empty ones hold one empty line.
    Lines are compared without ASCII white space at their ends and with A to Z
    in lower case.  One of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stays only in the document with the largest
    doc_id, there as often as it occurs.  Kept lines are joined as they were.

    Rows that repeat a doc_id count as documents of their own, and all of them
    keep a line of which theirs is the largest doc_id.  NULL counts as the
    smallest.  Other columns come back unchanged; if one is called
    ``n_lines`` or ``n_dropped``, the new column gets ``_`` appended to its name.
    """
    bound_batches(docs)
    names, columns = free_names(docs, "n_lines", "n_dropped"), docs.columns
    docs = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    bounds = docs.approxQuantile("_doc", [k / BATCHES for k in range(1, BATCHES)], 0.01)
    batch = sum((F.col("doc") < b).cast("int") for b in sorted(set(bounds))) if bounds else F.lit(0)
    lines = stored(_hashed_lines(docs.select(F.col("_doc").alias("doc"), "text"), min_chars).withColumn("batch", batch), "line_hashes")
    runs = LineRuns(docs.sparkSession, min_docs)
    for k in range(len(set(bounds)) + 1):
        runs.add(lines.where(F.col("batch") == k))
    gone = lines.join(runs.repeated(), KEY).where("doc <> newest")
    gone = gone.groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("_gone")).withColumnRenamed("doc", "_old")
    marked = docs.join(gone, F.col("_doc") == F.col("_old"), "left").select(*columns, "_gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, gone in zip(batch.column("text"), batch.column("_gone")):
                text = text.as_py() or ""
                if gone.is_valid:
                    pairs = np.stack([gone.values.field(k).to_numpy() for k in range(2)], axis=1)
                    pairs = {p.tobytes() for p in pairs}
                    lines = [line for line, key in zip(text.split("\n"), line_keys(text, min_chars)) if key not in pairs]
                else:
                    lines = None
                n = text.count("\n") + 1
                kept.append(text if lines is None else "\n".join(lines))
                counts.append((n, n - len(lines) if lines is not None else 0))
            n_lines, n_dropped = np.array(counts, np.int64).reshape(-1, 2).T
            new = {"text": pa.array(kept, pa.string()), names[0]: pa.array(n_lines), names[1]: pa.array(n_dropped)}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in (*columns, *names)], names=[*columns, *names])

    return marked.mapInArrow(cut, f"{schema_of(docs.drop('_doc'))}, `{names[0]}` bigint, `{names[1]}` bigint")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document other documents repeat, and the digest of what is left."""
    docs = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
