"""Repeated passages: every 100-byte string that also starts earlier in the corpus.

The strings are sorted by most-significant-digit passes that stop at 100
bytes.  The first digit of a string is the 24-byte piece in it with the
smallest hash, which neighbouring strings share, so one row stands for a run of them.  Runs
whose digit occurs once drop out.  The next pass compares 91 bytes, the last
one all 100; groups that are left are exactly the repeated strings.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import bound_batches, discard, keeps_columns, read, stored

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a repeated string, of its first digit, and offsets that share the second digit.
LENGTH, DIGIT, OFFSETS = 100, 24, 10
#: Longer texts are cut into overlapping parts while runs are found; shorter ones are taken together.
PART_BYTES, GROUP_BYTES = 8_000_000, 500_000
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Runs:
    """Finds runs of strings that share their first digit, with rolling hashes."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * len(self.powers))
            steps = np.full(n, _FACTOR, np.uint64), np.full(n, pow(_FACTOR, -1, 2**64), np.uint64)
            for s in steps:
                s[0] = 1
            self.powers, self.inverse = (np.multiply.accumulate(s) for s in steps)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per run: its text's number, its digit's hash, the hash of all its bytes, first start, number of strings, place of the digit."""
        size = np.array([len(t) for t in texts])
        begin, n = np.cumsum(size) - size, size.sum()
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)) * self.powers[:n], out=sums[1:])
        digit = _mixed((sums[DIGIT:] - sums[:-DIGIT]) * self.inverse[: n - DIGIT + 1])
        # The place in the low bits breaks ties to the left, in every copy of a string alike.
        low = (digit & ~np.uint64(0xFFFFFF)) | np.arange(len(digit), dtype=np.uint64)
        width, have = LENGTH - DIGIT + 1, 1
        while have < width:
            step = min(have, width - have)
            low, have = np.minimum(low[:-step], low[step:]), have + step
        # Strings that would reach into the next text are left out, which also ends the run before them.
        counts = size - (LENGTH - 1)
        at = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        low = low[at]
        first = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1)])
        start, end = at[first], at[np.r_[first[1:], len(at)] - 1] + 1
        place = (low[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        whole = _mixed((sums[end - 1 + LENGTH] - sums[start]) * self.inverse[start])
        text = np.searchsorted(begin, start, side="right") - 1
        return text, digit[place].view(np.int64), whole.view(np.int64), start - begin[text], end - start, place - start


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs = Runs()

    def found(parts: list[tuple]) -> pd.DataFrame:
        doc, key, offset = (np.array([p[k] for p in parts]) for k in range(3))
        text, digit, whole, start, n, place = runs.find([p[3] for p in parts])
        return pd.DataFrame(
            {"doc": doc[text], "key": key[text], "digit": digit, "whole": whole, "start": start + offset[text], "n": n, "place": place}
        )

    for batch in batches:
        parts, size = [], 0
        for doc, key, text in zip(batch["doc"], batch["key"], batch["text"]):
            text = text.encode()
            for at in range(0, len(text) - LENGTH + 1, PART_BYTES):
                parts.append((doc, key, at, text[at : at + PART_BYTES + LENGTH - 1]))
                size += len(parts[-1][3])
                # Within the loop over parts: a digit's place in what is taken together has 24 bits.
                if size > GROUP_BYTES:
                    yield found(parts)
                    parts, size = [], 0
        if parts:
            yield found(parts)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``doc``, ``key``, ``start``, ``end``) of bytes covered by strings that start earlier.

    ``docs`` has ``doc``, ``key`` and ``text``; earlier means a smaller (doc,
    key), or the same one and a smaller start.
    """
    runs = docs.mapInPandas(
        _find_runs, "doc long, key long, digit long, whole long, start int, n int, place int"
    )
    found = stored(runs, "repeat_candidates")
    # First pass: digits that occur once drop out.
    again = stored(found.groupBy("digit").count().where("count > 1").select("digit"), "repeat_digits")
    runs = stored(found.join(again, "digit"), "repeat_runs")
    discard(found)
    # Equal runs: all strings of the later ones start earlier, in the first one.
    first = runs.groupBy("digit", "whole").agg(F.min(F.struct("doc", "key", "start", "n", "place")).alias("first"), F.count("*").alias("runs"))
    first = stored(first, "repeat_first")
    copied = runs.join(first.where("runs > 1").select("digit", "whole", "first"), ["digit", "whole"])
    copied = copied.where("struct(doc, key, start) <> struct(first.doc, first.key, first.start)")
    copied = copied.select("doc", "key", "start", (F.col("start") + F.col("n") + (LENGTH - 1)).alias("end"))
    copied = stored(copied, "repeat_copied")
    discard(runs)
    # First runs that share only their digit go on with their bytes.
    several = first.groupBy("digit").count().where("count > 1").select("digit")
    several = first.join(several, "digit").select("first.*").groupBy("doc", "key")
    several = several.agg(F.collect_list(F.struct("start", "n", "place")).alias("found"))
    found = F.explode("found").alias("run")
    pieces = docs.join(several, ["doc", "key"]).select("doc", "key", F.encode("text", "UTF-8").alias("text"), found)
    pieces = pieces.select(
        "doc", "key", "run.*", F.substring("text", F.col("run.start") + 1, F.col("run.n") + (LENGTH - 1)).alias("text")
    )
    pieces = pieces.dropDuplicates(["doc", "key", "start"]).repartitionByRange("doc", "key", "start")
    # Numbered in order, so that the smaller number is the earlier piece.
    pieces = pieces.sortWithinPartitions("doc", "key", "start").withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(pieces, "repeat_pieces")
    discard(first)
    # Second pass: strings whose offsets to the digit fall in one block share 91 bytes.
    blocks = F.sequence(F.expr(f"greatest(0, place - n + 1) DIV {OFFSETS}"), F.expr(f"place DIV {OFFSETS}"))
    blocks = pieces.withColumn("block", F.explode(blocks.cast("array<int>")))
    shared = F.substring("text", F.col("place") - F.col("block") * OFFSETS + 1, F.lit(LENGTH - OFFSETS + 1))
    blocks = blocks.select("piece", "block", F.xxhash64("block", shared).alias("shared"))
    again = blocks.groupBy("shared").count().where("count > 1").select("shared")
    blocks = blocks.join(again, "shared").groupBy("piece").agg(F.collect_set("block").alias("blocks"))
    blocks = stored(pieces.join(blocks, "piece").select("piece", "n", "place", "text", F.explode("blocks").alias("block")), "repeat_blocks")
    # Last pass: whole strings.
    low = F.greatest(F.lit(0), F.col("place") - F.col("block") * OFFSETS - (OFFSETS - 1))
    high = F.least(F.col("n") - 1, F.col("place") - F.col("block") * OFFSETS)
    strings = blocks.select("piece", "text", F.explode(F.sequence(low, high)).alias("i"))
    text = F.substring("text", F.col("i") + 1, F.lit(LENGTH))
    strings = strings.select(
        F.xxhash64(text).alias("h"), F.xxhash64(F.lit(1), text).alias("g"), (F.col("piece") * 128 + F.col("i")).alias("at")
    )
    first = strings.groupBy("h", "g").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = strings.join(stored(first, "repeat_strings"), ["h", "g"]).where("at <> first")
    later = later.groupBy(F.shiftright("at", 7).alias("piece")).agg(F.collect_set(F.col("at") % 128).alias("places"))
    later = pieces.select("doc", "key", "start", "piece").join(later, "piece").withColumn("i", F.explode("places"))
    begin = (F.col("start") + F.col("i")).cast("int")
    return copied.union(later.select("doc", "key", begin.alias("start"), begin + LENGTH))


def _kept(text: bytes, spans) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of separate stretches removed."""
    change = np.zeros(len(text) + 1, np.int32)
    if spans is not None:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
    inside = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~inside].tobytes(), int(np.count_nonzero(np.diff(inside.astype(np.int8), prepend=0) == 1))


def _merged_spans(spans: DataFrame) -> DataFrame:
    """Per document its removed stretches as ``_spans``; spans that touch are one."""
    before = Window.partitionBy("doc", "key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    upto = Window.partitionBy("doc", "key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumn("fresh", fresh.cast("int")).withColumn("stretch", F.sum("fresh").over(upto))
    stretches = spans.groupBy("doc", "key", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return stretches.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))


def _with_spans(docs: DataFrame) -> DataFrame:
    docs = docs.withColumns(
        {
            "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
            "_key": F.xxhash64("text"),
            "text": F.coalesce("text", F.lit("")),
        }
    )
    spans = repeated_spans(docs.select(F.col("_doc").alias("doc"), F.col("_key").alias("key"), "text"))
    # A row can hold many spans: its table is far larger than its files, too large to send to every task.
    spans = stored(_merged_spans(spans), "repeat_spans").hint("merge")
    return docs.join(spans, (F.col("_doc") == F.col("doc")) & (F.col("_key") == F.col("key")), "left").drop("doc", "key", "_doc", "_key")


@keeps_columns("doc_id", "text")
def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``text``, and add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes when a 100-byte string that covers it also starts earlier: in a
    document with a smaller doc_id or further up in the same one.  NULL
    texts are empty, a NULL doc_id comes first.  Rows with one doc_id are
    ordered by a hash of their text; equal rows are one document and are cut
    alike.  A character that loses some of its bytes goes whole from ``text``,
    while ``kept_sha256`` covers exactly the kept bytes.
    """
    bound_batches(docs)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    marked = _with_spans(docs)
    names = [*docs.columns, "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["_spans"]):
                text = text.encode()
                kept, n = _kept(text, spans)
                rows.append((kept.decode(errors="ignore"), len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            new = pd.DataFrame(rows, columns=["text", *names[-4:]], index=batch.index)
            yield batch.drop(columns=["text", "_spans"]).join(new)[names]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return marked.mapInPandas(cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages that occur earlier in the corpus."""
    return remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
