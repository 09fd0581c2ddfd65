"""Periodic runs: stretches of words that repeat with a period, found by string synchronising sets.

A run is a stretch of words with smallest period q (words q apart are equal)
and at least ``max(24, 3 * q)`` words that cannot be made longer.  Generated
text that loops ends in such runs.

At each scale t = 8, 16, 32, ... a synchronising set holds the positions whose
t words have the smallest hash among the next t + 1 positions, on either end.
Equal surroundings of 2 t words are chosen alike, so a run of period 1.5 t to
3 t has two chosen positions one period apart with equal surroundings, and such
pairs propose its period.  Stretches whose own period is at most t / 3 would be
chosen everywhere and are left out; they are runs of smaller scales.  Periods
below the first scale are found by comparing words directly.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import bound_batches, free_names, schema_of

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest words of a run, and fewest copies of its period.
MIN_WORDS, MIN_COPIES = 24, 3
#: The first scale; smaller periods than 1.5 times that are compared directly.
FIRST_SCALE = 8
#: Short texts are searched together, up to about this many words.
GROUP_WORDS = 200_000
_NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their halves."""
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _stretches(ids: np.ndarray, period: int) -> list[tuple[np.ndarray, ...]]:
    """Longest stretches with ``period`` and at least three copies of it: starts, lengths and periods."""
    equal = np.zeros(len(ids) - period + 2, bool)
    np.equal(ids[period:], ids[:-period], out=equal[1:-1])
    edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
    length = edges[:, 1] - edges[:, 0] + period
    long = length >= MIN_COPIES * period
    return [(edges[long, 0], length[long], np.full(long.sum(), period))]


def _chosen(grams: np.ndarray, scale: int, runs: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """The synchronising set of a scale; ``grams`` are the hashes of ``scale`` words from each position."""
    start, length, period = (np.concatenate(x) for x in zip(*runs))
    dense = (period <= scale // 3) & (length >= scale) & (start < len(grams))
    change = np.zeros(len(grams) + 1, np.int32)
    np.add.at(change, start[dense], 1)
    np.add.at(change, np.minimum(start[dense] + length[dense] - scale + 1, len(grams)), -1)
    grams = np.where(np.cumsum(change[:-1]) > 0, _NONE, grams)
    low, have = grams, 1
    while have < scale + 1:
        step = min(have, scale + 1 - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return np.flatnonzero((low != _NONE) & ((grams[: len(low)] == low) | (grams[scale:] == low)))


def _proposed(at: np.ndarray, around: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Positions and periods to try: chosen positions with equal surroundings, 1.5 to 3 scales apart."""
    order = np.lexsort((at, around))
    at, around, found = at[order], around[order], []
    # Equal surroundings lie more than a third of the scale apart, so nine steps reach three scales.
    for step in range(1, 10):
        gap = at[step:] - at[:-step]
        same = (around[step:] == around[:-step]) & (2 * gap >= 3 * scale) & (gap < 3 * scale)
        found.append((at[:-step][same], gap[same]))
    start, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Surroundings that touch belong to one stretch; its first stands for all.
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * scale)
    return zip(start[new].tolist(), period[new].tolist())


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences share from their start."""
    done, step, most = 0, 64, min(len(left), len(right))
    left, right = left[:most], right[:most]
    while done < most:
        differ = left[done : done + step] != right[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return most


def find_runs(ids: np.ndarray, scales_end: list[tuple[int, int]]) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows of start, length and period, in that order.

    ``scales_end`` gives for each scale how far the texts reach that are long enough for it.
    """
    runs = [r for q in range(1, FIRST_SCALE * 3 // 2) if len(ids) > q for r in _stretches(ids, q)]
    runs.append((np.zeros(0, np.int64),) * 3)
    grams, width = _mixed(ids.view(np.uint64) + np.uint64(1)), 1
    for scale, end in scales_end:
        ids = ids[:end]
        grams = grams[: end - width + 1]
        while width < scale:
            grams, width = _joined(grams[:-width], grams[width:]), 2 * width
        double = _joined(grams[:-width], grams[width:])
        at = _chosen(grams, scale, runs)
        at = at[at < len(double)]
        found, reach = [], {}
        for start, period in _proposed(at, double[at], scale):
            if start < reach.get(period, 0):
                continue
            right = start + _equal_words(ids[start:], ids[start + period :])
            left = start - _equal_words(ids[:start][::-1], ids[: start + period][::-1])
            reach[period] = right
            if right - left >= (MIN_COPIES - 1) * period:
                found.append((left, right - left + period, period))
        if found:
            runs.append(tuple(np.array(found).T))
    start, length, period = (np.concatenate(x) for x in zip(*runs))
    long = length >= np.maximum(MIN_WORDS, MIN_COPIES * period)
    found = np.stack([start, length, period], axis=1)[long]
    # A stretch was also found with multiples of its smallest period.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    # The longest first: large scales then look at the front part only.
    order = [k for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])) if len(texts[k]) >= MIN_WORDS]
    if not order:
        return out
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(texts[k]) for k in order])
    begin = np.cumsum(sizes + 1) - (sizes + 1)
    ids = np.empty(begin[-1] + sizes[-1] + 1, np.int64)
    for n, (k, at) in enumerate(zip(order, begin.tolist())):
        ids[at : at + sizes[n]] = np.fromiter(map(numbers.__getitem__, texts[k]), np.int64, sizes[n])
        ids[at + sizes[n]] = -2 - n  # a mark that equals nothing keeps runs within their text
    ends, scale = [], FIRST_SCALE
    while long := int((2 * sizes >= 9 * scale).sum()):
        ends.append((scale, int(begin[long - 1] + sizes[long - 1] + 1)))
        scale *= 2
    found = find_runs(ids, ends)
    text = np.searchsorted(begin, found[:, 0], side="right") - 1
    found[:, 0] -= begin[text]
    cuts = np.searchsorted(text, np.arange(len(order) + 1))
    for n, k in enumerate(order):
        out[k] = found[cuts[n] : cuts[n + 1]]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run repeats, joined by spaces."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int32)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    ``runs`` lists each run's ``start`` (number of its first word, from 0),
    ``length`` and ``period`` in words, by start, then period.  ``collapsed``
    holds the words outside all repetitions, joined by single spaces: of each
    run only its first period stays.  Words are what ASCII white space
    separates.  NULL, empty and blank texts have no run and collapse to ''.
    Every row is judged by itself, so repeated rows get equal results.  All
    columns come back unchanged; if one is called ``runs`` or ``collapsed``,
    the new column gets ``_`` appended to its name.
    """
    bound_batches(docs)
    names = free_names(docs, "runs", "collapsed")
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs = runs_of_texts(texts)
            flat = np.concatenate(runs)
            flat = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(kind.value_type))
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            kept = pa.array(list(map(_collapsed, texts, runs)), pa.string())
            found = pa.ListArray.from_arrays(ends, flat).cast(kind)
            return pa.RecordBatch.from_arrays([*rows.columns, found, kept], names=[*rows.schema.names, *names])

        for batch in batches:
            texts, first, size = [], 0, 0
            for k, text in enumerate(batch.column("text")):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= GROUP_WORDS or k == len(batch) - 1:
                    yield result(batch.slice(first, k + 1 - first), texts)
                    texts, first, size = [], k + 1, 0

    added = f"`{names[0]}` array<struct<start: bigint, length: bigint, period: bigint>>, `{names[1]}` string"
    return docs.mapInArrow(search, f"{schema_of(docs)}, {added}")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): its number of runs, the run repeated most often, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times length
    by period, rounded down) are those of the run with the greatest exact
    length / period, the first one if several tie, and NULL without a run.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.expr(
        "aggregate(slice(runs, 2, greatest(size(runs), 1)), get(runs, 0),"
        " (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    )
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
