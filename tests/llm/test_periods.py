"""Periodic runs against a plain version that tries every period at every place."""

import random

import pytest

from basketlens.llm.periods import collapse_runs, run_digests, runs_of_texts


def plain(words):
    """(start, length, period) of every run."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    """Made-up words: noise, and blocks that repeat, some of them made of smaller repeats."""
    words, n = [], rng.choice([0, 1, 23, 24, 90, 300, 700])
    while len(words) < n:
        block = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.choice([1, 2, 5, 8, 11, 12, 13, 24, 41, 60]))]
        if rng.random() < 0.4:
            block = (block[: max(1, len(block) // 3)] * 4)[: len(block)]
        words += (block * 6)[: rng.randint(1, 5 * len(block))]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_the_plain_version(seed):
    rng = random.Random(seed)
    texts = [looping(rng) for _ in range(60)]
    got = runs_of_texts([[w.encode() for w in t] for t in texts])
    assert [list(map(tuple, r.tolist())) for r in got] == [plain(t) for t in texts]
    assert sum(map(len, got)) > 50


def test_collapsed_texts_and_odd_rows(spark):
    loop = "so it goes on and" + " on and" * 20
    rows = [(1, f"{loop}\nend", "x"), (1, f"{loop}\nend", "x"), (2, None, "x"), (3, "", "x"), (None, " \t", "x"), (4, "a b\x0bc", None), (5, "long " * 90_000, "x")]
    out = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert out.columns == ["doc_id", "text", "runs", "runs_", "collapsed"]
    got = {(r.doc_id, r.text): ([tuple(x) for x in r.runs_], r.collapsed) for r in out.collect()}
    assert got == {
        (1, f"{loop}\nend"): ([(3, 42, 2)], "so it goes on and end"), (2, None): ([], ""), (3, ""): ([], ""), (None, " \t"): ([], ""),
        (4, "a b\x0bc"): ([], "a b c"), (5, "long " * 90_000): ([(0, 90_000, 1)], "long"),
    }
    assert out.count() == len(rows) and out.limit(0).count() == 0


def test_the_most_repeated_run_is_reported(spark):
    # Made up: two runs repeat 12 times and one 8.5 times; the first of the two counts.
    text = " ".join(["a b c d"] * 8 + ["a b"] + ["e f"] * 12 + ["x"] + ["g h"] * 12)
    r = run_digests(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0].n_runs, r[0].start, r[0].length, r[0].period, r[0].exponent_milli) == (3, 34, 24, 2, 12_000)
    assert tuple(r[1])[1:6] == (0, None, None, None, None)
