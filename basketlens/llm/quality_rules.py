"""Learned quality rules: an ordered list of threshold conditions on text statistics.

The statistics are plain Spark expressions over the whole text.  The rules are
learned by sequential covering: each rule for "low quality" is grown one
threshold at a time on two thirds of the labelled documents, pruned on the
other third, and the documents it covers are set aside before the next rule
is grown.  The result is a CASE expression anybody can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import WORD, keeps_columns, read, words

WINDOW_WORDS = 8
SYMBOL = "[#*$%&|<>]"
#: Most labelled documents the rules are learned from (smallest hashes of doc_id first).
FIT_ROWS = 10_000
#: Share of a rule's covered held-out documents that must really be of low quality.
MIN_PRECISION = 0.95

FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value <= self.threshold

    def test(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        value = x[:, names.index(self.feature)]
        return value >= self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of the column ``text``.

    NULL and empty texts count 0 everywhere.  A word is in ``n_repeat_words``
    when it lies in a window of eight words that occurs again in the text.
    Columns of ``docs`` that bear the name of a statistic are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    out = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    # Windows of eight are built from windows of two and four.  A window of eight that comes
    # again repeats five windows of four; only texts with so many go further.
    for name, half, width in (("_twos", "_hashes", 1), ("_fours", "_twos", 2)):
        later = F.slice(half, width + 1, F.greatest(F.size(half) - width, F.lit(0)))
        out = out.withColumn(name, F.zip_with(half, later, lambda a, b: F.xxhash64(a, b)))
    out = out.withColumns(
        {
            "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
            "_again": F.size("_fours") - F.size(F.array_distinct("_fours")) >= 5,
        }
    )
    starts = F.sequence(F.lit(1), F.size("_fours") - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.element_at("_fours", i), F.element_at("_fours", i + 4)).alias("h"), (i - 1).alias("i")
    ))
    out = out.withColumn("_sorted", F.when(F.col("_again") & (F.col("n_words") >= WINDOW_WORDS), F.array_sort(windows)))
    out = out.withColumn("_sorted", F.expr(
        "array_sort(transform(filter(transform(_sorted, (x, k) -> struct(x.i AS i,"
        " (k > 0 AND _sorted[greatest(k - 1, 0)].h = x.h) OR"
        " (k < size(_sorted) - 1 AND _sorted[least(k + 1, size(_sorted) - 1)].h = x.h) AS again)),"
        " x -> x.again), x -> x.i))"
    ))
    covered = F.aggregate(
        "_sorted",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            (p + WINDOW_WORDS).alias("end"), (a["n"] + WINDOW_WORDS - F.greatest(F.lit(0), a["end"] - p)).alias("n")
        ),
        lambda a: a["n"],
    )
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_hashes", "_twos", "_fours", "_again", "_sorted")


def _grow(x, y, names, weight) -> list[Condition]:
    """Add the threshold with the highest information gain until no bad document is covered wrongly."""
    rule: list[Condition] = []
    inside = np.ones(len(y), bool)
    while len(rule) < 4 and (~y[inside]).any():
        p0, n0 = weight[inside & y].sum(), weight[inside & ~y].sum()
        best, best_gain = None, 1e-9
        for j, name in enumerate(names):
            order = np.argsort(x[inside, j], kind="stable")
            values, bad = x[inside, j][order], y[inside][order]
            for above in (True, False):
                v, b = (values[::-1], bad[::-1]) if above else (values, bad)
                p, n = np.cumsum(b), np.cumsum(~b)
                ends = np.flatnonzero(v[1:] != v[:-1])
                if not len(ends):
                    continue
                p, n = p[ends], n[ends]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), 0)
                k = int(np.argmax(gain))
                if gain[k] > best_gain:
                    best, best_gain = Condition(name, above, float((v[ends[k]] + v[ends[k] + 1]) / 2)), gain[k]
        if best is None:
            break
        rule.append(best)
        inside &= best.test(x, names)
    return rule


def _covers(rule, x, names) -> np.ndarray:
    return np.logical_and.reduce([c.test(x, names) for c in rule]) if rule else np.zeros(len(x), bool)


def _prune(rule, x, y, names) -> list[Condition]:
    """Drop final conditions while that does not lower the rule's worth on held-out documents."""

    def worth(r):
        c = _covers(r, x, names)
        return (np.sum(c & y) - np.sum(c & ~y)) / max(c.sum(), 1)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str]) -> list[list[Condition]]:
    """Decision list for ``bad`` from feature rows ``x``; empty when nothing can be learned."""
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while (left & bad & ~held).sum() >= 5:
        g, h = left & ~held, left & held
        rule = _grow(x[g], bad[g], names, np.ones(g.sum()))
        if not rule:
            break
        rule = _prune(rule, x[h], bad[h], names)
        hit = _covers(rule, x, names)
        if (hit & h).sum() == 0 or (hit & h & bad).sum() < MIN_PRECISION * (hit & h).sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[list[Condition]]:
    """Learn the decision list from at most ``rows`` labelled documents.

    The sample is the labelled documents with the smallest hashes of their id,
    so repeated runs learn the same rules.  Labels without a quality are skipped.
    """
    sample = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    names = sorted(FEATURES)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most ``rows`` rows
    got = text_statistics(labelled).select("doc_id", "quality", *[F.expr(FEATURES[n]).alias(n) for n in names]).toPandas()
    got = got.sort_values(["doc_id", "quality", *names])
    if got.empty:
        return []
    return learn_rules(got[names].to_numpy(float), (got["quality"] == 0).to_numpy(), names)


def rejected(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a document meets, NULL if it meets none."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        out = F.when(meets, F.lit(k)).otherwise(out)
    return out


@keeps_columns("doc_id", "text")
def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Statistics of every document, ``base_failed``, the first rule met and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows.  NULL and empty texts fail it.
    """
    out = text_statistics(docs)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    out = out.withColumns({"base_failed": base, "rule": rejected(rules)})
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


@keeps_columns("doc_id", "text")
def keep_good(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged.

    The verdict is applied by exploding an array that is empty for rejected
    documents.  A plain filter would be moved below the statistics and hold
    their whole computation again for every threshold.
    """
    verdict = F.explode(F.filter(F.array("kept"), lambda kept: kept))
    return judge(docs, rules).select(*docs.columns, verdict.alias("_kept")).drop("_kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base limits and rules learned from the labels."""
    docs = read(spark, data_dir, "documents")
    rules = fit_rules(docs, read(spark, data_dir, "labels"))
    return judge(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
