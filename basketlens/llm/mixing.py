"""Mix sources to target weights by cutting each source at its exact word budget.

Every document gets a hash-random key.  Each source is sorted by that key in
ranges, running totals of words are formed per range and added up across
ranges, and the source is cut where the total reaches its budget.  A budget
above the source's size takes the whole source once more per epoch.  Texts
never move: the shuffles carry only source, key and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import SPACE, WORD, keeps_columns, read, stored
from basketlens.sources.tables import small_side

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take in all, as a share of all words, and at most from one source, as a share of its words.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Documents in one sorted range of a source, about.
RANGE_ROWS = 2_000


def source_targets(sources: DataFrame, total_share: float = TOTAL_SHARE, weights=WEIGHTS) -> DataFrame:
    """Word budget per source: by weight, at most twice the source's words, the excess shared again.

    ``sources`` has one row per source (``source``, ``source_size``).  With
    caps c and weights w, every budget is min(c, x * w) for one level x.
    Filling sources in the order of c / w gives a candidate level per source;
    the largest of them is x.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    out = sources.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(MAX_EPOCHS)))
    filled = everything.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("_w").over(filled.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(total_share)
    out = out.withColumn("_level", (wanted - before) / still)
    level = F.max("_level").over(everything)
    return out.withColumn("target", F.least("_cap", level * F.col("_w"))).drop("_w", "_cap", "_level")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count(F.col("text")), "_key": F.xxhash64(F.lit(17), "doc_id")})


def source_cuts(docs: DataFrame) -> DataFrame:
    """Per source its size, target, whole epochs, and the key at which the last epoch is cut.

    ``cut_words`` is what the documents at ``cut_key`` still give, out of their
    ``cut_size`` words.
    """
    sized = stored(
        _keyed(docs).groupBy("source", "_key").agg(F.sum("size").alias("size")), "mixing_sizes"
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = stored(source_targets(sources), "mixing_targets")
    budget = F.round("target").cast("long")
    targets = targets.withColumns(
        {
            "epochs": F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"),
            "_ranges": F.ceil(F.col("_rows") / RANGE_ROWS),
        }
    ).withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    # The keys are uniform, so equal slices of their span are equal ranges.
    span = (F.shiftrightunsigned("_key", 11).cast("double") / F.lit(float(2**53))) * F.col("_ranges")
    t = targets.alias("t")
    ranged = (
        sized.alias("s")
        .join(small_side(t), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "s._key", "s.size", "_rest", F.floor(span).alias("_range"))
    )
    totals = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_sum"), F.first("_rest").alias("_rest"))
    by_range = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_sum").over(by_range), F.lit(0)))
    # Only the one range of each source in which its budget ends needs its own running total.
    last = totals.where("_before < _rest AND _before + _sum >= _rest").select(
        F.col("source").alias("_source"), F.col("_range").alias("_last"), "_before"
    )
    inside = ranged.join(
        small_side(last), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last"))
    )
    in_order = Window.partitionBy("source").orderBy(F.shiftrightunsigned("_key", 11), "_key")
    before = F.col("_before") + F.sum("size").over(in_order) - F.col("size")
    cuts = inside.withColumn("_at", before).where("_at < _rest AND _at + size >= _rest")
    cuts = cuts.select(
        F.col("source").alias("_source"),
        F.col("_key").alias("cut_key"),
        (F.col("_rest") - F.col("_at")).alias("cut_words"),
        F.col("size").alias("cut_size"),
    )
    return (
        targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size")
    )


@keeps_columns("doc_id", "text", "source")
def take_words(docs: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words taken, repeats counted).

    NULL texts have size 0.  A NULL source is a source of its own, last in
    order.  Rows that repeat a doc_id within a source share its key; at the cut
    they share what is left in proportion to their sizes.  Reruns agree.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    cuts = stored(source_cuts(docs), "mixing_cuts").withColumnRenamed("source", "_source")
    out = _keyed(docs).join(small_side(cuts), F.col("source").eqNullSafe(F.col("_source")), "left")
    place, cut = F.shiftrightunsigned("_key", 11), F.shiftrightunsigned("cut_key", 11)
    earlier = (place < cut) | ((place == cut) & (F.col("_key") < F.col("cut_key")))
    partial = F.expr("size * cut_words DIV cut_size")
    rest = F.when(F.col("_key") == F.col("cut_key"), partial).when(earlier, F.col("size")).otherwise(0)
    out = out.withColumn("taken", (F.col("epochs") * F.col("size") + rest).cast("long"))
    return out.drop("_key", "_source", "epochs", "cut_key", "cut_words", "cut_size")


def first_words(text: Column, n: Column) -> Column:
    """The beginning of ``text`` up to the end of its ``n``-th word."""
    pattern = F.concat(F.lit(f"^(?:{SPACE}*+{WORD}+){{"), n.cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


@keeps_columns("doc_id", "text", "source", "n_chars")
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as it is taken.

    The document in which a source's budget ends comes last with its first
    words only; documents that are not taken do not appear.
    """
    taken = take_words(docs).where("taken > 0")
    whole = F.expr("CAST(taken DIV size AS INT)")
    part = F.expr("taken % size")
    copies = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole),
        F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")),
    )
    out = taken.withColumn("_part", F.explode(copies))
    text = F.when(F.col("_part") > 0, first_words(F.col("text"), F.col("_part"))).otherwise(F.col("text"))
    out = out.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_part") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mixture takes from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return take_words(docs).select("doc_id", "size", "source_size", "target", "taken")
