"""Checking the figures of answers against the passages that they rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def figures(text: Column) -> Column:
    """The distinct numbers written in ``text``, ascending; signs and letters around them don't count."""
    found = F.regexp_extract_all(text, F.lit("[0-9]+(?:\\.[0-9]+)?"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, lambda x: x.cast("double"))))


def stated_figures(answers: DataFrame) -> DataFrame:
    """(question_id, figures) of the answers (``question_id``, ``raw_answer``) that hold a figure."""
    return answers.select("question_id", figures(F.col("raw_answer")).alias("figures")).where(F.size("figures") > 0)


def grounding(stated: DataFrame, retrieved: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per answer its figures, those ``missing`` from all retrieved chunks, and the chunks that hold some.

    A question has as many chunks as retrieval returns for it, so its group stays small.
    """
    # Many questions share chunks: each one's figures are found once.
    used = chunks.join(retrieved.select("chunk_id").distinct(), "chunk_id").select("chunk_id", figures(F.col("content")).alias("held"))
    pairs = stated.join(retrieved.select("question_id", "rank", "chunk_id"), "question_id").join(used, "chunk_id")
    pairs = pairs.select("question_id", "rank", "chunk_id", F.array_intersect("figures", "held").alias("held")).where(F.size("held") > 0)
    backed = pairs.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "held"))).alias("by"))
    none = F.array()
    return stated.join(backed, "question_id", "left").select(
        "question_id",
        "figures",
        F.array_except("figures", F.coalesce(F.flatten("by.held"), none.cast("array<double>"))).alias("missing"),
        F.coalesce("by.chunk_id", none.cast("array<string>")).alias("chunk_ids"),
    )
