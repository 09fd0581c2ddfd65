"""Routing questions to documents (rag), data (sql) or both (hybrid).

The keyword rule counts substring hits of three keyword lists in the
lower-cased question; substring traps are part of the rule ("sum" hits
"summer", "count" hits "discount").  The router model's raw label is cleaned
first; the keyword rule is the fallback when the label decides nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.sales import latest_by

#: Words that point at the knowledge base.
DOC_WORDS = ("policy", "return", "definition", "kpi", "formula", "what is", "explain", "calendar")
#: Words that point at a data query.
QUERY_WORDS = ("top", "total", "sum", "count", "average", "revenue", "quantity", "all-time", "by revenue")
#: Words that point at a time period (a data query over a window from the documents).
PERIOD_WORDS = ("during", "1997", "summer", "winter", "spring", "fall", "june", "july", "august")


def hits(text: Column, words: tuple[str, ...]) -> Column:
    lower = F.lower(text)
    total = F.lit(0)
    for w in words:
        total = total + F.contains(lower, F.lit(w)).cast("int")
    return total.cast("int")


def keyword_route(doc: Column, query: Column, period: Column) -> Column:
    return (
        F.when((doc > 0) & (query == 0) & (period == 0), F.lit("rag"))
        .when((query > 0) & (period == 0), F.lit("sql"))
        .otherwise(F.lit("hybrid"))
    )


def route_by_keywords(questions: DataFrame) -> DataFrame:
    """(question_id, doc_hits, query_hits, period_hits, route)."""
    q = F.col("question")
    scored = questions.select(
        "question_id",
        hits(q, DOC_WORDS).alias("doc_hits"),
        hits(q, QUERY_WORDS).alias("query_hits"),
        hits(q, PERIOD_WORDS).alias("period_hits"),
    )
    return scored.withColumn("route", keyword_route(F.col("doc_hits"), F.col("query_hits"), F.col("period_hits")))


def clean_label(raw: Column) -> Column:
    """Route named by a raw label, NULL when the label decides nothing."""
    label = F.lower(F.trim(raw))

    def has(word: str) -> Column:
        return F.contains(label, F.lit(word))

    return (
        F.when(has("rag") & ~has("hybrid"), F.lit("rag"))
        .when(has("sql") & ~has("hybrid"), F.lit("sql"))
        .when(has("hybrid"), F.lit("hybrid"))
    )


def first_replies(replies: DataFrame) -> DataFrame:
    """Earliest reply per question (generated_at, then reply_id)."""
    return latest_by(replies, ["question_id"], [F.col("generated_at").asc(), F.col("reply_id").asc()])


def last_replies(replies: DataFrame) -> DataFrame:
    """Latest reply per question (generated_at, then reply_id)."""
    return latest_by(replies, ["question_id"], [F.col("generated_at").desc(), F.col("reply_id").desc()])


def normalised_routes(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """(question_id, route, method): the model's label if it decides, else the rule."""
    labels = first_replies(replies.select("question_id", "raw_route", "generated_at", "reply_id")).select(
        "question_id", clean_label(F.col("raw_route")).alias("label")
    )
    rule = route_by_keywords(questions).select("question_id", F.col("route").alias("rule_route"))
    joined = rule.join(labels, "question_id", "left")
    return joined.select(
        "question_id",
        F.coalesce("label", "rule_route").alias("route"),
        F.when(F.col("label").isNotNull(), F.lit("model")).otherwise(F.lit("fallback")).alias("method"),
    )


def route_plan(routes: DataFrame) -> DataFrame:
    """(question_id, route, needs_docs, needs_sql)."""
    return routes.select(
        "question_id",
        "route",
        F.col("route").isin("rag", "hybrid").alias("needs_docs"),
        F.col("route").isin("sql", "hybrid").alias("needs_sql"),
    )


def route_accuracy(routes: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: matches, total, whole percent (NULL when nothing is compared)."""
    compared = labels.select("question_id", "expected_route").join(routes.select("question_id", "route"), "question_id")
    agg = compared.agg(
        F.coalesce(F.sum((F.col("expected_route") == F.col("route")).cast("long")), F.lit(0)).alias("matches"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        F.col("matches").cast("bigint"),
        F.col("total").cast("bigint"),
        F.when(F.col("total") > 0, F.floor(F.lit(100) * F.col("matches") / F.col("total")).cast("int")).alias("percent"),
    )
