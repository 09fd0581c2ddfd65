"""The question log: raw JSON lines into one typed row per question id.

A line that is empty or white space only is skipped.  Any other line must be
one JSON object (strictly parsed: truncated text or trailing garbage fail)
whose ``id`` and ``question`` are non-empty strings; everything else goes to a
quarantine table with a reason.  The answer type is ``format_hint`` when it is
a string, else ``formathint`` when that is, else ``'str'``.  Of several
accepted lines with one id the earliest received wins, ties the lowest
``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import is_blank, strip_ws
from basketlens.sources.sales import latest_by
from basketlens.sources.tables import spread

QUESTION_COLUMNS = ("question_id", "question", "format_hint", "line_id", "received_at")

#: Declared schema of the raw log.
QUESTION_LOG_SCHEMA = "line_id bigint, source_file string, received_at timestamp, raw string"


def _field_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _string_field(v: Column, field: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(_field_type(v, field) == F.lit("STRING"), F.try_variant_get(v, f"$.{field}", "string"))


def one_object(raw: Column) -> Column:
    """The JSON object that makes up the whole text, else NULL.

    Spark's parser stops after the first value.  So the text is parsed as the
    first of two array elements; the second must be the mark put behind it.
    """
    mark = F.md5(raw)
    both = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    return F.when(strip_ws(raw).startswith("{") & alone, F.try_variant_get(both, "$[0]", "variant"))


def parsed_lines(log: DataFrame, *keep: str) -> DataFrame:
    """Non-blank lines with their parse result, accepted fields or a reason, and the columns to ``keep``."""
    lines = log.where(~is_blank(F.col("raw")))
    v = one_object(F.col("raw"))
    qid = _string_field(v, "id")
    question = _string_field(v, "question")
    hint = F.coalesce(_string_field(v, "format_hint"), _string_field(v, "formathint"), F.lit("str"))
    reason = (
        F.when(v.isNull(), F.lit("not a json object"))
        .when(F.coalesce(qid, F.lit("")) == F.lit(""), F.lit("missing id"))
        .when(F.coalesce(question, F.lit("")) == F.lit(""), F.lit("missing question"))
    )
    return lines.select(
        "line_id",
        "received_at",
        "raw",
        qid.alias("question_id"),
        question.alias("question"),
        hint.alias("format_hint"),
        reason.alias("reason"),
        *keep,
    )


def accepted_questions(parsed: DataFrame) -> DataFrame:
    """One row per question id: the earliest accepted line."""
    ok = spread(parsed.where(F.col("reason").isNull()).select(*QUESTION_COLUMNS), "question_id")
    return latest_by(ok, ["question_id"], [F.col("received_at").asc(), F.col("line_id").asc()])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with line_id, received_at, raw text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "received_at", "raw", "reason")


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed questions built straight from the raw log."""
    return accepted_questions(parsed_lines(read_question_log(spark, data_dir)))


def read_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log read with its declared schema."""
    return spark.read.schema(QUESTION_LOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/question_log.parquet")
