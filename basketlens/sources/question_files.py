"""Loading a folder of question files: JSON lines, one question each.

Of an id that occurs on several lines, the first counts: files are taken in the
order of their names, lines in the order of their file.  The result therefore
depends neither on the order in which files are read nor on earlier loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import is_blank
from basketlens.sources.keyed import fs_exists
from basketlens.sources.questions import parsed_lines
from basketlens.sources.sales import latest_by
from basketlens.sources.store import RunFolder

LINES = "source_file string, block long, line_id long, raw string"


@dataclass
class LoadedQuestions:
    """``questions`` (one row per id), ``rejected`` lines with file and reason, and line counts per file."""

    questions: DataFrame
    rejected: DataFrame
    files: DataFrame


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in ``folder``; none if it is empty or missing.

    Lines of a file are in order of ``block`` and ``line_id``: where the part
    that a task reads begins, and a number that rises within the task.
    """
    if not fs_exists(spark, f"{folder.rstrip('/')}/*"):
        return spark.createDataFrame([], LINES)
    text = spark.read.option("lineSep", "\n").text(folder)
    # Spark reports names as parts of a URI, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return text.select(
        name.alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("raw"),
    )


def load_question_files(spark: SparkSession, folder: str) -> LoadedQuestions:
    """Load all question files of ``folder`` and account for each of their lines; files without a line don't appear."""
    run = RunFolder(spark, "question_files")
    lines = file_lines(spark, folder)
    # Questions in files carry no time of receipt.
    parsed = parsed_lines(lines.withColumn("received_at", F.lit(None).cast("timestamp")), "source_file", "block")
    parsed = run.write_read("parsed", parsed)
    accepted = parsed.where("reason IS NULL").select("question_id", "question", "format_hint", "source_file", "block", "line_id")
    order = [F.col(c).asc() for c in ("source_file", "block", "line_id")]
    questions = run.write_read("questions", latest_by(accepted, ["question_id"], order).drop("block", "line_id"))
    rejected = run.write_read("rejected", parsed.where("reason IS NOT NULL").select("source_file", "raw", "reason"))
    counts = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(is_blank(F.col("raw"))).alias("blank_lines")
    )
    for name, part in (("rejected_lines", rejected), ("new_questions", questions)):
        counts = counts.join(part.groupBy("source_file").agg(F.count("*").alias(name)), "source_file", "left")
    counts = counts.na.fill(0, ["rejected_lines", "new_questions"])
    repeated = F.expr("lines - blank_lines - rejected_lines - new_questions").alias("repeated_questions")
    return LoadedQuestions(questions, rejected, counts.select("*", repeated))
