"""Operators over the table of generated SQL attempts.

Logged rows may repeat exactly; they count once.  Production attempts have
no evaluation run; evaluation rows carry ``run_id`` and ``phase``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.sqltext import clean_sql, read_tables, static_error, strip_fence
from basketlens.sources.tables import bounded_tasks


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates()


def cleaned(attempts: DataFrame) -> DataFrame:
    """(attempt_id, sql)."""
    return distinct_attempts(attempts).select("attempt_id", clean_sql(F.col("raw_sql")).alias("sql"))


def fence_stripped(attempts: DataFrame) -> DataFrame:
    """(attempt_id, sql) with the evaluation-time fence rule."""
    return distinct_attempts(attempts).select("attempt_id", strip_fence(F.col("raw_sql")).alias("sql"))


def checked(attempts: DataFrame) -> DataFrame:
    """All attempt columns plus cleaned ``sql``, ``valid`` and ``error``."""
    base = distinct_attempts(attempts).withColumn("sql", clean_sql(F.col("raw_sql")))
    base = base.withColumn("error", static_error(F.col("sql")))
    return base.withColumn("valid", F.col("error").isNull())


def static_check(attempts: DataFrame) -> DataFrame:
    """(attempt_id, valid, error)."""
    return checked(attempts).select("attempt_id", "valid", "error")


def tables_read(attempts: DataFrame) -> DataFrame:
    """(attempt_id, tables)."""
    return tables_of(cleaned(attempts))


def tables_of(statements: DataFrame) -> DataFrame:
    """(attempt_id, tables) of attempts with their cleaned ``sql``."""
    return statements.select("attempt_id", read_tables(F.col("sql")).alias("tables"))


def select_attempts(attempts: DataFrame) -> DataFrame:
    """Per question (production attempts only): the first valid attempt, else
    the last one; attempt order is (attempt, generated_at, attempt_id)."""
    # Copies of an attempt share its question, so one shuffle serves to drop them and to choose.
    prod = checked(attempts.repartition(bounded_tasks(attempts), "question_id")).where(F.col("run_id").isNull())

    def valid_key(name: str):
        return F.when(F.col("valid"), F.col(name))

    ordered = Window.partitionBy("question_id").orderBy(
        F.col("valid").desc(),
        valid_key("attempt").asc_nulls_last(),
        valid_key("generated_at").asc_nulls_last(),
        valid_key("attempt_id").asc_nulls_last(),
        F.col("attempt").desc(),
        F.col("generated_at").desc(),
        F.col("attempt_id").desc(),
    )
    everyone = Window.partitionBy("question_id")
    picked = prod.select(
        "*",
        F.row_number().over(ordered).alias("_r"),
        F.count(F.lit(1)).over(everyone).alias("attempts"),
    ).where("_r = 1")
    return picked.select(
        "question_id", "attempt_id", "attempt", "sql", "valid", F.col("attempts").cast("bigint")
    )


def evaluation_rows(attempts: DataFrame) -> DataFrame:
    return checked(attempts).where(F.col("run_id").isNotNull() & F.col("phase").isNotNull())


def valid_rate(attempts: DataFrame) -> DataFrame:
    """Per (run_id, phase): attempts, valid_count, rate in percent."""
    agg = evaluation_rows(attempts).groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("valid").cast("long")).alias("valid_count")
    )
    return agg.select(
        "run_id",
        "phase",
        F.col("attempts").cast("bigint"),
        F.col("valid_count").cast("bigint"),
        (F.lit(100.0) * F.col("valid_count") / F.col("attempts")).alias("rate"),
    )


def eval_report(attempts: DataFrame) -> DataFrame:
    """Per run: rates before and after tuning, their difference in points and
    relative to the rate before."""
    rows = evaluation_rows(attempts)
    before = F.col("phase") == "before"
    after = F.col("phase") == "after"
    agg = rows.groupBy("run_id").agg(
        F.sum(before.cast("long")).alias("n_before"),
        F.sum(after.cast("long")).alias("n_after"),
        F.sum((before & F.col("valid")).cast("long")).alias("v_before"),
        F.sum((after & F.col("valid")).cast("long")).alias("v_after"),
    )
    rb = F.when(F.col("n_before") > 0, F.lit(100.0) * F.col("v_before") / F.col("n_before"))
    ra = F.when(F.col("n_after") > 0, F.lit(100.0) * F.col("v_after") / F.col("n_after"))
    out = agg.select(
        "run_id", F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"),
        rb.alias("rate_before"), ra.alias("rate_after"),
    )
    delta = F.col("rate_after") - F.col("rate_before")
    return out.select(
        "*",
        delta.alias("delta_points"),
        F.when(F.col("rate_before") != 0, delta / F.col("rate_before")).alias("delta_rel"),
    )
