"""What answers rest on and which are out of date, on small made-up tables with written-out results."""

import datetime
from basketlens.operators.sqlcheck import select_attempts


def day(n):
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)


def made_up(spark):
    plan = [("q1", True, True), ("q2", True, False), ("q3", False, True), ("q4", True, False), ("q5", True, False)]
    retrieved = [("q1", 2, "a.md::chunk0", "a.md"), ("q1", 1, "b.md::chunk3", "b.md"), ("q1", 3, "b.md::chunk1", "b.md"), ("q2", 1, "c.md::chunk0", "c.md"), ("q5", 1, "a.md::chunk0", "a.md")]
    return (
        spark.createDataFrame(plan, "question_id string, needs_docs boolean, needs_sql boolean"),
        spark.createDataFrame(retrieved, "question_id string, rank int, chunk_id string, path string"),
    )


def test_attempts_are_shuffled_once(spark):
    # Made-up attempts; the second is logged twice.
    rows = [(1, "q1", 1, "SELEC 1"), (2, "q1", 2, "SELECT 1 FROM products"), (2, "q1", 2, "SELECT 1 FROM products"), (3, "q2", 1, "nothing")]
    rows = [(i, q, None, None, n, sql, day(n)) for i, q, n, sql in rows]
    columns = "attempt_id bigint, question_id string, run_id string, phase string, attempt int, raw_sql string, generated_at timestamp"
    chosen = select_attempts(spark.createDataFrame(rows, columns))
    assert chosen._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.question_id, r.attempt_id, r.attempts) for r in chosen.collect()) == [("q1", 2, 2), ("q2", 3, 1)]
