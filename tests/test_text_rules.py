"""Text rules on hand-made rows, including every known trap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions import dates as D
from basketlens.functions.sqltext import clean_sql, read_tables, static_error
from basketlens.functions.text import strip_ws, tokens
from basketlens.operators import routing as RT
from basketlens.operators.chunking import chunk_files


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("r")).first()["r"]


DATE_CASES = [
    (D.explicit_dates, "x1997-06-01y 1997-06-30", ["1997-06-01", "1997-06-30"]),
    (D.explicit_dates, "no dates at all", []),
    (D.month_year_dates, "sales in February 2001", ["2001-02-01", "2001-02-28"]),
    (D.season_dates, "rainfall is not a season", []),
]


@pytest.mark.parametrize("rule,text,dates", DATE_CASES)
def test_dates(spark, rule, text, dates):
    assert one(spark, rule, text) == dates


def test_leap_years_and_winter(spark):
    assert one(spark, D.month_year_dates, "February 2000") == ["2000-02-01", "2000-02-29"]
    assert one(spark, D.month_year_dates, "February 1900") == ["1900-02-01", "1900-02-28"]
    assert one(spark, D.season_dates, "Winter Wonder 1999") == ["1999-12-01", "1999-02-28"]
    assert one(spark, lambda c: D.season_dates(c, True), "Winter Wonder 1999") == ["1999-12-01", "2000-02-29"]
    assert one(spark, D.month_day_range_dates, "june 1-9") == ["1997-06-01", "1997-06-09"]


@pytest.mark.parametrize(
    "q,route",
    [("summer", "hybrid"), ("discount", "sql"), ("define return", "rag"), ("hello", "hybrid")],
)
def test_keyword_routes(spark, q, route):
    df = spark.createDataFrame([("q1", q)], "question_id string, question string")
    assert RT.route_by_keywords(df).first()["route"] == route


@pytest.mark.parametrize("raw,label", [("rag", "rag"), (" SQL.", "sql"), ("]: hybrid", "hybrid")])
def test_label_cleaning(spark, raw, label):
    assert one(spark, RT.clean_label, raw) == label


SQL_CASES = [
    ("SELECT a FROM orders", "SELECT a FROM orders", ["orders"]),
    ("```sql\nSELECT x FROM order_details\n```", "SELECT x FROM order_details", ["order_details"]),
    ("```\nSELECT y FROM products\n```", "SELECT y FROM products", ["products"]),
]


@pytest.mark.parametrize("raw,cleaned,tables", SQL_CASES)
def test_sql_cleaning(spark, raw, cleaned, tables):
    assert one(spark, clean_sql, raw) == cleaned
    assert one(spark, read_tables, cleaned) == tables


def test_newline_before_from_only_fails_raw(spark):
    assert one(spark, static_error, "SELECT a\nFROM orders_x order_headers") == "missing from"
    assert one(spark, lambda c: static_error(clean_sql(c)), "SELECT a\nFROM order_headers") is None
    # Rule order: a placeholder names none of the known tables, so it is
    # reported as an unknown table before the placeholder rule is reached.
    assert one(spark, static_error, "select count(*) from orders") == "unknown table"
    assert one(spark, read_tables, "FROM a JOIN [b c] x JOIN d") == ["a", "d"]


def test_tokens_and_strip(spark):
    assert one(spark, tokens, "Hello, big World") == ["hello", "big", "world"]
    assert one(spark, strip_ws, "\u00a0 a b\t\n") == "a b"


def test_chunking_rules(spark):
    body = "# Title\n\nfirst\n\n## Part\n\nsecond"
    df = spark.createDataFrame([("kb/x.md", body)], "path string, content string")
    got = sorted(chunk_files(df).collect(), key=lambda r: r.chunk_index)
    assert [r.chunk_index for r in got] == list(range(len(got)))
    assert "first" in got[0].content and "second" in got[-1].content
