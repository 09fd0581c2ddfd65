"""Column expressions over generated SQL texts: cleaning, checks, tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.text import WS_CLASS, collapse_ws, strip_ws

FENCE = "```"

#: Tables a generated query may read; one of them must be named.
KNOWN_TABLES = ("ORDER_HEADERS", "ORDER_DETAILS", "PRODUCTS", "CATEGORIES", "CUSTOMER_ACCOUNTS")

#: Texts that are fallback placeholders, not real queries (compared upper-cased).
PLACEHOLDERS = ("SELECT 1", "SELECT 1;", "SELECT COUNT(*) AS RESULT FROM ORDERS", "SELECT COUNT(*) FROM ORDERS")


def clean_sql(raw: Column) -> Column:
    """Strip model formatting from a generated SQL text.

    With a fence tagged ``sql`` (any case): the first fence part that contains
    SELECT (any case), stripped; with any other fence: the second part,
    stripped.  Then a leading ``sql`` followed by ``:``/white space is removed
    and white-space runs collapse to one space.
    """
    parts = F.split(raw, FENCE, -1)
    with_select = F.get(F.filter(parts, lambda p: F.contains(F.upper(p), F.lit("SELECT"))), 0)
    unfenced = (
        F.when(F.contains(F.lower(raw), F.lit("```sql")), F.coalesce(strip_ws(with_select), raw))
        .when(F.contains(raw, F.lit(FENCE)), strip_ws(F.get(parts, 1)))
        .otherwise(raw)
    )
    no_prefix = F.regexp_replace(unfenced, f"(?i)^sql[:{WS_CLASS}]+", "")
    return collapse_ws(no_prefix)


def strip_fence(raw: Column) -> Column:
    """Evaluation-time variant: only a fence at the very start is removed,
    then a leading ``sql`` + LF."""
    text = strip_ws(raw)
    inner = F.when(text.startswith(FENCE), F.get(F.split(text, FENCE, -1), 1)).otherwise(text)
    return F.when(inner.startswith("sql\n"), F.substring(inner, 5, 1 << 30)).otherwise(inner)


def static_error(sql: Column, tables: tuple[str, ...] = KNOWN_TABLES, placeholders: tuple[str, ...] = PLACEHOLDERS) -> Column:
    """First failing static rule, NULL when the text passes them all."""
    text = F.upper(strip_ws(sql))
    names_table = F.lit(False)
    for t in tables:
        names_table = names_table | F.contains(text, F.lit(t))
    opened = F.length(text) - F.length(F.replace(text, F.lit("("), F.lit("")))
    closed = F.length(text) - F.length(F.replace(text, F.lit(")"), F.lit("")))
    return (
        F.when(F.coalesce(text, F.lit("")) == F.lit(""), F.lit("empty"))
        .when(~text.startswith("SELECT"), F.lit("not select"))
        .when(~F.contains(text, F.lit(" FROM ")), F.lit("missing from"))
        .when(~names_table, F.lit("unknown table"))
        .when(opened != closed, F.lit("parentheses"))
        .when(text.isin(*placeholders), F.lit("placeholder"))
    )


TABLE_RE = f"(?i)(?:FROM|JOIN)[{WS_CLASS}]+([\\p{{L}}\\p{{N}}_]+)"


def read_tables(sql: Column) -> Column:
    """Distinct words right after FROM/JOIN, sorted; bracketed names give nothing."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(sql, F.lit(TABLE_RE), 1)))
