"""The cleaned sales basis every retail question reads.

Rules:

* order headers: per ``order_id`` the delivery with the latest ``ingested_at``
  (re-deliveries correct earlier ones; identical copies are one row);
* order lines: exact repeated rows count once; only lines with a header count;
* ``rev = unit_price * quantity * (1 - discount)`` with a NULL discount read as
  0, computed exactly in decimals and rounded to 4 places; a NULL unit price
  gives a NULL ``rev`` that adds nothing;
* order time: the trimmed ``order_date`` read as ``yyyy-MM-dd`` or
  ``yyyy-MM-dd HH:mm:ss``, anything else (``/`` separators, NULL) is undated.

Partitioning: the lines are hash-partitioned on ``order_id`` once, into as many
partitions as keep a task's share of them bounded; the de-duplication (grouping
on all columns) and the join to the headers both reuse that partitioning, so the
largest table is shuffled a single time.
Products and categories are fixed-size dimensions and are broadcast after a
bounded row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.sources.tables import bounded_tasks, read_table, small_side

HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "employee_id",
    "order_date",
    "required_date",
    "shipped_date",
    "ship_country",
    "freight",
    "ingested_at",
)

LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")

SALES_COLUMNS = (
    "order_id",
    "product_id",
    "category_id",
    "customer_id",
    "order_ts",
    "unit_price",
    "quantity",
    "discount",
    "rev",
)


def order_time(order_date: Column) -> Column:
    """Timestamp of an order date kept as text, NULL when it is not ISO."""
    text = F.trim(order_date)
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )


def line_revenue(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Exact decimal line revenue, rounded to 4 places."""
    disc = F.coalesce(discount, F.lit(0.0)).cast("decimal(12,6)")
    raw = unit_price * quantity.cast("decimal(10,0)") * (F.lit(1).cast("decimal(1,0)") - disc)
    return F.round(raw, 4).cast("decimal(20,4)")


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    ``row_number() = 1`` is planned with a partial window-group limit before the
    shuffle, so only the best row per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def current_headers(headers: DataFrame) -> DataFrame:
    """One header row per order_id: the delivery with the latest ingested_at."""
    return latest_by(headers.select(*HEADER_COLUMNS), ["order_id"], [F.col("ingested_at").desc()])


def distinct_lines(details: DataFrame, tasks: int) -> DataFrame:
    """Order lines with exact repeats removed, hash-partitioned on order_id."""
    return details.select(*LINE_COLUMNS).repartition(tasks, "order_id").dropDuplicates()


def sales_lines(
    headers: DataFrame,
    details: DataFrame,
    products: DataFrame,
    keep_orphans: bool = False,
) -> DataFrame:
    """The cleaned order-line fact.

    With ``keep_orphans`` lines without a header are kept with a NULL
    ``customer_id`` and ``has_header = false`` so that a single pass can both
    write the fact and count the orphans.
    """
    tasks = bounded_tasks(details)
    heads = current_headers(headers.repartition(tasks, "order_id")).select(
        "order_id", "customer_id", order_time(F.col("order_date")).alias("order_ts")
    )
    lines = distinct_lines(details, tasks)
    if keep_orphans:
        joined = lines.join(heads.withColumn("has_header", F.lit(True)), "order_id", "left")
        joined = joined.withColumn("has_header", F.coalesce("has_header", F.lit(False)))
    else:
        joined = lines.join(heads, "order_id", "inner")
    prod = small_side(products.select("product_id", "category_id"))
    joined = joined.join(prod, "product_id", "left")
    cols = [F.col(c) for c in SALES_COLUMNS if c != "rev"]
    cols.append(line_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("rev"))
    if keep_orphans:
        cols.append(F.col("has_header"))
    return joined.select(*cols)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales lines built straight from the raw tables."""
    return sales_lines(
        read_table(spark, data_dir, "order_headers"),
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "products"),
    )


def in_window(ts: Column, start: dt.date | str, end: dt.date | str) -> Column:
    """``start 00:00 <= ts <= end 00:00``: the last day counts only at midnight."""
    lo = F.to_timestamp(F.lit(str(start)))
    hi = F.to_timestamp(F.lit(str(end)))
    return ts.between(lo, hi)
