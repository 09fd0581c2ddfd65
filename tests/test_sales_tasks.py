"""Sales jobs deal large tables out to as many tasks as keep each one's share bounded."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.operators import retail
from basketlens.sources import tables
from basketlens.sources.sales import sales_lines


def test_no_task_holds_many_more_lines_than_its_bound(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    day = dt.datetime(2024, 5, 1)
    headers = spark.range(2000).select(
        F.col("id").alias("order_id"), F.lit("C1").alias("customer_id"), F.lit(1).alias("employee_id"), F.lit("2024-05-01").alias("order_date"),
        F.lit(day).alias("required_date"), F.lit(day).alias("shipped_date"), F.lit("NO").alias("ship_country"), F.lit(1.0).alias("freight"), F.lit(day).alias("ingested_at"),
    )
    details = spark.range(4000).select(
        (F.col("id") % 2000).alias("order_id"), F.col("id").alias("product_id"), F.lit(Decimal("2.00")).alias("unit_price"), F.lit(3).alias("quantity"), F.lit(0.0).alias("discount")
    )
    products = spark.createDataFrame([(1, 1)], "product_id bigint, category_id int")
    lines = sales_lines(headers, details, products)
    shares = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 4000
    assert max(shares) < 250
    assert retail.revenue_total(lines).first().revenue == 24000.0
