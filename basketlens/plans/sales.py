"""Sales loading jobs: the cleaned fact table, the keyed header table, cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cubes, retail
from basketlens.operators.constraints import campaigns, name_hits
from basketlens.plans.questions import CAMPAIGN_SECTIONS_CTE
from basketlens.plans.retail import SALES_BASIS_SQL
from basketlens.sources import kb
from basketlens.sources.keyed import KeyedTable
from basketlens.sources.profile import schema_profile as profile_tables
from basketlens.sources.sales import HEADER_COLUMNS, SALES_COLUMNS, current_headers, load_sales, order_time, sales_lines
from basketlens.sources.store import RunFolder
from basketlens.sources.tables import read_table


def sales_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the cleaned order-line fact, partitioned by order year.

    One pass writes every distinct line: lines with a header under
    ``kind=sale/order_year=YYYY`` (undated orders under the NULL year) and
    lines without a header under ``kind=orphan``.  The side table of counts
    (orphan lines, undated orders and lines) is then read off the written
    partitions, so the largest table is joined and shuffled only once.
    """
    run = RunFolder(spark, "sales_clean_load")
    lines = sales_lines(
        read_table(spark, data_dir, "order_headers"),
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "products"),
        keep_orphans=True,
    )
    tagged = lines.select(
        *SALES_COLUMNS,
        F.when(F.col("has_header"), F.lit("sale")).otherwise(F.lit("orphan")).alias("kind"),
        F.year("order_ts").alias("order_year"),
    )
    path = run.write("lines", tagged, partition_by=["kind", "order_year"])
    written = spark.read.parquet(path)
    run.write("load_counts", retail.load_counts(written.withColumn("has_header", F.col("kind") == "sale")))
    return written.where(F.col("kind") == "sale").select(*SALES_COLUMNS)


def sales_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cleaned fact table leaves out or cannot date, in one row."""
    lines = sales_lines(
        read_table(spark, data_dir, "order_headers"),
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "products"),
        keep_orphans=True,
    )
    return retail.load_counts(lines)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy in the same order, to plan bundles and promotions."""
    held = retail.order_products(load_sales(spark, data_dir))
    return retail.bought_together(RunFolder(spark, "products_bought_together").write_read("order_products", held))


def customer_accounts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account per customer with a printable company name."""
    return retail.current_accounts(read_table(spark, data_dir, "customer_accounts"))


def order_headers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge header deliveries, batched by ingestion year, into a keyed table.

    Batches are applied in ``ingested_at`` order; the last batch is applied a
    second time to show that re-running a batch changes nothing.
    """
    run = RunFolder(spark, "order_headers_upsert")
    table = KeyedTable(spark, run.root, ["order_id"], [F.col("ingested_at").desc()])
    headers = read_table(spark, data_dir, "order_headers").select(*HEADER_COLUMNS)
    years = [r[0] for r in headers.select(F.year("ingested_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        table.apply(str(y), headers.where(F.year("ingested_at") == F.lit(y)))
    if years:
        table.apply(str(years[-1]), headers.where(F.year("ingested_at") == F.lit(years[-1])))
    return table.compact().select(*HEADER_COLUMNS)


def daily_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per order day and category; written partitioned by year."""
    run = RunFolder(spark, "daily_sales_cube")
    cube = cubes.daily_sales_cube(load_sales(spark, data_dir)).withColumn("year", F.year("order_day"))
    path = run.write("cube", cube, partition_by=["year"])
    return spark.read.parquet(path).select("order_day", "category_id", "revenue", "quantity", "orders", "lines")


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per calendar month and category."""
    return cubes.monthly_revenue_by_category(load_sales(spark, data_dir), read_table(spark, data_dir, "categories"))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, AOV and best category of every promotion campaign."""
    calendar = campaigns(kb.load_corpus(spark, data_dir))
    return cubes.campaign_kpis(calendar, load_sales(spark, data_dir), read_table(spark, data_dir, "categories"))


def campaign_featured_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the categories that a promotion features sold more than on the same dates a year earlier."""
    run = RunFolder(spark, "campaign_featured_lift")
    calendar = run.write_read("calendar", campaigns(kb.load_corpus(spark, data_dir)).where("notes IS NOT NULL"))
    categories = read_table(spark, data_dir, "categories")
    texts = calendar.select("notes", F.col("notes").alias("text")).distinct()
    mentions = name_hits(texts, "notes", "text", categories.select("category_name").distinct(), "category_name")
    return cubes.featured_lift(calendar, mentions, load_sales(spark, data_dir), categories)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customers won in a month who order again in each later month."""
    orders = current_headers(read_table(spark, data_dir, "order_headers"))
    return retail.customer_retention(orders.select("customer_id", order_time(F.col("order_date")).alias("order_ts")))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of every input table."""
    return profile_tables(spark, data_dir)


DAILY_SALES_CUBE_SQL = """
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                 FROM order_headers) WHERE rn = 1
), d AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details),
s AS (
  SELECT d.order_id, p.category_id,
         coalesce(try_strptime(trim(h.order_date), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(h.order_date), '%Y-%m-%d')) AS order_ts,
         d.quantity,
         round(d.unit_price * d.quantity * (1 - coalesce(d.discount, 0)::DECIMAL(12,6)), 4)::DECIMAL(20,4) AS rev
  FROM d JOIN h USING (order_id) LEFT JOIN products p USING (product_id))
SELECT order_ts::DATE AS order_day, category_id, round(sum(rev), 2)::DOUBLE AS revenue,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM s WHERE order_ts IS NOT NULL GROUP BY 1, 2"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                 FROM order_headers) WHERE rn = 1
), d AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details),
s AS (
  SELECT d.order_id, c.category_name,
         coalesce(try_strptime(trim(h.order_date), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(h.order_date), '%Y-%m-%d')) AS order_ts,
         d.quantity,
         round(d.unit_price * d.quantity * (1 - coalesce(d.discount, 0)::DECIMAL(12,6)), 4)::DECIMAL(20,4) AS rev
  FROM d JOIN h USING (order_id) LEFT JOIN products p USING (product_id)
  LEFT JOIN categories c ON c.category_id = p.category_id)
SELECT date_trunc('month', order_ts)::DATE AS month, category_name, round(sum(rev), 2)::DOUBLE AS revenue,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id)::BIGINT AS orders
FROM s WHERE order_ts IS NOT NULL GROUP BY 1, 2"""

ORDER_HEADERS_UPSERT_SQL = """
SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_country, freight, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_headers)
WHERE rn = 1"""

SALES_CLEAN_LOAD_SQL = SALES_BASIS_SQL + """
SELECT order_id, product_id, category_id, customer_id, order_ts, unit_price, quantity, discount, rev FROM s"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_BASIS_SQL + """,
held AS (SELECT DISTINCT order_id, product_id FROM s WHERE quantity > 0),
c AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
      FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, ca.orders AS orders_a, cb.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (ca.orders * cb.orders) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b"""

SALES_LOAD_COUNTS_SQL = """
WITH h AS (SELECT order_id, arg_max(coalesce(trim(order_date), ''), ingested_at) AS d FROM order_headers GROUP BY 1),
l AS (SELECT o.order_id, h.order_id IS NOT NULL AS headed,
             coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%d')) AS t
      FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) o LEFT JOIN h USING (order_id))
SELECT count(*) FILTER (NOT headed) AS orphan_lines, count(*) FILTER (headed AND t IS NULL) AS undated_lines,
       count(DISTINCT order_id) FILTER (headed AND t IS NULL) AS undated_orders
FROM l"""

CUSTOMER_ACCOUNTS_CURRENT_SQL = r"""
SELECT DISTINCT ON (customer_id) customer_id,
       regexp_replace(company_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company_name, contact_name, country, created_at
FROM customer_accounts"""

#: Revenue, orders, AOV and best category per campaign window.
CAMPAIGN_KPIS_SQL = SALES_BASIS_SQL + f""",
{CAMPAIGN_SECTIONS_CTE},
c AS (SELECT DISTINCT name, start_date, end_date FROM cal WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
w AS (SELECT c.name, c.start_date, c.end_date, s.* FROM c JOIN s
      ON s.order_ts BETWEEN c.start_date::TIMESTAMP AND c.end_date::TIMESTAMP),
t AS (SELECT name, start_date, end_date, sum(rev) AS rev, count(DISTINCT order_id) AS orders FROM w GROUP BY ALL),
q AS (SELECT name, start_date, end_date, cg.category_name, sum(quantity) AS qty
      FROM w JOIN categories cg USING (category_id) GROUP BY ALL),
top AS (SELECT name, start_date, end_date, category_name AS top_category FROM (
          SELECT *, row_number() OVER (PARTITION BY name, start_date, end_date ORDER BY qty DESC, category_name) AS r FROM q)
        WHERE r = 1)
SELECT c.name, c.start_date, c.end_date, round(t.rev, 2)::DOUBLE AS revenue, coalesce(t.orders, 0)::BIGINT AS orders,
       CASE WHEN coalesce(t.orders, 0) > 0 THEN round(t.rev::DOUBLE / t.orders, 2) END AS aov, top.top_category
FROM c LEFT JOIN t USING (name, start_date, end_date) LEFT JOIN top USING (name, start_date, end_date)
"""

#: Sales of featured categories per campaign, and a year before.
CAMPAIGN_FEATURED_LIFT_SQL = SALES_BASIS_SQL + f""",
{CAMPAIGN_SECTIONS_CTE},
f AS (SELECT DISTINCT name, start_date, end_date, category_name FROM cal JOIN categories ON contains(lower(notes), lower(category_name))
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
r AS (SELECT category_name, order_ts, rev FROM s JOIN categories USING (category_id)),
v AS (SELECT f.*,
        (SELECT round(sum(rev), 2)::DOUBLE FROM r WHERE r.category_name = f.category_name AND order_ts BETWEEN start_date AND end_date) AS revenue,
        (SELECT round(sum(rev), 2)::DOUBLE FROM r WHERE r.category_name = f.category_name
         AND order_ts BETWEEN start_date - INTERVAL 1 YEAR AND end_date - INTERVAL 1 YEAR) AS revenue_year_before
      FROM f)
SELECT *, revenue / nullif(revenue_year_before, 0) - 1 AS lift FROM v
"""

#: Customers by month of their first order who order in a later month.
CUSTOMER_RETENTION_SQL = """
WITH h AS (SELECT customer_id, trim(order_date) AS d FROM order_headers
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
m AS (SELECT DISTINCT customer_id,
        date_trunc('month', coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%d')))::DATE AS month FROM h),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1),
n AS (SELECT first_month, count(*) AS customers FROM f WHERE first_month IS NOT NULL GROUP BY 1)
SELECT first_month, date_diff('month', first_month, month)::INT AS months_later, any_value(customers) AS customers,
       count(*) AS active, count(*) / any_value(customers) AS retention
FROM m JOIN f USING (customer_id) JOIN n USING (first_month) WHERE month IS NOT NULL GROUP BY first_month, month
"""
