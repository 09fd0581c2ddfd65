"""Retail KPI operators over the cleaned sales lines.

Every function takes DataFrames (the sales lines of
:func:`basketlens.sources.sales.sales_lines` and, where needed, dimensions)
plus plain parameters, and returns a DataFrame.  Sums are exact decimal sums
rounded to 2 places at the end; ratios divide as doubles.  Every ranking
carries a key tie-break so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.text import strip_ws
from basketlens.sources.sales import in_window, order_time
from basketlens.sources.tables import bounded_tasks, small_side


def money(c: Column) -> Column:
    """Round an exact sum to cents and expose it as a double."""
    return F.round(c, 2).cast("double")


def category_ids(categories: DataFrame, name: str) -> DataFrame:
    """Ids of the categories stored under exactly ``name``."""
    return categories.where(F.col("category_name") == F.lit(name)).select("category_id")


def revenue_total(sales: DataFrame) -> DataFrame:
    """One row: revenue over all lines, dated or not."""
    return sales.agg(money(F.sum("rev")).alias("revenue"))


def revenue_in_window(sales: DataFrame, start, end) -> DataFrame:
    """One row: revenue of lines whose order lies in ``[start, end]``."""
    return sales.where(in_window(F.col("order_ts"), start, end)).agg(
        money(F.sum("rev")).alias("revenue")
    )


def revenue_category_window(sales: DataFrame, categories: DataFrame, category: str, start, end) -> DataFrame:
    """One row: revenue of one named category inside ``[start, end]``."""
    ids = small_side(category_ids(categories, category))
    picked = sales.where(in_window(F.col("order_ts"), start, end)).join(ids, "category_id", "left_semi")
    return picked.agg(money(F.sum("rev")).alias("revenue"))


def top_products_by_revenue(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Ranks 1..k of products by all-time revenue, ties by product_id.

    The per-product sum is a partial (map-side) aggregate, so a product on a
    large share of all lines costs one small row per map task.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("rev").alias("_rev"))
    top = per_product.orderBy(F.col("_rev").desc_nulls_last(), F.col("product_id")).limit(k)
    names = products.select("product_id", "product_name")
    ranked = F.broadcast(top).join(names, "product_id", "left")
    w = Window.orderBy(F.col("_rev").desc_nulls_last(), F.col("product_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("_rev").cast("double").alias("revenue"),
    )


def top_category_by_quantity(sales: DataFrame, categories: DataFrame, start, end) -> DataFrame:
    """The category with most units sold in ``[start, end]``, ties by name."""
    per_cat = (
        sales.where(in_window(F.col("order_ts"), start, end) & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    named = per_cat.join(small_side(categories.select("category_id", "category_name")), "category_id")
    return named.orderBy(F.col("quantity").desc(), F.col("category_name")).limit(1).select(
        "category_name", F.col("quantity").cast("bigint").alias("quantity")
    )


def average_order_value(sales: DataFrame, start, end) -> DataFrame:
    """One row: aov, revenue and number of orders with lines in ``[start, end]``."""
    picked = sales.where(in_window(F.col("order_ts"), start, end))
    agg = picked.agg(F.sum("rev").alias("_rev"), F.countDistinct("order_id").alias("orders"))
    return agg.select(
        F.round(F.try_divide(F.col("_rev").cast("double"), F.col("orders").cast("double")), 2).alias("aov"),
        money(F.col("_rev")).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def line_margin(sales: DataFrame, share: float = 0.30) -> Column:
    """Margin of a line when cost is ``1 - share`` of the unit price."""
    return F.col("unit_price") * F.lit(share).cast("decimal(3,2)") * F.col("quantity").cast(
        "decimal(10,0)"
    ) * (F.lit(1).cast("decimal(1,0)") - F.coalesce(F.col("discount"), F.lit(0.0)).cast("decimal(12,6)"))


def company_names(accounts: DataFrame) -> DataFrame:
    """One trimmed company name per customer_id (repeated account rows are copies)."""
    return accounts.groupBy("customer_id").agg(F.first(F.trim("company_name"), ignorenulls=True).alias("company_name"))


def top_customer_by_margin(sales: DataFrame, accounts: DataFrame, year: int, share: float = 0.30) -> DataFrame:
    """The customer with the largest margin in one calendar year, ties by id."""
    per_cust = (
        sales.where(F.year("order_ts") == F.lit(year))
        .groupBy("customer_id")
        .agg(F.round(F.sum(line_margin(sales, share)), 2).alias("_m"))
    )
    best = per_cust.orderBy(F.col("_m").desc_nulls_last(), F.col("customer_id")).limit(1)
    names = company_names(accounts.join(F.broadcast(best.select("customer_id")), "customer_id", "left_semi"))
    return best.join(names, "customer_id", "left").select(
        "customer_id", "company_name", F.col("_m").cast("double").alias("margin")
    )


def top_customer_by_margin_per_year(sales: DataFrame, accounts: DataFrame, share: float = 0.30) -> DataFrame:
    """Per calendar year of dated orders: the customer with the largest margin."""
    per_cust = (
        sales.where(F.col("order_ts").isNotNull())
        .groupBy(F.year("order_ts").alias("year"), "customer_id")
        .agg(F.round(F.sum(line_margin(sales, share)), 2).alias("_m"))
    )
    w = Window.partitionBy("year").orderBy(F.col("_m").desc_nulls_last(), F.col("customer_id"))
    best = per_cust.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    names = company_names(accounts)
    return best.join(names, "customer_id", "left").select(
        F.col("year").cast("int").alias("year"), "customer_id", "company_name", F.col("_m").cast("double").alias("margin")
    )


def product_costs(products: DataFrame, share: float = 0.7, unknown_every: int = 5) -> DataFrame:
    """Cost per product: ``share * list_price``; products whose id is divisible
    by ``unknown_every`` have no known cost and take their category's average
    known cost (NULL when the category is NULL or has no known cost)."""
    known = F.when(
        F.col("product_id") % unknown_every != 0, F.col("list_price").cast("double") * F.lit(share)
    )
    priced = products.select("product_id", "category_id", known.alias("known_cost"))
    cat_avg = (
        priced.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.avg("known_cost").alias("cat_cost"))
    )
    return priced.join(cat_avg, "category_id", "left").select(
        "product_id", F.coalesce("known_cost", "cat_cost").alias("cost")
    )


def gross_margin_total(sales: DataFrame, products: DataFrame, share: float = 0.7) -> DataFrame:
    """One row: sum of (unit_price - cost) * quantity * (1 - discount)."""
    costs = small_side(product_costs(products, share))
    price = F.col("unit_price").cast("double")
    cost = F.coalesce(F.col("cost"), price * F.lit(share))
    gm = (price - cost) * F.col("quantity") * (F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0)))
    return sales.join(costs, "product_id", "left").agg(F.round(F.sum(gm), 2).alias("gross_margin"))


def orders_in_window(headers_current: DataFrame, start, end) -> DataFrame:
    """One row: number of current orders placed inside ``[start, end]``."""
    picked = headers_current.where(in_window(order_time(F.col("order_date")), start, end))
    return picked.agg(F.countDistinct("order_id").cast("bigint").alias("orders"))


def products_of_category(products: DataFrame, categories: DataFrame, category: str) -> DataFrame:
    """Every product whose category carries exactly the name ``category``."""
    ids = small_side(category_ids(categories, category))
    return products.join(ids, "category_id", "left_semi").select("product_id", "product_name")


def quantity_total(details: DataFrame) -> DataFrame:
    """One row: units over all distinct lines (lines without header included)."""
    lines = details.select("order_id", "product_id", "unit_price", "quantity", "discount").dropDuplicates()
    return lines.agg(F.sum("quantity").cast("bigint").alias("quantity"))


def average_discount_by_category(details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: mean non-NULL discount (half-up to 2 places) and the number of lines that have one."""
    lines = details.select("order_id", "product_id", "unit_price", "quantity", "discount").dropDuplicates()
    prod = small_side(products.where(F.col("category_id").isNotNull()).select("product_id", "category_id"))
    cats = small_side(categories.select("category_id", "category_name"))
    per_cat = lines.join(prod, "product_id").groupBy("category_id").agg(
        F.avg("discount").alias("_d"), F.count("discount").alias("lines")
    )
    return per_cat.join(cats, "category_id").select(
        "category_name", F.round("_d", 2).alias("avg_discount"), F.col("lines").cast("bigint")
    )


def zero_discount_product_names(details: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct names (as stored) of products sold at least once at discount 0."""
    sold = details.where(F.col("discount") == F.lit(0.0)).select("product_id")
    return products.join(sold, "product_id", "left_semi").select("product_name").distinct()


def sanity_counts(headers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: distinct orders, product rows and distinct categories in use."""
    both = headers.select(
        "order_id", F.lit(None).cast("int").alias("category_id"), F.lit(0).alias("is_product")
    ).unionByName(
        products.select(F.lit(None).cast("bigint").alias("order_id"), "category_id", F.lit(1).alias("is_product"))
    )
    return both.agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("is_product").cast("bigint").alias("products"),
        F.countDistinct("category_id").cast("bigint").alias("categories"),
    )


def order_products(sales: DataFrame) -> DataFrame:
    """The products of every order, each once; lines without units do not count."""
    return sales.where("quantity > 0").select("order_id", "product_id").distinct()


def bought_together(held: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their order counts and lift.

    ``held`` has one row per order and product.  An order pairs only its own few
    products, and pairs are counted before the shuffle.  A lift above 1 means that
    the two are bought together more often than by chance.
    """
    held = held.repartition(bounded_tasks(held), "order_id")
    pairs = (
        held.select("order_id", F.col("product_id").alias("product_a"))
        .join(held.select("order_id", F.col("product_id").alias("product_b")), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
    )
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        counts = per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    everything = held.agg(F.countDistinct("order_id").alias("_n"))
    lift = F.col("orders_both") * F.col("_n").cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(everything)).select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )


def load_counts(lines: DataFrame) -> DataFrame:
    """One row: lines without a header, and lines and orders without a readable date."""
    undated = F.col("has_header") & F.col("order_ts").isNull()
    return lines.agg(
        F.count_if(~F.col("has_header")).alias("orphan_lines"),
        F.count_if(undated).alias("undated_lines"),
        F.countDistinct(F.when(undated, F.col("order_id"))).alias("undated_orders"),
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One account per customer_id, with the white space around company names removed."""
    return accounts.dropDuplicates(["customer_id"]).select(
        "customer_id", strip_ws(F.col("company_name")).alias("company_name"), "contact_name", "country", "created_at"
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers order again, by the month of their first order and the months since.

    ``orders`` has ``customer_id`` and ``order_ts``; undated orders are left out.
    """
    months = orders.where("order_ts IS NOT NULL").groupBy("customer_id").agg(F.collect_set(F.trunc("order_ts", "month")).alias("months"))
    first = F.array_min("months").alias("first_month")
    later = months.select(first, F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("first_month")) + F.month("month") - F.month("first_month")
    active = later.groupBy("first_month", since.alias("months_later")).agg(F.count("*").alias("active"))
    # At most one row per pair of months is left, and everyone is active in their first month.
    customers = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first_month"))
    out = active.withColumn("customers", customers)
    return out.select("first_month", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))
