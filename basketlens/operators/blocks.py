"""Product revenue in nested time blocks, and the top products of any question's window.

Days are gathered in blocks of 8, 64, 512 and 4,096 days.  Sales are summed
once per product and block, and a window of any length is put together from a
few blocks of each size.  A window ``[a, b]`` ends at midnight of ``b``, so its
last day has a block of its own that holds orders placed exactly at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.text import WS_CLASS
from basketlens.sources.store import written

#: Days of a block at each level.
BLOCK_DAYS = (1, 8, 64, 512, 4096)
#: Levels of orders placed at midnight of one day, and of all orders with those that have no date.
MIDNIGHT, EVER = -1, -2
TOP_PRODUCTS = f"(?i)(?<![\\p{{L}}\\p{{N}}_])top[{WS_CLASS}]+([0-9]+)[{WS_CLASS}]+products"


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def product_blocks(sales: DataFrame) -> DataFrame:
    """(level, block, product_id, category_id, rev): revenue per product in every block that it sold in."""
    day = _day(F.to_date("order_ts"))
    midnight = F.col("order_ts") == F.date_trunc("day", "order_ts")
    daily = sales.groupBy("product_id", "category_id", day.alias("day"), midnight.alias("midnight")).agg(F.sum("rev").alias("rev"))

    def place(level: int, block: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), block.cast("long").alias("block"))

    dated = [F.when(F.col("day").isNotNull(), place(k, F.floor(F.col("day") / n))) for k, n in enumerate(BLOCK_DAYS)]
    places = [*dated, F.when(F.col("midnight"), place(MIDNIGHT, F.col("day"))), place(EVER, F.lit(0))]
    daily = daily.select("product_id", "category_id", "rev", F.explode(F.array_compact(F.array(*places))).alias("at"))
    return daily.groupBy("at.level", "at.block", "product_id", "category_id").agg(F.sum("rev").alias("rev"))


def window_blocks(start: Column, end: Column) -> Column:
    """The blocks (level, block) that make up the window from ``start`` to midnight of ``end``."""
    a, b = _day(start), _day(end)

    def places(level: int, first: Column, stop: Column) -> Column:
        blocks = F.when(first < stop, F.sequence(first, stop - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(blocks, lambda x: F.struct(F.lit(level).alias("level"), x.alias("block")))

    parts = [F.array(F.struct(F.lit(MIDNIGHT).alias("level"), b.cast("long").alias("block")))]
    for level, days in enumerate(BLOCK_DAYS):
        first, stop = F.ceil(a / days), F.floor(b / days)
        if level + 1 == len(BLOCK_DAYS):
            parts.append(places(level, first, stop))
            continue
        ratio = BLOCK_DAYS[level + 1] // days
        inner, outer = F.ceil(a / BLOCK_DAYS[level + 1]) * ratio, F.floor(b / BLOCK_DAYS[level + 1]) * ratio
        # What larger blocks cover is left to them.
        larger = inner < outer
        parts += [places(level, first, F.when(larger, inner).otherwise(stop)), places(level, F.when(larger, outer).otherwise(stop), stop)]
    return F.when(a <= b, F.concat(*parts)).otherwise(F.slice(parts[0], 1, 0))


def top_products(
    questions: DataFrame, windows: DataFrame, mentions: DataFrame, sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Answer each question that asks for its "top k products": ranks 1 to k by revenue, ties by product_id.

    ``windows`` has a date window per question or NULLs, ``mentions`` the
    names of the ``categories`` it mentions.  Without a window all sales
    count, undated ones too.  Equal requests are answered once.
    """
    k = F.regexp_extract("question", TOP_PRODUCTS, 1)
    asked = questions.select("question_id", F.when(k != "", F.coalesce(k.try_cast("int"), F.lit(2**31 - 1))).alias("k")).where("k > 0")
    asked = asked.join(windows.select("question_id", "start_date", "end_date"), "question_id").join(mentions, "question_id")
    same = ["start_date", "end_date", "categories"]
    asked = written(asked.withColumn("request", F.md5(F.to_json(F.struct(*same)))), "top_products", "asked")
    depth = asked.groupBy("request", *same).agg(F.max("k").alias("depth"))
    ever = F.array(F.struct(F.lit(EVER).alias("level"), F.lit(0).cast("long").alias("block")))
    blocks = F.when(F.col("start_date").isNull(), ever).otherwise(window_blocks(F.col("start_date"), F.col("end_date")))
    ids = categories.groupBy("category_name").agg(F.collect_set("category_id").alias("ids"))
    named = depth.select("request", F.explode("categories").alias("category_name")).join(ids, "category_name")
    named = named.groupBy("request").agg(F.flatten(F.collect_list("ids")).alias("ids"))
    wanted = depth.join(named, "request", "left").select("request", "depth", "ids", F.explode(blocks).alias("at"))
    sums = wanted.select("request", "depth", "ids", "at.*").join(product_blocks(sales), ["level", "block"])
    sums = sums.where("ids IS NULL OR array_contains(ids, category_id)")
    sums = sums.groupBy("request", "depth", "product_id").agg(F.sum("rev").alias("rev"))
    best = Window.partitionBy("request").orderBy(F.col("rev").desc_nulls_last(), "product_id")
    ranked = sums.withColumn("rank", F.row_number().over(best)).where("rank <= depth").drop("depth")
    ranked = ranked.join(products.select("product_id", "product_name"), "product_id", "left")
    return asked.join(ranked, "request").where("rank <= k").select(
        "question_id", "rank", "product_id", "product_name", F.col("rev").cast("double").alias("revenue")
    )
