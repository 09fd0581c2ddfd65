"""Allow and block rules on page addresses, found through a blocked Bloom filter.

Every listed address (host and path prefix) sets one bit in each of the four
words of one small block.  A page looks up the addresses that could fit it;
those whose bits are all set go on to an exact join with the list, which
removes false positives.  The longest listed address decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read
from basketlens.sources.tables import small_side

#: Listed addresses per 256-bit block; at eight, about 1 in 1,000 unlisted addresses passes.
KEYS_PER_BLOCK = 8
#: Rules of the crawl: host, start of the path, verdict.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; '' without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> list[Column]:
    """One bit for each of the four words of the key's block."""
    h = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(4)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: one row per block in use, with its four 64-bit words."""
    bits = _bits(F.col("rule"))
    keyed = listed.select(
        F.pmod(F.xxhash64("rule"), F.lit(blocks)).alias("_block"), *[b.alias(f"_b{k}") for k, b in enumerate(bits)]
    )
    return keyed.groupBy("_block").agg(*[F.bit_or(f"_b{k}").alias(f"_w{k}") for k in range(4)])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a column ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    every subdomain when the page's path starts with the rule's.  The longest
    fitting rule wins, then the longer host, then ``block``; pages that no rule
    fits get ``default`` and a NULL rule.  NULL addresses have an empty host
    and path, which no rule fits.  Rules with a NULL part or an empty host are skipped.
    """
    listed = (
        rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .select(
            F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("rule"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_chars"),
            F.length("host").alias("host_chars"),
            "verdict",
        )
        .groupBy("rule", "labels", "path_chars", "host_chars")
        .agg(F.max("verdict").alias("verdict"))
    )
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    # One look-up per (labels in the host, characters in the path) that the list uses, however long it is.
    shapes = listed.select("labels", "path_chars").distinct()
    urls = pages.select("host", "path").where("host <> ''").distinct().withColumn("_parts", F.split("host", r"\."))
    keyed = urls.join(
        F.broadcast(shapes), (F.size("_parts") >= F.col("labels")) & (F.length("path") >= F.col("path_chars"))
    ).select(
        "host",
        "path",
        F.concat(
            F.array_join(F.slice("_parts", F.greatest(F.size("_parts") - F.col("labels") + 1, F.lit(1)), F.col("labels")), "."),
            F.substring("path", F.lit(1), F.col("path_chars")),
        ).alias("_key"),
    )
    blocks = max(1, -(-listed.count() // KEYS_PER_BLOCK))
    keyed = keyed.withColumn("_block", F.pmod(F.xxhash64("_key"), F.lit(blocks)))
    possible = keyed.join(small_side(bloom_blocks(listed, blocks)), "_block")
    for k, bit in enumerate(_bits(F.col("_key"))):
        possible = possible.where(F.col(f"_w{k}").bitwiseAND(bit) != 0)
    best = (
        possible.join(small_side(listed), F.col("_key") == F.col("rule"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "host_chars", "verdict", "rule")).alias("_best"))
    )
    best = best.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_best")
    out = pages.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return out.withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
    ).drop("_host", "_path", "_best")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every crawled page by the crawl rules."""
    rules = spark.createDataFrame(list(CRAWL_RULES), "host string, path string, verdict string")
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
