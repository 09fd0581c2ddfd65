"""The knowledge base: current markdown file versions, one row per path.

A file version counts when its path ends in ``.md`` (lower case) and its
content is readable (not NULL).  Per path the version with the latest
``modified_at`` wins, ties the highest ``file_id``.  Line ends are normalised
to LF.  Ingested versions that do not count are reported by reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import normalise_newlines
from basketlens.sources.sales import latest_by
from basketlens.sources.tables import read_table, spread

CORPUS_COLUMNS = ("path", "file_id", "modified_at", "content")


def ignore_reason() -> F.Column:
    """Why an ingested file version is not part of the corpus (NULL: it is)."""
    return (
        F.when(~F.col("path").endswith(".md"), F.lit("not markdown"))
        .when(F.col("content").isNull(), F.lit("unreadable"))
    )


def readable_versions(kb_files: DataFrame) -> DataFrame:
    """File versions that can enter the corpus, line ends normalised."""
    return kb_files.where(ignore_reason().isNull()).select(
        "path", "file_id", "modified_at", normalise_newlines(F.col("content")).alias("content")
    )


def ignored_counts(kb_files: DataFrame) -> DataFrame:
    """Number of ingested versions left out, per reason."""
    return (
        kb_files.select(ignore_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def current_files(versions: DataFrame) -> DataFrame:
    """Per path the latest version (by modified_at, then file_id)."""
    # The per-path shuffle of the dedupe gets one partition per task slot, so
    # chunking (costly per file) does not run on a size-coalesced few.
    return latest_by(
        spread(versions.select(*CORPUS_COLUMNS), "path"), ["path"], [F.col("modified_at").desc(), F.col("file_id").desc()]
    )


def upsert_corpus(corpus: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new readable versions into a corpus table; later modified_at wins."""
    fresh = readable_versions(incoming)
    merged = fresh if corpus is None else corpus.select(*CORPUS_COLUMNS).unionByName(fresh)
    return current_files(merged)


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current corpus built from the raw file-version table."""
    return current_files(readable_versions(read_table(spark, data_dir, "kb_files")))
