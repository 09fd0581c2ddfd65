"""Reading the raw input tables and bounded-size broadcast of dimensions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

#: Raw tables of the retail question-answering service.
SERVICE_TABLES = (
    "categories",
    "products",
    "product_costs",
    "customer_accounts",
    "order_headers",
    "order_details",
    "kb_files",
    "question_log",
    "sql_attempts",
    "model_replies",
    "eval_labels",
)

#: Largest number of rows a dimension may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 200_000

#: Rows of a large table that one task sorts, joins or groups at a time.
TASK_ROWS = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<data_dir>/<name>.parquet``.

    The raw timestamps are UTC wall-clock times written without a time zone,
    which Spark reads as ``timestamp_ntz``; they are cast to ``timestamp``
    (sessions run in UTC), the type every job and output uses.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows.

    Reads at most ``rows + 1`` rows, so the check stays cheap on a large input.
    """
    return df.limit(rows + 1).count() <= rows


def small_side(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join when its size is proven small.

    Above the limit the frame is returned unchanged, so the planner falls back
    to a shuffle join (and AQE may still broadcast it if the runtime size turns
    out small).
    """
    return F.broadcast(df) if has_at_most(df, rows) else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into one partition per task slot.

    Meant for tables that are small in bytes but costly per row (regular
    expressions over question texts): a one-file scan or a shuffle coalesced
    by size would leave their work on one or two cores.  A later grouping,
    window or join on the same keys reuses this partitioning, so it adds no
    shuffle of its own there.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def bounded_tasks(df: DataFrame) -> int:
    """Number of partitions that keeps each task's share of ``df`` near ``TASK_ROWS`` rows.

    Left to itself, Spark merges shuffle partitions up to a size in compressed
    bytes.  Narrow rows compress so well that a task then gets millions of them,
    more with every growth of the table, and needs memory for all.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / TASK_ROWS))


def spread_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """``spread`` only when ``df`` arrives in fewer partitions than task slots.

    A large table already scans in many splits and is left alone; a small
    written-and-read-back table (a few files) gets the repartition.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= slots else df.repartition(slots, *keys)
