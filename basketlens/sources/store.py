"""Writing result tables under the session's shared output folder.

Writing a table and reading it back both persists the result and cuts the
lineage: later stages read Parquet files on the shared file system, so a lost
executor costs a re-read, not a recomputation of the whole plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import output_dir


class RunFolder:
    """One fresh output folder per job run; tables are sub-folders of it."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or output_dir(spark, job)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
        target = self.path(table)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.save(target)
        return target

    def write_read(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        target = self.write(table, df, partition_by)
        return self.spark.read.parquet(target)

    def keeper(self):
        """A ``materialise(name, df)`` callback that writes and reads back."""
        return lambda name, df: self.write_read(name, df)


def written(df: DataFrame, job: str, table: str) -> DataFrame:
    """``df`` written once as Parquet under a fresh folder of the session's
    checkpoint dir and read back.

    Cuts the lineage like ``checkpoint()``, but in a single job: an eager
    checkpoint of an unpersisted frame computes it once to count and again to
    write the checkpoint files.
    """
    return RunFolder(df.sparkSession, job).write_read(table, df)
