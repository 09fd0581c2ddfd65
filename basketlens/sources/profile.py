"""Schema profile of input tables: columns, types and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import SERVICE_TABLES, read_table


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with the table's row and column counts.

    The column list comes from the schema (no data read); the row count is
    one aggregate over the table, so the result has a single scan per table.
    """
    fields = df.schema.fields
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.explode(columns).alias("c")
    ).select(
        "table_name",
        F.col("c.ordinal").cast("int").alias("ordinal"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        "rows",
        F.lit(len(fields)).cast("int").alias("columns"),
    )


def schema_profile(spark: SparkSession, data_dir: str, tables=SERVICE_TABLES) -> DataFrame:
    parts = [table_profile(t, read_table(spark, data_dir, t)) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
