"""Access to the lake's tables, stored as one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose tables to SQL and ``spark.table`` under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
