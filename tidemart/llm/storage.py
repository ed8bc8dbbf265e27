"""Reading the input tables, and intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import durable as stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
