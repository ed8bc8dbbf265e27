"""Reading the input tables and writing result tables as Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the table at ``path`` with the rows of ``df``; return it read back.

    Overwrite semantics: a rerun replaces the table as a whole, it never appends.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_entries(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The rows of a job's small append-only log; none before its first entry."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def add_log_entry(spark: SparkSession, path: str, schema: str, entry: tuple) -> None:
    """Append one row to a job's log. It is seen as a whole or not at all."""
    spark.createDataFrame([entry], schema).coalesce(1).write.mode("append").parquet(path)


def empty_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """(Re)create an empty table with a declared schema at ``path``."""
    return table_replace(spark.createDataFrame([], schema), path)


def sql_scan(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def literal_table(spark: SparkSession, rows: list, schema: StructType | str, index: list | None = None,
                  index_name: str = "label", columns: list[str] | None = None) -> DataFrame:
    """A small lookup table from literal rows, optionally labelled and with a column
    subset or order (only for tables small enough to write out by hand)."""
    df = spark.createDataFrame(rows, schema)
    if index is not None:
        from pyspark.sql import functions as F

        labels = spark.createDataFrame([(i, v) for i, v in enumerate(index)], f"_i long, `{index_name}` string")
        numbered = spark.createDataFrame([(i, *r) for i, r in enumerate(df.collect())],
                                         ["_i", *df.columns]) if rows else df.withColumn("_i", F.lit(0))
        df = labels.join(numbered, "_i").orderBy("_i").drop("_i")
    if columns is not None:
        keep = ([index_name] if index is not None else []) + list(columns)
        df = df.select(*keep)
    return df
