"""Declared tables: append batches by column name with key checks and a rejects table.

A table is a log of commits, each adding the accepted and the refused rows of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemart.operators.star import conform_to_schema
from tidemart.session import durable
from tidemart.sources.versions import commit, commits, write_folder


def declare_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty table with a declared schema, or empty the one at ``path``."""
    number = max([c.number for c in commits(spark, path)], default=0) + 1
    while not commit(spark, path, number, "", {"declared": schema.simpleString()}):
        number += 1
    return declared_rows(spark, path, schema)


def _batches(log: list[Row]) -> list[Row]:
    """The commits since the table was last declared."""
    start = max([k for k, entry in enumerate(log) if not entry.folder], default=-1)
    return log[start + 1 :]


def _added(spark: SparkSession, path: str, log: list[Row], name: str, schema: StructType) -> DataFrame:
    folders = [f"{path}/{entry.folder}/{name}" for entry in _batches(log)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def declared_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the table at ``path``."""
    return _added(spark, path, commits(spark, path), "rows", schema)


def refused_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows refused so far, each with its ``reason``."""
    return _added(spark, path, commits(spark, path), "refused", StructType([*schema.fields, StructField("reason", StringType())]))


def append_by_name(batch: DataFrame, path: str, schema: StructType, key: str, order: str, batch_id: str) -> tuple[int, int]:
    """Append a batch to the declared table at ``path``, aligning columns by name. Returns (appended, refused).

    A row is refused when its key is already in the table, or when a row of the same
    batch with a smaller ``order`` carries the key (ties go to the row read first).

    Accepted and refused rows are committed together, under ``batch_id``. A stopped append can
    be repeated, and a batch that is in the table already adds nothing. If another writer
    commits first, the batch is checked again against the table as it then is.

    The first row of each key comes from a partial aggregation, and rows learn whether they
    are first by a join on a unique row id, so a key held by many rows is no burden.
    """
    spark = batch.sparkSession
    rows = durable(conform_to_schema(batch, schema).withColumn("_id", F.monotonically_increasing_id()))
    firsts = rows.groupBy(key).agg(F.min(F.struct(F.col(order), F.col("_id"))).alias("_m")).select(
        F.col("_m._id").alias("_id"), F.lit(True).alias("_first")
    )
    while True:
        log = commits(spark, path)
        done = [entry.details for entry in _batches(log) if entry.details["batch"] == batch_id]
        if done:
            return int(done[0]["appended"]), int(done[0]["refused"])
        existing = _added(spark, path, log, "rows", schema).select(F.col(key).alias("_k")).distinct()
        flagged = durable(
            rows.join(existing, rows[key] == existing["_k"], "left").join(firsts, "_id", "left").withColumn(
                "reason",
                F.when(F.col("_k").isNotNull(), F.lit("key already in table"))
                .when(F.col("_first").isNull(), F.lit("key repeated in batch")),
            ).select(*schema.fieldNames(), "reason")
        )
        total, refused = flagged.agg(F.count("*"), F.count("reason")).first()
        folder = write_folder({"rows": flagged.where("reason IS NULL").drop("reason"), "refused": flagged.where("reason IS NOT NULL")}, path)
        counts = {"batch": batch_id, "appended": str(total - refused), "refused": str(refused)}
        if commit(spark, path, max([c.number for c in log], default=0) + 1, folder, counts):
            return total - refused, refused
