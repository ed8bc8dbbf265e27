"""Session helpers: where durable intermediate data goes, and a local session builder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the folder where mart tables and job state are written.
WORK_DIR_CONF = "spark.tidemart.workDir"
#: Paths of the tables that :func:`durable` wrote, within :func:`last_table_only`.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints cut lineage so that a lost executor never forces a
    recomputation with different results (for example different range bounds).
    When the setting is absent, a folder inside the session's warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used instead.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not named:
            named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidemart_checkpoints"
        sc.setCheckpointDir(named)
        directory = sc.getCheckpointDir()
    return directory


def durable(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the checkpoint folder and read back: its lineage is cut and
    its rows stay fixed even if executors are lost. Spark knows the size of the files, so
    it broadcasts such a table in a join only if it is small in bytes."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def last_table_only(spark: SparkSession) -> Iterator[None]:
    """Of the tables that :func:`durable` writes inside, all but the last are deleted at the end.
    May be nested. Nothing is deleted after an error."""
    written, outer = [], _written.get()
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
    for path in written[:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if outer is not None:
        outer += written[-1:]


@contextmanager
def short_arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand at most so many rows at once to Python. Long rows, such as texts,
    then take little memory there and in Spark's own buffers."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by the jobs (marts, quarantine, progress logs).

    Uses ``spark.tidemart.workDir`` when set, else a ``tidemart`` folder in the one that
    ``spark.checkpoint.dir`` names, or in the warehouse. All executors share these, and a
    later application finds the same tables there.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        base = shared.rstrip("/") + "/tidemart"
    return "/".join([base.rstrip("/"), *parts])


def local_session(app_name: str = "tidemart", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trying the library on one machine.

    AQE is on so that shuffle partitions coalesce and skewed joins split at run time.
    The checkpoint folder is only set when the environment left it unset.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(os.getcwd(), "checkpoints"))
    return spark
