"""Sets of tables that change as a whole, kept as numbered versions.

Every change writes its tables to a new folder and then one commit entry that names it. An
entry is written only if there is none of its number yet. So readers see a change as a whole
or not at all, and of two writers that started from the same version only one gets through.

Nothing is deleted here: :func:`unused_folders` lists what can go.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

COMMIT = "number long, folder string, committed_at double, details map<string, string>"


def commits(spark: SparkSession, root: str) -> list[Row]:
    """The entries under ``root`` in order; none before the first."""
    try:
        return sorted(spark.read.schema(COMMIT).json(f"{root}/commits").collect())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _hadoop(spark: SparkSession, root: str):
    """Spark's JVM, and the file system that holds ``root``."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    return jvm, jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)


def commit(spark: SparkSession, root: str, number: int, folder: str, details: dict[str, str] | None = None) -> bool:
    """Make the tables in ``folder`` version ``number``; false if that number is taken.

    The entry is written aside and renamed, which fails where the name exists. HDFS and file
    systems like it do that in one step; an object store must offer conditional writes.
    """
    jvm, files = _hadoop(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    aside, entry = path(f"{root}/commits/.{uuid.uuid4().hex}"), path(f"{root}/commits/{number:012d}.json")
    out = files.create(aside, False)
    row = {"number": number, "folder": folder, "committed_at": time.time(), "details": details or {}}
    out.write(bytearray(json.dumps(row), "utf-8"))
    out.close()
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    try:
        names.rename(files.makeQualified(aside), files.makeQualified(entry), spark.sparkContext._gateway.new_array(kind, 0))
    except Py4JJavaError as err:
        files.delete(aside, False)
        if "FileAlreadyExistsException" in str(err.java_exception):
            return False
        raise
    return True


def write_folder(tables: dict[str, DataFrame], root: str) -> str:
    """Write ``tables`` to a new folder under ``root``, which nobody reads before its commit."""
    folder = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{root}/{folder}/{name}")
    return folder


def replace_tables(tables: dict[str, DataFrame], root: str) -> int:
    """Replace all tables under ``root`` at once and return the number of the new version. A stop on the
    way leaves the earlier version in place."""
    spark = next(iter(tables.values())).sparkSession
    folder = write_folder(tables, root)
    number = max([c.number for c in commits(spark, root)], default=0) + 1
    while not commit(spark, root, number, folder):
        number += 1
    return number


def read_tables(spark: SparkSession, root: str, schemas: dict[str, StructType | str], number: int | None = None) -> dict[str, DataFrame]:
    """The tables of the last version, or of an earlier one."""
    found = [c for c in commits(spark, root) if number in (None, c.number)]
    if not found:
        raise FileNotFoundError(f"no such version in {root}")
    return {name: spark.read.schema(schema).parquet(f"{root}/{found[-1].folder}/{name}") for name, schema in schemas.items()}


def unused_folders(spark: SparkSession, root: str, seconds: float) -> list[str]:
    """Folders of tables that :func:`replace_tables` replaced at least ``seconds`` ago, and those that old
    which were never committed. Readers that began earlier may still need younger ones."""
    now, log = time.time(), commits(spark, root)
    replaced = [old.folder for old, new in zip(log, log[1:]) if now - new.committed_at >= seconds]
    jvm, files = _hadoop(spark, root)
    known = {c.folder for c in log} | {"commits"}
    present = files.listStatus(jvm.org.apache.hadoop.fs.Path(root)) if log else []
    stopped = [f.getPath().getName() for f in present
               if f.getPath().getName() not in known and now - f.getModificationTime() / 1000 >= seconds]
    return sorted(f"{root}/{folder}" for folder in replaced + stopped)
