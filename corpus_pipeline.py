"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. :func:`run` writes
it to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontamination, language_id, packing, secrets, simhash
from tidemart.llm.storage import stored, table
from tidemart.session import last_table_only

#: The stored key of a row. Ids of documents may repeat or be null, so no stage decides by them.
ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row; the first stage gives it and the later ones keep it."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row keys for ids."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose row key is the ``doc_id`` of a row in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and those without a letter go."""
    docs = _keyed(docs)
    known = language_id.learn_dictionaries(docs)
    return _without(docs, language_id.identify_languages(_by_row(docs), known).where("rejected"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    docs = _keyed(docs)
    groups = simhash.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)
    first = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(F.col(f"first.{ROW}").alias(ROW)), ROW, "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = _keyed(docs)
    found = decontamination.contamination(_by_row(docs), table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    docs = _keyed(docs)
    rows = _by_row(docs.withColumn("_given", F.col("doc_id")))
    clean = secrets.redact(rows, secrets.scan(rows)).withColumn("doc_id", F.col("_given"))
    return clean.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and its token ids, two
    bytes each. ``document`` tells rows apart that have the same id or none."""
    return packing.pack_documents(docs, id_bytes=2)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``. Of the tables stored on the way, only the result stays."""
    docs = table(spark, data_dir, "documents")
    with last_table_only(spark):
        for _, stage in STAGES:
            with last_table_only(spark):
                docs = stored(stage(spark, docs, data_dir))
    return docs
