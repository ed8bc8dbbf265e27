"""Nearest neighbours by randomly rotated one-bit codes.

A unit vector is rotated and reduced to the signs of its components, packed into bits,
and one scalar: how well the signs match it. From these, inner products with a query
are estimated with an error bound. Only vectors whose upper bound reaches the k-th
best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

#: Vectors and queries compared in one task.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.0
SEED = 7


def rotation(dims: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and the cosine between each and its signs."""
    turned = vectors @ rotation(vectors.shape[1])
    match = np.abs(turned).sum(1) / (np.linalg.norm(turned, axis=1) * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), match


def estimate(bits: np.ndarray, match: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vectors by queries) and their error bounds (one per vector)."""
    dims = queries.shape[1]
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ rotation(dims)
    signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
    cosines = signs @ turned.T.astype(np.float32) / (np.sqrt(dims) * match[:, None])
    error = BOUND * np.sqrt(np.maximum(1 - match**2, 0) / max(dims - 1, 1)) / match + 1e-6
    return cosines, error


def index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, embedding, bits, match`` of every vector that has a direction. Null and zero
    vectors, and those with a null or non-finite component, are left out."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch["dims"]).tolist():
                rows = batch.filter(pa.array(np.asarray(batch["dims"]) == dims))
                bits, match = encode(_matrix(rows["embedding"]))
                yield pa.record_batch(
                    [rows["vec_id"], rows["embedding"], rows["dims"], pa.array([b.tobytes() for b in bits], pa.binary()),
                     pa.array(match)],
                    ["vec_id", "embedding", "dims", "bits", "match"],
                )

    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    return rows.withColumn("dims", F.size("embedding")).mapInArrow(
        coded, "vec_id long, embedding array<double>, dims int, bits binary, match double"
    )


def nearest(indexed: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` indexed vectors with the largest cosine
    to each query, but the query itself; ties go to the smaller id.

    ``queries`` are rows of an index; of repeated ids, the one with the smallest vector is asked.
    Vectors are compared with queries of as many dimensions, and repeated rows are found
    repeatedly. Both are dealt into blocks of a bounded size, and every pair of blocks is
    one task's work; a task passes on its ``k`` best per query.
    """
    asked_once = F.min(F.struct("embedding", "dims", "bits", "match")).alias("row")
    queries = queries.groupBy("vec_id").agg(asked_once).select("vec_id", "row.*")
    across, down = -(-indexed.count() // VECTOR_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def compared(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if rows.num_rows and asked.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
            bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            match, norms = rows["match"].to_numpy(), np.sqrt(np.square(vectors).sum(1))
            names, wanted = asked["vec_id"].to_numpy(), _matrix(asked["embedding"])
            for low in range(0, len(names), 128):
                cosines, error = estimate(bits, match, wanted[low : low + 128])
                for name, query, cosine in zip(names[low : low + 128], wanted[low : low + 128], cosines.T, strict=True):
                    others = np.flatnonzero(ids != name)
                    worst, best = cosine[others] - error[others], cosine[others] + error[others]
                    if len(others) > k:
                        others = others[best >= np.partition(worst, -k)[-k]]
                    scores = (vectors[others] * query).sum(1) / (norms[others] * np.sqrt(np.square(query).sum()))
                    top = np.lexsort((ids[others], -scores))[:k]
                    out.append(np.rec.fromarrays([np.full(len(top), name), ids[others][top], scores[top]]))
        found = np.concatenate(out) if out else np.rec.fromarrays([np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)])
        return pa.table({"query_id": found["f0"], "vec_id": found["f1"], "score": found["f2"]})

    def dealt(count: int, other: int, own: str, copied: str):
        place = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        return ["*", place, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(copied)]

    rows = indexed.select(*dealt(across, down, "row_block", "query_block"))
    asked = queries.select(*dealt(down, across, "query_block", "row_block"))
    keys = ["dims", "row_block", "query_block"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        compared, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    indexed = stored(index(table(spark, data_dir, "embeddings")))
    return nearest(indexed, indexed.where(F.col("vec_id") % 50 == 0))
