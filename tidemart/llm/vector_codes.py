"""Short codes for vectors: every part of a vector is replaced by its nearest codebook entry.

The distinct parts of a batch form a trie, one level for each dimension. A depth-first
traversal carries the squared distances to all entries summed so far, so parts that begin
with the same components share that work. At a leaf the least sum names the entry, and the
part, weighted by how often it occurs, counts towards that entry's next mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become whole numbers: the floor of so many times their value.
SCALE = 256
#: Largest whole component; squared distances of whole vectors then fit into 64 bits.
LARGEST = 1 << 27
#: Sibling nodes of the trie that are visited together.
SIBLINGS = 4096


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the place of every row among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return rows[new], which, np.bincount(which)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each of the distinct sorted ``parts``, the first one at a
    tie, and its squared distance."""
    new = np.ones(parts.shape, bool)
    new[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    nodes = [np.array([0]), *map(np.flatnonzero, new.T)]  # by depth: the first part below each node
    best, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)

    def visit(depth: int, low: int, high: int, sums: np.ndarray) -> None:
        if depth == parts.shape[1]:
            best[low:high], distance[low:high] = sums.argmin(1), sums.min(1)
            return
        below = nodes[depth + 1]
        edges = np.append(np.searchsorted(below, nodes[depth][low:high]),
                          np.searchsorted(below, nodes[depth][high]) if high < len(nodes[depth]) else len(below))
        parent = np.repeat(np.arange(high - low), np.diff(edges))
        for start in range(edges[0], edges[-1], SIBLINGS):
            end = min(start + SIBLINGS, edges[-1])
            step = np.square(parts[below[start:end], depth, None] - entries[:, depth])
            visit(depth + 1, start, end, sums[parent[start - edges[0] : end - edges[0]]] + step)

    visit(0, 0, 1, np.zeros((1, len(entries)), np.int64))
    return best, distance


def _whole(vectors: pa.Array) -> np.ndarray:
    scaled = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"vector components must stay within {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers alone."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def _kept(vectors: DataFrame, id_col: str, vector_col: str, more: Sequence[str] = ()) -> DataFrame:
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    return rows.where(usable(F.col("vector")))


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> np.ndarray:
    """Whole-number codebooks, ``parts`` x ``entries`` x components, learned from all vectors.

    They start as the vectors with the smallest ids (of a repeated id, its smallest vector).
    In each round every entry becomes the floored mean of the parts nearest to it; one
    without any stays. Only sums per entry leave a task. Without vectors there are no entries.
    Vectors must have one length, which ``parts`` divides.
    """
    kept = _kept(vectors, id_col, vector_col)
    ids = [r[0] for r in kept.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = kept.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id")
    start = first.select("vector").toArrow()["vector"].combine_chunks()
    if not ids:
        return np.empty((parts, 0, 0), np.int64)
    books = _whole(start).reshape(len(start), parts, -1).swapaxes(0, 1)
    width = books.shape[2]
    sums = [f"s{i}" for i in range(width)]

    for _ in range(rounds):

        def tally(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    vectors = _whole(batch["vector"])
                    for k, book in enumerate(books):
                        distinct, _, count = distinct_parts(vectors[:, k * width : (k + 1) * width])
                        weighted = np.column_stack([distinct, np.ones(len(distinct), np.int64)]) * count[:, None]
                        np.add.at(total[k], nearest_entries(distinct, book)[0], weighted)
            part, entry = np.nonzero(total[:, :, width])
            yield pa.record_batch([pa.array(part), pa.array(entry), *map(pa.array, total[part, entry].T)],
                                  ["part", "entry", *sums, "n"])

        found = kept.select("vector").mapInArrow(tally, ", ".join(f"{c} long" for c in ["part", "entry", *sums, "n"]))
        means = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in [*sums, "n"]]).toArrow()
        part, entry, *total, count = [means[c].to_numpy() for c in ["part", "entry", *sums, "n"]]
        books = books.copy()
        books[part, entry] = np.stack(total, 1) // count[:, None]
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = (), id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``code`` (two hex digits for each part's entry), ``error`` (squared distance of
    the whole vector) and the columns in ``keep``.

    Null vectors, empty ones and those that hold a null or non-finite component are left
    out. Repeated rows and rows without an id come back as they are; other columns of the
    input don't matter. An empty table gives an empty result.
    """
    if len(books) and books.shape[1] > 256:
        raise ValueError("a code has room for 256 entries")
    width = books.shape[2]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = _whole(batch["vector"])
                codes, error = np.empty((len(whole), len(books)), np.uint8), np.zeros(len(whole), np.int64)
                for k, book in enumerate(books):
                    distinct, which, _ = distinct_parts(whole[:, k * width : (k + 1) * width])
                    best, distance = nearest_entries(distinct, book)
                    codes[:, k] = best[which]
                    error += distance[which]
                names = [c for c in batch.schema.names if c != "vector"]
                yield pa.record_batch([*[batch[c] for c in names], pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                                      [*names, "code", "error"])

    rows = _kept(vectors, id_col, vector_col, keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("vector").schema)
    return rows.mapInArrow(coded, f"{fields}, code string, error long").select("vec_id", "code", "error", *keep)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with the same label."""
    vectors = table(spark, data_dir, "embeddings")
    books = learn_codebooks(vectors)
    codes = stored(encode(vectors, books, keep=["label"]))
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
