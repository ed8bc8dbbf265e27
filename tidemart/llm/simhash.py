"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are put into shards that share one block of bits; of ``radius + 1``
blocks at least one is equal in any linked pair, so every link lies inside a shard.
Each shard is a BK-tree, whose children are keyed by their Hamming distance to the
parent, and a search follows only the edges within the radius. The trees are built
where the shuffle puts their shard: fingerprints of all documents have no size bound
that would allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components
from tidemart.llm.storage import stored, table

SEED = 42
#: Shingles counted, and pairs compared, at a time.
BLOCK = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        spans = zip(starts[k : k + BLOCK], ends[k : k + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(codes, pa.int64())], ["doc_id", "code"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def plant(codes: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over ``codes``, one below each root; ``roots`` gives the root of every
    position. Returns the sorted edge keys ``parent * 65 + distance`` and their children."""
    at, waiting = roots.copy(), np.flatnonzero(roots != np.arange(len(roots)))
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while waiting.size:
        edge = at[waiting] * 65 + np.bitwise_count(codes[waiting] ^ codes[at[waiting]])
        edges, first, which = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(edges)
        children.append(waiting[first])
        at[waiting] = waiting[first][which]
        waiting = waiting[at[waiting] != waiting]
    key = np.concatenate(keys)
    order = np.argsort(key)
    return key[order], np.concatenate(children)[order]


def search(codes: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions under the same root whose codes differ in at most ``radius`` bits."""
    keys, children = plant(codes, roots)
    todo = [(np.arange(len(codes)), roots)]
    while todo:
        query, node = todo.pop()
        if len(query) > BLOCK:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        distance = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        near = (distance <= radius) & (query != node)
        yield query[near], node[near]
        low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
        count = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), "right") - low
        if total := int(count.sum()):
            step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            todo.append((np.repeat(query, count), children[np.repeat(low, count) + step]))


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest position of each group, after linking ``a`` with ``b``."""
    a, b = group[a], group[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (shorter := group[group]).tobytes() != group.tobytes():
            group = shorter
        a, b = group[a], group[b]
    return group


def _shard_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        part = pa.Table.from_batches(rows)
        block, code, node = (part[c].to_numpy() for c in ("block", "code", "node"))
        shard = part["shard"].to_numpy()
        order = np.lexsort((node, shard, block))
        block, shard, code, node = block[order], shard[order], code[order].view(np.uint64), node[order]
        first = np.concatenate([[True], (block[1:] != block[:-1]) | (shard[1:] != shard[:-1])])
        roots = np.flatnonzero(first)[np.cumsum(first) - 1]
        group = np.arange(len(code))
        for a, b in search(code, roots, radius):
            group = join_groups(group, a, b)
        linked = np.flatnonzero(group != np.arange(len(group)))
        yield pa.record_batch([pa.array(node[linked]), pa.array(node[group[linked]])], ["a", "b"])

    return links


def _block(code: Column, k: int, blocks: int) -> Column:
    """The ``k``-th of ``blocks`` nearly equal runs of bits."""
    low, high = 64 * k // blocks, 64 * (k + 1) // blocks
    return F.shiftrightunsigned(F.shiftleft(code, 64 - high), 64 - high + low)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ in at
    most ``radius`` bits.

    ASCII letters are lower-cased, words end at ASCII white space, and repeated
    shingles count. A null or wordless text has fingerprint zero and is linked like
    any other; a null id takes no part and gets a null component. Repeated rows come
    back as often as they came. Ids are whole numbers.
    """
    coded = stored(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = coded.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").cast("long").alias("node"))
    blocks = radius + 1
    shards = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), _block(F.col("code"), k, blocks).alias("shard")) for k in range(blocks)
    ]))
    spread = nodes.select("code", "node", shards.alias("s")).select("code", "node", "s.block", "s.shard")
    links = spread.repartition("block", "shard").mapInArrow(_shard_links(radius), "a long, b long")
    found = connected_components(links)
    named = nodes.join(found, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return coded.join(named, "code", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 bits apart."""
    return near_duplicates(table(spark, data_dir, "documents"))
