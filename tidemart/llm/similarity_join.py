"""Texts that share most of their word n-grams, found by an exact set-similarity join.

The shingles of a text are taken in one order for all texts, rare ones first. Two similar
sets must meet in their prefixes. Rare shingles are indexed one by one. Frequent ones would
bring together far too many texts, so they are dealt to classes and indexed in pairs of the
same class. A class gives its first pair only with its second shingle, so the prefix is
extended until it holds one more index entry's worth of shingles than a similar set can lack.

Texts that share an entry are first compared with the one among them that has the fewest
rare shingles. This links large groups of near copies without comparing all their pairs;
then only texts that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.byte_bpe import slices
from tidemart.llm.components import connected_components
from tidemart.llm.storage import stored, table
from tidemart.session import short_arrow_batches

#: Least similarity in percent, and words in a shingle.
SIMILAR, SHINGLE_WORDS = 85, 4
#: Shingles are counted in at least so many cells, and in more if a cell's even share would exceed
#: ``SHARE``. Those of a cell that holds ``FREQUENT`` more than the even share are frequent. So an
#: index entry of a rare shingle stays as short in a large corpus as in a small one.
CELLS, SHARE, FREQUENT = 1 << 20, 64, 32
#: Neighbouring cells that are counted together.
BLOCK = 1 << 16
#: An index entry of a set, as it is shuffled: packed, since most sets have dozens. A block of them, which
#: one task sorts at a time, has about ``BLOCK_ENTRIES``; sets are indexed in runs of ``SLICE`` shingles.
ENTRY = np.dtype([("entry", np.uint64), ("node", np.int64), ("size", np.int32), ("meets", np.int32)])
BLOCK_ENTRIES, SLICE = 1 << 18, 1_000_000
#: Texts or sets that Python gets at once.
BATCH_ROWS = 2000
#: Counts of a set's shingles by hash, from which its overlap with another is bounded.
BINS = 256
#: Odd factors that spread the bits of a hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text; of fewer words, one for all."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : len(found) - width + 1 + k]) * FACTORS[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a digest of the set, null if empty), ``bins`` and ``shingles``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for low, high in slices(texts):
                sets = [shingles(text) for text in texts[low:high]]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                bins = [np.minimum(np.bincount((s >> np.uint64(40)) % np.uint64(BINS), minlength=BINS), 32767) for s in sets]
                yield pa.record_batch([
                    batch["doc_id"].slice(low, high - low), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([np.uint64(xxhash.xxh64_intdigest(s.tobytes())).view(np.int64) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, BINS * len(sets) + 1, BINS, np.int32), np.concatenate(bins).astype(np.int16)),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                ], ["doc_id", "n_shingles", "node", "bins", "shingles"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, n_shingles long, node long, bins array<short>, shingles array<long>")


def frequent_cells(sets: DataFrame) -> np.ndarray:
    """Whether the shingles of a cell are frequent among those of all texts, one bit a cell."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    cells = max(CELLS, 1 << (total // SHARE).bit_length())
    most = total // cells + FREQUENT

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort((batch["shingles"].flatten().to_numpy().view(np.uint64) % np.uint64(cells)).astype(np.uint32))
            parts = np.split(found.astype(np.uint16), np.searchsorted(found, np.arange(BLOCK, cells, BLOCK, np.uint32)))
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([part.tobytes() for part in parts])], ["block", "cells"])

    def counted(block: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(part, np.uint16) for part in block["cells"].to_pylist()])
        full = np.packbits(np.bincount(found, minlength=BLOCK) > most)
        return pa.table({"block": block["block"][:1], "full": [full.tobytes()]})

    blocks = sets.select("shingles").mapInArrow(dealt, "block int, cells binary").groupBy("block").applyInArrow(counted, "block int, full binary")
    bits = np.zeros((cells // BLOCK, BLOCK // 8), np.uint8)
    for block, full in blocks.collect():
        bits[block] = np.frombuffer(full, np.uint8)
    return bits.ravel()


def index_entries(hashes: np.ndarray, frequent: np.ndarray, similar: int = SIMILAR) -> tuple[np.ndarray, int, int]:
    """The index entries of one set: those of single rare shingles, then those of pairs of
    frequent ones; how many are of the first kind; and how many of its shingles are rare."""
    size = len(hashes)
    spare = size - -(-similar * size // 100)  # shingles that a similar set may lack
    common = frequent[(hashes % np.uint64(len(frequent))).astype(np.int64)]
    rare, often = hashes[~common], hashes[common]
    entries, wanted = [rare[: spare + 1]], spare + 1 - len(rare)
    # A similar set may be larger, so its classes can be those of the next size.
    for level in {size.bit_length(), (100 * size // similar).bit_length()} if wanted > 0 else ():
        classes = max(1, (1 << level - 1) // 10)
        of = (often >> np.uint64(20)) % np.uint64(classes)
        order = np.argsort(of, kind="stable")
        opens = np.ones(len(often), bool)
        opens[order[1:]] = of[order[1:]] != of[order[:-1]]
        end = np.searchsorted(np.cumsum(~opens), wanted) + 1
        order = order[order < end]
        prefix, of, step = often[order], of[order], 1
        while step < end and (same := of[step:] == of[:-step]).any():
            entries.append(((prefix[:-step][same] * FACTORS[0]) ^ prefix[step:][same]) * FACTORS[1] + np.uint64(level))
            step += 1
    return np.concatenate(entries), len(entries[0]), len(rare)


def packed_entries(sets: DataFrame, frequent: np.ndarray, blocks: int, similar: int = SIMILAR) -> DataFrame:
    """``block, found``: the index entries of every set, dealt to blocks and packed as ``ENTRY`` records.

    Sets so small that only equal ones are similar have none."""
    least = next(n for n in range(1, 10_000) if 100 * n >= similar * (n + 1))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.unpackbits(frequent).view(bool)
        for batch in batches:
            values, nodes = batch["shingles"].flatten().to_numpy().view(np.uint64), batch["node"].to_numpy()
            ends = np.cumsum(batch["n_shingles"].to_numpy())
            each = np.split(values, ends[:-1])
            for low, high in slices(each, SLICE):
                entries, counts, meets = [], [], []
                for hashes in each[low:high]:
                    own, single, rare = index_entries(hashes, cells, similar)
                    entries.append(own)
                    counts.append((single, len(own) - single))
                    # Sets that share a rare shingle too also meet under that one.
                    meets.append((len(hashes), len(hashes) - rare))
                found = np.empty(np.sum(counts), ENTRY)
                found["entry"] = np.concatenate(entries)
                found["node"] = np.repeat(nodes[low:high], np.sum(counts, 1))
                found["size"] = np.repeat([size for size, _ in meets], np.sum(counts, 1))
                found["meets"] = np.repeat(np.ravel(meets), np.ravel(counts))
                block = ((found["entry"] >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)
                order = np.argsort(block, kind="stable")
                found, (block, starts) = found[order], np.unique(block[order], return_index=True)
                parts = [found[start:end].tobytes() for start, end in zip(starts, [*starts[1:], len(found)])]
                yield pa.record_batch([pa.array(block), pa.array(parts, pa.binary())], ["block", "found"])

    rows = sets.where(F.col("n_shingles") >= least).select("node", "n_shingles", "shingles")
    return rows.mapInArrow(dealt, "block int, found binary")


def shared_entries(sets: DataFrame, frequent: np.ndarray, similar: int = SIMILAR) -> DataFrame:
    """``entry, node, size, meets, hub, hub_size, hub_meets``: the index entries under which different sets
    meet, once for each set that can be similar to one of the others. ``meets`` is how many shingles it can
    share at most with a set that it meets under this entry alone. The hub of an entry is the set with
    the smallest share of rare shingles."""
    def met(block: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(part.as_buffer(), ENTRY) for part in block["found"]])
        # Most entries belong to one set alone.
        _, of, count = np.unique(found["entry"], return_inverse=True, return_counts=True)
        found = found[count[of] > 1]
        found = found[np.lexsort((found["node"], 1 - found["meets"] / found["size"], found["entry"]))]
        new = np.ones(len(found), bool)
        new[1:] = (found["entry"][1:] != found["entry"][:-1]) | (found["node"][1:] != found["node"][:-1])
        found = found[new]
        _, first, of, count = np.unique(found["entry"], return_index=True, return_inverse=True, return_counts=True)
        size = found["size"].astype(np.int64)
        smallest = np.maximum(np.minimum.reduceat(size, first)[of] if len(size) else size, -(-similar * size // 100))
        kept = (count[of] > 1) & _enough(found["meets"].astype(np.int64), size + smallest, similar)
        found, hub = found[kept], found[first[of[kept]]]
        return pa.table({"entry": found["entry"].view(np.int64), "node": found["node"], "size": found["size"].astype(np.int64),
                         "meets": found["meets"].astype(np.int64), "hub": hub["node"], "hub_size": hub["size"].astype(np.int64),
                         "hub_meets": hub["meets"].astype(np.int64)})

    # A set is indexed under about as many entries as a similar one may lack shingles.
    entries = (sets.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - similar) // 100
    blocks = 1 + entries // BLOCK_ENTRIES
    return packed_entries(sets, frequent, blocks, similar).groupBy("block").applyInArrow(
        met, "entry long, node long, size long, meets long, hub long, hub_size long, hub_meets long")


def _enough(shared: Column | np.ndarray, sizes: Column | np.ndarray, similar: int) -> Column | np.ndarray:
    """Whether two sets with so many shared shingles, and so many in both together, are similar."""
    return (100 + similar) * shared >= similar * sizes


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets are similar."""
    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        one = sets.select("node", "n_shingles", column).join(named, "node", "left_semi").groupBy("node").agg(
            F.first("n_shingles").alias("n"), F.first(column).alias("v"))
        one = stored(one)
        for side in "ab":
            pairs = pairs.join(one.toDF(side, f"n_{side}", f"v_{side}"), side)
        return pairs

    close = F.aggregate(F.zip_with("v_a", "v_b", lambda a, b: F.least(a, b).cast("long")), F.lit(0).cast("long"), lambda s, x: s + x)
    # A bin that is full tells nothing; texts that long are compared in any case.
    full = F.greatest("n_a", "n_b") >= 32767
    hopeful = stored(with_both(pairs, "bins").where(full | _enough(close, F.col("n_a") + F.col("n_b"), similar)).select("a", "b"))
    shared = F.size(F.array_intersect("v_a", "v_b"))
    return with_both(hopeful, "shingles").where(_enough(shared, F.col("n_a") + F.col("n_b"), similar)).select("a", "b")


def similar_texts(docs: DataFrame, similar: int = SIMILAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document: the number of its distinct shingles and
    the smallest id that links lead to, its own included. Documents are linked if they share at
    least ``similar`` percent of the shingles that either has.

    Texts without words are linked with nothing. Repeated rows come back as often as they
    came. Rows without an id take no part and get no component. Ids are whole numbers.
    """
    with short_arrow_batches(docs.sparkSession, BATCH_ROWS):
        all_sets = stored(shingle_sets(docs, id_col, text_col))
        sets = all_sets.where("doc_id IS NOT NULL AND node IS NOT NULL")
        members = stored(shared_entries(sets, frequent_cells(sets), similar))
    possible = _enough(F.least("meets", "hub_meets"), F.col("size") + F.col("hub_size"), similar)
    first = members.where((F.col("node") != F.col("hub")) & possible).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    links = stored(_similar_pairs(stored(first.distinct()), sets, similar))

    roots = connected_components(links)
    placed = members.join(roots, "node", "left").select("entry", "node", "size", "meets", F.coalesce("root", "node").alias("root"))
    placed = stored(placed)
    split = placed.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entry")
    left = placed.join(split, "entry", "left_semi")
    a, b = left.alias("a"), left.alias("b")
    rest = a.join(b, (F.col("a.entry") == F.col("b.entry")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
                  & _enough(F.least("a.meets", "b.meets"), F.col("a.size") + F.col("b.size"), similar))
    more = _similar_pairs(stored(rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()), sets, similar)

    found = connected_components(links.union(more))
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("first")).join(found, "node", "left")
    nodes = stored(nodes.select("node", "first", F.coalesce("root", "node").alias("root")))
    named = nodes.join(nodes.groupBy("root").agg(F.min("first").alias("component")), "root").select("node", "component")
    return all_sets.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word shingles."""
    return similar_texts(table(spark, data_dir, "documents"))
