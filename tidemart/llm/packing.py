"""Vector best-fit packing of tokenised documents into training sequences.

A piece needs tokens, one document slot and attention cost (its length squared, as
attention stays inside a document). A sequence has a capacity for each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.byte_bpe import byte_bpe, slices
from tidemart.llm.storage import stored, table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Documents whose pieces are packed together. More fill sequences a little better;
#: the memory and time of a task depend on it, not on the size of the corpus.
GROUP_DOCUMENTS = 16_384
#: How much an unfilled share of tokens, document slots and attention cost counts.
WEIGHTS = (1.0, 1e-3, 1e-3)


def token_pieces(
    docs: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """Whole documents as token ids, each ended by ``end_id``, in pieces of at most ``max_tokens``:
    ``document, doc_id, piece, start, length, ids_crc32, ids``.

    ``document`` numbers the rows of ``docs``. ``ids`` are little-endian integers of ``id_bytes``
    bytes (4, or 2 for a vocabulary that fits), or left out if that is 0; the checksum is always
    that of 32-bit ids.

    Only longer documents are cut; then every piece but the first is full. A null
    text is an empty one, so it holds the end id alone. Repeated rows come back repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_dir)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for low, high in slices(texts):
                rows, ids, checks = [], [], []
                for k, tokens in enumerate(bpe.encode(texts[low:high]), low):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(tokens) % max_tokens or max_tokens, len(tokens) + 1, max_tokens)]
                    if len(tokens) < max_tokens:
                        cuts = [0, len(tokens)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((k, piece, start, end - start))
                        checks.append(crc32(tokens[start:end]))
                        if id_bytes:
                            ids.append(tokens[start:end].astype(f"<u{id_bytes}").tobytes())
                at, piece, start, length = np.array(rows).T
                yield pa.record_batch(
                    [batch["document"].take(pa.array(at)), batch["doc_id"].take(pa.array(at)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(checks, pa.int64()), *[pa.array(ids, pa.binary())] * bool(id_bytes)],
                    ["document", "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * bool(id_bytes)],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("document"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"document long, doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, columns + ", ids binary" * bool(id_bytes))


def best_fit(
    lengths: np.ndarray, capacity: Sequence[float], weights: Sequence[float] = WEIGHTS, score: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the token offset of every piece, longest first.

    A piece goes to a bin where tokens, document slots and attention cost all still
    fit: the one with the smallest weighted residual afterwards (``norm``), or with
    the largest weighted dot product of need and residual (``dot``); the older bin
    wins a tie. If none fits, it opens a bin.
    """
    capacity, weights = np.asarray(capacity, float), np.asarray(weights, float)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], 1)
    if (needs > capacity).any():
        raise ValueError("a piece exceeds the capacity of a sequence")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, name, used, opened = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    smallest = needs.min(0) if len(lengths) else capacity
    for k in order:
        need, open_bins = needs[k], left[:used]
        fits = np.flatnonzero((open_bins >= need).all(1))
        if fits.size:
            if score == "dot":
                best = fits[np.argmax((open_bins[fits] * need / capacity**2) @ weights)]
            else:
                best = fits[np.argmin(np.square((open_bins[fits] - need) / capacity) @ weights)]
        else:
            best, used = used, used + 1
            left[best], name[best] = capacity, opened
            opened += 1
        bins[k], offsets[k] = name[best], capacity[0] - left[best, 0]
        left[best] -= need
        if (left[best] < smallest).any():  # nothing fits any more: forget it, keep the others in order of age
            left[best : used - 1], name[best : used - 1] = left[best + 1 : used].copy(), name[best + 1 : used].copy()
            used -= 1
    return bins, offsets


def pack(
    pieces: DataFrame,
    groups: int,
    max_tokens: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: Sequence[float] = WEIGHTS,
    score: str = "norm",
) -> DataFrame:
    """``pieces`` (``document, piece, length`` and any other columns) with ``sequence_id``
    and ``offset``, the place in the sequence.

    Pieces are dealt by hash to ``groups`` groups of even make-up, and each group is
    packed on its own. Without a limit on documents or attention cost, the token
    capacity alone bounds them.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["document", "piece"], ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy(), capacity, weights, score)
        return group.assign(sequence_id=(np.int64(key[0]) << 32) + bins, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.pmod(F.xxhash64("document", "piece"), F.lit(groups))
    return pieces.groupBy(dealt.alias("group")).applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_bytes: int = 4, max_documents: int | None = None,
    max_attention: int | None = None,
) -> DataFrame:
    """Every piece of every document with its place in a sequence: the columns of :func:`token_pieces`,
    ``sequence_id`` and ``offset``.

    A sequence holds at most ``max_documents`` pieces, and the squares of their lengths add up
    to ``max_attention`` at most; a longer piece fails. An empty table gives an empty result, and
    other columns of ``docs`` don't matter.
    """
    pieces = token_pieces(docs, tokenizer_dir=tokenizer_dir, id_bytes=id_bytes)
    pieces = stored(pieces) if id_bytes else pieces
    places = pack(pieces.drop("ids"), max(1, round(docs.count() / GROUP_DOCUMENTS)), max_documents=max_documents, max_attention=max_attention)
    return places.join(pieces.select("document", "piece", "ids"), ["document", "piece"]) if id_bytes else places


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with the CRC-32 of each piece's ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), id_bytes=0)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
