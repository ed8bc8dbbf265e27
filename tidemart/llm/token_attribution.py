"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model sees. Here a document
is encoded once, and the span of each token is joined with the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.byte_bpe import byte_bpe, slices
from tidemart.llm.storage import table

#: Who gets a token that crosses a boundary.
RULES = ("start", "largest", "share")


def lines(text: str) -> list[str]:
    """The lines of a text, each with its line break."""
    return text.splitlines(keepends=True)


def tokens_by_section(widths: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. ``widths`` and ``sections`` are the bytes of consecutive
    tokens and sections that cover the same text.

    A crossing token goes to the section with its first byte (``start``), to the one
    that holds most of it, the earlier at a tie (``largest``), or to each by its part
    of the bytes (``share``).
    """
    ends, bounds = np.cumsum(widths), np.cumsum(sections)
    starts = ends - widths
    first, last = np.searchsorted(bounds, starts, "right"), np.searchsorted(bounds, ends - 1, "right")
    inside = first == last if rule != "start" else np.ones(len(widths), bool)
    counts = np.bincount(first[inside], minlength=len(sections)).astype(float)
    for k in np.flatnonzero(~inside):
        cuts = np.clip(bounds[first[k] : last[k] + 1], starts[k], ends[k])
        parts = np.diff(cuts, prepend=starts[k])
        if rule == "share":
            counts[first[k] : last[k] + 1] += parts / widths[k]
        else:
            counts[first[k] + np.argmax(parts)] += 1
    return counts


def section_tokens(
    docs: DataFrame,
    split: Callable[[str], list[str]] = lines,
    rule: str = "largest",
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, section, start, length, n_tokens`` for every section of every text.

    ``split`` cuts a text into consecutive sections without losing a character;
    ``start`` and ``length`` count characters. The counts of a document add up to the
    tokens of its whole text. A null or empty text has no section and no row.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_dir)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for low, high in slices(texts):
                at, number, start, length, tokens = [], [], [], [], []
                for k, ids in enumerate(bpe.encode(texts[low:high]), low):
                    sections = split(texts[k]) if texts[k] else []
                    sizes = np.fromiter(map(len, sections), np.int64, len(sections))
                    sizes_in_bytes = np.fromiter((len(s.encode()) for s in sections), np.int64, len(sections))
                    at.append(np.full(len(sections), k))
                    number.append(np.arange(len(sections)))
                    start.append(np.cumsum(sizes) - sizes)
                    length.append(sizes)
                    tokens.append(tokens_by_section(bpe.widths[ids], sizes_in_bytes, rule))
                at, number, start, length, tokens = map(np.concatenate, (at, number, start, length, tokens))
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(at)), pa.array(number), pa.array(start), pa.array(length), pa.array(tokens)],
                    ["doc_id", "section", "start", "length", "n_tokens"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, section long, start long, length long, n_tokens double")


def section_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(table(spark, data_dir, "documents"))
