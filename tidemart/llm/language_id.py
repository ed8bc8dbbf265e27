"""Language identification by compression: the language whose sample text, used as a
zstandard dictionary, makes the whole text smallest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import table

UNDETERMINED = "und"
#: A dictionary is made of so many samples of a language, of so many characters each,
#: drawn by hash from all its texts.
SAMPLES, SAMPLE_CHARS = 128, 512
LEVEL = 5
#: Texts are compressed in blocks, so that the dictionary counts for all of them.
BLOCK_BYTES = 1024
#: The best size must be smaller than the next by more than this part of it. Texts of a language
#: without a dictionary rarely reach that, and prose of a known one nearly always does.
MARGIN = 0.03


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language. Rows without text or language teach nothing."""
    text, order = F.col(text_col), F.xxhash64(text_col)
    start = F.pmod(order, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    drawn = (
        labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
        .groupBy(F.col(lang_col).alias("lang"), F.pmod(F.shiftright(order, 8), F.lit(SAMPLES)).alias("slot"))
        .agg(F.min_by(text.substr(start, F.lit(SAMPLE_CHARS)), order).alias("sample"))
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r["lang"], r["slot"])):
        samples.setdefault(row["lang"], []).append(row["sample"])
    return {lang: "\n".join(texts).lower().encode() for lang, texts in samples.items()}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False
        )
    return out


def judge(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, int, bool]:
    """Language, score, bytes saved over the next best language, and whether to reject."""
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0, True
    data = text.lower().encode()
    blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
    (best, lang), margin = sizes[0], sizes[1][0] - sizes[0][0] if len(sizes) > 1 else len(data)
    score = 1 / sum(2.0 ** (8 * max(best - size, -100)) for size, _ in sizes)
    narrow = len(sizes) > 1 and margin <= MARGIN * sizes[1][0]
    return lang, score, margin, narrow


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score, margin, rejected`` for every row.

    ``score`` is the language's probability if a text of n bits has probability 2^-n.
    A null text and one without a letter are ``und`` with score 0, and rejected; so is
    every text if no language is known. A text of any length is also rejected if no language
    stands out (:data:`MARGIN`), as in a tie, where the first name is given. Repeated rows come
    back repeated, an empty table gives an empty result, and other columns don't matter.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in batches:
            found = [judge(text.as_py(), compressors) for text in batch["text"]]
            lang, score, margin, rejected = zip(*found, strict=True) if found else ((),) * 4
            yield pa.record_batch(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(margin, pa.int64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "margin", "rejected"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"doc_id {kind}, lang_pred string, score double, margin long, rejected boolean")


def held_out(id_col: str = "doc_id"):
    """Every fourth document, by the CRC-32 of its id, is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    known = learn_dictionaries(docs.where(~held_out()).select("text", "lang"))
    found = identify_languages(docs, known)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "margin", "rejected")
