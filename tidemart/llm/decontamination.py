"""Benchmark passages in training documents, found through a positional inverted index.

The index holds where a test term stands in which document, and the words around each
place. A test phrase is looked up by its rarest term. The other terms are then looked for
around each place found, so neither their lists nor the texts have to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

#: Words in a test phrase; a shorter item is one phrase.
PHRASE_WORDS = 10
#: Words are near each other if so many of the rarest in a phrase's length stand so close to the rarest.
NEAR_TERMS, NEAR_SPAN = 5, 12
#: Words that the index keeps on either side of a place.
REACH = max(PHRASE_WORDS - 1, NEAR_SPAN)
#: ASCII digits and letters, and everything beyond ASCII.
WORD = r"([0-9A-Za-z\x{80}-\x{10FFFF}]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(1)), F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, UPPER, LOWER))


def word_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, n``: how often each term that occurs stands in ``docs``, stored.

    The terms are broadcast, here and in :func:`postings`: different words of test items are
    few, whatever the number of documents.
    """
    written = docs.select(F.explode(words(F.col("text"))).alias("word"))
    places = written.select(ascii_lower(F.col("word")).alias("word")).join(F.broadcast(stored(terms)), "word")
    return stored(places.groupBy("word").agg(F.count("*").alias("n")))


def postings(docs: DataFrame, terms: DataFrame, reach: int = REACH) -> DataFrame:
    """The stored index: ``word, doc_id, text_key, pos, first, around`` for every place of a term in ``docs``.

    ``around`` holds the words up to ``reach`` places before and after, in lower case, and ``first`` is the
    place of the first of them. ``text_key`` tells texts with the same id apart.
    """
    split = docs.select("doc_id", _text_key(), words(F.col("text")).alias("words"))
    # The outer form spares Spark a filter that would split every text once more; the join drops its nulls.
    places = split.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("pos", "word"))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    # Lower-cased as one string: a lambda would have Spark copy all words of the text for each place.
    around = F.split(ascii_lower(F.array_join(F.slice("words", first + 1, F.col("pos") - first + reach + 1), " ")), " ")
    found = places.withColumn("word", ascii_lower(F.col("word"))).join(F.broadcast(stored(terms)), "word")
    return stored(found.select(
        "word", "doc_id", "text_key", "pos", first.alias("first"), around.alias("around", metadata={"reach": reach})
    ))


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _check_reach(index: DataFrame, needed: int) -> None:
    if (reach := index.schema["around"].metadata["reach"]) < needed:
        raise ValueError(f"the index keeps {reach} words around a place, {needed} are needed")


def vocabulary(items: DataFrame) -> DataFrame:
    """``word``: the words of all items."""
    return items.select(F.explode(words(ascii_lower(F.col("text")))).alias("word")).distinct()


def test_phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``phrase, length, items``: each distinct run of ``size`` words and the ids of its items."""
    split = items.select("item_id", words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    phrases = split.select("item_id", "words", starts.alias("start")).select(
        F.col("item_id").cast("string").alias("item_id"), F.slice("words", F.col("start"), size).alias("phrase")
    )
    return phrases.groupBy("phrase").agg(F.sort_array(F.collect_set("item_id")).alias("items")).select(
        F.array_join("phrase", " ").alias("phrase"), F.size("phrase").alias("length"), "items"
    )


def ranked_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The phrases whose every word occurs, with their rarest ``word`` and its place ``at`` in the phrase."""
    place = phrases.select("phrase", "length", "items", F.posexplode(F.split("phrase", " ")).alias("at", "word"))
    return (
        place.join(counts, "word")
        .groupBy("phrase", "length", "items").agg(F.min(F.struct("n", "at", "word")).alias("rare"), F.count("*").alias("known"))
        .where("known = length")
        .select("phrase", "length", "items", "rare.word", "rare.at")
    )


def phrase_matches(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, length, phrase, items`` for every place of a phrase of :func:`ranked_phrases`."""
    start = F.col("pos") - F.col("at")
    run = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length"))
    return index.join(ranked, "word").where((start >= 0) & (F.array_join(run, " ") == F.col("phrase"))).select(
        "doc_id", "text_key", start.alias("start"), "length", "phrase", "items"
    )


def rare_terms(items: DataFrame, counts: DataFrame, size: int = PHRASE_WORDS, terms: int = NEAR_TERMS) -> DataFrame:
    """``terms, items``: the rarest words of each window of ``size`` words, rarest first.

    Windows overlap by half, and the last one ends with its item. Words that no document has
    are passed over; a window with too few others is left out. One with fewer different
    words than ``terms`` needs them all, and its last term is repeated.
    """
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text"))).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    starts = F.array_union(F.sequence(F.lit(0), last, F.lit(max(size // 2, 1))), F.array(last))
    own = F.array_sort(F.array_distinct(F.slice("words", F.col("start") + 1, size))).alias("own")
    windows = (
        split.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", own).groupBy("own").agg(F.collect_set("item_id").alias("items"))
    )
    ranked = windows.select("own", "items", F.explode("own").alias("word")).join(counts, "word").groupBy("own", "items").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "word"))), 1, terms).alias("rare")
    )
    enough = ranked.where(F.size("rare") == F.least(F.size("own"), F.lit(terms)))
    filled = F.concat("rare.word", F.array_repeat(F.element_at("rare.word", -1), F.lit(terms) - F.size("rare")))
    return enough.select(filled.alias("terms"), "items")


def proximity_matches(
    index: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, terms: int = NEAR_TERMS, span: int = NEAR_SPAN,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``doc_id, item_id, pos``: every place of the rarest word of a window of an item that has the next
    rarest ones within ``span`` words on either side, in any order.

    ``index`` holds the :func:`postings` of all words of the items, or of the rarest of each window
    if the :func:`word_counts` of all are given. An unchanged window always matches if ``span`` is as long.
    """
    _check_reach(index, span)
    counts = index.groupBy("word").agg(F.count("*").alias("n")) if counts is None else counts
    windows = stored(rare_terms(items, counts, size, terms).withColumn("word", F.col("terms")[0]))
    before = F.greatest(F.col("pos") - F.col("first") - span, F.lit(0))
    near = F.slice("around", before + 1, F.col("pos") - F.col("first") - before + span + 1)
    found = index.where("doc_id IS NOT NULL").join(windows, "word").where(F.size(F.array_except("terms", near)) == 0)
    return found.select("doc_id", F.explode("items").alias("item_id"), "pos").distinct()


def contamination(
    docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, index: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, hits`` for every document.

    ``n_hit`` counts the words inside any test phrase, ``n_items`` the items with such
    a phrase, and the digest is that of their ids, sorted as text and joined by commas.
    ``hits`` are the matches: first word (from 0), length in words, phrase and items. ``counts`` and
    ``index`` can be given if the :func:`word_counts` of all words of the items and the :func:`postings` of
    the rarest of each phrase are at hand.
    Null texts have no words; items without words match nothing. Repeated rows come
    back repeated; a row without an id is counted but matches nothing.
    """
    counts = word_counts(docs, vocabulary(items)) if counts is None else counts
    ranked = stored(ranked_phrases(test_phrases(items, size), counts))
    index = postings(docs, ranked.select("word").distinct(), size - 1) if index is None else index
    _check_reach(index, size - 1)
    hit = F.struct("start", "length", "phrase", "items")
    by_doc = phrase_matches(index, ranked).groupBy("doc_id", "text_key").agg(F.collect_set(hit).alias("hits"))
    # Words are counted before the join, which then moves no text.
    counted = docs.select("doc_id", _text_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast(by_doc.schema["hits"].dataType)
    matched = counted.join(by_doc, ["doc_id", "text_key"], "left").withColumn("hits", F.coalesce("hits", none))
    places = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    listed = matched.select(
        "doc_id", "n_words", "hits",
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.col("hits.items")))).alias("items"),
    )
    return listed.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hits",
    )


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share of benchmark text, and the items whose rare words stand near each other in it."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    counts = word_counts(docs, vocabulary(items))
    rarest = ranked_phrases(test_phrases(items), counts).select("word").union(
        rare_terms(items, counts).select(F.col("terms")[0])
    )
    index = postings(docs, rarest.distinct())
    near = proximity_matches(index, items, counts=counts).groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    exact = contamination(docs, items, index=index, counts=counts).drop("hits")
    return exact.join(near, "doc_id", "left").withColumn("near_items", F.coalesce("near_items", F.array().cast("array<string>")))
