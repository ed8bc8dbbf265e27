"""Credentials in documents: pattern candidates, then a random forest that removes false positives.

Long runs of key-like characters are common in ordinary text: card numbers, urls, file
names, joined words. The forest learns from labelled findings which of them are secrets,
by their length, how often the kind of character changes, how much of them is dictionary
words, the document's path and the words beside them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

#: Words that can hold a credential: with a digit, a capital inside, many letters, or parts joined by a
#: sign. The rest is prose, unless ``=``, ``:`` or a name that announces a credential stands before it.
KEY_WORD = r"[0-9]|[a-z][A-Z]|[A-Za-z]{12}|[=:@,;|&?/]\S*[A-Za-z]"
#: A run of key-like characters with the signs before it. ``=`` at its end is padding if no value follows.
RUN = r"[^A-Za-z0-9+/_~-]*[A-Za-z0-9+/_~-](?:[A-Za-z0-9+/_.~-]*[A-Za-z0-9+/_~-])?(?:={1,2}(?![^\s\"',;&<>)\]}]))?"
SIGNS = r"^[^A-Za-z0-9+/_~-]*"
#: Runs that are urls or paths, not base64: their parts are looked at one by one.
PATH = r"^[^A-Za-z0-9+/_~-]*//|/.*\.|\..*/"
#: Names that announce a credential, and paths where credentials are mostly made up.
KEY_NAMES = r"(?i)pass|secret|token|key|auth|credential|bearer"
ANNOUNCED = KEY_NAMES + r"|[=:]$"
SAMPLE_PATHS = r"(?i)test|example|sample|mock|fixture|docs?/"
#: Forms that issuers give to credentials, and well-known forms that are none.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abpr]-[0-9A-Za-z-]{10,}|[0-9a-f]{40})$"
HARMLESS = r"^([0-9]{13,19}|[0-9.,:/+-]+|(https?:)?/?/?[a-z0-9-]+(\.[a-z0-9-]+)+(/.*)?|[A-Za-z]+-?[0-9]{1,4})$"
#: Findings that the forest is fitted on, at most (about; drawn by hash).
TRAINING_FINDINGS = 20_000
#: A dictionary word has so many letters and is in so many documents at least, and in this
#: share of them, so that the dictionary does not grow with the corpus.
WORD_LETTERS, WORD_DOCUMENTS, WORD_SHARE = 3, 3, 0.0005
FEATURES = ["length", "digits", "changes", "coverage", "sample_path", "named", "named_before", "assigned", "letters_beside"]
SEED = 11


def _draw(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """Of each label about ``most / 2`` rows, so that the rare one is not lost among the other."""
    shares = F.lit(0)
    for label, count in rows.groupBy("label").count().collect():
        shares = F.when(F.col("label") == label, int(1_000_000 * min(1, most / 2 / count))).otherwise(shares)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < shares)


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """``doc_id, word_no, run_no, value`` with the text around it, for every key-like run in the words of every whole text."""
    split = docs.select("doc_id", F.col(path_col).alias("path"), F.split("text", r"\s+").alias("words"))
    word, last = F.col("word"), F.get("words", F.col("word_no") - 1)
    before = F.concat_ws(" ", F.get("words", F.col("word_no") - 2), last)
    found = split.select("doc_id", "path", "words", F.posexplode("words").alias("word_no", "word")).where(
        word.rlike(KEY_WORD) | before.rlike(ANNOUNCED)
    )
    parts = F.transform(
        F.regexp_extract_all("word", F.lit(RUN), F.lit(0)),
        lambda run: F.when(run.rlike(PATH), F.split(run, "/")).otherwise(F.array(run)),
    )
    runs = found.select(
        "doc_id", "path", "word_no", F.filter(F.flatten(parts), lambda run: run.rlike("[A-Za-z0-9]")).alias("runs"),
        before.alias("before"),
        F.coalesce(F.get("words", F.col("word_no") + 1), F.lit("")).alias("after"),
    )
    # Each run with its neighbours: those in its word, or the words beside it.
    beside = F.arrays_zip(
        F.col("runs").alias("run"), F.concat(F.array("before"), F.col("runs")).alias("before"),
        F.concat(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.array("after")).alias("after"),
    )
    return runs.select("doc_id", "path", "word_no", F.posexplode(beside).alias("run_no", "at")).where("at.run IS NOT NULL").select(
        "doc_id", "word_no", "run_no", "path", F.regexp_replace("at.run", SIGNS, "").alias("value"),
        F.regexp_extract("at.run", f"({SIGNS})", 1).alias("signs"), "at.before", "at.after",
    )


def dictionary(docs: DataFrame) -> DataFrame:
    """``word``: the lower-case words that enough of all documents use."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return (
        docs.select(F.explode(words).alias("word"))
        .where(F.length("word") >= WORD_LETTERS).groupBy("word").count()
        .where(F.col("count") >= max(WORD_DOCUMENTS, WORD_SHARE * docs.count())).select("word")
    )


def described(found: DataFrame, known: DataFrame) -> DataFrame:
    """The candidates with their features."""
    value, size = F.col("value"), F.length("value")
    runs = found.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")
    )
    covered = runs.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    kinds = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return found.join(covered, "value", "left").select(
        "doc_id", "word_no", "run_no", "value",
        size.cast("double").alias("length"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
        ((kinds - 1) / size).alias("changes"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        flag("path", SAMPLE_PATHS).alias("sample_path"),
        flag("value", KEY_NAMES).alias("named"),
        flag("before", KEY_NAMES).alias("named_before"),
        F.greatest(flag("signs", "[=:]"), flag("before", r"[=:]\s*$")).alias("assigned"),
        (F.regexp_count(F.concat("before", "after"), F.lit(r"\p{L}"))
         / F.greatest(F.length(F.concat("before", "after")), F.lit(1))).alias("letters_beside"),
    )


def labelled_by_form(found: DataFrame) -> DataFrame:
    """Findings whose form settles what they are, as ``label``: 1 issued, 0 harmless or all dictionary words.
    The rest is left out."""
    harmless = F.col("value").rlike(HARMLESS) | (F.col("coverage") == 1)
    label = F.when(F.col("value").rlike(ISSUED), 1.0).when(harmless, 0.0)
    return found.withColumn("label", label).where("label IS NOT NULL")


def fit_forest(findings: DataFrame) -> RandomForestClassificationModel | None:
    """A forest for labelled findings with their features; none if they are all alike."""
    drawn = stored(_draw(findings, F.struct("doc_id", "word_no", "run_no"), TRAINING_FINDINGS).select("label", *FEATURES))
    if drawn.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn)
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED, featureSubsetStrategy="onethird").fit(rows)


def keep_secrets(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``doc_id, word_no, run_no, value, score`` of the findings that are secrets by the forest, or by
    their form if there is none."""
    if forest is None:
        return labelled_by_form(found).where("label = 1").select("doc_id", "word_no", "run_no", "value", F.lit(1.0).alias("score"))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return scored.select("doc_id", "word_no", "run_no", "value", vector_to_array("probability")[1].alias("score")).where("score >= 0.5")


def scan(docs: DataFrame, findings: DataFrame | None = None, path_col: str = "source") -> DataFrame:
    """Every secret in ``docs``: ``doc_id, word_no`` (place among the words split at white space),
    ``run_no`` (place among the runs of the word), ``value`` and ``score``.

    ``findings`` are labelled findings with the columns of :func:`described` and ``label``;
    without them, those whose form settles the question are used. Null and empty texts hold
    nothing. Repeated rows give repeated findings.
    """
    found = stored(described(stored(candidates(docs, path_col)), stored(dictionary(docs))))
    return keep_secrets(found, fit_forest(labelled_by_form(found) if findings is None else findings))


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found value replaced by ``mark`` in ``text``, but not inside longer words; all rows and columns stay.

    Rows are matched by ``doc_id``, so those without one keep their secrets: use :func:`clean` for them.
    """
    # Longer values first, so that none is cut by a shorter one inside it.
    by_size = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("size"), "value"))))
    values = secrets.groupBy(F.col("doc_id").alias("_doc")).agg(by_size.alias("_found"))
    whole = lambda value: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), value, F.lit(r"\E(?![A-Za-z0-9])"))
    plain = mark.replace("\\", r"\\").replace("$", r"\$")
    replaced = F.aggregate("_found", F.col("text"), lambda text, hit: F.regexp_replace(text, whole(hit["value"]), F.lit(plain)))
    joined = docs.join(values, docs["doc_id"] == values["_doc"], "left")
    return joined.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(replaced)).select(*docs.columns)


def clean(docs: DataFrame, path_col: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``. Rows are told apart by a number of
    their own, so ids may repeat or be null."""
    rows = stored(docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()))
    cleaned = redact(rows, scan(rows, path_col=path_col), mark)
    return cleaned.withColumn("doc_id", F.col("_given_id")).select(*docs.columns)


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents."""
    return scan(table(spark, data_dir, "documents"))
