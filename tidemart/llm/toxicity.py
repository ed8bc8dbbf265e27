"""Toxicity by a chain of linear classifiers over the word stems of a text.

Categories are predicted one after another. Each model also sees the probabilities of
the categories before it. In training these come from models that were fitted without
the row in question, so that later models don't learn to trust them too much.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

#: Labelled rows that the models are fitted on, at most (about; drawn by hash).
TRAINING_ROWS = 20_000
#: A word counts by its first letters, so that its inflected forms add up.
STEM_LETTERS = (4, 5)
#: Stems known to the models: the most frequent ones found in enough training texts.
VOCABULARY, MIN_TEXTS = 1 << 16, 5
#: The bounded training rows are held in so many partitions: each step of a fit is one short job.
TRAINING_TASKS = 4
FOLDS = 3
#: Weight of the penalty that keeps chance words out of the models, which matters as labels err.
#: It outweighs so many texts at most, so that rare words count on large training sets too.
PENALTY, PENALTY_TEXTS = 0.001, 2
#: Probability of the last category from which a text counts as toxic.
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models in the order of their categories."""

    stems: CountVectorizerModel | None
    categories: tuple[str, ...]
    models: tuple[LogisticRegressionModel, ...]


def text_stems(text: Column) -> Column:
    """The lower-case stems of a whole text, once for each distinct word, without digits and punctuation."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    stems = F.transform(words, lambda word: F.array(*[F.left(word, F.lit(n)) for n in STEM_LETTERS]))
    return F.flatten(stems)


def _chained(rows: DataFrame, before: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["stem_vector", *before], outputCol="features").transform(rows)


def _probability(model: LogisticRegressionModel, rows: DataFrame, before: Sequence[str], name: str) -> DataFrame:
    scored = model.transform(_chained(rows, before))
    return scored.withColumn(name, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def fit_chain(labelled: DataFrame, categories: Sequence[str], text_col: str = "text") -> ToxicityChain:
    """A chain for ``categories``, columns of 0 and 1. Rows with a null label are left out.
    Without two classes in every category nothing can be learned, and the chain is empty."""
    whole = labelled.dropna(subset=list(categories))
    share = TRAINING_ROWS / max(TRAINING_ROWS, whole.count())
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = stored(whole.where(drawn).select(
        text_stems(F.col(text_col)).alias("stems"), F.pmod(F.hash(text_col), F.lit(FOLDS)).alias("fold"),
        *[F.col(c).cast("double").alias(c) for c in categories],
    ))
    size, *spread = rows.agg(F.count("*"), *[F.countDistinct(c) for c in categories]).first()
    if min(spread) < 2:
        return ToxicityChain(None, tuple(categories), ())
    # Each partition of the word counts sends its most frequent stems to Spark's driver, so there must be few.
    rows = rows.coalesce(TRAINING_TASKS)
    stems = CountVectorizer(inputCol="stems", outputCol="stem_vector", vocabSize=VOCABULARY, minDF=MIN_TEXTS).fit(rows)
    rows = stored(stems.transform(rows).drop("stems")).coalesce(TRAINING_TASKS)
    penalty = min(PENALTY, PENALTY_TEXTS / size)
    models, before = [], []
    for category in categories:

        def fit(part: DataFrame) -> LogisticRegressionModel:
            learner = LogisticRegression(labelCol=category, regParam=penalty, elasticNetParam=0.9, maxIter=40, standardization=False)
            return learner.fit(_chained(part, before))

        # The fits of a category don't depend on each other, and each leaves most cores idle.
        folds = range(FOLDS) if category != categories[-1] else ()
        with ThreadPool(1 + len(folds)) as pool:
            whole_model, *partial = pool.map(inheritable_thread_target(rows.sparkSession)(fit), [rows, *[rows.where(F.col("fold") != k) for k in folds]])
        models.append(whole_model)
        if partial:
            unseen = [_probability(m, rows.where(F.col("fold") == k), before, f"p_{category}") for k, m in zip(folds, partial, strict=True)]
            rows = stored(reduce(DataFrame.union, unseen)).coalesce(TRAINING_TASKS)
            before.append(f"p_{category}")
    return ToxicityChain(stems, tuple(categories), tuple(models))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the probability ``p_<category>`` of each category, and ``toxic``.
    A null text is an empty one. With an empty chain, probabilities are null and nothing is toxic."""
    names = [f"p_{c}" for c in chain.categories]
    rows = docs.select(F.col(id_col).alias("doc_id"), text_stems(F.col(text_col)).alias("stems"))
    if not chain.models:
        return rows.select("doc_id", *[F.lit(None).cast("double").alias(n) for n in names], F.lit(False).alias("toxic"))
    rows = chain.stems.transform(rows).drop("stems")
    for k, (name, model) in enumerate(zip(names, chain.models, strict=True)):
        rows = _probability(model, rows, names[:k], name)
    return rows.select("doc_id", *names, (F.col(names[-1]) >= THRESHOLD).alias("toxic"))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored for quality, then toxicity, by a chain fitted on the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    labelled = labels.join(docs.select("doc_id", "text"), "doc_id")
    return score_toxicity(docs, fit_chain(labelled, ("quality", "toxic")))
