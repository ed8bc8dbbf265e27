"""Learned labels with Spark ML: a review's vote from its text and playtime, and a
post's sentiment from its title, source and type.

Both models hash tokens into a fixed-width feature space (no vocabulary to collect),
weight them by IDF and fit a logistic regression, all distributed. The labelled rows
are split deterministically by a hash of their key into training and held-out parts,
so a rerun gives the same split; the fitted pipeline then scores the rows whose label
is missing or unreadable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import reviews
from tidemart.plans.feedback import bound_posts, feedback_bindings
from tidemart.sources.tables import read_table

#: Share of labelled rows held out for measuring accuracy (by key hash).
HOLDOUT_BUCKETS, HOLDOUT_OF = 1, 5
TEXT_FEATURES = 1 << 16
#: Category given to a missing or empty source or type.
MISSING_CATEGORY = "(none)"


def holdout_split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(HOLDOUT_OF))
    return df.where(bucket >= HOLDOUT_BUCKETS), df.where(bucket < HOLDOUT_BUCKETS)


def _text_stages(column: str, prefix: str) -> list:
    return [
        RegexTokenizer(inputCol=column, outputCol=f"{prefix}_tokens", pattern=r"\s+", toLowercase=True),
        HashingTF(inputCol=f"{prefix}_tokens", outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol=f"{prefix}_tf", outputCol=f"{prefix}_idf", minDocFreq=2),
    ]


# ---------------------------------------------------------------------------
# Review votes
# ---------------------------------------------------------------------------

def review_features(latest: DataFrame) -> DataFrame:
    return latest.select(
        "appid", "recommendationid", F.coalesce("review_text", F.lit("")).alias("text"),
        F.log1p(F.greatest(F.col("playtime"), F.lit(0)).cast("double")).alias("log_playtime"),
        "playtime", F.col("voted_up").cast("double").alias("label"),
    )


def fit_vote_model(train: DataFrame) -> PipelineModel:
    stages = _text_stages("text", "text") + [
        VectorAssembler(inputCols=["text_idf", "log_playtime"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def vote_model(latest: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on reviews with a vote; return the model, held-out predictions and the
    scored reviews whose vote is missing."""
    feats = review_features(latest)
    labelled = feats.where(F.col("label").isNotNull())
    train, test = holdout_split(labelled, "recommendationid")
    model = fit_vote_model(train)
    missing = feats.where(F.col("label").isNull())
    return model, model.transform(test), model.transform(missing)


def review_vote_model_query(spark: SparkSession, d: str) -> DataFrame:
    """Reviews whose vote is missing, with the predicted vote and its probability."""
    latest = reviews.dedupe_latest(reviews.flatten_reviews(reviews.classified_responses(
        read_table(spark, d, "review_payloads")), extra=True))
    _, _, scored = vote_model(latest)
    return scored.select(
        "appid", "recommendationid", F.col("text").alias("review_text"), "playtime",
        (F.col("prediction") == 1.0).alias("predicted_voted_up"),
        vector_to_array("probability")[1].alias("probability_up"),
    )


# ---------------------------------------------------------------------------
# Post sentiment
# ---------------------------------------------------------------------------

def post_features(posts: DataFrame) -> DataFrame:
    bound = bound_posts(posts)
    b = feedback_bindings(posts)
    return bound.select(
        "row_no", F.coalesce("title", F.lit("")).alias("text"),
        F.coalesce(F.nullif("source", F.lit("")), F.lit(MISSING_CATEGORY)).alias("source"),
        F.coalesce(F.nullif("type", F.lit("")), F.lit(MISSING_CATEGORY)).alias("type"),
        F.col("sentiment_id").cast("double").alias("label"),
    ).join(posts.select("row_no", F.col(b["sentiment"]).cast("string").alias("sentiment_text")), "row_no")


def fit_sentiment_model(train: DataFrame) -> PipelineModel:
    stages = _text_stages("text", "title") + [
        StringIndexer(inputCols=["source", "type"], outputCols=["source_i", "type_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_i", "type_i"], outputCols=["source_v", "type_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["title_idf", "source_v", "type_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def sentiment_model(posts: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on posts whose sentiment reads as 0 or 1; return the model, held-out
    predictions and the scored posts whose sentiment is missing or unreadable."""
    feats = post_features(posts)
    labelled = feats.where(F.col("label").isNotNull())
    train, test = holdout_split(labelled, "row_no")
    model = fit_sentiment_model(train)
    return model, model.transform(test), model.transform(feats.where(F.col("label").isNull()))


def post_sentiment_model_query(spark: SparkSession, d: str) -> DataFrame:
    """Posts with missing or unreadable sentiment, labelled 0 (긍정) or 1 (부정)."""
    _, _, scored = sentiment_model(read_table(spark, d, "feedback_posts"))
    return scored.select(
        "row_no", F.col("text").alias("title"), "source", "type", "sentiment_text",
        F.col("prediction").cast("long").alias("predicted_sentiment_id"),
        vector_to_array("probability")[1].alias("probability_negative"),
    )


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")
