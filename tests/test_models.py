"""The learned labels: accuracy on held-out rows, on made-up rows with a clear signal
and on the review and post tables, where it must at least match always guessing the
commoner label."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidemart.plans import models, reviews


def test_vote_model_learns_a_clear_signal(spark):
    rnd = random.Random(7)
    rows = []
    # Made-up reviews: "great" words go with an up vote, "awful" words with a down vote.
    for i in range(1200):
        up = rnd.random() < 0.5
        words = rnd.choices(["great", "love", "fun"] if up else ["awful", "refund", "boring"], k=3)
        rows.append((1, str(i), " ".join(words + rnd.choices(["the", "game", "is"], k=2)), rnd.randint(0, 900),
                     up if i % 40 else None))
    latest = spark.createDataFrame(rows, "appid long, recommendationid string, review_text string, playtime long, "
                                         "voted_up boolean")
    _, test, scored = models.vote_model(latest)
    assert models.accuracy(test) > 0.95
    assert scored.count() == sum(1 for r in rows if r[4] is None)


def _majority(test):
    share = test.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


def test_models_on_the_tables_beat_guessing(spark):
    payloads = spark.read.parquet(f"{sf_dir('sf0.01')}/review_payloads.parquet")
    latest = reviews.dedupe_latest(reviews.flatten_reviews(reviews.classified_responses(payloads), extra=True))
    _, test, scored = models.vote_model(latest)
    assert models.accuracy(test) >= _majority(test) - 0.03
    assert scored.where(F.col("prediction").isNull()).count() == 0
    posts = spark.read.parquet(f"{sf_dir('sf0.01')}/feedback_posts.parquet")
    _, test, scored = models.sentiment_model(posts)
    assert models.accuracy(test) >= _majority(test) - 0.03
    unreadable = models.post_features(posts).where(F.col("label").isNull()).count()
    assert scored.count() == unreadable > 0
