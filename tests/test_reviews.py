"""Review ingest: flattening of made-up responses with odd shapes, and the sketches
against exact answers computed from the flat rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidemart.plans import reviews

T0 = dt.datetime(2025, 1, 6, 0, 0, 0)


def _payloads(spark):
    # Made-up responses covering the shapes a review API can land.
    ok = {"success": 1, "reviews": [
        {"recommendationid": "1", "review": "fun", "voted_up": True, "timestamp_created": 10,
         "author": {"reviewer_id": "a", "playtime_forever": 30}},
        {"recommendationid": "2", "review": "", "timestamp_created": 11, "author": {"reviewer_id": "b"}},
        {"recommendationid": "3", "review": "meh", "voted_up": False, "timestamp_created": 12},
        {"recommendationid": "4", "review": "x", "voted_up": True, "timestamp_created": 13,
         "author": {"reviewer_id": "c", "playtime_forever": None}},
    ]}
    rows = [
        (1, 7, T0, 200, 200, json.dumps(ok)),
        (1, 7, T0, 200, 200, json.dumps(ok)),
        (2, 7, T0, 200, 500, "<html>error</html>"),
        (3, 8, T0, 200, 200, '{"success": 1, "reviews": [{"recommendationid": "9"'),
        (4, 8, T0, 200, 200, json.dumps({"success": 2})),
        (5, 8, T0, 200, 200, json.dumps({"success": 1, "reviews": None})),
        (6, 8, T0, 200, 200, json.dumps({"success": 1, "reviews": []})),
        (7, 8, T0, 200, 200, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, "request_id long, appid long, requested_at timestamp, num_per_page long, "
                                       "http_status long, body string")


def test_validation_statuses(spark):
    report = {r["request_id"]: (r["status"], r["review_count"], r["copies"])
              for r in reviews.validation_report(reviews.classified_responses(_payloads(spark))).collect()}
    assert report == {
        1: ("ok", 4, 2), 2: ("http_error", 0, 1), 3: ("invalid_json", 0, 1), 4: ("no_reviews", 0, 1),
        5: ("no_reviews", 0, 1), 6: ("no_reviews", 0, 1), 7: ("invalid_json", 0, 1),
    }


def test_flatten_fills_playtime_and_keeps_empty_text(spark):
    flat = reviews.flatten_reviews(reviews.classified_responses(_payloads(spark))).orderBy("review_pos").collect()
    assert [(r["review_pos"], r["review_text"], r["voted_up"], r["playtime"]) for r in flat] == [
        (0, "fun", True, 30), (1, "", None, 0), (2, "meh", False, 0), (3, "x", True, 0)]


def test_sketches_close_to_exact(spark):
    payloads = spark.read.parquet(f"{sf_dir('sf0.1')}/review_payloads.parquet")
    flat = reviews.flatten_reviews(reviews.classified_responses(payloads), extra=True).cache()
    exact = {r["appid"]: r["n"] for r in flat.where(F.col("reviewer_id").isNotNull()).groupBy("appid").agg(
        F.count_distinct("reviewer_id").alias("n")).collect()}
    est = {r["appid"]: r["reviewers_est"] for r in reviews.reviewer_count_approx(flat).collect()}
    assert set(est) == set(exact)
    for app, n in exact.items():
        assert abs(est[app] - n) <= max(1, 0.1 * n) if n >= 100 else abs(est[app] - n) <= 1
    latest = reviews.dedupe_latest(flat)
    values = {}
    for r in latest.select("appid", "playtime").collect():
        values.setdefault(r["appid"], []).append(r["playtime"])
    for r in reviews.playtime_quantiles_approx(latest).collect():
        v = sorted(values[r["appid"]])
        n = len(v)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert got in v
            ranks = [i for i, x in enumerate(v) if x == got]
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * n)


def test_stream_with_a_late_bound_ends_with_the_batch_counts(spark):
    import tempfile

    from tidemart.streaming.running_counts import (
        distinct_review_counts, read_review_counts, response_counts, start_review_counts,
    )

    payloads = spark.read.parquet(f"{sf_dir('sf0.001')}/review_payloads.parquet")
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    payloads.repartition(3).write.mode("overwrite").parquet(landing)
    for q in start_review_counts(spark, landing, payloads.schema, state, once=True, max_files=1,
                                 late_bound="3650 days"):
        q.awaitTermination(300)
    got = {r["appid"]: (r["responses"], r["review_rows"], r["distinct_reviews"])
           for r in read_review_counts(spark, state).collect()}
    revs = {r["appid"]: r["distinct_reviews"] for r in distinct_review_counts(payloads).collect()}
    expected = {r["appid"]: (r["responses"], r["review_rows"], revs.get(r["appid"], 0))
                for r in response_counts(payloads).collect()}
    assert got and got == expected


def test_a_stream_takes_many_small_files_in_one_batch(spark):
    import os
    import tempfile

    from tidemart.streaming.running_counts import start_review_counts

    payloads = spark.read.parquet(f"{sf_dir('sf0.001')}/review_payloads.parquet")
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    payloads.repartition(5).write.mode("overwrite").parquet(landing)
    for q in start_review_counts(spark, landing, payloads.schema, state):
        q.awaitTermination(300)
    for job in ("responses", "reviews"):
        assert [f for f in os.listdir(f"{state}/{job}_ck/commits") if f.isdigit()] == ["0"]
