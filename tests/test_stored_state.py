"""Loads that come in any order, keys that repeat, and values that must stay exact. All rows are made up."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemart.functions.user import apply_multi_output, apply_scalar
from tidemart.operators.clean import fill_text, upsert_rows
from tidemart.operators.order import with_ordinal
from tidemart.operators.select import rows_by_position
from tidemart.plans import feedback, games, reviews

REVIEW = {"recommendationid": "r", "review": "fine", "voted_up": True, "timestamp_created": 1735689600, "author": {}}
PAYLOAD = "request_id long, appid long, requested_at timestamp, num_per_page long, http_status long, body string"


def payloads(spark, *rows):
    return spark.createDataFrame([(k, 5, datetime(2025, 1, 7), 50, 200, body) for k, body in rows], PAYLOAD)


def test_text_after_the_object_is_invalid(spark):
    body = json.dumps({"success": 1, "reviews": [REVIEW]})
    rows = payloads(spark, (1, body), (2, body + " more"), (3, body + "}"), (4, body + "]"), (5, body + "," + body), (6, "[1]"),
                    (7, f"\n {body} \n"), (8, None))
    found = {r.request_id: r.status for r in reviews.classified_responses(rows).collect()}
    assert found == {1: "ok", 7: "ok", **dict.fromkeys([2, 3, 4, 5, 6, 8], "invalid_json")}


def test_batches_keep_text_ids_and_backfills_add_nothing(spark, tmp_path):
    body = json.dumps({"success": 1, "reviews": [REVIEW]})
    state = str(tmp_path)
    assert reviews.load_review_batch(payloads(spark, (1, body), (2, body)), "02", state) == 2
    assert reviews.load_review_batch(payloads(spark, (2, body), (3, body)), "01", state) == 1
    assert sorted(r.request_id for r in reviews.read_loaded_reviews(spark, state).collect()) == [1, 2, 3]


def test_integers_reach_the_function_exactly(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,), (187,)], "n long").coalesce(1)
    text = apply_scalar(str, "string")
    assert {r[0] for r in rows.select(text("n")).collect()} == {"9007199254740993", "None", "187"}
    pair = apply_multi_output(lambda n: (n, n is None), "same long, missing boolean")
    assert {tuple(r) for r in rows.select(pair("n").alias("p")).select("p.*").collect()} == {
        (9007199254740993, False), (None, True), (187, False)
    }


def test_a_new_key_twice_in_the_batch_gives_one_row(spark):
    table = spark.createDataFrame([(1, "a", 5)], "row_no long, label string, height long")
    batch = spark.createDataFrame([(1, "b", 7), (2, "b", 8), (3, "a", 6)], "k long, label string, height long")
    assert sorted(map(tuple, upsert_rows(table, batch, "label", "row_no", "k").collect())) == [(1, "a", 6), (2, "b", 7)]


def test_every_gap_filled_with_text(spark):
    rows = spark.createDataFrame([(1, None, 187), (2, "", None)], "row_no long, name string, height long")
    assert sorted(map(tuple, fill_text(rows, "-", ["row_no"]).collect())) == [(1, "-", "187"), (2, "", "-")]


def test_numbering_keeps_the_callers_cache_and_slices_number_few_rows(spark):
    rows = spark.range(500).withColumnRenamed("id", "n").cache()
    assert with_ordinal(rows, ["n"]).count() == 500 and rows.storageLevel.useMemory
    assert {(r.n, r.position) for r in rows_by_position(rows, ["n"], [7], 2, 4).collect()} == {(2, 2), (3, 3), (7, 7)}
    rows.unpersist()


def test_game_mart_rows_and_quarantine(spark, tmp_path):
    catalog = spark.createDataFrame(
        [(1, "One", 10.0, "2020", "A;B"), (2, "Two", 1.0, "2020", "A"), (2, "Two", 2.0, "2020", "A"), (3, "Only", 1.0, None, None),
         (3, "Only", 2.0, None, None)],
        "appid long, name string, price double, release_date string, genres string",
    )
    usage = spark.createDataFrame(
        [(1, "one", 9.0, 60, 30, "0 .. 9", 3, 1), (2, "two", 1.0, 5, 5, "0 .. 9", 0, 0)],
        "appid long, name string, price double, average_forever long, median_forever long, owners string, positive long, negative long",
    )
    games.load_game_mart(catalog, usage, str(tmp_path))
    mart = games.read_game_mart(spark, str(tmp_path))
    assert [tuple(r)[:2] for r in mart["dim_game"].collect()] == [(1, "One")]
    assert [r.positive_rate for r in mart["fact_review"].collect()] == [0.75]
    assert {r.appid for r in mart["quarantine_appids"].collect()} == {2, 3}
    assert {tuple(r) for r in games.genre_owner_band_mix(games.accepted_games(catalog, usage)).collect()} == {("A", "0 .. 9", 1, 100.0), ("B", "0 .. 9", 1, 100.0)}
    fetched = spark.createDataFrame([(1, 4, 0.5), (9, 1, 1.0)], "appid long, reviews long, voted_up_share double")
    assert [tuple(r) for r in games.game_approval_gap(games.accepted_games(catalog, usage), fetched).collect()] == [(1, "One", 4, 0.75, 0.5, -0.25)]


def test_approval_history_to_date(spark):
    rows = spark.createDataFrame(
        [(1, 1735689600, True), (1, 1735689601, None), (1, 1738368000, False), (1, None, True), (2, 1738368000, None)],
        "appid long, timestamp_created long, voted_up boolean",
    )
    found = reviews.review_approval_history(rows).orderBy("appid", "month").collect()
    assert [(r.appid, str(r.month), r.reviews, r.voted_up_share, r.share_to_date) for r in found] == [
        (1, "2025-01-01", 2, 1.0, 1.0), (1, "2025-02-01", 1, 0.0, 0.5), (2, "2025-02-01", 1, None, None)
    ]


def test_posts_cleaned_once_stay_clean(spark):
    rows = [(1, "3월 1일", "해외 ", "공식 포럼", "버그", " 부정", "t"), (2, "3월1일", "해외", "공식 포럼", "버그", "1", "t"),
            (3, "　", None, "팬카페", "x", "중립", "u")]
    posts = spark.createDataFrame(rows, "row_no long, period string, region string, source string, post_type string, sentiment string, "
                                        "title string").withColumn("url", F.lit("u"))
    cleaned, unread = feedback.clean_posts(posts)
    expected = [(1, "3월1일", "해외", "공식포럼", "버그", "부정", "t", "u"), (3, None, None, "팬카페", "x", None, "u", "u")]
    assert sorted(map(tuple, cleaned.collect())) == expected
    assert sorted(map(tuple, feedback.clean_posts(cleaned)[0].collect())) == expected
    assert [tuple(r) for r in unread.collect()] == [(3, "중립")]


def exported(spark, *rows):
    names = "row_no long, period string, region string, source string, post_type string, sentiment string, title string, url string"
    return spark.createDataFrame([(*row, f"t{row[0]}", None) for row in rows], names)


def test_a_stopped_load_leaves_the_earlier_mart(spark, tmp_path):
    base, rows = str(tmp_path), [(1, "3월1일", "b", "s", None, "부정"), (2, "3월1일", None, "s", "x", "긍정")]
    feedback.load_feedback_mart(exported(spark, *rows), base)
    broken = exported(spark, *rows).withColumn("title", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        feedback.load_feedback_mart(broken, base)
    assert feedback.read_feedback_mart(spark, base)["raw_post"].count() == 2
    assert [tuple(r) for r in feedback.query_feedback_mart(spark, base).collect()] == [(1, "3월1일", "b", "s", None, "t1", "")]
    feedback.load_feedback_mart(exported(spark, rows[1]), base)
    assert feedback.query_feedback_mart(spark, base, "SELECT count(*) FROM fact_user_feedback").first()[0] == 1


def test_batches_keep_ids_and_load_once(spark, tmp_path):
    base = str(tmp_path)
    first = exported(spark, (5, "m", "b", "s", "x", "1"), (9, "m", None, "s", "x", None))
    second = exported(spark, (2, "a", "b", "z", "x", "0"), (1, "m", "a", "s", "x", "0"))
    for batch, name in [(first, "01"), (first, "01"), (second, "02"), (second, "02")]:
        feedback.add_feedback_batch(batch, name, base)
    mart = feedback.read_feedback_batches(spark, base)
    assert sorted(map(tuple, mart["fact_user_feedback"].collect())) == [
        (1, 3000, 1, 1, 1, 1, 1), (2, 3001, 1, None, 1, None, 1), (3, 3002, 1, 2, 1, 0, 1), (4, 3003, 2, 1, 2, 0, 1)
    ]
    assert sorted(map(tuple, mart["d_region"].collect())) == [(1, "b"), (2, "a")]


def test_complaint_shares_change_between_periods(spark):
    posts = exported(spark, (1, "10월2일", "a", "s", "x", "부정"), (2, "9월5일", "a", "s", "x", "부정"), (3, "9월5일", "a", "s", "y", "부정"),
                     (4, "9월5일", "a", "s", "z", "긍정"), (5, "soon", "a", "s", "z", "부정"))
    assert sorted(map(tuple, feedback.complaint_type_shift(posts).collect())) == [
        (0, "9월5일", "x", 1, 50.0, None), (0, "9월5일", "y", 1, 50.0, None),
        (1, "10월2일", "x", 1, 100.0, 50.0), (1, "10월2일", "y", 0, 0.0, -50.0),
    ]


def test_games_of_one_extract_only(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "appid long")
    assert sorted(map(tuple, games.one_sided_appids(ids(1, 1, 2), ids(2, 3)).collect())) == [(1, "catalog_games"), (3, "usage_stats")]
