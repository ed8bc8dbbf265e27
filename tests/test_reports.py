"""Report tables on posts and games made up for the tests, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidemart.plans import feedback, games

POSTS = "row_no long, period string, region string, source string, post_type string, sentiment string, title string, url string, collected_at timestamp"
MARCH, OCTOBER, LEAP = "3월3일~3월16일", "10월1일~10월14일", "2월29일~3월2일"


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, OCTOBER, "국내", "공식포럼", "버그", "부정", "2025-10-02"), (2, OCTOBER, "해외", "공식포럼", "버그", "긍정", "2025-10-02"),
        (3, OCTOBER, "국내", "팬카페", "밸런스", "부정", "2025-10-05"), (4, OCTOBER, "국내", "팬카페", None, None, "2026-01-03"),
        (5, MARCH, "국내", "팬카페", "버그", "긍정", "2025-03-03"), (6, MARCH, None, "팬카페", "버그", "부정", "2026-03-02"),
        (7, "상시", "해외", "공식포럼", "버그", "부정", "2025-05-01"), (8, LEAP, "해외", "공식포럼", "버그", None, "2025-03-01"),
    ]
    return spark.createDataFrame([(*r[:6], f"t{r[0]}", "u", dt.datetime.fromisoformat(r[6] + "T12:00")) for r in rows], POSTS)


def test_mixes_in_calendar_order(posts):
    mart = feedback.named_facts(posts)
    regions = [tuple(r) for r in feedback.region_mix(mart).orderBy("position").collect()]
    assert regions == [(1, "상시", 0.0, 100.0), (2, LEAP, 0.0, 100.0), (3, MARCH, 100.0, 0.0), (4, OCTOBER, 75.0, 25.0)]
    moods = [tuple(r) for r in feedback.sentiment_mix(mart).orderBy("position").collect()]
    assert moods == [(1, "상시", 0.0, 100.0), (2, MARCH, 50.0, 50.0), (3, OCTOBER, pytest.approx(100 / 3), pytest.approx(200 / 3))]
    types = {r.period_name: r.shares for r in feedback.type_mix(posts).collect()}
    assert types[OCTOBER] == {"버그": pytest.approx(200 / 3), "밸런스": pytest.approx(100 / 3)} and types[MARCH] == {"버그": 100.0}


def test_trend_summary_has_every_subtotal(posts):
    rows = [r.asDict() for r in posts.collect()]
    keys, expected = ("period", "source", "region"), {}
    for mask in range(8):
        for r in rows:
            key = tuple(r[k] if mask >> i & 1 else None for i, k in enumerate(keys))
            if all(r[k] is not None for i, k in enumerate(keys) if mask >> i & 1):
                expected.setdefault(key, []).append(r["sentiment"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in feedback.feedback_trend_summary(posts).collect()}
    assert found.keys() == expected.keys()
    for key, cells in expected.items():
        known = [c for c in cells if c]
        share = pytest.approx(100 * known.count("부정") / len(known)) if known else None
        assert found[key] == (len(cells), known.count("부정"), share)


def test_reaction_counts_days_from_the_latest_start(posts):
    found = {tuple(r) for r in feedback.update_reaction_by_day(posts).collect()}
    assert found == {
        (OCTOBER, dt.date(2025, 10, 1), 1, 2, 50.0, 2), (OCTOBER, dt.date(2025, 10, 1), 4, 1, 100.0, 3), (OCTOBER, dt.date(2025, 10, 1), 94, 1, None, 4),
        (MARCH, dt.date(2025, 3, 3), 0, 1, 0.0, 1), (MARCH, dt.date(2025, 3, 3), 364, 1, 100.0, 1 + 1), (LEAP, dt.date(2024, 2, 29), 366, 1, None, 1),
    }


def test_fetch_plan_and_opportunity(spark):
    columns = "appid long, name string, price double, release_date string, genres string, average_forever long, median_forever long, owners string, positive long, negative long"
    accepted = spark.createDataFrame([(k, f"g{k}", 3.0, "2020", "A", 60, 30, "0 .. 9", n, 1) for k, n in ((1, 4), (2, 9), (3, 9), (4, 0))], columns)
    held = spark.createDataFrame([(1,), (1,), (4,), (4,), (4,), (9,)], "appid long")
    day = dt.datetime(2025, 1, 1)
    asked = spark.createDataFrame([(1, 5, day, "ok"), (1, 6, day, "http_error"), (2, 7, day, "no_reviews"), (9, 8, day, "ok")],
                                  "appid long, request_id long, requested_at timestamp, status string")
    found = [tuple(r) for r in games.review_fetch_plan(accepted, held, asked).orderBy("position").collect()]
    assert found == [(1, 2, "g2", 0, 10, "no_reviews", None), (2, 3, "g3", 0, 10, "never", None), (3, 1, "g1", 2, 3, "http_error", day),
                     (4, 4, "g4", 3, 0, "never", None)]
    index = {r.appid: r.market_opportunity_index for r in games.market_opportunity(accepted).collect()}
    assert index[1] == pytest.approx(0.8 * math.log(61) / math.log(5)) and index[4] == 0.0
