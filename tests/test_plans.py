"""Plan checks: scans read only the columns a query needs and take its filters, no
row-at-a-time Python UDF appears, and a caller's function runs Arrow-batched."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import sf_dir
from tidemart.plans import feedback, games, reviews, roster


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


@pytest.mark.parametrize("query", [
    games.genre_cost_per_minute_query, games.best_value_games_query, feedback.region_summary_query,
    feedback.market_sentiment_trend_query, reviews.app_review_summary_query, roster.sort_multi_query,
    roster.group_means_query,
])
def test_no_row_at_a_time_python(spark, query):
    text = plan_text(query(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in text


def test_feedback_summary_reads_only_needed_columns(spark):
    schemas = read_schemas(plan_text(feedback.region_summary_query(spark, sf_dir("sf0.001"))))
    assert schemas
    for s in schemas:
        assert "title" not in s and "url" not in s


def test_roster_filter_reaches_the_scan(spark):
    text = plan_text(roster.filter_compare_query(spark, sf_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(height,185\)", text)
    assert all("rebounds" not in s for s in read_schemas(text))


def test_user_function_runs_arrow_batched(spark):
    text = plan_text(roster.apply_user_function_query(spark, sf_dir("sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
