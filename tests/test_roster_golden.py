"""Operators on the eight-row tryout roster of the lessons, with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemart.operators import charts, clean, select, summarize
from tidemart.operators.order import Descending, largest_values, with_ordinal
from tidemart.plans import roster as jobs

HEIGHT = [197, 184, 168, 187, 188, 202, 188, 190]
POINTS = [70, 45, 37, 101, 49, 72, 68, 12]
REBOUNDS = [11, 10, 5, 9, 0, 19, 26, 5]
ASSISTS = [10, 7, 7, 6, 17, 8, 14, 10]
STEALS = [2, 9, 4, 3, 12, 1, 2, 2]
BLOCKS = [1, 13, 4, 1, 4, 19, 15, 3]
GRADE = [3, 3, 2, 1, 1, 3, 2, 2]
POSITION = ["PF", "C", "PG", "SG", "SF", "PF", "C", "PG"]
SCHOOL = ["북산고"] * 5 + ["능남고"] * 3
# Applicant names made up for the test.
NAMES = ["나도윤", "오하람", "송보미", "문태리", "유찬솔", "하은결", "곽태온", "표시우"]


@pytest.fixture(scope="module")
def roster(spark):
    rows = [(i, f"{i + 1}번", NAMES[i], SCHOOL[i], HEIGHT[i], POSITION[i], POINTS[i], REBOUNDS[i], ASSISTS[i],
             STEALS[i], BLOCKS[i], GRADE[i]) for i in range(8)]
    return spark.createDataFrame(rows, "row_no long, label string, name string, school string, height long, "
                                       "position string, points long, rebounds long, assists long, steals long, "
                                       "blocks long, grade long")


def _rows(df):
    return sorted(r["row_no"] + 1 for r in df.collect())


def test_describe_height(roster):
    h = summarize.describe_numeric(roster, ["height"]).first()
    assert (h["count"], h["mean"], round(h["std"], 6), h["min"], h["max"]) == (8, 188.0, 9.985704, 168.0, 202.0)
    assert (h["q25"], h["q50"], h["q75"]) == (186.25, 188.0, 191.75)


def test_sum_distinct_and_tallest(roster):
    s = {r["column_name"]: r for r in summarize.column_stats(roster, ["height", "school"]).collect()}
    assert s["height"]["sum"] == 1504 and s["school"]["distinct"] == 2
    assert [r["row_no"] + 1 for r in largest_values(roster, "height", "row_no", 3).orderBy("position").collect()] == [
        6, 1, 8]


def test_filters_and_complement(roster):
    assert _rows(select.filter_compare(roster, "height", ">=", 185)) == [1, 4, 5, 6, 7, 8]
    assert _rows(select.filter_negated(roster, "height", ">=", 185)) == [2, 3]
    both = roster.where((F.col("height") >= 185) & (F.col("school") == "북산고"))
    assert _rows(both) == [1, 4, 5]
    either = roster.where((F.col("height") > 185) | (F.col("assists") >= 7))
    assert _rows(either) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert _rows(select.filter_in(roster, "position", ["pf", "c"], ignore_case=True)) == [1, 2, 6, 7]
    assert _rows(roster.where(F.col("position").rlike("P"))) == [1, 3, 6, 8]


def test_multi_key_sort(roster):
    keys = ["rebounds", Descending("points"), "row_no"]
    ranked = with_ordinal(roster, keys, name="p").orderBy("p").collect()
    assert [r["row_no"] + 1 for r in ranked] == [5, 3, 8, 4, 2, 1, 6, 7]


def test_totals_grading_and_drop(roster):
    graded = {r["row_no"] + 1: (r["total"], r["result"]) for r in jobs.pass_fail_grading(roster).collect()}
    assert [graded[i][0] for i in range(1, 9)] == [94, 84, 57, 120, 82, 119, 125, 32]
    assert sorted(i for i, (_, res) in graded.items() if res == "Pass") == [4, 6, 7]
    assert _rows(jobs.drop_low_scorers(roster)) == [1, 4, 6, 7]


def test_group_means_sizes_and_shares(roster):
    m = {r["school"]: r["height"] for r in summarize.group_means(roster, ["school"], ["height"]).collect()}
    assert m["북산고"] == pytest.approx(184.8) and m["능남고"] == pytest.approx(193.333333)
    sizes = {r["school"]: r["size"] for r in summarize.group_size(roster, "school").collect()}
    assert sizes == {"북산고": 5, "능남고": 3}
    by_grade = jobs.grade_report(roster).orderBy("position").collect()
    assert [(r["grade"], round(r["mean_height"], 6)) for r in by_grade] == [(2, 182.0), (1, 187.5), (3, 194.333333)]
    shares = {r["grade"]: r["share"] for r in summarize.group_value_shares(roster, "school", "grade").collect()
              if r["school"] == "북산고"}
    assert shares == {1: 0.4, 2: 0.2, 3: 0.4}


def test_stacks_and_pie(roster):
    stacked = charts.stacked_series(roster.where("row_no = 0"), "row_no", ["points", "rebounds", "blocks"]).collect()
    assert [r["bottom"] for r in sorted(stacked, key=lambda r: r["series_no"])] == [0, 70, 81]
    labels = {r["school"]: (r["percent"], r["label"]) for r in
              charts.share_labels(jobs.school_shares(roster)).collect()}
    assert labels == {"북산고": (62.5, " 62%"), "능남고": (37.5, " 38%")}


def test_missing_value_handling(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "a", None), (3, None, None)], "k long, s string, v long")
    assert [r["s"] for r in clean.fill_all(df, "미정").orderBy("k").collect()] == ["미정", "a", "미정"]
    assert clean.drop_missing_rows(df, "any", ["k"]).count() == 0
    assert clean.drop_missing_rows(df, "all", ["k"]).count() == 2
    assert clean.drop_columns_all_missing(df.where("k = 3")).columns == ["k"]
    assert clean.drop_columns_any_missing(df).columns == ["k"]
