"""Column expressions: capitalisation, Unicode stripping, tokens, periods, rates and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemart.functions import numbers, periods, text
from tidemart.operators.charts import share_labels


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_capitalize_only_first_character(spark):
    assert _one(spark, text.capitalize, "pg") == "Pg"
    assert _one(spark, text.capitalize, "SF") == "Sf"
    assert _one(spark, text.capitalize, "ab CD") == "Ab cd"
    assert _one(spark, text.capitalize, None) is None
    assert _one(spark, text.capitalize, "포지션") == "포지션"


def test_strip_removes_unicode_space_and_separators(spark):
    assert _one(spark, text.strip, "　 Action \x1c") == "Action"
    assert _one(spark, text.strip, "​X") == "​X"


def test_split_tokens_keeps_empty_and_repeats(spark):
    assert _one(spark, lambda c: text.split_tokens(c), "A; B ;A;") == ["A", "B", "A", ""]
    assert _one(spark, lambda c: text.split_tokens(c), None) is None


def test_period_month_and_day(spark):
    def md(v):
        return _one(spark, periods.period_month_day, v)

    assert tuple(md("9월18일~10월2일")) == (9, 18)
    assert tuple(md("3월 17일~3월30일")) == (3, 30)
    assert tuple(md("3월 17일~")) == (0, 0)
    assert tuple(md("신년 이벤트 기간")) == (0, 0)
    assert _one(spark, periods.period_month, "3월 17일~") == 3
    assert _one(spark, periods.period_month, "연말") == 0


def test_rates_and_labels(spark):
    df = spark.createDataFrame([(5, 3), (0, 0), (None, 1)], "p long, n long")
    got = [r[0] for r in df.select(numbers.safe_rate("p", "n")).collect()]
    assert got == [5 / 8, 0.0, None]
    assert _one(spark, lambda c: numbers.percent_label(c, 1), 12.25, "double") == "12.2%"
    assert _one(spark, lambda c: numbers.fixed_decimals(c, 0), 2.5, "double") == "2"
    shares = spark.createDataFrame([(62.5,), (37.5,), (2.0,), (10.0,)], "percent double")
    assert [r["label"] for r in share_labels(shares).collect()] == [" 62%", " 38%", "", " 10%"]
