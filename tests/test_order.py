"""Row order: the ordinal is dense and follows the order, within groups too, and does not
depend on ranges or partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemart.operators.order import Descending, dedupe_keep_first, head_rows, tail_rows, top_k, with_ordinal


def _rows(spark, n=500):
    # Keys with gaps, repeated group values and NULL groups.
    data = [(i * 7 + (i % 3), f"g{i % 4}" if i % 11 else None, i % 5) for i in range(n)]
    return spark.createDataFrame(data, "k long, g string, v long")


def test_ordinal_is_dense_for_any_ranges_and_partitions(spark):
    df = _rows(spark)
    expected = {r["k"]: i + 3 for i, r in enumerate(sorted(df.collect(), key=lambda r: r["k"]))}
    for ranges, rows in [(1, df.coalesce(1)), (3, df.repartition(7)), (40, df), (None, df)]:
        got = with_ordinal(rows, ["k"], name="o", offset=3, ranges=ranges).collect()
        assert {r["k"]: r["o"] for r in got} == expected and len(got) == len(expected)


def test_grouped_ordinal_restarts_per_group(spark):
    # One group holds most rows and spans many ranges; others are small, one is NULL.
    data = [(i, "hot" if i % 3 else f"g{i % 37}" if i % 13 else None) for i in range(900)]
    df = spark.createDataFrame(data, "k long, g string").repartition(6)
    expected = {}
    for g in {g for _, g in data}:
        expected.update({(g, k): i for i, k in enumerate(sorted(k for k, h in data if h == g))})
    for ranges in (1, 4, 60):
        out = with_ordinal(df, ["k"], name="o", group_by=["g"], ranges=ranges).collect()
        assert {(r["g"], r["k"]): r["o"] for r in out} == expected and len(out) == len(expected)


def test_ordinal_with_missing_values_and_mixed_directions(spark):
    data = [(i, None if i % 5 == 0 else f"t{i % 7}", None if i % 4 == 0 else i % 3 / 2) for i in range(300)]
    df = spark.createDataFrame(data, "k long, t string, x double")
    down = sorted(data, key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
    down.sort(key=lambda r: r[1] or "", reverse=True)  # stable: missing text, the smallest here, ends last
    got = with_ordinal(df, [Descending("t"), "x", "k"], name="o", ranges=9).orderBy("o").collect()
    assert [(r["k"], r["o"]) for r in got] == [(r[0], i) for i, r in enumerate(down)]


def test_ordinal_of_no_rows_and_without_copies(spark):
    assert with_ordinal(spark.range(0), ["id"]).collect() == []
    plan = with_ordinal(spark.range(1000), ["id"])._jdf.queryExecution().toString()
    assert "InMemoryTableScan" not in plan and "ExistingRDD" not in plan


def test_the_plan_does_not_grow_with_the_ranges(spark):
    words = spark.range(3000).select(F.concat(F.lit("word"), F.col("id").cast("string")).alias("w"))
    numbered = [with_ordinal(words, ["w"], ranges=ranges) for ranges in (2, 300)]
    plans = [df._jdf.queryExecution().toString() for df in numbered]
    assert len(plans[0]) == pytest.approx(len(plans[1]), abs=100) and "word1" not in plans[1]
    assert numbered[1].agg(F.countDistinct("ordinal"), F.max("ordinal")).first() == (3000, 2999)


def test_head_tail_and_top_k(spark):
    df = _rows(spark, 50)
    ks = sorted(r["k"] for r in df.collect())
    assert [r["k"] for r in head_rows(df, ["k"], 3).orderBy("position").collect()] == ks[:3]
    assert [r["k"] for r in tail_rows(df, ["k"], 3).orderBy("position").collect()] == ks[-3:]
    top = top_k(df, [F.col("v").desc(), F.col("k").asc()], 4).orderBy("rank").collect()
    brute = sorted(df.collect(), key=lambda r: (-r["v"], r["k"]))[:4]
    assert [r["k"] for r in top] == [r["k"] for r in brute]
    assert [r["rank"] for r in top] == [1, 2, 3, 4]


def test_dedupe_keep_first_keeps_earliest(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 2), (2, None, 9), (2, "c", 9), (3, "d", None)],
                               "key long, val string, ord long")
    out = {r["key"]: r["val"] for r in dedupe_keep_first(df, ["key"], ["ord", "val"]).collect()}
    assert out == {1: "b", 2: "c", 3: "d"}
