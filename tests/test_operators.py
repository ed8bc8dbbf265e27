"""Small operators checked on rows built here, odd rows included: labels, lookups,
recoding, upserts, schema conformance, pivots, period order and SQL over views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemart.functions.periods import period_sort_keys
from tidemart.operators.clean import recode_values, upsert_rows
from tidemart.operators.order import min_max_scale, ordered_category, reset_label
from tidemart.operators.select import drop_rows_by_label, group_rows, select_by_keyword, set_label
from tidemart.operators.star import conform_to_schema, dimension_lookup
from tidemart.operators.summarize import pivot_mean, pivot_unique, table_shape
from tidemart.sources.tables import literal_table, sql_scan


def _people(spark):
    rows = [(0, "a", "kim", 180), (1, "b", None, None), (2, None, "lee", 170), (3, "b", "kim", 180)]
    return spark.createDataFrame(rows, "pos long, label string, name string, height long")


def test_literal_table_with_labels_and_column_order(spark):
    df = literal_table(spark, [(1, "x"), (2, "y")], "n long, s string", index=["r1", "r2"], columns=["s", "n"])
    assert df.columns == ["label", "s", "n"]
    assert [tuple(r) for r in df.collect()] == [("r1", "x", 1), ("r2", "y", 2)]


def test_sql_scan_reads_registered_views(spark):
    got = sql_scan(spark, "SELECT name, count(*) AS n FROM people_v GROUP BY name", {"people_v": _people(spark)})
    assert sorted((r["name"] or "", r["n"]) for r in got.collect()) == [("", 1), ("kim", 2), ("lee", 1)]


def test_set_and_reset_label(spark):
    df = set_label(_people(spark), "name", "who")
    assert df.columns == ["who", "pos", "label", "height"]
    renumbered = reset_label(df.where(F.col("pos") > 0), ["pos"], label="who", drop=True)
    assert [(r["pos"], r["index"]) for r in renumbered.orderBy("pos").collect()] == [(1, 0), (2, 1), (3, 2)]
    assert "who" not in renumbered.columns


def test_ordered_category_follows_first_appearance(spark):
    out = ordered_category(_people(spark), "label", ["pos"], "label_rank")
    assert [(r["pos"], r["label_rank"]) for r in out.orderBy("pos").collect()] == [(0, 0), (1, 1), (2, 2), (3, 1)]


def test_group_rows_and_drop_rows_by_label(spark):
    df = _people(spark)
    assert sorted(r["pos"] for r in group_rows(df, "label", "b").collect()) == [1, 3]
    kept = drop_rows_by_label(df, "label", ["b", None])
    assert sorted(r["pos"] for r in kept.collect()) == [0]


def test_select_by_keyword_first_match_and_missing_role(spark):
    df = spark.createDataFrame([(1, "x", "y")], "`작성 기간` long, `지역 구분` string, `지역2` string")
    got = select_by_keyword(df, {"period": ["기간"], "region": ["지역"]})
    assert got.columns == ["period", "region"] and got.first()["region"] == "x"
    with pytest.raises(KeyError):
        select_by_keyword(df, {"source": ["출처"]})


def test_dimension_lookup_unmatched_and_null_give_null(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    out = dimension_lookup(_people(spark), "label", dim, "name", "id", out="label_id")
    assert sorted((r["pos"], r["label_id"]) for r in out.collect()) == [(0, 1), (1, 2), (2, None), (3, 2)]


def test_table_shape(spark):
    assert tuple(table_shape(_people(spark)).first()) == (4, 4)


def test_recode_values_maps_known_values_only(spark):
    df = spark.createDataFrame([("긍정",), ("부정",), ("neutral",), (None,)], "s string")
    got = df.select(recode_values("s", {"긍정": 0, "부정": 1}).alias("code")).collect()
    assert [r["code"] for r in got] == [0, 1, None, None]


def test_upsert_overwrites_then_appends_and_repeats_the_same(spark):
    df = _people(spark)
    batch = spark.createDataFrame([("b", 190, 2), ("z", 200, 1), ("y", 160, 0)],
                                  "label string, height long, batch_pos long")
    once = upsert_rows(df, batch, "label", "pos", "batch_pos")
    rows = sorted((r["pos"], r["label"], r["height"]) for r in once.collect())
    assert rows == [(0, "a", 180), (1, "b", 190), (2, None, 170), (3, "b", 190), (4, "y", 160), (5, "z", 200)]
    twice = upsert_rows(once, batch, "label", "pos", "batch_pos")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_conform_to_schema_defaults_only_absent_columns(spark):
    schema = StructType([StructField("appid", LongType()), StructField("name", StringType()),
                         StructField("price", DoubleType())])
    with_price = spark.createDataFrame([("7", "g", None)], "appid string, name string, price double")
    without = spark.createDataFrame([("8", "h")], "appid string, name string")
    assert tuple(conform_to_schema(with_price, schema, {"price": 0.0}).first()) == (7, "g", None)
    assert tuple(conform_to_schema(without, schema, {"price": 0.0}).first()) == (8, "h", 0.0)


def test_pivots_fill_gaps_average_duplicates_and_refuse_duplicate_cells(spark):
    long = spark.createDataFrame(
        [("p1", "국내", "긍정", 0.2), ("p1", "국내", "긍정", 0.4), ("p1", "해외", "부정", 0.5), ("p2", "해외", "부정", 1.0)],
        "period string, region string, sentiment string, share double",
    )
    wide = pivot_mean(long, "period", ["region", "sentiment"], "share")
    assert wide.columns == ["period", "국내-긍정", "해외-부정"]
    assert sorted(tuple(r) for r in wide.collect()) == [("p1", pytest.approx(0.3), 0.5), ("p2", 0.0, 1.0)]
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_unique(long, "period", "region", "share").collect()


def test_period_sort_keys_put_unparsed_labels_first(spark):
    # A space between month and day does not parse, so that label sorts with the unparsed ones.
    labels = ["3월2일~3월8일", "10월1일", "3월17일", "기타", "2월28일", "3월 5일"]
    df = spark.createDataFrame([(s,) for s in labels], "p string")
    assert [r["p"] for r in df.orderBy(*period_sort_keys("p")).collect()] == [
        "3월 5일", "기타", "2월28일", "3월2일~3월8일", "3월17일", "10월1일",
    ]


def test_min_max_scale_constant_gives_missing(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0), (3, 9.0)], "g long, x double")
    out = {(r["g"], r["x"]): r["s"] for r in min_max_scale(df, "x", "s", partition_by=["g"]).collect()}
    assert out == {(1, 5.0): None, (2, 5.0): None, (3, 7.0): 0.0, (3, 9.0): 1.0}
