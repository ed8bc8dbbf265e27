"""Differential tests: operators against pandas on generated rows with missing values
and repeated keys. Few examples each, since every one runs Spark jobs."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemart.operators.clean import drop_missing_rows
from tidemart.operators.order import dedupe_keep_first, with_ordinal
from tidemart.operators.summarize import describe_numeric, distinct_first_seen, group_means

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["북산", "능남", "해남", None])
values = st.one_of(st.none(), st.integers(min_value=-50, max_value=250))
rows = st.lists(st.tuples(keys, values, values), min_size=1, max_size=40)


def _frames(spark, data):
    table = [(i, k, a, b) for i, (k, a, b) in enumerate(data)]
    sdf = spark.createDataFrame(table, "pos long, school string, height long, points long")
    pdf = pd.DataFrame(table, columns=["pos", "school", "height", "points"]).astype(
        {"height": "Float64", "points": "Float64"}
    )
    return sdf, pdf


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or pd.isna(b)
    return b is not None and not pd.isna(b) and math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows)
def test_describe_matches_pandas(spark, data):
    sdf, pdf = _frames(spark, data)
    got = {r["column_name"]: r for r in describe_numeric(sdf, ["height", "points"]).collect()}
    for c in ("height", "points"):
        d = pdf[c].astype("float64").describe()
        r = got[c]
        assert r["count"] == int(d["count"])
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"),
                             ("q50", "50%"), ("q75", "75%"), ("max", "max")):
            assert _close(r[ours], d[theirs]), (c, ours, r[ours], d[theirs])


@SETTINGS
@given(rows)
def test_group_means_match_pandas(spark, data):
    sdf, pdf = _frames(spark, data)
    got = {r["school"]: r for r in group_means(sdf, ["school"], ["height", "points"]).collect()}
    expected = pdf.groupby("school")[["height", "points"]].mean()
    assert set(got) == set(expected.index)
    for school, row in expected.iterrows():
        assert _close(got[school]["height"], row["height"]) and _close(got[school]["points"], row["points"])


@SETTINGS
@given(rows)
def test_dedupe_and_first_seen_match_pandas(spark, data):
    sdf, pdf = _frames(spark, data)
    got = sorted(r["pos"] for r in dedupe_keep_first(sdf, ["school"], ["pos"]).collect())
    assert got == sorted(pdf.drop_duplicates(subset="school", keep="first")["pos"].tolist())
    seen = [r["school"] for r in distinct_first_seen(sdf, "school", "pos").orderBy("seen_pos").collect()]
    assert seen == [None if pd.isna(v) else v for v in pdf["school"].unique()]


@SETTINGS
@given(rows, st.sampled_from(["any", "all"]))
def test_drop_missing_rows_matches_pandas(spark, data, how):
    sdf, pdf = _frames(spark, data)
    got = sorted(r["pos"] for r in drop_missing_rows(sdf, how=how, exclude=["pos"]).collect())
    expected = pdf.dropna(how=how, subset=["school", "height", "points"])["pos"].tolist()
    assert got == sorted(expected)


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=4))
def test_ordinal_matches_pandas_rank(spark, data, ranges):
    sdf, pdf = _frames(spark, data)
    got = {r["pos"]: r["o"] for r in with_ordinal(sdf, ["height", "pos"], name="o", ranges=ranges).collect()}
    order = pdf.sort_values(["height", "pos"], na_position="first")["pos"].tolist()
    assert got == {p: i for i, p in enumerate(order)}
