"""Exact statistics, running shares, pivots and patches that don't depend on how many values there are."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.operators import charts, clean, order, summarize


@pytest.mark.parametrize("few", [3, 10_000])
def test_quartiles_of_many_values_and_ties(spark, monkeypatch, few):
    monkeypatch.setattr(summarize, "FEW", few)
    monkeypatch.setattr(summarize, "CUT_ACCURACY", 50 if few == 3 else 10_000)
    rng = np.random.default_rng(1)
    columns = {
        "spread": rng.standard_normal(4001) * 1e6, "tied": rng.integers(0, 3, 4001).astype(float),
        "skewed": np.exp(rng.standard_normal(4001) * 20), "same": np.full(4001, 7.0),
    }
    rows = [tuple(float(v) for v in r) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).withColumn("none", F.lit(None).cast("long"))
    df = df.withColumn("two", F.when(F.col("spread").isin(rows[0][0], rows[1][0]), F.col("spread")))
    found = {r.column_name: r for r in summarize.describe_numeric(df, df.columns).collect()}
    for name, values in (columns | {"two": np.array([rows[0][0], rows[1][0]])}).items():
        got = found[name]
        assert [got.q25, got.q50, got.q75] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
        assert (got["count"], got.min, got.max) == (len(values), values.min(), values.max())
    assert tuple(found["none"])[1:] == (0, *[None] * 7)


def test_running_shares_over_many_ranges(spark, monkeypatch):
    parts = {f"k{n:04}": n % 13 for n in range(900)} | {None: 5}
    counts = spark.createDataFrame(list(parts.items()), "k string, n long").repartition(4)
    whole = order.in_order
    monkeypatch.setattr(charts, "in_order", lambda df, keys: whole(df, keys, 25))
    shares = charts.share_of_total(counts, "k", "n")
    running, total = 0, sum(parts.values())
    for place, row in enumerate(sorted(shares.collect(), key=lambda r: r.slice)):
        running += row.n
        assert (row.slice, row.k) == (place, None if place == 0 else f"k{place - 1:04}")
        assert (row.percent, row.cumulative) == (pytest.approx(100 * row.n / total), pytest.approx(100 * running / total))


def test_a_pivot_with_any_number_of_labels(spark):
    rows = [(k % 3, f"a{k % 2000}", None if k == 5 else "b", float(k)) for k in range(6000)] + [(1, "a1", "b", 9.0), (1, "x", "b", None)]
    found = {r.i: r.cells for r in summarize.pivot_map(spark.createDataFrame(rows, "i long, p string, q string, v double"), "i", ["p", "q"], "v").collect()}
    assert len(found) == 3 and len(found[1]) == 2000 and "x-b" not in found[1]
    assert found[1]["a1-b"] == 5.0


def test_the_last_edit_of_each_cell_wins(spark):
    table = spark.createDataFrame([(1, "a", 1, "x"), (2, "a", 2, "y"), (3, "b", 3, "z")], "row long, label string, points long, school string")
    log = [("a", 5, 50, None), ("a", 9, None, "new"), ("a", 7, 70, "old"), ("c", 1, 1, "c"), (None, 2, 2, "n")]
    for rows in (log, log[::-1]):
        patch = spark.createDataFrame(rows, "label string, at long, points long, school string").repartition(3)
        found = sorted(map(tuple, clean.update_cells(table, "label", patch, order="at").collect()))
        assert found == [(1, "a", 70, "new"), (2, "a", 70, "new"), (3, "b", 3, "z")]
