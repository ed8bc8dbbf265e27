"""Every query that has a reference SQL statement returns the same rows as DuckDB
running that statement over the same input tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir

MODULES = ["feedback", "games", "roster", "reviews", "sheets"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"tidemart.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name, fn in vars(mod).items():
            if name.endswith("_query") and callable(fn):
                sql = getattr(mod, name[: -len("_query")].upper() + "_SQL", None)
                if isinstance(sql, str):
                    out.append(pytest.param(fn, sql, id=f"{m}.{name[:-6]}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_reference_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    expected = rows_of_duck(duck(d), sql)
    actual = rows_of_spark(query(spark, d))
    assert_same_rows(actual, expected)
