"""Versions of table sets: whole replacements, repeatable appends and stopped writers."""

from __future__ import annotations

import pytest

from tidemart.plans import games
from tidemart.sources import catalog, versions

SCHEMA = "label string, n long"


def one_row(spark, n):
    return {"t": spark.createDataFrame([("x", n)], SCHEMA)}


def test_readers_see_whole_versions(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.read_tables(spark, root, {"t": SCHEMA})
    assert [versions.replace_tables(one_row(spark, n), root) for n in (1, 2)] == [1, 2]
    versions.write_folder(one_row(spark, 3), root)  # a writer that stopped before its commit
    assert versions.read_tables(spark, root, {"t": SCHEMA})["t"].collect() == [("x", 2)]
    assert versions.read_tables(spark, root, {"t": SCHEMA}, number=1)["t"].collect() == [("x", 1)]
    assert versions.unused_folders(spark, root, 3600) == []
    unused, last = versions.unused_folders(spark, root, 0), versions.commits(spark, root)[-1]
    assert len(unused) == 2 and f"{root}/{last.folder}" not in unused


def test_a_number_is_given_once(spark, tmp_path):
    root = str(tmp_path)
    assert versions.commit(spark, root, 1, "a") and not versions.commit(spark, root, 1, "b")
    assert [(c.number, c.folder) for c in versions.commits(spark, root)] == [(1, "a")]


def test_a_stopped_load_leaves_the_earlier_mart(spark, tmp_path, monkeypatch):
    extract = spark.createDataFrame([(1, "One", 10.0, "2020", "A;B")], "appid long, name string, price double, release_date string, genres string")
    usage = spark.createDataFrame(
        [(1, "one", 9.0, 60, 30, "0 .. 9", 3, 1)],
        "appid long, name string, price double, average_forever long, median_forever long, owners string, positive long, negative long",
    )
    counts = {r.table_name: r.rows for r in games.load_game_mart(extract, usage, str(tmp_path)).collect()}
    assert counts == {"dim_game": 1, "dim_genre": 2, "bridge_game_genre": 2, "fact_playtime": 1, "fact_review": 1, "rejected_appids": 0}

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "commit", stopped)
        games.load_game_mart(extract.limit(0), usage, str(tmp_path))
    assert games.read_game_mart(spark, str(tmp_path))["dim_genre"].count() == 2
    games.mart_reset(spark, str(tmp_path))
    assert {df.count() for df in games.read_game_mart(spark, str(tmp_path)).values()} == {0}


def test_appends_can_be_repeated_and_meet_other_writers(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    catalog.declare_table(spark, path, schema)

    def append(rows, batch_id):
        return catalog.append_by_name(spark.createDataFrame(rows, SCHEMA), path, schema, "label", "n", batch_id)

    def table():
        return (sorted(map(tuple, catalog.declared_rows(spark, path, schema).collect()), key=str),
                sorted(map(tuple, catalog.refused_rows(spark, path, schema).collect())))

    first = [("a", 1), ("a", 2), (None, 3)]
    assert append(first, "one") == append(first, "one") == (2, 1)
    expected = table()
    assert expected[1] == [("a", 2, "key repeated in batch")]

    real, calls = catalog.commit, []

    def overtaken(*args):
        calls.append(args)
        if len(calls) == 1:  # another writer commits the same key in the meantime
            append([("b", 7)], "other")
        return real(*args)

    monkeypatch.setattr(catalog, "commit", overtaken)
    assert append([("b", 8), ("c", 9)], "two") == (1, 1)
    assert {r[:2] for r in table()[0]} == {*expected[0], ("b", 7), ("c", 9)} and ("b", 8, "key already in table") in table()[1]
    monkeypatch.undo()
    assert catalog.declare_table(spark, path, schema).count() == 0 and append(first, "one") == (2, 1)
