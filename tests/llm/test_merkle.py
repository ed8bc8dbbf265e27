"""The manifest equals one built by plain recursion over all rows, on rows made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tidemart.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def slow_tree(nodes):
    """The root of ``nodes`` and, for each, its siblings by level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            low = k // 16 * 16
            path.append((nodes[low:k], nodes[k + 1 : low + 16]))
        nodes, at = [h(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], paths


def slow_manifest(rows):
    trees = {}
    for doc, source, lang, n, text in rows:
        shown = text
        if doc is not None and zlib.crc32(str(doc).encode()) % 5 == 0 and text is not None:
            shown = "".join(c.lower() if c.isascii() else c for c in text)
        leaf = leaf_of((doc, source, lang, n, text))
        trees.setdefault(source, []).append((doc is not None, doc or 0, leaf, leaf_of((doc, source, lang, n, shown))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    found = {name: slow_tree([leaf for *_, leaf, _ in sorted(trees[name])]) for name in names}
    root, above = slow_tree([found[name][0] for name in names])
    out = []
    for name, upper in zip(names, above):
        for (known, doc, leaf, shown), path in zip(sorted(trees[name]), found[name][1]):
            node = shown
            for before, after in path + upper:
                node = h(*before, node, *after)
            proof = h(*[d for before, after in path + upper for d in before + after])
            out.append((doc if known else None, leaf, found[name][0], root, proof, node, node == root))
    return sorted(out, key=str)


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree int, position string"


def documents(sizes):
    rows = [(k * 3 + 7 * s, name, None if k % 7 == 0 else "en", k, [f"Text {k} ÄÖ", "", None, "Ab" * 50][k % 4])
            for s, (name, size) in enumerate(sizes.items()) for k in range(size)]
    return rows + rows[:2] + [(None, "b", None, None, None), (None, "b", None, None, "X")]


@pytest.mark.parametrize("sizes", [
    {"b": 300, None: 16, "": 17, "ä": 1, "Z": 40, "zz": 257},
    {f"s{k}": 1 + k % 3 for k in range(20)} | {"b": 1},
])
@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_recursion(spark, tmp_path, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle.manifest, "__defaults__", (levels,))
    rows = documents(sizes)
    spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = merkle.manifest_query(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == slow_manifest(rows)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_none(spark, tmp_path):
    one = spark.createDataFrame([(1, "s", None, 2, "é")], COLUMNS.rsplit(", ", 2)[0])
    one.write.parquet(str(tmp_path / "one" / "documents.parquet"))
    one.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    leaf = leaf_of((1, "s", None, 2, "é"))
    assert [tuple(r) for r in merkle.manifest_query(spark, str(tmp_path / "one")).collect()] == [(1, leaf, leaf, leaf, h(), leaf, True)]
    assert merkle.manifest_query(spark, str(tmp_path / "none")).count() == 0
