"""Vector codes equal those of a plain search over all entries, on rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from tidemart.llm import vector_codes


def slow_codes(rows, parts, entries, rounds):
    """Every part against every entry, in Python's own whole numbers."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    first = {}
    for k, v in sorted((r for r in kept if r[0] is not None), reverse=True):
        first[k] = v
    books = [[first[k][p * width : (p + 1) * width] for k in sorted(first)[:entries]] for p in range(parts)]

    def nearest(vector, p):
        part = vector[p * width : (p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            for p in range(parts):
                members.setdefault((p, nearest(v, p)[1]), []).append(v[p * width : (p + 1) * width])
        for (p, e), found in members.items():
            books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    codes = [(k, [nearest(v, p) for p in range(parts)]) for k, v in kept]
    return books, sorted((k or -1, "".join(f"{e:02x}" for _, e in c), sum(d for d, _ in c)) for k, c in codes)


def test_codes_equal_a_search_over_all_entries(spark):
    rng = np.random.default_rng(11)
    rows = [(k, (rng.integers(-6, 6, 12) / 256 * 3).tolist()) for k in range(400)]
    rows += [(k, rows[7][1]) for k in range(400, 700)] + [rows[3], rows[3], (3, rows[9][1]), (None, rows[5][1])]
    rows += [(900, None), (901, []), (902, [None] * 12), (-5, [float("nan")] * 12), (-6, [float("inf")] + [0.0] * 11)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string").repartition(5)
    books = vector_codes.learn_codebooks(vectors, parts=3, entries=20)
    found = vector_codes.encode(vectors, books).collect()
    expected_books, expected = slow_codes(rows, 3, 20, 2)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id or -1, r.code, r.error) for r in found) == expected


def test_blocks_of_siblings_don_t_change_the_result(monkeypatch):
    rng = np.random.default_rng(12)
    parts, which, count = vector_codes.distinct_parts(rng.integers(-9, 9, (5000, 4)))
    entries = rng.integers(-9, 9, (30, 4))
    whole = vector_codes.nearest_entries(parts, entries)
    monkeypatch.setattr(vector_codes, "SIBLINGS", 7)
    pieces = vector_codes.nearest_entries(parts, entries)
    distances = np.square(parts[:, None] - entries).sum(2)
    for best, distance in (whole, pieces):
        assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()
    assert count.sum() == 5000 and len(which) == 5000


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(4, [0.5, -0.001])], "vec_id long, embedding array<float>")
    books = vector_codes.learn_codebooks(one, parts=2)
    assert [tuple(r) for r in vector_codes.encode(one, books).collect()] == [(4, "0000", 0)] and books.tolist() == [[[128]], [[-1]]]
    assert vector_codes.encode(one.limit(0), vector_codes.learn_codebooks(one.limit(0))).count() == 0


def test_query_adds_up_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(13)
    rows = [(k, rng.standard_normal(32).tolist(), None if k % 5 == 0 else k % 3) for k in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes_query(spark, str(tmp_path)).collect()
    labels = {k: label for k, _, label in rows}
    for r in found:
        assert r.label_error == sum(o.error for o in found if labels[o.vec_id] == labels[r.vec_id])
    assert len(found) == 300 and len({r.codebooks_sha256 for r in found}) == 1 and max(len(r.code) for r in found) == 32
