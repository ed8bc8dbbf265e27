"""The similarity join equals a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tidemart.llm import similarity_join
from tidemart.session import short_arrow_batches


def slow_groups(rows):
    """Shingle count and smallest reachable id of every document, by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        width = min(4, len(words))
        sets[doc] = {" ".join(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {doc: doc for doc in sets}
    docs = sorted(sets)
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in docs}


def edited(rng, words, edits):
    words = list(words)
    for k in rng.integers(0, len(words), edits):
        words[k] = f"new{rng.integers(1 << 40)}"
    return " ".join(words)


@pytest.mark.parametrize("frequent", [32, 3, -1])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(similarity_join, "FREQUENT", frequent)
    rng = np.random.default_rng(5)
    texts = []
    for size in (5, 8, 9, 10, 11, 30, 60, 130, 400):
        base = [f"w{k}" for k in rng.integers(0, 500, size)]
        texts += [edited(rng, base, rng.integers(0, 2 + size // 40)) for _ in range(22)]
        texts += [" ".join(base[: size - cut]) for cut in range(5)] + [" ".join(base).upper()] * 2
    texts += [None, "", " \t\n", "one", "one", "two words", "Two\x0bwords", "É a b c", "é a b c", "a b c d a b c d a b c d", "x\x00y z"]
    rows = [(int(k), text) for k, text in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_texts(docs).collect()}
    expected = slow_groups(rows)
    assert found == expected
    assert len({g for _, g in expected.values()}) < len(rows) - 50


def test_similar_sets_always_share_an_entry():
    rng = np.random.default_rng(6)
    cells = rng.random(similarity_join.CELLS) < 0.7
    for size in [6, 7, 13, 14, 63, 64, 70, 127, 500]:
        for _ in range(60):
            pool = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
            lost = rng.integers(0, size * 15 // 100 + 1)
            kept, own = pool[: size - lost], pool[size : size + rng.integers(0, 1 + max(0, (size - lost) * 100 // 85 - size))]
            one, other = np.unique(pool[:size]), np.unique(np.concatenate([kept, own]))
            if 100 * len(kept) >= 85 * (len(one) + len(other) - len(kept)):
                a, b = (similarity_join.index_entries(s, cells)[0] for s in (one, other))
                assert np.intersect1d(a, b).size


def test_rows_without_an_id_repeated_rows_and_none(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text + " end"), (3, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in similarity_join.similar_texts(rows).collect()), key=str)
    assert found == [(0, 37, None), (3, 0, 3), (7, 37, 7), (7, 37, 7), (9, 38, 7)]
    assert similarity_join.similar_texts(rows.limit(0)).count() == 0


def test_a_shared_shingle_stays_frequent_in_a_large_corpus(spark, monkeypatch):
    """10 million shingles made up for the test, one of them in all 100 texts."""
    monkeypatch.setattr(similarity_join, "CELLS", 1 << 16)
    own = "transform(sequence(1, 100000), k -> xxhash64(id, k))"
    sets = spark.range(100).selectExpr("100001L AS n_shingles", f"concat(array(5L), {own}) AS shingles")
    frequent = np.unpackbits(similarity_join.frequent_cells(sets))
    assert frequent[5]
    assert frequent.mean() < 0.001


def test_index_entries_are_shuffled_packed_and_come_back_if_sets_share_them(spark):
    """400 texts made up for the test, 100 of them with a near copy and 50 with an equal one."""
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 1 << 40, 90)) for _ in range(400)]
    texts += [f"{text} end" for text in texts[:100]] + texts[:50]
    sets = similarity_join.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2))
    frequent = np.zeros(similarity_join.CELLS // 8, np.uint8)

    packed = similarity_join.packed_entries(sets, frequent, 3).collect()
    found = np.concatenate([np.frombuffer(row.found, similarity_join.ENTRY) for row in packed])
    assert len(packed) <= 6
    assert len(found) > 7000

    nodes = {}
    for entry, node, _, _ in found.tolist():
        nodes.setdefault(entry, set()).add(node)
    expected = sorted((entry, node, min(held)) for entry, held in nodes.items() if len(held) > 1 for node in held)
    assert sorted((row.entry % 2**64, row.node, row.hub) for row in similarity_join.shared_entries(sets, frequent).collect()) == expected
    assert len({node for _, node, _ in expected}) == 200


def test_python_gets_few_rows_at_once(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    rows = spark.range(0, 250, 1, 1)
    with short_arrow_batches(spark, 100):
        sizes = rows.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["n"]) for b in batches), "n long").collect()
        with short_arrow_batches(spark, 1000):
            assert spark.conf.get(key) == "100"
    assert [row.n for row in sizes] == [100, 100, 50]
    assert spark.conf.get(key) == before
