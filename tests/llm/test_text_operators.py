"""Text operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash
from tokenizers import Tokenizer

from tidemart.llm import decontamination, language_id, packing, simhash, token_attribution
from tidemart.llm.byte_bpe import byte_bpe
from tidemart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string"
ODD_TEXTS = [
    None, "", "   ", "one", "two  spaces\n\n and\ttabs ", "É É été ÉTÉ", "it's 12,5% <|endoftext|> 漢字 🙂🙂",
    "a" * 3000, "word " * 4000, "\u3000 wide\u00a0 gap", " lead", "trail ", "x\n y\n  z",
    "<|endoftext|>", "a\n <|endoftext|> b<|endoftext|><|endoftext|>\n c",
]


def docs_of(spark, texts, lang=None):
    return spark.createDataFrame([(k, text, lang) for k, text in enumerate(texts)], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def slow_fingerprint(text, size):
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs_comparison(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(list("abcdefghij"), 60)) for _ in range(12)]
    texts = ODD_TEXTS + base + base[:4] + [t + " a" for t in base] + [t.upper() for t in base[:3]]
    codes = [slow_fingerprint(text, 3) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (codes[a] ^ codes[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    rows = simhash.near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (k, f"{codes[k]:016x}", group[k]) for k in range(len(texts))
    }


def test_near_duplicates_of_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, simhash.near_duplicates(rows).select("doc_id", "component_id").collect()), key=str) == [
        (5, 5), (5, 5), (None, None)
    ]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_tree_search_finds_every_pair(radius):
    rng = np.random.default_rng(radius)
    codes = np.unique(rng.integers(0, 1 << 9, 200, dtype=np.uint64))
    roots = np.where(np.arange(len(codes)) < 60, 0, 60)
    found = {(a, b) for x, y in simhash.search(codes, roots, radius) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {
        (a, b) for a in range(len(codes)) for b in range(len(codes))
        if a != b and roots[a] == roots[b] and (int(codes[a]) ^ int(codes[b])).bit_count() <= radius
    }


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 100) for k in range(101, 161)} | {(k, 7) for k in range(8, 40)}


def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_equal_the_vocabulary_owners(spark):
    texts = [text or "" for text in ODD_TEXTS]
    expected = [e.ids for e in reference_tokenizer().encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in byte_bpe().encode(texts)] == expected
    assert [ids.tolist() for ids in byte_bpe().encode(texts[::-1])] == expected[::-1]


def test_packing_round_trip(spark):
    texts = ODD_TEXTS + [f"text {k} " * k for k in range(80)]
    tokenizer = reference_tokenizer()
    docs = docs_of(spark, texts)
    pieces = defaultdict(dict)
    for row in packing.token_pieces(docs, max_tokens=64).collect():
        pieces[row.doc_id][row.piece] = row
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = [pieces[k][n] for n in range(len(pieces[k]))]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert all(p.length == 64 for p in own[1:]) and (len(own) == 1 or len(ids) > 64)
    sequences = defaultdict(list)
    rows = packing.pack_documents(docs).collect()
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in rows) // 1024 + 2
    first = next(r for r in rows if r.doc_id == 0)
    assert (first.length, zlib.crc32(first.ids)) == (1, zlib.crc32(np.array([2], "<u4").tobytes()))
    for k, text in enumerate(texts):
        own = sorted((r.piece, r.ids) for r in rows if r.doc_id == k)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_packing_keeps_the_ids_of_repeated_and_null_documents(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "two words"), (1, "one"), (None, "three"), (None, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    expected = [np.append(ids, 2).astype("<u4").tobytes() for ids in byte_bpe().encode(["one", "two words", "one", "three", ""])]
    assert sorted(bytes(r.ids) for r in rows) == sorted(expected)


def test_packed_pieces_without_ids_and_under_every_limit(spark):
    docs = docs_of(spark, [f"text {k} " * (k % 9) for k in range(200)] + [None]).withColumn("piece", F.lit("clash"))
    ids = {(r.document, r.piece): r for r in packing.pack_documents(docs, id_bytes=2).collect()}
    rows = packing.pack_documents(docs, id_bytes=0, max_documents=5, max_attention=1500).collect()
    assert len(rows) == len(ids) == 201 and "ids" not in rows[0].asDict()
    sequences = defaultdict(list)
    for r in rows:
        wide = np.frombuffer(ids[r.document, r.piece].ids, "<u2").astype("<u4")
        assert r.ids_crc32 == zlib.crc32(wide.tobytes()) and len(wide) == r.length
        sequences[r.sequence_id].append(r.length)
    assert max(map(len, sequences.values())) == 5 and max(sum(n * n for n in own) for own in sequences.values()) <= 1500
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(score):
    lengths = np.random.default_rng(3).integers(1, 60, 300)
    capacity = (100, 4, 3000)
    lengths = lengths[lengths**2 <= capacity[2]]
    bins, offsets = packing.best_fit(lengths, capacity, (1, 1, 1), score)
    for k in np.unique(bins):
        own = lengths[bins == k]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 3000
        assert sorted(offsets[bins == k])[0] == 0
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_tokens_add_up_to_the_whole_text(spark, rule):
    rows = token_attribution.section_tokens(docs_of(spark, ODD_TEXTS + ["a\n\n\nb\n\n"]), rule=rule).collect()
    for k, text in enumerate(ODD_TEXTS):
        own = sorted((r.section, r.start, r.length, r.n_tokens) for r in rows if r.doc_id == k)
        assert sum(r[3] for r in own) == pytest.approx(len(byte_bpe().encode([text or ""])[0]))
        assert "".join((text or "")[start : start + length] for _, start, length, _ in own) == (text or "")


def test_a_crossing_token_follows_the_rule():
    widths, sections = np.array([2, 4, 1]), np.array([3, 4])
    assert token_attribution.tokens_by_section(widths, sections, "start").tolist() == [2, 1]
    assert token_attribution.tokens_by_section(widths, sections, "largest").tolist() == [1, 2]
    assert token_attribution.tokens_by_section(widths, sections, "share").tolist() == [1.25, 1.75]


def slow_contamination(docs, items, size):
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = defaultdict(set)
    for item, text in items:
        words = find(lowered(text))
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = find(lowered(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def test_contamination_equals_window_comparison(spark):
    rng = np.random.default_rng(5)
    items = [(k, " ".join(rng.choice(list("abcdé"), n))) for k, n in enumerate([12, 3, 1, 0, 7, 7])]
    items += [(10, None), (11, items[0][1]), (2, "zzz"), (None, "a b c d")]
    items = [row for row in items if row[0] is not None]
    docs = [(k, ", ".join(rng.choice(list("aBcdéÉ"), 60))) for k in range(25)]
    docs += [(100, None), (101, ""), (102, "x " + items[0][1].upper() + " y"), (103, "--- ??"), (104, items[1][1])]
    found = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    rows = found.collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == slow_contamination(docs, items, 4)
    for r in rows:
        spelled = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(dict(docs)[r.doc_id]))
        assert all(" ".join(spelled[h.start : h.start + h.length]) == h.phrase for h in r.hits)


def test_contamination_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontamination.contamination(docs, items.limit(0)).first()[1:4] == (3, 0, 0)
    assert decontamination.contamination(docs.limit(0), items).count() == 0


def test_contamination_shuffles_no_texts(spark, capsys):
    docs = spark.createDataFrame([(k, f"one two three {k}") for k in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        decontamination.contamination(docs, items).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("doc_id#" in columns for columns in moved)
    assert not any(re.search(r"\b(text|words)#", columns) for columns in moved)


def test_texts_with_the_same_id_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "say Two three now"), (1, "none of it"), (None, "two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    rows = decontamination.contamination(docs, items).collect()
    assert sorted((r.n_words, r.n_hit, r.contaminated) for r in rows) == [(2, 0, False), (3, 0, False), (4, 2, True)]


def test_lookups_beyond_the_words_kept_in_the_index_are_refused(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    index = decontamination.postings(docs, decontamination.vocabulary(items), reach=3)
    with pytest.raises(ValueError, match="keeps 3 words"):
        decontamination.proximity_matches(index, items, span=4)
    with pytest.raises(ValueError, match="keeps 3 words"):
        decontamination.contamination(docs, items, 5, index)


def slow_proximity(docs, items, size, terms, span):
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    texts = [(doc, find(lowered(text))) for doc, text in docs]
    known = {w for _, text in items for w in find(lowered(text))}
    counts = Counter(w for _, words in texts for w in words if w in known)
    out = set()
    for item, text in items:
        words = find(lowered(text))
        last = max(len(words) - size, 0)
        for start in {*range(0, last + 1, size // 2), last} if words else ():
            own = set(words[start : start + size])
            rare = sorted((counts[w], w) for w in own if counts[w])[:terms]
            if len(rare) < min(terms, len(own)):
                continue
            for doc, spelled in texts:
                for pos, word in enumerate(spelled):
                    around = spelled[max(pos - span, 0) : pos + span + 1]
                    if word == rare[0][1] and all(w in around for _, w in rare):
                        out.add((doc, str(item), pos))
    return out


def test_proximity_equals_a_scan_of_all_places(spark):
    rng = np.random.default_rng(9)
    items = [(k, " ".join(rng.choice(list("abcdefghijklmnop"), n))) for k, n in enumerate([12, 9, 3, 1, 0, 7])]
    items += [(10, None), (11, items[0][1]), (12, "a zzz b"), (13, "a b c d zzz e f")]
    docs = [(k, ", ".join(rng.choice(list("aBcdefghijklmnopq"), 70))) for k in range(25)]
    docs += [(100, None), (101, ""), (102, "x " + items[0][1].upper() + " y"), (102, "a b")]
    index = decontamination.postings(
        spark.createDataFrame(docs[:-1], "doc_id long, text string"),
        decontamination.vocabulary(table := spark.createDataFrame(items, "item_id long, text string")),
    )
    found = [tuple(r) for r in decontamination.proximity_matches(index, table, size=6, terms=3, span=6).select("doc_id", "item_id", "pos").collect()]
    expected = slow_proximity(docs[:-1], items, 6, 3, 6)
    assert set(found) == expected and len(found) == len(expected)
    assert {"0", "11"} <= {item for doc, item, _ in found if doc == 102}
    assert decontamination.proximity_matches(index.limit(0), table).count() == 0


def test_a_copy_is_near_itself_whatever_its_rarest_words(spark, tmp_path):
    # The rare words stand at both ends, far from each other.
    passage = "zircon " + "the of and to in is was for on with " * 4 + "quartz"
    common = "the of and to in is was for on with " * 3
    spark.createDataFrame([(1, passage), (2, common), (2, common), (3, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = decontamination.contamination_query(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.near_items) for r in rows) == [(1, ["7"]), (2, ["7"]), (2, ["7"]), (3, [])]


def test_languages_told_apart_and_odd_texts_rejected(spark):
    words = {"xx": "brun fjol skarp mint vold".split(), "yy": "olare petina suvoca limera dano".split()}
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(words[lang], 40)), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "", None), (902, "12 34 ½ ² !", "yy"), (903, "z" * 50_000, None)], SCHEMA)
    known = language_id.learn_dictionaries(docs.where("doc_id < 40"))
    assert set(known) == {"xx", "yy"}
    found = {r.doc_id: r for r in language_id.identify_languages(docs, known).collect()}
    assert len(found) == 124 and all(found[k].lang_pred == lang for k, _, lang in rows)
    assert not any(found[k].rejected for k, _, _ in rows)
    assert all((found[k].lang_pred, found[k].score, found[k].rejected) == ("und", 0.0, True) for k in (900, 901, 902))
    assert found[903].lang_pred in known and 0 <= found[903].score <= 1
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_a_language_without_a_dictionary_is_rejected(spark):
    rng = np.random.default_rng(6)
    parts = {lang: ["".join(rng.choice(list(letters), 3)) for _ in range(40)]
             for lang, letters in {"xx": "abcdefgh", "yy": "ijklmnop", "zz": "qrstuvwx", "new": "acegikmoqsuwy"}.items()}
    say = lambda lang, n: " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(n))
    rows = [(k, say(lang, n), lang) for k, (lang, n) in enumerate([(lang, n) for lang in parts for n in (60, 120, 200, 900) for _ in range(25)])]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = language_id.learn_dictionaries(docs.where("lang <> 'new' AND doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), known).join(docs, "doc_id").collect()
    assert not any(r.rejected or r.lang_pred != r.lang for r in found if r.lang != "new")
    unknown = [r.rejected for r in found if r.lang == "new"]
    assert sum(unknown) >= 0.8 * len(unknown)
    assert language_id.identify_languages(spark.createDataFrame([(1, "qqq", None)], SCHEMA), known).first().rejected  # a tie
    assert language_id.identify_languages(docs.limit(0), known).count() == 0
