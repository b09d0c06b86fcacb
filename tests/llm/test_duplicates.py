"""Exact and near duplicates, against brute force over small corpora with odd rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from blocktables.llm.components import components
from blocktables.llm.exact_dedup import distinct_documents, exact_duplicates
from blocktables.llm.jaccard_join import _tasks, keep_one_of_each, near_duplicates, tile_links
from blocktables.llm.words import shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, component_id string, task int"


def corpus():
    """Families of altered copies around chance texts, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for size in (3, 8, 40, 120, 120, 400):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 2, 3, 5, 8, 12):
            own = list(base)
            for _ in range(changes):
                own[rng.randrange(size)] = word()
            texts.append(" ".join(own))
    texts += [None, "", " \n\t", "one", "ONE ", "one two", "é É", "x" * 20_000, "the same " * 500, "the same " * 700]
    return [(k, t, "clash", k % 3) for k, t in enumerate(texts)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles_of(text):
    own = words_of(text)
    return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def expected_components(rows):
    sets = {r[0]: shingles_of(r[1]) for r in rows}
    first = {k: k for k in sets}

    def find(k):
        while first[k] != k:
            k = first[k]
        return k

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                first[y] = x
    return {k: (len(s), find(k)) for k, s in sets.items()}


def test_word_hashes_tell_words_apart():
    texts = [r[1] for r in corpus()] + ["a b\x0bc\x0cd", "y" * 300_000 + " z"]
    hashes, rows = word_hashes(pa.array(texts))
    own = [words_of(t) for t in texts]
    assert list(np.diff(rows)) == [len(w) for w in own]
    pairs = set(zip((w for ws in own for w in ws), hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
    assert list(np.diff(shingle_hashes(hashes, rows)[1])) == [max(len(w) - 4, min(len(w), 1)) for w in own]


def test_near_duplicates_equal_brute_force(spark):
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_components(rows)


def test_tiles_connect_what_brute_force_connects():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[k // 4:], rng.integers(0, 1 << 60, k // 3, dtype=np.uint64)])) for k in range(60)]
    groups = {k: k for k in range(60)}
    for a, b in tile_links(list(range(60)), sets, 75):
        common = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * common >= 75 * len(np.union1d(sets[a], sets[b]))
        old, new = groups[b], groups[a]
        groups = {k: new if g == old else g for k, g in groups.items()}
    for a in range(60):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b])):
                assert groups[a] == groups[b]


def test_tiles_with_more_shared_shingles_than_bits():
    rng = np.random.default_rng(2)
    known = np.unique(rng.integers(0, 1 << 60, 4000, dtype=np.uint64))
    sets = []
    for _ in range(40):
        base = rng.choice(known, 100, replace=False)
        sets += [np.unique(np.concatenate([base[k:], rng.choice(known, k)])) for k in (0, 8, 13, 15, 17, 30)]
    groups = list(range(len(sets)))
    for a, b in tile_links(list(range(len(sets))), sets, 75):
        groups = [groups[a] if g == groups[b] else g for g in groups]
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                assert groups[a] == groups[b]
    assert len(set(groups)) >= 40


def test_sets_of_one_size_meet_in_one_tile_pair_only(spark, monkeypatch):
    monkeypatch.setattr("blocktables.llm.jaccard_join.TILE_SETS", 4)
    members = spark.range(40).selectExpr("0L as leader", "id", "100 + id % 10 as n")
    assert {len(r["tasks"]) for r in _tasks(members).collect()} == {10}


def test_large_families_are_compared_in_several_tiles(spark, monkeypatch):
    monkeypatch.setattr("blocktables.llm.jaccard_join.TILE_SETS", 4)
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_components(rows)


def test_near_duplicates_of_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f", "", 0), (4, "a b c d e f", "", 0), (None, None, None, None), (4, "other words in this text", "", 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in found if r["n_shingles"]) == [(-1, 2, 4), (4, 1, 4), (4, 2, 4)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_each_family_stays_with_its_columns(spark):
    rows = corpus()
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id", "task"]
    assert {r["doc_id"] for r in kept.collect()} == {k for k, (_, c) in expected_components(rows).items() if k == c}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 1000L, 2000L union all select 7L, 7L union all select null, 3L"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(301)}, 1000: 1000, 2000: 1000}


def test_exact_duplicates_also_when_the_tables_overflow(spark):
    rows = [*corpus(), *[(100 + k, "copied", "", 0) for k in range(50)]]
    groups = {}
    for k, text, *_ in rows:
        groups.setdefault(text or "", []).append(k)
    expected = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    docs = spark.createDataFrame(rows, SCHEMA)
    for table_bytes in (1 << 20, 500):
        assert {tuple(r) for r in exact_duplicates(docs, table_bytes=table_bytes).collect()} == expected
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_without_ids(spark):
    rows = [(None, "a", "", 0), (None, "a", "", 0), (None, "b", "", 0), (3, "b", "", 0), (3, "b", "", 0)]
    found = sorted((r["doc_id"] or -1, r["keep_id"] or -1, r["group_size"], r["kept"]) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(-1, -1, 2, True), (-1, -1, 2, True), (-1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
