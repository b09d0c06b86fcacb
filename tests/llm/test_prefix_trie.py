"""The trie of made-up conversations against plain dictionaries."""

import hashlib
import random
import re

from blocktables.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, part int"


def expected(chats):
    """The trie's rows for {conversation: [(role, text), ...]}."""
    members = {}
    for key, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(k) for k in sorted(own) if len(chats[k]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:len(n)] == n and m != n for m in below) for n in below), sum((len(members[n]) - 1) * words(n) for n in below),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "PART", 7)
    rng = random.Random(6)
    texts = ["", None, "yes", "No, thanks.", "two words", "a\tb\nc d", "long " * 3000]
    chats = {k: [(rng.choice(["user", "user", None]), rng.choice(texts)) for _ in range(rng.choice([1, 2, 2, 3, 5]))] for k in range(-5, 150)}
    chats |= {k: chats[3] for k in range(150, 230)}  # a conversation that many repeat
    chats[400] = [("user", "yes")] * 300
    rows = [(k, turn if turn else None, role, text, "clash", 0) for k, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", "", 0))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*chats, 500, 501, None]], "conv_id long")
    full = {k: [(role or "", text or "") for role, text in turns] for k, turns in chats.items()}
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in trie.trie_digests(turns, ids).collect()} == expected(full | {500: [], 501: []})
    assert {tuple(r) for r in trie.trie_digests(turns).collect()} == expected(full)


def test_ties_and_empty_tables(spark):
    # Equal turn numbers: any order of the rows gives the same conversation.
    rows = [(k, 1, role, text, "", 0) for k, order in ((1, 1), (2, -1)) for role, text in [("a", "x"), ("a", "y"), ("b", "x"), ("a", "x")][::order]]
    nodes, _ = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(d, 2) for d in range(5)]
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.trie_digests(empty).count() == 0 and trie.trie_digests(empty, empty.select("conv_id")).count() == 0
