"""Fingerprints and links against a plain reading of all pairs."""

import random
import re

import xxhash

from blocktables.llm.simhash_balls import links_within_three, simhash, simhash_components, with_company


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest key that each key of `prints` reaches over steps of at most three bits."""
    first = {}
    for key in sorted(prints):
        if key not in first:
            first[key], waiting = key, [key]
            while waiting:
                a = waiting.pop()
                for b in prints:
                    if b not in first and (prints[a] ^ prints[b]).bit_count() <= 3:
                        first[b] = key
                        waiting.append(b)
    return first


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_families_of_fingerprints_are_linked_like_all_pairs(spark):
    rng = random.Random(3)
    prints = {}
    for family in range(12):
        base = rng.getrandbits(64)
        for _ in range(1 if family < 4 else 40):
            own = base
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                own ^= 1 << bit
            prints.setdefault(own, len(prints))
    prints = {node: p for p, node in prints.items()}
    # Three bits apart: all in one third, in one half, and spread.
    for bits in ((0, 5, 20), (43, 50, 63), (1, 30, 60), (31, 32, 33)):
        base = rng.getrandbits(64)
        prints[len(prints)] = base
        prints[len(prints)] = base ^ sum(1 << b for b in bits)
        prints[len(prints)] = base ^ (0b11111 << 37)
    rows = spark.createDataFrame([(k, signed(p)) for k, p in prints.items()], "node long, fingerprint long")
    first = {k: k for k in prints}
    for a, b in links_within_three(with_company(rows)).collect():
        assert (prints[a] ^ prints[b]).bit_count() <= 3
        low, high = sorted((first[a], first[b]))
        first = {k: low if x == high else x for k, x in first.items()}
    assert first == groups(prints)


def test_documents_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "ONE ", "one two", "é É", "a b c", "A\x0bb\x0cC", "x" * 20_000, "the same " * 9000]
    for _ in range(6):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(400)]
        for changes in (0, 0, 1, 2, 3, 6, 20, 400):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(400)] = "new"
            texts.append(" ".join(own))
    rows = [(len(texts) - k, t, "clash", k) for k, t in enumerate(texts)]
    prints = {k: plain_simhash(t) for k, t, *_ in rows}
    assert all(simhash((t or "").encode()) == signed(prints[k]) for k, t, *_ in rows)
    first = groups(prints)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, node int")
    assert {tuple(r) for r in simhash_components(docs).collect()} == {(k, f"{prints[k]:016x}", first[k]) for k in prints}
    assert simhash_components(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "other words here"), (5, "a b c"), (None, "alone in this table")]
    found = simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found) == [(-1, -1), (-1, 5), (5, 5), (5, 5), (5, 5)]
