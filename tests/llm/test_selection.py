"""Scoring, quality, language and benchmark search on small made-up corpora."""

import math
import random
import re
from collections import Counter

import pytest

from blocktables.llm import lm_scoring
from blocktables.llm.decontamination import clean_documents, find_items
from blocktables.llm.language_id import identify_languages, language_dictionaries
from blocktables.llm.lm_scoring import cross_entropy_difference
from blocktables.llm.quality_resampling import keep_good, largest, resample

SCHEMA = "doc_id long, text string, item_id string, target string"


def prose(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def mixed(spark):
    """Good prose (even ids) and text of other words (odd ids), and rows without words."""
    rng = random.Random(2)
    rows = [(k, prose(rng, ["za", "qu", "xx", "#"] if k % 2 else ["the", "an", "er", "in"], 120), "x", "y") for k in range(400)]
    return spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", "", ""), (None, rows[0][1], "", "")], SCHEMA)


def test_target_like_documents_score_lower(spark, mixed):
    target = mixed.where("doc_id < 200 and doc_id % 2 = 0").select("doc_id")
    found = {r["doc_id"]: r for r in cross_entropy_difference(mixed, target).collect()}
    assert len(found) == 403 and found[1000]["score"] is None and found[1001]["n_tokens"] == 0
    # Also those that the target model has not seen.
    assert max(found[k]["score"] for k in range(200, 400, 2)) < min(found[k]["score"] for k in range(1, 400, 2))
    assert cross_entropy_difference(mixed.limit(0), target).count() == 0
    assert cross_entropy_difference(mixed, target.limit(0)).count() == 403


def test_losses_equal_those_from_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK", 1 << 18)
    rng = random.Random(5)
    # So many different pairs that any table of a million buckets would mix them up, and words that occur only a few times.
    texts = [" ".join(f"w{int(rng.paretovariate(0.35)) % 60000}" for _ in range(3000)) for _ in range(400)] + ["", "w1"]
    chosen = set(range(0, 400, 4))
    total = Counter(w for t in texts for w in t.split())
    tokens = [[w if total[w] > 1 else None for w in t.split()] for t in texts]
    grams = lambda own: Counter([*own, *zip(["<start>", *own], own), *["<start>"][:len(own)]])
    counts = [Counter(), Counter()]
    for k, own in enumerate(tokens):
        for c in counts[:1 + (k in chosen)]:
            c.update(grams(own))
    known = sum(n > 1 for n in total.values())
    sizes = [sum(map(len, tokens)), sum(len(tokens[k]) for k in chosen)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: r for r in cross_entropy_difference(docs, docs.where("doc_id < 400 and doc_id % 4 = 0")).collect()}
    assert len(found) == len(texts) and found[400]["score"] is None
    for k in [*range(0, 400, 9), 401]:
        own = grams(tokens[k])
        for c, size, used, name in zip(counts, sizes, (True, k in chosen), ("background_loss", "target_loss")):
            n, unseen = lambda x: c[x] - own[x] * used, 0.5 * size / sizes[0]
            loss = -sum(math.log((n((a, b)) + 50 * (n(b) + unseen) / (size + unseen * (known + 1))) / (n(a) + 50)) for a, b in zip(["<start>", *tokens[k]], tokens[k]))
            assert found[k][name] == pytest.approx(loss / len(tokens[k]))


def test_good_documents_are_chosen(spark, mixed):
    good = mixed.where("doc_id < 300 and doc_id % 2 = 0").select("doc_id")
    chosen = {r["doc_id"] for r in resample(mixed, good).collect()}
    assert all(k % 2 == 0 and k < 400 for k in chosen) and len(chosen) >= 190
    assert chosen == {r["doc_id"] for r in resample(mixed.repartition(5), good).collect()}
    kept = keep_good(mixed, good)
    assert kept.columns == mixed.columns and {r["doc_id"] for r in kept.collect()} == chosen | {None}  # a good text without an id
    assert resample(mixed.limit(0), good).count() == 0
    assert resample(mixed, good.limit(0)).count() == 400


def test_largest_takes_exactly_k(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id % 100 as double) as key")
    expected = sorted(range(5000), key=lambda k: (-(k % 100), k))
    for k in (0, 1, 77, 2500, 5000):
        assert {r["id"] for r in largest(rows, "key", k, precision=100).collect()} == set(expected[:k])


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["que", "eau", "oi", "ment"]}
    make = lambda n: [(k, prose(rng, kinds[lang], 30 + 5 * k), lang) for k in range(n) for lang in kinds]
    learned = language_dictionaries(spark.createDataFrame([*make(40), (1, None, "aa"), (2, "no label", None)], "doc_id long, text string, lang string"))
    assert sorted(learned) == ["aa", "bb", "cc"]
    new = make(20)
    docs = spark.createDataFrame([(k, t, "", "") for k, (_, t, _) in enumerate(new)], SCHEMA)
    found = identify_languages(docs, learned).collect()
    assert all(r["lang_pred"] == new[r["doc_id"]][2] and 0 < r["score"] <= 1 and r["accepted"] for r in found)
    odd = spark.createDataFrame([(1, None, "", ""), (2, "12 -- !", "", ""), (3, "", "", "")], SCHEMA)
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in identify_languages(odd, learned).collect()} == {("und", 0.0, False)}
    assert identify_languages(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_languages_with_only_long_texts_are_learned(spark):
    rng = random.Random(7)
    kinds = {"aa": (["the", "ing", "wh", "er"], 60), "bb": (["sch", "ung", "ei", "ver"], 3000)}
    make = lambda lang, n: prose(rng, kinds[lang][0], n)
    # The long texts start with digits, which tell nothing of a language.
    labelled = [("0 " * 3000 * (lang == "bb") + make(lang, n), lang) for lang, (_, n) in kinds.items() for _ in range(10)]
    learned = language_dictionaries(spark.createDataFrame(labelled, "text string, lang string"))
    assert sorted(learned) == ["aa", "bb"] and 30_000 < len(learned["bb"]) <= 10 * 4001
    docs = spark.createDataFrame([(k, make("bb", 80)) for k in range(5)], "doc_id long, text string")
    assert {r["lang_pred"] for r in identify_languages(docs, learned).collect()} == {"bb"}


def test_benchmark_items_are_found_wherever_brute_force_finds_them(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))
    items = [[word() for _ in range(n)] for n in (5, 12, 30, 60)]
    docs = []
    for k in range(80):
        own = list(items[k % 4])
        for _ in range(k // 16):
            own[rng.randrange(len(own))] = word()
        docs.append((k, " ".join([word() for _ in range(rng.randint(0, 50))] + [w.upper() + rng.choice(["", ",", "."]) for w in own] + [word() for _ in range(rng.randint(0, 50))]), "c", "c"))
    docs += [(900, None, "", ""), (901, "", "", ""), (902, " ".join(items[2][:12]), "", ""), (None, " ".join(items[1]), "", "")]

    def weights(own):
        return {tuple(own[k:k + 5]): sum(map(len, own[k:k + 5])) for k in range(len(own) - 4)}

    expected = set()
    for doc, text, *_ in docs:
        own = re.findall(r"[a-z]+", (text or "").lower())
        for item, wanted in enumerate(items):
            b = weights(wanted)
            for start in range(max(1, len(own) - len(wanted) + 1)):
                a = weights(own[start:start + len(wanted)])
                both = {**a, **b}
                if doc is not None and sum(a[s] for s in a if s in b) >= 0.75 * sum(both.values()):
                    expected.add((doc, item))
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    table = spark.createDataFrame(docs, SCHEMA)
    found = find_items(table.drop("item_id"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) > 20
    kept = clean_documents(table, benchmark)
    assert kept.columns == table.columns
    # The row without an id contains an item too.
    assert {r["doc_id"] for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in expected} - {None}
    assert find_items(table.limit(0), benchmark).count() == 0 and find_items(table, benchmark.limit(0)).count() == 0
