"""Day summaries, day filters, communities, clusters and step orders on made-up events, against plain Python."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from blocktables.operators.graph import communities

DAY = dt.date(2026, 3, 1)


def plain_communities(edges, rounds=50):
    weight = defaultdict(Counter)
    for a, b, n in edges:
        if a != b:
            weight[a][b] += n
            weight[b][a] += n
    label = {a: a for a in weight}
    for _ in range(rounds):
        new = {}
        for a, near in weight.items():
            votes = Counter({label[a]: max(near.values())})
            for b, n in near.items():
                votes[label[b]] += n
            new[a] = min(votes, key=lambda x: (-votes[x], x))
        if new == label:
            break
        label = new
    groups = defaultdict(list)
    for a, x in label.items():
        groups[x].append(a)
    return {(a, min(own), len(own)) for own in groups.values() for a in own}


def test_communities_equal_a_plain_loop_and_find_planted_groups(spark):
    rng = random.Random(2)
    edges = [(f"g{g}-{rng.randrange(12)}", f"g{g}-{rng.randrange(12)}", rng.randint(3, 9)) for g in range(4) for _ in range(70)]
    edges += [(f"g{k}-0", f"g{(k + 1) % 4}-1", 1) for k in range(4)] + [("self", "self", 5)]
    found = {tuple(r) for r in communities(spark.createDataFrame(edges, "src string, dst string, n_transfers long")).collect()}
    assert found == plain_communities(edges)
    groups = [(f"g{g}-{a}", f"g{g}-{b}", 3) for g in range(4) for a in range(6) for b in range(a)] + [(f"g{k}-0", f"g{(k + 1) % 4}-1", 1) for k in range(4)]
    found = communities(spark.createDataFrame(groups, "src string, dst string, n_transfers long")).collect()
    assert {tuple(r) for r in found} == {(f"g{g}-{a}", f"g{g}-0", 6) for g in range(4) for a in range(6)}
    pair = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1)]
    assert {tuple(r) for r in communities(spark.createDataFrame(pair, "src string, dst string, n_transfers long"), 3).collect()} == plain_communities(pair, 3)
