"""The coin transfer graph: edges, connected components, PageRank and hop distance.

Edges pair a Withdrawn event (with a sender) and a Deposited event (with a
recipient) of equal amount inside one transaction. The iterative algorithms
run as DataFrame joins and aggregations, one round per Spark job, and cut
their lineage through the shared checkpoint folder every few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.functions.payload import field_value
from blocktables.operators.analytics import AMOUNT, COIN_DEPOSITED, COIN_WITHDRAWN, amount
from blocktables.operators.common import checkpointed


def coin_transfer_edges(loaded: DataFrame) -> DataFrame:
    """(src, dst, n_transfers, total): every withdrawal/deposit pair of equal amount in one transaction.

    Both sides are first counted per (tx_id, amount, address), so a
    transaction with many equal transfers joins counts, not event rows.
    """
    w = loaded.where(F.col("event_type") == COIN_WITHDRAWN).select(
        "tx_id", amount("fields", "amount").alias("amt"), field_value(F.col("fields"), "from").alias("src")
    ).where(F.col("src").isNotNull() & F.col("amt").isNotNull()).groupBy("tx_id", "amt", "src").agg(
        F.count(F.lit(1)).alias("nw"))
    d = loaded.where(F.col("event_type") == COIN_DEPOSITED).select(
        "tx_id", amount("fields", "amount").alias("amt"), field_value(F.col("fields"), "to").alias("dst")
    ).where(F.col("dst").isNotNull() & F.col("amt").isNotNull()).groupBy("tx_id", "amt", "dst").agg(
        F.count(F.lit(1)).alias("nd"))
    pairs = w.join(d, ["tx_id", "amt"]).withColumn("n", F.col("nw") * F.col("nd"))
    return pairs.groupBy("src", "dst").agg(
        F.sum("n").cast("bigint").alias("n_transfers"),
        F.sum(F.col("amt") * F.col("n").cast("decimal(17,0)")).cast(AMOUNT).alias("total"))


def graph_edges(edges: DataFrame) -> DataFrame:
    """Edges without self-loops, as (src, dst, w)."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("n_transfers").alias("w"))


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(address, component, size) with component = smallest address of the node's undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component to a star around its smallest node in
    O(log^2 n) rounds.
    """
    e = graph_edges(edges)
    nodes = checkpointed(e.select(F.col("src").alias("v")).union(e.select(F.col("dst").alias("v"))).distinct())
    cur = checkpointed(e.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    for _ in range(max_rounds):
        both = cur.select("u", "v").union(cur.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: link every larger neighbour of u to the minimum of u's closed neighbourhood.
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("a"), F.col("m").alias("b"))
        large = checkpointed(large.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                             .where(F.col("u") != F.col("v")).distinct())
        # Small star: link u and its smaller neighbours to the least of them.
        both = large.select("u", "v").union(large.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smaller = both.where(F.col("v") < F.col("u"))
        ms = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = smaller.join(ms, "u").select(F.col("v").alias("a"), "m").union(ms.select(F.col("u").alias("a"), "m"))
        small = checkpointed(small.select(F.least("a", "m").alias("u"), F.greatest("a", "m").alias("v"))
                             .where(F.col("u") != F.col("v")).distinct())
        changed = small.exceptAll(cur).limit(1).count() + cur.exceptAll(small).limit(1).count()
        cur = small
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    centre = cur.groupBy("v").agg(F.min("u").alias("c"))
    labels = nodes.join(centre, "v", "left").select(
        F.col("v").alias("address"), F.least(F.coalesce(F.col("c"), F.col("v")), F.col("v")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("address", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_rounds: int = 500,
             check_every: int = 10) -> DataFrame:
    """(address, rank): PageRank over weighted directed edges; ranks sum to 1.

    Every account starts with a weight of 1. In each round its weight becomes 1 + d * (sum of weight(u) w(u,v) / W(u)
    over in-edges). Accounts without out-edges hand their rank to all alike, which raises all weights by one
    factor, so the weights divided by their sum are the ranks. Rounds end when the largest change of a weight in
    `check_every` rounds is below `tol` times the mean weight.

    A round reads the weights once, so `check_every` rounds are one job, and only then are they checkpointed. Its join
    shuffles both sides: a table sent to every executor would pass through the driver anew in each round.
    """
    e = graph_edges(edges)
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = checkpointed(e.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("p")))
    nodes = checkpointed(e.select(F.col("src").alias("address")).union(
        e.select(F.col("dst").alias("address"))).distinct().select("address", F.lit(1.0).alias("weight")))
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank"))
    weights = nodes
    for _ in range(0, max_rounds, check_every):
        new = weights
        for _ in range(check_every):
            sent = links.join(new.select(F.col("address").alias("src"), "weight").hint("shuffle_hash"), "src").select(
                F.col("dst").alias("address"), (F.col("weight") * F.col("p")).alias("weight"))
            new = sent.union(nodes).groupBy("address").agg(F.sum("weight").alias("weight"))
        new = checkpointed(new)
        change, total = new.join(weights.withColumnRenamed("weight", "old").hint("shuffle_hash"), "address").agg(
            F.max(F.abs(F.col("weight") - F.col("old"))), F.sum("weight")).first()
        weights = new
        if change * n < tol * total:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return weights.select("address", (F.col("weight") / F.lit(total)).alias("rank"))


def reach_from(edges: DataFrame, source: str) -> DataFrame:
    """(address, hops): least number of directed edges from `source` to every node it reaches."""
    e = checkpointed(graph_edges(edges).select("src", "dst").distinct())
    spark = edges.sparkSession
    if e.where((F.col("src") == source) | (F.col("dst") == source)).limit(1).count() == 0:
        return spark.createDataFrame([], "address string, hops int")
    visited = checkpointed(spark.createDataFrame([(source, 0)], "address string, hops int"))
    frontier = visited
    for hop in itertools.count(1):
        nxt = frontier.join(e, frontier["address"] == e["src"]).select(F.col("dst").alias("address")).distinct()
        nxt = nxt.join(visited, "address", "left_anti").withColumn("hops", F.lit(hop))
        nxt = checkpointed(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = checkpointed(visited.unionByName(nxt))
        frontier = nxt
    return visited.where(F.col("address") != F.lit(source))


def communities(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(address, community, size): groups of accounts that send coin mostly among themselves, by label propagation.

    Every account starts with its own label. In each round all take the label with the most votes around them, ties to the
    smallest: a neighbour votes with the number of transfers between the two, and an account for its own label with its
    heaviest edge. Rounds end when no label changes, or after `max_rounds`. A community is named after its smallest account.
    """
    e = graph_edges(edges)
    both = checkpointed(e.select("src", "dst", "w").union(e.select("dst", "src", "w")).groupBy("src", "dst").agg(F.sum("w").alias("w")))
    own = checkpointed(both.groupBy("src").agg(F.max("w").alias("own")))
    labels = own.select(F.col("src").alias("address"), F.col("src").alias("label"))
    for _ in range(max_rounds):
        votes = both.join(labels, both["src"] == labels["address"]).select(F.col("dst").alias("to"), "label", "w").union(
            own.join(labels, own["src"] == labels["address"]).select("src", "label", "own"))
        votes = votes.groupBy("to", "label").agg(F.sum("w").alias("votes"))
        chosen = votes.groupBy(F.col("to").alias("address")).agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("new"))
        step = checkpointed(chosen.join(labels, "address"))
        labels = step.select("address", F.col("new").alias("label"))
        if step.where("new <> label").isEmpty():
            break
    named = labels.groupBy("label").agg(F.min("address").alias("community"), F.count(F.lit(1)).alias("size"))
    return labels.join(named, "label").select("address", "community", "size")
