"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of a link table; equal states mean that a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is named after its smallest node.

    Each round first ties a node's larger neighbours to the smallest node near it, then its smaller
    ones, until every component is a star around its smallest node. Rounds grow with the logarithm
    of the longest chain. Nodes that no link names are absent; null ends are ignored.
    """
    links = stored(_ordered(links), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        links = _ordered(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))))
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        links = stored(_ordered(links.join(least, "b").select("a", F.col("least").alias("b")).union(
            least.select(F.col("b").alias("a"), F.col("least").alias("b")))), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()
