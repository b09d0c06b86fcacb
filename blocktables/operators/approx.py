"""Approximate aggregates and sampling for volumes where exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.operators.analytics import COIN_DEPOSITED, COIN_WITHDRAWN, _accounts, amount
from blocktables.operators.common import checkpointed, join_lookup

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01


def daily_active_accounts_approx(loaded: DataFrame) -> DataFrame:
    return _accounts(loaded, "date").groupBy("date").agg(
        F.approx_count_distinct("account", DISTINCT_RSD).alias("n_accounts_approx"))


def distinct_tx_per_type_approx(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("event_type").agg(F.approx_count_distinct("tx_id", DISTINCT_RSD).alias("n_tx_approx"))


def coin_amount_quantiles_approx(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of deposit and withdrawal amounts; rank error at most 1/accuracy."""
    rows = loaded.where(F.col("event_type").isin(COIN_DEPOSITED, COIN_WITHDRAWN)).select(
        "event_type", amount("fields", "amount").alias("amt")).where(F.col("amt").isNotNull())
    q = rows.groupBy("event_type").agg(F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("event_type", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_payers(loaded: DataFrame, support: float = 0.01) -> DataFrame:
    """Payers behind at least `support` of the events, with their counts.

    Tasks count their own events first, so a busy payer is a few rows in the shuffle, and exact counts cost no more than a sketch.
    """
    counts = checkpointed(loaded.groupBy("payer").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("payer").isNotNull() & (F.col("est_count") >= support * total))


def sample_events_per_type(loaded: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Exactly min(k, n) loaded events per type, uniform without replacement; the same for the same seed and events.

    Every event draws a number from a hash of its content and of which copy it is, so that identical events are drawn
    apart. Only hashes are counted and ranked; payloads of the events drawn are then read by their hash.
    """
    rows = loaded.select("event_type", "block_id", "tx_id", "unix_time", "payload")
    # Hashes skip nulls, so the text names them.
    text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    rows = rows.withColumn("_row", F.unhex(F.md5(text)))
    copies = rows.groupBy("event_type", "_row").agg(F.count(F.lit(1)).alias("n"))
    # In blocks, so that no array holds all copies of an event.
    drawn = copies.select("event_type", "_row", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / 1000))).alias("block")).select(
        "event_type", "_row", F.explode(F.sequence(F.col("block") * 1000, F.least("n", F.col("block") * 1000 + 1000) - 1)).alias("copy"))
    order = Window.partitionBy("event_type").orderBy(F.xxhash64("_row", "copy", F.lit(seed)), "_row", "copy")
    chosen = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("event_type", "_row").agg(
        F.count(F.lit(1)).cast("int").alias("times"))
    found = join_lookup(rows, checkpointed(chosen), ["event_type", "_row"], "inner").dropDuplicates(["event_type", "_row"])
    return found.select("event_type", "block_id", "tx_id", "unix_time", "payload", F.explode(F.array_repeat(F.lit(1), F.col("times")))).drop("col")
