"""Coin that comes back to its sender within a day, a sign of faked trade.

A round trip is a chain of transfers in which each starts where the one before ended, at a later time, and the last ends at
the first one's sender. The search follows every start at once, one hop a round, and keeps only the earliest arrival at each
account: whatever leaves later can also be caught by who came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.functions.payload import field_value
from blocktables.operators.analytics import COIN_DEPOSITED, COIN_WITHDRAWN, amount
from blocktables.operators.common import checkpointed

DAY = 86_400


def coin_transfers(loaded: DataFrame) -> DataFrame:
    """(tx_id, src, dst, unix_time): who sent coin to whom, at the time of the deposit; equal transfers once, none to oneself."""
    def side(event_type: str, field: str, name: str, *more: str) -> DataFrame:
        own = loaded.where(F.col("event_type") == event_type)
        return own.select("tx_id", amount("fields", "amount").alias("amount"), field_value(F.col("fields"), field).alias(name), *more).dropna().distinct()

    pairs = side(COIN_WITHDRAWN, "from", "src").join(side(COIN_DEPOSITED, "to", "dst", "unix_time"), ["tx_id", "amount"])
    return pairs.where("src <> dst").select("tx_id", "src", "dst", "unix_time").distinct()


def _passed_on(transfers: DataFrame, max_rounds: int) -> DataFrame:
    """Without the transfers that come from or go to a dead end.

    On a round trip every account also receives and sends, at most one span away. Accounts are compared by whole spans,
    so nothing on a round trip is lost, and a busy account is one row a span. Each round uncovers further dead ends; what
    the last one leaves only costs time.
    """
    left = transfers.count()
    for _ in range(max_rounds):
        near = F.explode(F.array(*[F.col("part") + k for k in (-1, 0, 1)])).alias("part")
        sends = transfers.select(F.col("src").alias("dst"), "part").distinct().select("dst", near).distinct()
        receives = transfers.select(F.col("dst").alias("src"), "part").distinct().select("src", near).distinct()
        transfers = checkpointed(transfers.join(sends, ["dst", "part"], "left_semi").join(receives, ["src", "part"], "left_semi"))
        before, left = left, transfers.count()
        if left == before:
            break
    return transfers


def round_trips(transfers: DataFrame, span_seconds: int = DAY, trim_rounds: int = 5) -> DataFrame:
    """(address, start_time, return_time, hops) for every time at which coin leaves an address and comes back.

    `transfers` has `src`, `dst` and `unix_time`. The last transfer of a round trip is at most `span_seconds` after the first.
    `return_time` is the earliest time at which any round trip from this start ends, and `hops` the fewest transfers of those
    that end then. Chains have any length. Transfers with a null and those to oneself are left out, repeated ones change nothing.
    """
    part = F.floor(F.col("time") / span_seconds).cast("long")
    own = transfers.select("src", "dst", F.col("unix_time").cast("long").alias("time")).dropna().where("src <> dst").distinct()
    own = _passed_on(checkpointed(own.withColumn("part", part)), trim_rounds)
    # One row per pair of accounts and span, with at most `span_seconds` different times.
    links = checkpointed(own.groupBy("src", "part", "dst").agg(F.collect_set("time").alias("times")))
    key = ["address", "start", "at"]
    front = own.select(F.col("src").alias("address"), F.col("time").alias("start"), F.col("dst").alias("at"), "time", F.lit(1).alias("hops"))
    reached = front
    while True:
        here = front.where("at <> address").withColumn("part", F.explode(F.array(part, part + 1)))
        ahead = here.join(links.withColumnRenamed("src", "at"), ["at", "part"]).select(
            "address", "start", F.col("dst").alias("at"), F.array_min(F.filter("times", lambda t: t > F.col("time"))).alias("time"), (F.col("hops") + 1).alias("hops"))
        ahead = ahead.where(F.col("time") <= F.col("start") + span_seconds).groupBy(*key).agg(F.min("time").alias("time"), F.first("hops").alias("hops"))
        known = reached.select(*key, F.col("time").alias("known"))
        back = reached.where("at = address").select("address", "start", F.col("time").alias("back"))
        front = checkpointed(ahead.join(known, key, "left").join(back, ["address", "start"], "left").where(
            "(known is null or time < known) and (back is null or time < back)").select(*key, "time", "hops"))
        if front.isEmpty():
            break
        reached = checkpointed(reached.unionByName(front).groupBy(*key).agg(F.min(F.struct("time", "hops")).alias("first")).select(*key, "first.*"))
    return reached.where("at = address").select("address", F.col("start").alias("start_time"), F.col("time").alias("return_time"), "hops")
