"""Realised gains of coin accounts: coin sent is matched to the oldest coin received.

An account's coin is laid on a line in the order of its receipt, so a receipt covers a range of the line, and
so does what is sent, since it always takes the oldest coin left. Where ranges overlap, coin was
received at one price and sent at another. All ranges come from running totals. They are taken within
short spans of time and joined by one row per account and span, so that a busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions.payload import field_value
from blocktables.operators.analytics import AMOUNT, COIN_DEPOSITED, COIN_WITHDRAWN, amount, oracle_quotes
from blocktables.operators.market import with_latest_quote

#: A running total of coin, with room for sums of a few such, so that Spark keeps all 8 decimals.
TOTAL = "decimal(34,8)"


def coin_movements(loaded: DataFrame) -> DataFrame:
    """(address, unix_time, sent, amount) of every coin deposit and withdrawal that names an account and an amount."""
    def side(event_type: str, name: str, sent: bool) -> DataFrame:
        return loaded.where(F.col("event_type") == event_type).select(
            field_value(F.col("fields"), name).alias("address"), "unix_time", F.lit(sent).alias("sent"), amount("fields", "amount").alias("amount"))

    return side(COIN_DEPOSITED, "to", False).union(side(COIN_WITHDRAWN, "from", True)).where("address is not null and amount is not null")


def coin_ranges(movements: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Each movement with the range `start` to `end` of its account's coin that it covers, and the account's totals.

    Coin is received before it is sent within a second, and smaller amounts come first. What is sent beyond the coin at hand
    covers nothing. `total_used` is the end of the last coin sent, `total_unpriced` of the last coin received without a `price`:
    as a price holds until the next one, only an account's first coin has none.
    """
    total = lambda x: x.cast(TOTAL)
    zero, value = total(F.lit(0)), total(F.col("amount"))
    received, sent = F.when(F.col("sent"), zero).otherwise(value), F.when(F.col("sent"), value).otherwise(zero)
    order = Window.partitionBy("address", "span").orderBy("unix_time", "sent", "amount")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    rows = movements.withColumn("span", F.floor(F.col("unix_time") / span_seconds)).select(
        "*", total(F.sum(received).over(so_far)).alias("received_here"), total(F.sum(sent).over(so_far)).alias("sent_here"))
    # The balance after each sending; below zero, coin was sent that wasn't there.
    balance = F.when(F.col("sent"), total(F.col("received_here") - F.col("sent_here")))
    rows = rows.select("*", F.min(balance).over(so_far).alias("low_here"), F.min(balance).over(before).alias("low_before"))

    spans = rows.groupBy("address", "span").agg(
        F.max("received_here").alias("received"), F.max("sent_here").alias("gone"), F.min("low_here").alias("low"),
        total(F.sum(F.when(F.col("price").isNull(), received))).alias("unpriced"))
    account = Window.partitionBy("address")
    earlier = account.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("*", *[F.coalesce(total(F.sum(c).over(earlier)), zero).alias(f"{c}_0") for c in ("received", "gone")])
    low = total(F.col("received_0") - F.col("gone_0") + F.col("low"))
    spans = spans.select("address", "span", "received_0", "gone_0", F.least(zero, F.min(low).over(earlier)).alias("low_0"),
                         total(total(F.sum("gone").over(account)) + F.least(zero, F.min(low).over(account))).alias("total_used"),
                         F.coalesce(total(F.sum("unpriced").over(account)), zero).alias("total_unpriced"))

    # What was sent without being there never counts, so the end of the coin sent lags behind all that was sent by the lowest balance.
    lowest = lambda here: F.least(F.col("low_0"), total(F.col("received_0") - F.col("gone_0") + F.col(here)))
    end = F.when(F.col("sent"), total(F.col("gone_0") + F.col("sent_here") + lowest("low_here"))).otherwise(total(F.col("received_0") + F.col("received_here")))
    start = F.when(F.col("sent"), total(F.col("gone_0") + F.col("sent_here") - value + lowest("low_before"))).otherwise(
        total(F.col("received_0") + F.col("received_here") - value))
    return rows.join(spans, ["address", "span"]).select(*movements.columns, start.alias("start"), end.alias("end"), "total_used", "total_unpriced")


def coin_gains_fifo(loaded: DataFrame, pair: str = "COIN/USD", span_seconds: int = 3600) -> DataFrame:
    """Per account: coin sent that was received before (`matched`) or not, coin never used, and the realised gain in dollars.

    The gain of a part is its amount times the difference of the prices when it was sent and received, and zero where either
    is unknown. Summed up, that is all used coin at its price when sent, less the same coin at its price when received.
    """
    quotes = oracle_quotes(loaded).where(F.col("pair") == pair)
    priced = with_latest_quote(coin_movements(loaded), quotes).withColumnRenamed("oracle_price", "price")
    rows = coin_ranges(priced, span_seconds)
    zero = F.lit(0).cast(TOTAL)
    known = F.when(F.col("sent"), F.col("end") - F.greatest("start", "total_unpriced")).otherwise(F.least("end", "total_used") - F.col("start"))
    known = F.greatest(zero, known.cast(TOTAL)).cast("decimal(20,8)")
    rows = rows.withColumn("known", F.when(F.col("sent"), known).otherwise(-known)).withColumn("whole", F.col("known").cast("decimal(13,0)"))
    # Whole coins and the rest are valued apart, so that no product has more digits than a decimal holds.
    value = lambda part: F.coalesce(F.sum(part * F.col("price")), F.lit(0)).cast("decimal(36,16)")
    used = F.when(F.col("sent"), F.col("end") - F.col("start")).otherwise(zero).cast(TOTAL)
    total = lambda x: F.sum(x.cast(TOTAL)).cast(TOTAL)
    return rows.groupBy("address").agg(
        total(used).cast(AMOUNT).alias("matched"), total(F.when(F.col("sent"), F.col("amount") - used).otherwise(zero)).cast(AMOUNT).alias("unmatched"),
        (total(F.when(F.col("sent"), zero).otherwise(F.col("amount").cast(TOTAL))) - total(used)).cast(AMOUNT).alias("unused"),
        F.round(value(F.col("whole")) + value((F.col("known") - F.col("whole")).cast("decimal(9,8)")), 8).cast(AMOUNT).alias("gain_usd"))
