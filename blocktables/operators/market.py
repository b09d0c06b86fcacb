"""Marketplace, collectible and oracle views over loaded events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions.payload import field_value
from blocktables.functions.time import date_of_seconds
from blocktables.operators.analytics import (
    AMOUNT,
    COLLECTIBLE_DEPOSIT,
    MARKET_LISTING_CREATED,
    MARKET_LISTING_REMOVED,
    MARKET_PURCHASED,
    amount,
    exact_sum,
    oracle_quotes,
)
from blocktables.operators.common import checkpointed

ID = "decimal(38,0)"


def with_latest_quote(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each row with `oracle_price`, the price of the latest quote at or before its unix_time; NULL if there is none.

    An as-of join without a broadcast of the quotes: rows and quotes are
    unioned into one time-ordered stream cut into UTC hours, and a running max
    over (unix_time, round, price) carries the latest quote onto each row;
    quotes sort before rows of the same second, so "at or before" holds.
    Each hour starts from the best quote of all earlier hours, taken from a
    small one-row-per-hour table, so no window spans the whole history.
    """
    quote = F.struct("unix_time", "round", "price")
    types = quotes.select(quote.alias("q")).schema["q"].dataType, rows.select(F.struct("*").alias("r")).schema["r"].dataType
    stream = rows.select("unix_time", F.lit(1).alias("kind"), F.struct("*").alias("row"), F.lit(None).cast(types[0]).alias("quote")).union(
        quotes.select("unix_time", F.lit(0), F.lit(None).cast(types[1]), quote)).withColumn("hour", F.floor(F.col("unix_time") / F.lit(3600)))
    per_hour = stream.groupBy("hour").agg(F.max("quote").alias("best"))
    carry = per_hour.select("hour", F.max("best").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    w = Window.partitionBy("hour").orderBy("unix_time", "kind", "quote").rowsBetween(Window.unboundedPreceding, 0)
    priced = stream.withColumn("in_hour", F.max("quote").over(w)).where(F.col("kind") == 1).join(carry, "hour", "left")
    return priced.select("row.*", F.coalesce(F.col("in_hour"), F.col("carried"))["price"].alias("oracle_price"))


def purchases_priced_asof(loaded: DataFrame, pair: str = "COIN/USD") -> DataFrame:
    """Each purchase valued at the latest quote of `pair` at or before it."""
    purchases = loaded.where(F.col("event_type") == MARKET_PURCHASED).select(
        "unix_time", "tx_id", amount("fields", "id", ID).alias("listing_id"), amount("fields", "price").alias("price"))
    priced = with_latest_quote(purchases, oracle_quotes(loaded).where(F.col("pair") == F.lit(pair)))
    return priced.withColumn("usd_value", exact_product(F.col("price"), F.col("oracle_price")))


def exact_product(price: Column, rate: Column) -> Column:
    """price x rate rounded half up to 8 decimals, NULL if either is NULL.

    Whole units and the fraction are multiplied apart, so that neither product
    has more digits than a decimal holds and only the fraction's is rounded.
    """
    rate = rate.cast("decimal(19,8)")
    whole = F.floor(price).cast("decimal(18,0)")
    part = (price - whole).cast("decimal(9,8)")
    return ((whole * rate).cast("decimal(37,8)") + F.round(part * rate, 8).cast("decimal(37,8)")).cast("decimal(38,8)")


def collectible_deposits(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("event_type") == COLLECTIBLE_DEPOSIT).select(
        "date", "unix_time", amount("fields", "id", ID).alias("nft_id"), field_value(F.col("fields"), "to").alias("to"))


def collectible_holding_periods(loaded: DataFrame) -> DataFrame:
    """Distinct (nft_id, holder, from_time) deposits, each ending at the next one of the same collectible."""
    d = collectible_deposits(loaded).where(F.col("nft_id").isNotNull() & F.col("to").isNotNull()).select(
        "nft_id", F.col("to").alias("holder"), F.col("unix_time").alias("from_time")).distinct()
    w = Window.partitionBy("nft_id").orderBy("from_time", "holder")
    return d.withColumn("to_time", F.lead("from_time").over(w))


def listing_events(loaded: DataFrame) -> DataFrame:
    """Listing-related events as (kind, listing_id, unix_time, seller, price), plus `day` when present."""
    extra = ["day"] if "day" in loaded.columns else []
    created = loaded.where(F.col("event_type") == MARKET_LISTING_CREATED).select(
        *extra, F.lit("created").alias("kind"), amount("fields", "listingId", ID).alias("listing_id"), "unix_time",
        field_value(F.col("fields"), "seller").alias("seller"), amount("fields", "price").alias("price"))
    bought = loaded.where(F.col("event_type") == MARKET_PURCHASED).select(
        *extra, F.lit("purchased").alias("kind"), amount("fields", "id", ID).alias("listing_id"), "unix_time",
        F.lit(None).cast("string").alias("seller"), F.lit(None).cast("decimal(20,8)").alias("price"))
    removed = loaded.where(F.col("event_type") == MARKET_LISTING_REMOVED).select(
        *extra, F.lit("removed").alias("kind"), amount("fields", "listingId", ID).alias("listing_id"), "unix_time",
        F.lit(None).cast("string").alias("seller"), F.lit(None).cast("decimal(20,8)").alias("price"))
    return created.unionByName(bought).unionByName(removed).where(F.col("listing_id").isNotNull())


def listing_partials(events: DataFrame) -> DataFrame:
    """Per (day, listing_id): earliest creation, purchase and removal; min-aggregates fold across days."""
    is_c = F.col("kind") == "created"
    return events.groupBy("day", "listing_id").agg(
        F.min(F.when(is_c, F.struct("unix_time", "price", "seller"))).alias("first"),
        F.min(F.when(F.col("kind") == "purchased", F.col("unix_time"))).alias("bought_at"),
        F.min(F.when(F.col("kind") == "removed", F.col("unix_time"))).alias("removed_at"))


def listing_state_from_partials(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("listing_id").agg(
        F.min("first").alias("first"), F.min("bought_at").alias("bought_at"), F.min("removed_at").alias("removed_at"))
    g = g.where(F.col("first").isNotNull())
    status = F.when(F.col("bought_at").isNotNull(), "purchased").when(F.col("removed_at").isNotNull(), "removed").otherwise("open")
    return g.select(
        "listing_id", F.col("first.unix_time").alias("created_time"), F.col("first.seller").alias("seller"),
        F.col("first.price").alias("price"), status.alias("status"),
        F.coalesce(F.col("bought_at"), F.col("removed_at")).alias("closed_time"))


def market_floor_price_daily(listings: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Per day up to `last_day`: the listings open at its end, their least price and the sum of their prices.

    Listings are first reduced to one row per first and last open day, so only these few rows are spread over their days.
    """
    end = F.lit(last_day).cast("date")
    created, closed = date_of_seconds(F.col("created_time")), date_of_seconds(F.col("closed_time"))
    spans = checkpointed(listings.groupBy(created.alias("first"), F.coalesce(F.date_sub(closed, 1), end).alias("last")).agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("floor"), exact_sum(F.col("price")).alias("asked")))
    # An entry without listings covers every day, so that none is missing.
    every_day = spans.agg(F.min("first").alias("first")).select(
        "first", end.alias("last"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("decimal(20,8)").alias("floor"), F.lit(0).cast(AMOUNT).alias("asked"))
    days = spans.unionByName(every_day).where("first <= last").withColumn("date", F.explode(F.sequence("first", "last")))
    return days.groupBy("date").agg(F.sum("n").alias("n_open"), F.min("floor").alias("floor_price"), exact_sum(F.col("asked")).alias("asked_total"))
