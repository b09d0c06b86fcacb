"""Distinct accounts over sliding windows of days, from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.operators.analytics import _accounts

#: A summary keeps up to two to this power hashes (128 KB), which puts estimates within 1% in most cases.
LOG_SIZE = 14


def day_summaries(loaded: DataFrame) -> DataFrame:
    """(day, accounts): a theta sketch of the accounts active on each day. Repeated rows make no difference."""
    return _accounts(loaded, F.col("date").alias("day")).groupBy("day").agg(F.theta_sketch_agg("account", LOG_SIZE).alias("accounts"))


def rolling_active_accounts(summaries: DataFrame) -> DataFrame:
    """Per date from the first to the last summary: accounts active in the 7 and 30 days that end with it, and those active in the 7 days and in the 7 before."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    reached = summaries.select("accounts", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("age"), "day").select(
        F.date_add("day", F.col("age")).alias("date"), "age", "accounts")
    within = lambda first, last: F.theta_union_agg(F.when(F.col("age").between(first, last), F.col("accounts")), LOG_SIZE)
    merged = reached.groupBy("date").agg(within(0, 6).alias("week"), within(7, 13).alias("before"), within(0, 29).alias("month"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return dates.join(merged, "date", "left").select(
        "date", count(F.col("week")).alias("active_7d"), count(F.col("month")).alias("active_30d"),
        count(F.theta_intersection("week", "before")).alias("returning_7d"))
