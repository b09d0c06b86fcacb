"""Reports over loaded events: counts, activity, coin movements and market state.

Inputs are loaded events in flattened form (see `checks.loaded_events`). All
groupings aggregate map-side first, so a hot payer or event type is reduced
before the shuffle; distinct counts use Spark's exact distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions import names as N
from blocktables.functions.payload import field_value
from blocktables.functions.time import hour_start
from blocktables.functions.types import convert_exact

# Event types of the fungible coin, the marketplace, collectibles, the price
# oracle, staking and fees that the domain reports read.
COIN_DEPOSITED = "A.a1c3e5f7092b4d6e.CoinVault.Deposited"
COIN_WITHDRAWN = "A.a1c3e5f7092b4d6e.CoinVault.Withdrawn"
COIN_MINTED = "A.a1c3e5f7092b4d6e.CoinVault.Minted"
MARKET_PURCHASED = "A.0d2f4b6c8e1a3c5f.Market.Purchased"
MARKET_LISTING_CREATED = "A.0d2f4b6c8e1a3c5f.Market.ListingCreated"
MARKET_LISTING_REMOVED = "A.0d2f4b6c8e1a3c5f.Market.ListingRemoved"
COLLECTIBLE_MINTED = "A.3e5a7c9b1d2f4e60.Collectibles.Minted"
COLLECTIBLE_WITHDRAW = "A.3e5a7c9b1d2f4e60.Collectibles.Withdraw"
COLLECTIBLE_DEPOSIT = "A.3e5a7c9b1d2f4e60.Collectibles.Deposit"
COLLECTIBLE_BURNED = "A.3e5a7c9b1d2f4e60.Collectibles.Burned"
ORACLE_PRICE_UPDATED = "A.6a8c0e2b4d7f9a13.Oracle.PriceUpdated"
STAKING_REWARD_PAID = "A.2c4e6a8b0d1f3e57.Staking.RewardPaid"
ACCOUNT_CREATED = "core.AccountCreated"
FEES_CHARGED = "A.5b7d9f1a3c5e7092.FeeLedger.FeesCharged"

AMOUNT = "decimal(38,8)"


def amount(flat_fields: str, name: str, stype: str = "decimal(20,8)") -> F.Column:
    """Exact decimal of a field's text (NULL when absent or not exact)."""
    return convert_exact(field_value(F.col(flat_fields), name), stype)


def exact_sum(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col.cast(AMOUNT)), F.lit(0).cast(AMOUNT)).cast(AMOUNT)


def daily_purchase_volume(loaded: DataFrame) -> DataFrame:
    p = loaded.where(F.col("event_type") == MARKET_PURCHASED)
    return p.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(amount("fields", "price").cast(AMOUNT)).cast(AMOUNT).alias("total_price"))


def daily_event_counts(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("tx_id").alias("n_tx"),
        F.countDistinct("payer").alias("n_payers"))


def hourly_event_counts(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy(hour_start(F.col("unix_time")).alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"))


def event_counts_rollup(loaded: DataFrame) -> DataFrame:
    rows = loaded.select("date", N.contract_of(F.col("event_type")).alias("contract"), "event_type")
    cube = rows.rollup("date", "contract", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3))
    return cube.select(level.cast("int").alias("level"), "date", "contract", "event_type", "n_events")


def contract_activity_daily(loaded: DataFrame) -> DataFrame:
    rows = loaded.withColumn("contract_address", N.contract_address(F.col("event_type"))).where(
        F.col("contract_address").isNotNull())
    return rows.groupBy("date", "contract_address").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("tx_id").alias("n_tx"),
        F.countDistinct("payer").alias("n_payers"), F.countDistinct("event_type").alias("n_event_types"))


def coin_movements_daily(loaded: DataFrame) -> DataFrame:
    rows = loaded.where(F.col("event_type").isin(COIN_DEPOSITED, COIN_WITHDRAWN, COIN_MINTED)).select(
        "date", "event_type", amount("fields", "amount").alias("amount"))

    def kind(t):
        return F.col("event_type") == F.lit(t)

    return rows.groupBy("date").agg(
        F.count_if(kind(COIN_DEPOSITED)).alias("n_deposits"),
        exact_sum(F.when(kind(COIN_DEPOSITED), F.col("amount"))).alias("deposited"),
        F.count_if(kind(COIN_WITHDRAWN)).alias("n_withdrawals"),
        exact_sum(F.when(kind(COIN_WITHDRAWN), F.col("amount"))).alias("withdrawn"),
        F.count_if(kind(COIN_MINTED)).alias("n_mints"),
        exact_sum(F.when(kind(COIN_MINTED), F.col("amount"))).alias("minted"),
    )


def account_net_coin_change(loaded: DataFrame) -> DataFrame:
    dep = loaded.where(F.col("event_type") == COIN_DEPOSITED).select(
        field_value(F.col("fields"), "to").alias("address"), amount("fields", "amount").alias("amt"),
        F.lit(True).alias("incoming"))
    wd = loaded.where(F.col("event_type") == COIN_WITHDRAWN).select(
        field_value(F.col("fields"), "from").alias("address"), amount("fields", "amount").alias("amt"),
        F.lit(False).alias("incoming"))
    rows = dep.unionByName(wd).where(F.col("address").isNotNull())
    agg = rows.groupBy("address").agg(
        F.count_if(F.col("incoming")).alias("n_in"),
        exact_sum(F.when(F.col("incoming"), F.col("amt"))).alias("received"),
        F.count_if(~F.col("incoming")).alias("n_out"),
        exact_sum(F.when(~F.col("incoming"), F.col("amt"))).alias("sent"),
    )
    return agg.withColumn("net", (F.col("received") - F.col("sent")).cast(AMOUNT))


def _top(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The k rows with the greatest measure, ties by key, ranked 1..k.

    `orderBy().limit()` plans as a per-partition top-k merged on one task, so
    only k rows per partition move; the final rank runs over those k rows.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_payers(loaded: DataFrame, k: int = 10) -> DataFrame:
    per = loaded.groupBy("payer").agg(F.countDistinct("tx_id").alias("n_tx"))
    return _top(per, "payer", "n_tx", k).select("rank", "payer", "n_tx")


def top_event_types(loaded: DataFrame, k: int = 10) -> DataFrame:
    per = loaded.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_events"))
    # One row per event type, so the total over all types is a small window.
    per = per.withColumn("total", F.sum("n_events").over(Window.partitionBy()))
    top = _top(per, "event_type", "n_events", k)
    return top.select(
        "rank", "event_type", "n_events", (F.col("n_events") / F.col("total")).cast("double").alias("share"))


def new_accounts_daily(loaded: DataFrame) -> DataFrame:
    rows = loaded.where(F.col("event_type") == ACCOUNT_CREATED).select(
        "date", field_value(F.col("fields"), "address").alias("address"))
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n_created"), F.countDistinct("address").alias("n_addresses"))


def transaction_event_summary(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("tx_id").agg(
        F.min("block_id").alias("block_id"), F.min("unix_time").alias("first_time"), F.min("payer").alias("payer"),
        F.count(F.lit(1)).alias("n_events"), F.array_sort(F.collect_set("event_type")).alias("event_types"))


def _accounts(loaded: DataFrame, *keep: str | F.Column) -> DataFrame:
    auth = F.filter(F.split(F.coalesce(F.col("authorizers"), F.lit("")), ","), lambda a: a != F.lit(""))
    accts = F.array_union(F.array(F.col("proposer"), F.col("payer")), auth)
    return loaded.select(*keep, F.explode(accts).alias("account")).where(F.col("account").isNotNull())


def daily_active_accounts(loaded: DataFrame) -> DataFrame:
    return _accounts(loaded, "date").groupBy("date").agg(F.countDistinct("account").alias("n_accounts"))


def account_retention_weekly(loaded: DataFrame) -> DataFrame:
    """Per week in which accounts were first active, and per week since: how many of them were active again.

    Weeks start on Monday, UTC. Weeks without any of the accounts have a row too.
    """
    active = _accounts(loaded, F.trunc("date", "week").alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("account"))).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per pair of weeks at most.
    rows = cohorts.groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n"), F.max("week").alias("last"))
    rows = rows.withColumn("last", F.max("last").over(Window.partitionBy()))
    return rows.select("cohort_week", "n", F.posexplode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week_no", "week")).select(
        "cohort_week", "week_no", F.try_element_at("n", F.col("cohort_week")).alias("n_accounts"), F.coalesce(F.try_element_at("n", F.col("week")), F.lit(0)).alias("n_active"))


def contract_fee_costs(loaded: DataFrame) -> DataFrame:
    """Per contract: the transactions that use it and their fees.

    A transaction's whole fee counts for each contract that it uses, but for the ledger that charges it.
    """
    charged = F.col("event_type") == FEES_CHARGED
    tx = loaded.select("tx_id", charged.alias("charged"), N.contract_of(F.col("event_type")).alias("contract"), F.when(charged, amount("fields", "amount")).alias("fee")).groupBy("tx_id").agg(
        F.bool_or("charged").alias("charged"), exact_sum(F.col("fee")).alias("fee"), F.collect_set("contract").alias("contracts"))
    uses = tx.select("charged", "fee", F.explode("contracts").alias("contract")).where(F.col("contract") != FEES_CHARGED.rpartition(".")[0])
    return uses.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("charged").alias("n_charged"), exact_sum(F.col("fee")).alias("total_fees"), F.max("fee").alias("max_fee"))


def address_roles(loaded: DataFrame) -> DataFrame:
    """Per address, event type and role: the events in which the address has the role, and their first and last time.

    Roles are proposer, payer, authorizer and "payload:" with the name of the field that holds the address. Case and a
    leading 0x make no difference.
    """
    role = lambda name, address: F.struct(name.alias("role"), N.normalize_address(address).alias("address"))
    held = F.filter("fields", lambda f: (f["type"] == F.lit("Address")) & f["value"].isNotNull())
    roles = F.array_distinct(F.concat(
        F.array(role(F.lit("proposer"), F.col("proposer")), role(F.lit("payer"), F.col("payer"))),
        F.transform(F.split(F.coalesce("authorizers", F.lit("")), ","), lambda a: role(F.lit("authorizer"), a)),
        F.transform(held, lambda f: role(F.concat(F.lit("payload:"), f["name"]), f["value"]))))
    rows = loaded.select("event_type", "unix_time", F.inline(roles)).where(F.col("address") != "")
    return rows.groupBy("address", "event_type", "role").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("unix_time").alias("first_time"), F.max("unix_time").alias("last_time"))


def staking_rewards_by_node(loaded: DataFrame) -> DataFrame:
    rows = loaded.where(F.col("event_type") == STAKING_REWARD_PAID).select(
        "date", field_value(F.col("fields"), "nodeID").alias("nodeID"),
        field_value(F.col("fields"), "delegatorID").alias("delegatorID"),
        amount("fields", "amount").alias("amt")).where(F.col("nodeID").isNotNull())
    return rows.groupBy("nodeID").agg(
        F.count(F.lit(1)).alias("n_rewards"), exact_sum(F.col("amt")).alias("total"),
        F.countDistinct("delegatorID").alias("n_delegators"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def oracle_quotes(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("event_type") == ORACLE_PRICE_UPDATED).select(
        "date", "unix_time",
        field_value(F.col("fields"), "pair").alias("pair"),
        amount("fields", "price", "decimal(19,8)").alias("price"),
        amount("fields", "round", "decimal(38,0)").alias("round"),
    ).where(F.col("pair").isNotNull() & F.col("price").isNotNull())


def oracle_price_daily_ohlc(loaded: DataFrame) -> DataFrame:
    q = oracle_quotes(loaded)
    order = F.struct("unix_time", "round", "price")
    return q.groupBy("pair", "date").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("n_updates"))


def account_activity_sessions(loaded: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per payer: maximal runs with at most `gap_seconds` between consecutive events.

    Events are first reduced to (payer, unix_time) counts, so identical and
    same-second events of a hot payer collapse before the window sort; session
    ids come from a running sum of gap starts.
    """
    per_second = loaded.groupBy("payer", "unix_time").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("tx_id").alias("txs"))
    w = Window.partitionBy("payer").orderBy("unix_time")
    starts = per_second.withColumn(
        "new_session", F.coalesce((F.col("unix_time") - F.lag("unix_time").over(w)) > gap_seconds, F.lit(True)))
    sessions = starts.withColumn("session_start", F.max(
        F.when(F.col("new_session"), F.col("unix_time"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tx = sessions.select("payer", "session_start", F.explode("txs").alias("tx_id")).groupBy(
        "payer", "session_start").agg(F.countDistinct("tx_id").alias("n_tx"))
    agg = sessions.groupBy("payer", "session_start").agg(
        F.max("unix_time").alias("session_end"), F.sum("n").alias("n_events"))
    return agg.join(tx, ["payer", "session_start"]).select(
        "payer", "session_start", "session_end", F.col("n_events").cast("bigint"), "n_tx")
