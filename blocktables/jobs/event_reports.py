"""Jobs over the raw event log: each takes (spark, tables folder) and returns a DataFrame.

Reports on a few event types read and parse only their rows. The schema registry
is materialised before it is joined back for the row checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.operators import analytics as A
from blocktables.operators import approx as AP
from blocktables.operators import clusters as CL
from blocktables.operators import composites as CO
from blocktables.operators import gains as GA
from blocktables.operators import graph as G
from blocktables.operators import market as M
from blocktables.operators import patterns as PT
from blocktables.operators import quality as Q
from blocktables.operators.common import checkpointed
from blocktables.operators.checks import check_event_rows as _check_rows
from blocktables.operators.checks import loaded_from_parsed, registry_of
from blocktables.operators import flatten as FL
from blocktables.operators import registry as R
from blocktables.operators.flatten import flattened, parse_events
from blocktables.sinks.files import write_ddl_script
from blocktables.tables import raw_event_log, scratch_dir


def loaded(spark: SparkSession, root: str, *types: str) -> DataFrame:
    """Loaded events of the tables folder's raw log: all of them, or those of the given event types.

    A type's columns are resolved from its own rows alone, so the rows of other types need not be parsed.
    """
    raw = raw_event_log(spark, root)
    parsed = parse_events(raw.where(F.col("event_type").isin(*types)) if types else raw)
    return loaded_from_parsed(parsed, registry_of(parsed))


def daily_purchase_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and exact total price of marketplace purchases."""
    return A.daily_purchase_volume(loaded(spark, root, A.MARKET_PURCHASED))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and event type: events, distinct transactions and distinct payers."""
    return A.daily_event_counts(loaded(spark, root))


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC hour and event type."""
    return A.hourly_event_counts(loaded(spark, root))


def event_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Event counts by (day, contract, type) with subtotals and a grand total."""
    return A.event_counts_rollup(loaded(spark, root))


def contract_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and contract account: events, transactions, payers and event types."""
    return A.contract_activity_daily(loaded(spark, root))


def coin_movements_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily coin deposits, withdrawals and mints, counted and summed exactly."""
    return A.coin_movements_daily(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN, A.COIN_MINTED))


def account_net_coin_change(spark: SparkSession, root: str) -> DataFrame:
    """Per payload address: coin received, sent and net."""
    return A.account_net_coin_change(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))


def top_payers(spark: SparkSession, root: str) -> DataFrame:
    """The ten payers behind the most distinct transactions."""
    return A.top_payers(loaded(spark, root))


def top_event_types(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent event types with their share."""
    return A.top_event_types(loaded(spark, root))


def new_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created per day."""
    return A.new_accounts_daily(loaded(spark, root, A.ACCOUNT_CREATED))


def transaction_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per transaction."""
    return A.transaction_event_summary(loaded(spark, root))


def daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct proposers, payers and authorizers per day."""
    return A.daily_active_accounts(loaded(spark, root))


def account_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How many of the accounts first seen in a week are active in each later week."""
    return A.account_retention_weekly(loaded(spark, root))


def contract_fee_costs(spark: SparkSession, root: str) -> DataFrame:
    """What the transactions that use each contract cost in fees."""
    return A.contract_fee_costs(loaded(spark, root))


def frequent_event_sets(spark: SparkSession, root: str) -> DataFrame:
    """Event types that occur together in at least 1% of transactions."""
    return PT.frequent_event_sets(loaded(spark, root))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which an event type's volume is far from its usual one."""
    return PT.hourly_volume_anomalies(A.hourly_event_counts(loaded(spark, root)))


def market_floor_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the marketplace's open listings and the lowest price asked."""
    last_day = loaded(spark, root).agg(F.max("date")).first()[0]
    listings = M.listing_partials(M.listing_events(
        loaded(spark, root, A.MARKET_LISTING_CREATED, A.MARKET_PURCHASED, A.MARKET_LISTING_REMOVED).withColumn("day", F.col("date"))))
    return M.market_floor_price_daily(M.listing_state_from_partials(listings), last_day)


def staking_rewards_by_node(spark: SparkSession, root: str) -> DataFrame:
    """Staking rewards per node: count, exact total, delegators and span."""
    return A.staking_rewards_by_node(loaded(spark, root, A.STAKING_REWARD_PAID))


def oracle_price_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close per oracle price pair."""
    return A.oracle_price_daily_ohlc(loaded(spark, root, A.ORACLE_PRICE_UPDATED))


def account_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's activity split into sessions at gaps over 30 minutes."""
    return A.account_activity_sessions(loaded(spark, root))


def _stored(rows: DataFrame, name: str, *by: str) -> DataFrame:
    """Write a job's table to a new folder, split by the columns `by`, and read it back."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def check_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows with their reasons, as kept in a quarantine table split by day file."""
    parsed = parse_events(raw_event_log(spark, root))
    return _stored(_check_rows(parsed, registry_of(parsed)), "rejects", "log_file")


def flatten_all(spark: SparkSession, root: str) -> DataFrame:
    """Flattened rows of every day file (valid payload, at least one field)."""
    return flattened(parse_events(raw_event_log(spark, root)))


def infer_event_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The schema registry over the whole raw log, stored as a table."""
    return _stored(R.infer_event_schemas(flatten_all(spark, root)), "registry")


def distinct_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (event type, field signature) pairs with first sighting and count."""
    return R.distinct_signatures(flatten_all(spark, root))


def build_create_table_ddl(spark: SparkSession, root: str) -> DataFrame:
    """One create-table statement per event type, from the registry over all rows; also written as one text file."""
    ddl = checkpointed(R.build_create_table_ddl(registry_of(parse_events(raw_event_log(spark, root)))))
    write_ddl_script(ddl, scratch_dir(spark, "ddl"))
    return ddl


def event_type_names(spark: SparkSession, root: str) -> DataFrame:
    """Table, dataset and export names per event type, with collisions flagged."""
    return R.event_type_names(raw_event_log(spark, root))


def publish_dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the event tables as datasets, each once, with row counts and date span; fails if types share a dataset name."""
    path = scratch_dir(spark, "manifest")
    shared = R.publish_datasets(flatten_all(spark, root), path).collect()
    if shared:
        raise ValueError(f"event types that would share a dataset: {[r['event_types'] for r in shared]}")
    return spark.read.parquet(path)


def payload_fields_long(spark: SparkSession, root: str) -> DataFrame:
    """Long form of every valid payload: one row per field."""
    return FL.payload_fields_long(parse_events(raw_event_log(spark, root)))


def unnest_composite_values(spark: SparkSession, root: str) -> DataFrame:
    """The values inside the events' lists and dictionaries, one row each."""
    return CO.unnest_composites(raw_event_log(spark, root))


def merge_duplicate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field names repeated inside one event and the tags the merge keeps."""
    return FL.duplicate_field_report(parse_events(raw_event_log(spark, root)))


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per day file: exact copies of rows (kept, since copies can be real events)."""
    return Q.duplicate_event_rows(raw_event_log(spark, root))


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day file: rows dated outside the file's day."""
    return Q.late_events_report(raw_event_log(spark, root))


def raw_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day file and type: invalid, fieldless and flattened rows."""
    return Q.raw_row_reconciliation(parse_events(raw_event_log(spark, root)))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per type and field: first and last day seen and the tags carried."""
    return Q.schema_drift_report(flatten_all(spark, root))


def payload_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per type and field: presence, NULLs, distinct values and lengths."""
    return Q.payload_value_profile(flatten_all(spark, root))


def unknown_type_tags(spark: SparkSession, root: str) -> DataFrame:
    """Field tags outside the type map."""
    return Q.unknown_type_tags(flatten_all(spark, root))


def transaction_envelope_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose rows disagree on their envelope."""
    return Q.transaction_envelope_conflicts(raw_event_log(spark, root))


def envelope_payload_address_match(spark: SparkSession, root: str) -> DataFrame:
    """How often payload addresses equal the transaction's own accounts."""
    return Q.envelope_payload_address_match(loaded(spark, root))


# The service account whose events the address search and reach report follow.
SERVICE_ACCOUNT = "0xF3A90C6E21D85B47"


def event_search_by_address(spark: SparkSession, root: str, address: str = SERVICE_ACCOUNT) -> DataFrame:
    """Every loaded event field holding the given address."""
    return Q.event_search_by_address(loaded(spark, root), address)


def purchases_priced_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase valued at the latest COIN/USD quote at or before it."""
    return M.purchases_priced_asof(loaded(spark, root, A.MARKET_PURCHASED, A.ORACLE_PRICE_UPDATED))


def coin_gains_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Realised dollar gain per account, with coin sent matched to the oldest coin received."""
    return GA.coin_gains_fifo(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN, A.ORACLE_PRICE_UPDATED))


def collectible_holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """Who held each collectible from when until the next deposit."""
    return M.collectible_holding_periods(loaded(spark, root, A.COLLECTIBLE_DEPOSIT))


def account_activity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts clustered by what they do and how busily."""
    return CL.account_clusters(loaded(spark, root))


def account_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that send coin mostly among themselves."""
    return G.communities(checkpointed(G.coin_transfer_edges(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))))


def daily_active_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active accounts per day."""
    return AP.daily_active_accounts_approx(loaded(spark, root))


def distinct_tx_per_type_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct transactions per event type."""
    return AP.distinct_tx_per_type_approx(loaded(spark, root))


def coin_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of deposit and withdrawal amounts."""
    return AP.coin_amount_quantiles_approx(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))


def heavy_hitter_payers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Payers behind at least 1% of loaded events, in one pass."""
    return AP.heavy_hitter_payers(loaded(spark, root))


def sample_events_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Five uniformly drawn loaded events per event type."""
    return AP.sample_events_per_type(loaded(spark, root))


def coin_transfer_edges(spark: SparkSession, root: str) -> DataFrame:
    """Sender-to-receiver coin transfer edges."""
    return G.coin_transfer_edges(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))


def transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the transfer graph."""
    return G.connected_components(checkpointed(G.coin_transfer_edges(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))))


def account_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts over the transfer graph."""
    return G.pagerank(checkpointed(G.coin_transfer_edges(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))))


def reach_from_account(spark: SparkSession, root: str, source: str = SERVICE_ACCOUNT.lower()) -> DataFrame:
    """Transfer hops from the service account."""
    return G.reach_from(checkpointed(G.coin_transfer_edges(loaded(spark, root, A.COIN_DEPOSITED, A.COIN_WITHDRAWN))), source)
