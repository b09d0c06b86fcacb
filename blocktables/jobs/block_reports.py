"""Jobs over block headers, stored block objects and transactions.

Each takes (spark, tables folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.operators import analytics as A
from blocktables.operators import extract as X
from blocktables.operators.patterns import event_order_faults
from blocktables.sources.block_store import decode_block_records as _decode
from blocktables.sources.block_store import list_block_objects
from blocktables.tables import block_headers, block_objects, block_transactions


def _events(spark: SparkSession, root: str) -> DataFrame:
    joined = X.join_block_records(block_headers(spark, root), block_objects(spark, root))
    return X.explode_block_events(X.usable_blocks(joined))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return X.enrich_with_transactions(_events(spark, root), block_transactions(spark, root))


def scan_block_range(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Resolved headers with height in [lo, hi]; by default the table's whole height span."""
    headers = block_headers(spark, root)
    if lo is None or hi is None:
        span = headers.agg(F.min("height").alias("lo"), F.max("height").alias("hi")).first()
        lo = span["lo"] if lo is None else lo
        hi = span["hi"] if hi is None else hi
    if lo is None or hi is None:
        return X.scan_block_range(headers, 0, -1)
    return X.scan_block_range(headers, lo, hi)


def latest_sealed_block(spark: SparkSession, root: str) -> DataFrame:
    """The highest sealed block."""
    return X.latest_sealed_block(block_headers(spark, root))


def day_height_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last sealed height of each UTC day."""
    return X.day_height_range(block_headers(spark, root))


def header_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Blocks fetched more than once and what changed between fetches."""
    return X.header_refetch_changes(block_headers(spark, root))


def block_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time and height step between consecutive headers."""
    return X.block_time_gaps(block_headers(spark, root))


def read_block_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored block objects by block id, leftovers ignored."""
    return list_block_objects(block_objects(spark, root))


def decode_block_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored block object decoded into its record, failures marked."""
    return _decode(block_objects(spark, root))


def join_block_records(spark: SparkSession, root: str) -> DataFrame:
    """Each resolved header with its stored record's decode outcome."""
    return X.join_block_records(block_headers(spark, root), block_objects(spark, root)).select(
        "height", "block_id", "ts", "n_collections", "record_ts", "decode_error", "n_events")


def filter_usable_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with a decoded record, a collection guarantee and at least one event."""
    return X.filter_usable_blocks(block_headers(spark, root), block_objects(spark, root))


def explode_block_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of every usable block."""
    return _events(spark, root).select("height", "event_index", "block_id", "tx_id", "event_type", "payload")


def enrich_with_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Events with their transaction envelope and a found flag."""
    return _enriched(spark, root).select(
        "height", "event_index", "tx_id", "tx_found", "proposer", "payer", "authorizers")


def truncate_at_failed_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Events before each block's first failed transaction lookup."""
    return X.truncate_at_failed_lookup(_enriched(spark, root)).select(*X.TX_COLUMNS)


def drop_failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Events whose transaction lookup succeeded."""
    return X.drop_failed_transactions(_enriched(spark, root)).select(*X.TX_COLUMNS)


def order_block_events(spark: SparkSession, root: str) -> DataFrame:
    """Write order of the kept events."""
    return X.order_block_events(X.truncate_at_failed_lookup(_enriched(spark, root)))


def find_missing_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Headers without a stored object."""
    return X.find_missing_blocks(block_headers(spark, root), block_objects(spark, root))


def find_orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects of unknown blocks and leftover files."""
    return X.find_orphan_objects(block_headers(spark, root), block_objects(spark, root))


def find_unresolved_transactions(spark: SparkSession, root: str) -> DataFrame:
    """(height, tx_id) pairs whose transaction lookup fails."""
    return X.find_unresolved_transactions(_enriched(spark, root))


def block_event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per usable block: events, transactions, types and the top type."""
    return X.block_event_stats(_events(spark, root))


def extraction_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocks by outcome and events kept or lost."""
    return X.extraction_report(block_headers(spark, root), block_objects(spark, root), block_transactions(spark, root))


def find_days_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Days whose nightly run missed blocks that came after it."""
    return X.find_days_to_rerun(block_headers(spark, root), block_objects(spark, root), block_transactions(spark, root))


#: The steps that moving a token takes, by kind of token.
TOKEN_MOVES = {
    "coin": [A.COIN_WITHDRAWN, A.COIN_DEPOSITED],
    "collectible": [A.COLLECTIBLE_WITHDRAW, A.COLLECTIBLE_DEPOSIT],
}


def event_order_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose events skip, repeat or swap the steps of moving a token."""
    events = X.extract_raw_log(block_headers(spark, root), block_objects(spark, root), block_transactions(spark, root))
    return event_order_faults(events, TOKEN_MOVES)
