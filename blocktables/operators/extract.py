"""Extraction: from block headers, stored block records and transactions to raw event rows.

Flow for a set of days: resolve headers (latest fetch per height), attach the
decoded record of each block, keep usable blocks, explode their events, look up
each event's transaction, truncate each block at its first failed lookup,
order and project the raw columns. Loss reports sit beside the main flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions.time import date_of_timestamp, epoch_seconds
from blocktables.operators.common import checkpointed, join_lookup
from blocktables.operators.sequence import with_previous, with_sequence
from blocktables.sources.block_store import block_id_of, decode_block_records, list_block_objects

HEADER_COLUMNS = ["height", "block_id", "ts", "n_collections", "sealed", "fetched_at"]
TX_COLUMNS = ["height", "event_index", "tx_id", "proposer", "payer", "authorizers"]
RAW_LOG_COLUMNS = ["height", "event_index", "block_id", "tx_id", "proposer", "payer", "authorizers",
                   "unix_time", "event_type", "payload"]


def latest_headers(headers: DataFrame) -> DataFrame:
    """One header per height from its latest fetch, plus `ever_sealed` (any fetch sealed)."""
    latest = headers.groupBy("height").agg(
        F.max_by(F.struct(*[c for c in HEADER_COLUMNS if c != "height"]), F.col("fetched_at")).alias("h"),
        F.bool_or("sealed").alias("ever_sealed"))
    return latest.select("height", "h.block_id", "h.ts", "h.n_collections", "h.sealed", "h.fetched_at",
                         "ever_sealed")


def scan_block_range(headers: DataFrame, lo: int, hi: int) -> DataFrame:
    """Headers with height in [lo, hi], one per height; sealed when any fetch says so."""
    rows = headers.where(F.col("height").between(lo, hi))
    return latest_headers(rows).select(
        "height", "block_id", "ts", "n_collections", F.col("ever_sealed").alias("sealed"), "fetched_at")


def sealed_blocks(headers: DataFrame) -> DataFrame:
    """Heights with any sealed fetch, with their latest header and UTC day."""
    return latest_headers(headers).where("ever_sealed").withColumn("day", date_of_timestamp(F.col("ts")))


def latest_sealed_block(headers: DataFrame) -> DataFrame:
    """The highest sealed block (no row when nothing is sealed)."""
    top = sealed_blocks(headers).agg(F.max_by(F.struct("height", "block_id", "ts"), F.col("height")).alias("t"))
    return top.where(F.col("t").isNotNull()).select("t.height", "t.block_id", "t.ts")


def day_height_range(headers: DataFrame) -> DataFrame:
    """First and last sealed height and sealed block count per UTC day."""
    return sealed_blocks(headers).groupBy("day").agg(
        F.min("height").alias("first_height"), F.max("height").alias("last_height"),
        F.count(F.lit(1)).alias("n_blocks"))


def header_refetch_changes(headers: DataFrame) -> DataFrame:
    """Heights fetched more than once and whether the seal or other fields changed."""
    g = headers.groupBy("height").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.countDistinct("sealed") > 1).alias("sealed_changed"),
        (F.count_distinct(F.struct("block_id", "ts", "n_collections")) > 1).alias("other_changed"))
    return g.where(F.col("n_fetches") > 1)


def block_time_gaps(headers: DataFrame) -> DataFrame:
    """Seconds and height steps between consecutive headers, in height order."""
    h = latest_headers(headers).select("height", "ts")
    prev = with_previous(h, "height", ["ts"])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    return prev.where(F.col("prev_height").isNotNull()).select(
        "height", "prev_height", gap.cast("double").alias("gap_seconds"),
        (F.col("height") - F.col("prev_height")).alias("height_step"))


def objects_of_days(headers: DataFrame, objects: DataFrame, days: list) -> DataFrame:
    """The stored objects of the days' sealed blocks, chosen by name before any content is decoded."""
    wanted = sealed_blocks(headers).where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days])).select("block_id")
    named = objects.withColumn("block_id", block_id_of(F.col("path")))
    return join_lookup(named, checkpointed(wanted), "block_id", "left_semi").select(*objects.columns)


def join_block_records(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Each latest header that has a stored object, with its decode outcome."""
    rec = decode_block_records(objects)
    h = latest_headers(headers)
    return h.join(rec, "block_id", "inner").select(
        "height", "block_id", "ts", "n_collections", "record_ts", "decode_error",
        F.when(F.col("decode_error").isNull(), F.size("events")).cast("int").alias("n_events"),
        "events", "ever_sealed")


def find_missing_blocks(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Latest headers whose block has no stored object."""
    have = list_block_objects(objects).select("block_id")
    return latest_headers(headers).join(have, "block_id", "left_anti").select("height", "block_id", "ts")


def find_orphan_objects(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Leftover files (not block objects) and objects of blocks absent from the headers."""
    named = objects.select("path", "size_bytes", block_id_of(F.col("path")).alias("block_id"))
    known = headers.select("block_id").distinct()
    leftovers = named.where(F.col("block_id").isNull()).select("path", F.lit("leftover").alias("kind"), "size_bytes")
    orphans = named.where(F.col("block_id").isNotNull()).join(known, "block_id", "left_anti").select(
        "path", F.lit("orphan").alias("kind"), "size_bytes")
    return leftovers.unionByName(orphans)


def usable_blocks(joined: DataFrame) -> DataFrame:
    """Blocks whose record decoded, with n_collections > 0 and at least one event."""
    return joined.where(F.col("decode_error").isNull() & (F.col("n_collections") > 0) & (F.col("n_events") > 0))


def filter_usable_blocks(headers: DataFrame, objects: DataFrame) -> DataFrame:
    return usable_blocks(join_block_records(headers, objects)).select("height", "block_id", "n_events")


def explode_block_events(blocks: DataFrame) -> DataFrame:
    """One row per event of usable blocks, with its 0-based position; identical events stay apart."""
    return blocks.select("height", "block_id", "ts", "record_ts", "ever_sealed", F.explode("events").alias("e")).select(
        "height", F.col("e.event_index").alias("event_index"), "block_id",
        F.col("e.tx_id").alias("tx_id"), F.col("e.type").alias("event_type"), F.col("e.payload").alias("payload"),
        "ts", "record_ts", "ever_sealed")


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per tx_id; repeated rows of the table are copies."""
    return transactions.select("tx_id", "proposer", "payer", "authorizers").dropDuplicates(["tx_id"])


def enrich_with_transactions(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attach proposer, payer and authorizers by tx_id, with `tx_found`.

    A shuffle join on tx_id: the transaction table grows with the data, so it
    is not broadcast; AQE may still pick a broadcast when it turns out small.
    """
    tx = distinct_transactions(transactions).withColumn("_found", F.lit(True))
    out = events.join(tx, "tx_id", "left")
    return out.withColumn("tx_found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def with_first_failure(enriched: DataFrame) -> DataFrame:
    """Adds `first_fail`: the block's smallest event_index with a failed lookup (NULL if none)."""
    w = Window.partitionBy("height")
    return enriched.withColumn("first_fail", F.min(F.when(~F.col("tx_found"), F.col("event_index"))).over(w))


def truncate_at_failed_lookup(enriched: DataFrame) -> DataFrame:
    """Events before their block's first failed transaction lookup."""
    marked = with_first_failure(enriched)
    return marked.where(F.col("first_fail").isNull() | (F.col("event_index") < F.col("first_fail"))).drop("first_fail")


def drop_failed_transactions(enriched: DataFrame) -> DataFrame:
    """The alternative rule: drop only events whose lookup failed."""
    return enriched.where("tx_found")


def order_block_events(kept: DataFrame) -> DataFrame:
    """Write order: seq = 1-based rank of (height, event_index)."""
    return with_sequence(kept.select("height", "event_index"), "height", ["event_index"])


def find_unresolved_transactions(enriched: DataFrame, *by: str) -> DataFrame:
    """Distinct (height, tx_id) whose lookup failed, with the block's events lost by truncation, and the block's columns `by`."""
    marked = with_first_failure(enriched).withColumn(
        "block_events", F.count(F.lit(1)).over(Window.partitionBy("height")))
    failed = marked.where(~F.col("tx_found"))
    return failed.groupBy(*by, "height", "tx_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.first("block_events") - F.first("first_fail")).cast("bigint").alias("lost_after"))


def block_event_stats(events: DataFrame) -> DataFrame:
    """Per usable block: events, distinct transactions, distinct types and the most frequent type."""
    per_type = events.groupBy("height", "event_type").agg(F.count(F.lit(1)).alias("n"))
    top = per_type.groupBy("height").agg(
        F.min_by("event_type", F.struct((-F.col("n")).alias("neg"), F.col("event_type"))).alias("top_type"),
        F.count(F.lit(1)).alias("n_types"), F.sum("n").alias("n_events"))
    tx = events.groupBy("height").agg(F.countDistinct("tx_id").alias("n_tx"))
    return top.join(tx, "height").select(
        "height", F.col("n_events").cast("bigint"), "n_tx", F.col("n_types").cast("bigint"), "top_type")


def raw_rows(kept: DataFrame) -> DataFrame:
    """Raw log columns of kept events (plus `day` when present).

    authorizers are comma-joined in order ("" when empty or NULL); unix_time
    is the record time floored to whole seconds; payloads lose trailing white
    space.
    """
    extra = ["day"] if "day" in kept.columns else []
    return kept.select(
        "height", "event_index", "block_id", "tx_id", "proposer", "payer",
        F.coalesce(F.array_join("authorizers", ","), F.lit("")).alias("authorizers"),
        epoch_seconds(F.col("record_ts")).alias("unix_time"), "event_type",
        F.regexp_replace("payload", r"\s+$", "").alias("payload"), *extra,
    )


def sealed_events(headers: DataFrame, objects: DataFrame, days: list | None = None) -> DataFrame:
    """The events of usable sealed blocks whose header day is in `days` (all days when None), before any lookup."""
    if days is not None:
        objects = objects_of_days(headers, objects, days)
    joined = join_block_records(headers, objects).where("ever_sealed").withColumn(
        "day", date_of_timestamp(F.col("ts")))
    if days is not None:
        joined = joined.where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days]))
    return usable_blocks(joined).select(
        "height", "block_id", "record_ts", "day", F.explode("events").alias("e")).select(
        "height", F.col("e.event_index").alias("event_index"), "block_id", F.col("e.tx_id").alias("tx_id"),
        F.col("e.type").alias("event_type"), F.col("e.payload").alias("payload"), "record_ts", "day")


def extract_raw_log(headers: DataFrame, objects: DataFrame, transactions: DataFrame,
                    days: list | None = None, on_missing_tx: str = "truncate") -> DataFrame:
    """Raw event rows of sealed blocks whose header day is in `days` (all days when None).

    Adds `day`, the UTC day of the header time, for writing one raw log per day.
    `on_missing_tx` is "truncate" (keep events before a block's first failed
    lookup) or "drop" (drop only the failed events).
    """
    if on_missing_tx not in ("truncate", "drop"):
        raise ValueError(f"on_missing_tx must be 'truncate' or 'drop', not {on_missing_tx!r}")
    enriched = enrich_with_transactions(sealed_events(headers, objects, days), transactions)
    kept = truncate_at_failed_lookup(enriched) if on_missing_tx == "truncate" else drop_failed_transactions(enriched)
    return raw_rows(kept)


def block_outcomes(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Every sealed block with its record and the first `outcome` that holds: missing, undecodable, no_collections, no_events or usable."""
    b = sealed_blocks(headers).join(decode_block_records(objects).withColumn("stored", F.lit(True)), "block_id", "left")
    return b.withColumn("outcome", F.when(F.col("stored").isNull(), F.lit("missing"))
                        .when(F.col("decode_error").isNotNull(), F.lit("undecodable"))
                        .when(F.col("n_collections") <= 0, F.lit("no_collections"))
                        .when(F.size("events") == 0, F.lit("no_events"))
                        .otherwise(F.lit("usable")))


def extraction_losses(headers: DataFrame, objects: DataFrame, transactions: DataFrame, days: list) -> tuple[DataFrame, DataFrame]:
    """What extracting some days loses: (day, height, block_id, outcome) of unusable blocks, and (day, height, tx_id, n_events, lost_after)
    of transactions whose lookup failed."""
    blocks = block_outcomes(headers, objects_of_days(headers, objects, days)).where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days]))
    lost = blocks.where("outcome <> 'usable'").select("day", "height", "block_id", "outcome")
    events = blocks.where("outcome = 'usable'").select("day", "height", F.explode("events").alias("e")).select("day", "height", "e.event_index", "e.tx_id")
    return lost, find_unresolved_transactions(enrich_with_transactions(events, transactions), "day")


def extraction_report(headers: DataFrame, objects: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day of sealed blocks: blocks by first outcome, and events kept or lost."""
    # One narrow row per block leaves the decoding, so that no payload is decoded twice or shuffled.
    b = block_outcomes(headers, objects).select("day", "block_id", "outcome", F.when(F.col("outcome") == "usable", F.transform(
        "events", lambda e: F.struct(e["event_index"].alias("event_index"), e["tx_id"].alias("tx_id")))).alias("events"))
    b = checkpointed(b)
    looked_up = enrich_with_transactions(b.select("block_id", F.explode("events").alias("e")).select("block_id", "e.*"), transactions)
    failed = looked_up.groupBy("block_id").agg(F.min(F.when(~F.col("tx_found"), F.col("event_index"))).alias("first_fail"))
    events = F.coalesce(F.size("events"), F.lit(0))
    kept = F.coalesce(F.size(F.filter("events", lambda e: F.col("first_fail").isNull() | (e["event_index"] < F.col("first_fail")))), F.lit(0))
    counted = b.join(failed, "block_id", "left").select("day", "outcome", events.alias("events"), kept.alias("kept"))
    return counted.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o)
          for o in ("missing", "undecodable", "no_collections", "no_events", "usable")],
        F.sum("events").cast("bigint").alias("events"), F.sum("kept").cast("bigint").alias("kept"),
        F.sum(F.col("events") - F.col("kept")).cast("bigint").alias("lost"))


def events_kept_by_block(objects: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per decoded block object: the number of its events before the first failed transaction lookup."""
    events = decode_block_records(objects).select("block_id", F.explode("events").alias("e")).select("block_id", "e.event_index", "e.tx_id")
    per_block = enrich_with_transactions(events, transactions).groupBy("block_id").agg(
        F.min(F.when(~F.col("tx_found"), F.col("event_index"))).alias("first_fail"), F.count(F.lit(1)).alias("n_events"))
    return per_block.select("block_id", F.coalesce("first_fail", "n_events").alias("n_kept"))


def find_days_to_rerun(headers: DataFrame, objects: DataFrame, transactions: DataFrame, delay_hours: int = 1) -> DataFrame:
    """Per day: the rows that a run `delay_hours` after its end could extract, and those that can be extracted by now.

    A day is to be run again when headers, seals or objects came after its run. Both results read the same object of a
    block, so they differ by whole blocks, and blocks are compared instead of rows.
    """
    run_start = lambda day: F.timestamp_seconds((F.unix_date(day) + 1) * 86400 + delay_hours * 3600)
    now = sealed_blocks(headers).select("day", "height", "block_id", "n_collections", F.lit(False).alias("earlier"))
    # A height can belong to the day of any of its fetches; the last one before that day's run decides.
    days = headers.select("height", date_of_timestamp(F.col("ts")).alias("day")).distinct()
    seen = headers.join(days, "height").where(F.col("fetched_at") <= run_start(F.col("day"))).groupBy("day", "height").agg(
        F.max_by(F.struct("block_id", "n_collections", date_of_timestamp(F.col("ts")).alias("day")), "fetched_at").alias("h"), F.bool_or("sealed").alias("sealed"))
    seen = seen.where(F.col("sealed") & (F.col("h.day") == F.col("day"))).select("day", "height", "h.block_id", "h.n_collections", F.lit(True).alias("earlier"))
    kept = events_kept_by_block(objects, transactions).join(list_block_objects(objects).select("block_id", "modified_at"), "block_id")
    blocks = now.unionByName(seen).where(F.col("n_collections") > 0).join(kept, "block_id").where(~F.col("earlier") | (F.col("modified_at") <= run_start(F.col("day"))))
    blocks = blocks.groupBy("day", "height", "block_id").agg(
        F.max("n_kept").cast("bigint").alias("n"), F.bool_or("earlier").alias("then"), F.bool_or(~F.col("earlier")).alias("now")).where("n > 0")
    rows = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    found = blocks.groupBy("day").agg(
        rows(F.col("then")).alias("n_then"), rows(F.col("now")).alias("n_now"), rows(~F.col("then")).alias("n_missed"), rows(~F.col("now")).alias("n_stale"))
    return found.withColumn("rerun", (F.col("n_missed") > 0) | (F.col("n_stale") > 0))


# Reference SQL (DuckDB, tables as views under their names) for two header reports.
DAY_HEIGHT_RANGE_SQL = """
with h as (select height, arg_max(ts, fetched_at) ts, bool_or(sealed) s from block_headers group by height)
select cast(timezone('UTC', ts) as date) as day, min(height) as first_height, max(height) as last_height,
       count(*) as n_blocks
from h where s group by 1"""

MISSING_BLOCKS_SQL = """
with h as (select height, arg_max(block_id, fetched_at) block_id, arg_max(ts, fetched_at) ts
           from block_headers group by height),
o as (select regexp_extract(path, '([0-9a-f]{64})\\.json$', 1) b from block_objects
      where regexp_matches(path, '/[0-9a-f]{64}\\.json$'))
select height, block_id, ts from h where block_id not in (select b from o)"""
