"""Row checks and the set of loaded events.

A raw row is rejected, with sorted reasons, when:

* bad_payload: payload NULL, not JSON, duplicate keys, or value.fields not an array;
* null_envelope: block_id, tx_id, proposer, payer or unix_time is NULL;
* too_long: block_id over 128 characters, proposer or payer over 16, an
  Address value over 18, or any field value over 65535 UTF-8 bytes;
* bad_value: a non-NULL merged field value that does not convert exactly to
  its registry column's Spark type.

Loaded events are flattened rows (valid payload, at least one field) whose UTC
day equals their day file's day and that carry no reason. Identical rows are
separate events and are never collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.functions.types import (
    MAX_ACCOUNT_CHARS,
    MAX_ADDRESS_CHARS,
    MAX_BLOCK_ID_CHARS,
    MAX_TEXT_BYTES,
    fits_sql,
)
from blocktables.functions.time import date_of_seconds, day_of_log_file
from blocktables.operators.common import checkpointed, join_lookup
from blocktables.operators.flatten import flattened, parse_events
from blocktables.operators.registry import infer_event_schemas


def type_maps(registry: DataFrame) -> DataFrame:
    """One row per event type: map of field name -> Spark type name."""
    return registry.groupBy("event_type").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "spark_type"))).alias("type_map"))


def with_reasons(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every parsed row with `reasons`, the sorted reject reasons (empty when accepted).

    The registry's per-type maps are joined on event_type; they are
    materialised and broadcast only under a checked row count.
    """
    maps = checkpointed(type_maps(registry))
    rows = join_lookup(parsed, maps, "event_type", "left")
    bad_value = F.expr(
        "exists(fields, f -> f.value IS NOT NULL AND NOT "
        + fits_sql("f.value", "coalesce(try_element_at(type_map, f.name), 'string')")
        + ")"
    )
    too_long_field = F.expr(
        f"exists(fields, f -> (f.type = 'Address' AND char_length(f.value) > {MAX_ADDRESS_CHARS}) "
        f"OR octet_length(f.value) > {MAX_TEXT_BYTES})"
    )
    null_env = (F.col("block_id").isNull() | F.col("tx_id").isNull() | F.col("proposer").isNull()
                | F.col("payer").isNull() | F.col("unix_time").isNull())
    too_long = ((F.char_length("block_id") > MAX_BLOCK_ID_CHARS) | (F.char_length("proposer") > MAX_ACCOUNT_CHARS)
                | (F.char_length("payer") > MAX_ACCOUNT_CHARS) | (F.col("valid") & too_long_field))
    reasons = F.array_compact(F.array(
        F.when(~F.col("valid"), F.lit("bad_payload")),
        F.when(F.col("valid") & bad_value, F.lit("bad_value")),
        F.when(null_env, F.lit("null_envelope")),
        F.when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")),
    ))
    return rows.withColumn("reasons", reasons).drop("type_map")


def registry_of(parsed: DataFrame) -> DataFrame:
    """Registry over every row with a valid payload and at least one field, materialised."""
    return checkpointed(infer_event_schemas(flattened(parsed)))


def check_event_rows(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Rejected rows with their reasons (all files, identical rows each)."""
    checked = with_reasons(parsed, registry)
    return checked.where(F.size("reasons") > 0).select(
        "log_file", "block_id", "tx_id", "event_type", "unix_time", "reasons")


def loaded_from_parsed(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Loaded events in flattened form, plus log_file and payload."""
    checked = with_reasons(parsed, registry).where(
        (F.size("reasons") == 0)
        & (date_of_seconds(F.col("unix_time")) == day_of_log_file(F.col("log_file"))))
    return flattened(checked)


def loaded_events(raw: DataFrame) -> DataFrame:
    """Loaded events of a raw log, with the registry inferred over the whole log."""
    parsed = parse_events(raw)
    return loaded_from_parsed(parsed, registry_of(parsed))
