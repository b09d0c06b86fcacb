"""Flattening the raw event log: payload fields as values, split by event type.

The raw log holds one row per emitted event with its transaction envelope and
a self-describing JSON payload. `parse_events` parses each payload exactly once
and keeps every row; the other operators here select from its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.functions.payload import FIELDS_TYPE, apply_field_rule, field_value, merge_repeated, packed_values, parse_payload, raw_fields
from blocktables.functions.time import date_of_seconds, day_of_log_file

ENVELOPE = ["block_id", "tx_id", "proposer", "payer", "authorizers", "unix_time", "event_type"]
RAW_COLUMNS = ENVELOPE + ["payload"]
FLAT_COLUMNS = ["date", "unix_time", "block_id", "tx_id", "proposer", "payer", "authorizers", "event_type", "fields"]
#: Schema of stored flattened rows.
FLAT_SCHEMA = ("date date, unix_time bigint, block_id string, tx_id string, proposer string, payer string, authorizers string, "
               f"fields {FIELDS_TYPE}, event_type string, log_file string")


def parse_events(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed payload.

    Adds `valid` (payload is JSON without duplicate keys and `value.fields` is an
    array), `all_fields` (field rule per field, repeats kept, with the tag as
    written) and `fields` (repeated names merged: first position, last value).
    Both arrays are NULL for invalid payloads. The parse sits below a generator
    so that later filters on `valid` or `fields` are not pushed under it and the
    JSON is parsed once per row.
    """
    raw = spread(raw)
    keep = [c for c in raw.columns if c not in ("_arr", "all_fields", "fields", "valid")]
    step = raw.select(*keep, apply_field_rule(raw_fields(parse_payload(F.col("payload")))).alias("all_fields"))
    step = step.select(*keep, "all_fields", merge_repeated(F.col("all_fields")).alias("fields"))
    return step.select(
        *keep,
        F.inline_outer(F.array(F.struct(
            F.col("all_fields").isNotNull().alias("valid"),
            F.col("all_fields").alias("all_fields"),
            F.col("fields").alias("fields"),
        ))),
    )


def spread(raw: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's parallelism when its scan yields fewer tasks.

    Parsing is the costly step, so a raw log stored as one large row group
    would otherwise parse on a single core. Inputs already split into at
    least as many scan tasks, as any large table is, are left untouched.
    """
    if raw.isStreaming:
        return raw
    n = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(n) if raw.rdd.getNumPartitions() < n else raw


def flattened(parsed: DataFrame) -> DataFrame:
    """Rows with a valid payload and at least one field, in flattened form.

    Columns: date, unix_time, block_id, tx_id, proposer, payer, authorizers
    (empty as NULL), event_type, fields, plus log_file and payload for lineage.
    """
    rows = parsed.where(F.col("valid") & (F.size("fields") > 0))
    return rows.select(
        date_of_seconds(F.col("unix_time")).alias("date"),
        "unix_time", "block_id", "tx_id", "proposer", "payer",
        F.nullif(F.col("authorizers"), F.lit("")).alias("authorizers"),
        "event_type",
        F.col("fields").cast("array<struct<name:string,type:string,value:string>>").alias("fields"),
        "log_file", "payload",
    )


def packed_events(parsed: DataFrame) -> DataFrame:
    """Events with at least one field, their values packed into the text `events`; repeated names keep all their cells."""
    return parsed.where(F.col("valid") & (F.size("all_fields") > 0)).select(
        date_of_seconds(F.col("unix_time")).alias("date"), "unix_time", "block_id", "tx_id", "proposer", "payer",
        F.nullif(F.col("authorizers"), F.lit("")).alias("authorizers"), "event_type", packed_values(F.col("all_fields")).alias("events"))


def payload_fields_long(parsed: DataFrame) -> DataFrame:
    """One row per field of every valid payload, in payload order, repeats kept."""
    rows = parsed.where(F.col("valid"))
    return rows.select(
        "log_file", "block_id", "tx_id", "event_type", "unix_time",
        F.posexplode("all_fields").alias("pos", "f"),
    ).select(
        "log_file", "block_id", "tx_id", "event_type", "unix_time",
        F.col("pos").cast("int").alias("pos"),
        F.col("f.name").alias("name"), F.col("f.type").alias("type"),
        F.col("f.value").alias("value"), F.col("f.raw_type").alias("raw_type"),
    )


def merged_field_rows(flat: DataFrame, *extra: str) -> DataFrame:
    """One row per (flattened row, merged field) with the field's 0-based index."""
    return flat.select(
        "event_type", "unix_time", *extra, F.posexplode("fields").alias("idx", "f")
    ).select("event_type", "unix_time", *extra, "idx",
             F.col("f.name").alias("field_name"), F.col("f.type").alias("tag"), F.col("f.value").alias("value"))


def duplicate_field_report(parsed: DataFrame) -> DataFrame:
    """Field names repeated inside one event, per (event_type, field_name).

    n_events counts such events (identical rows each); tags are the sorted
    distinct field-rule tags of the repeated occurrences; last_tags those of
    the last occurrence in each event, which the merged column keeps.
    """
    rows = parsed.where(F.col("valid")).select("event_type", "all_fields")
    names = rows.select(
        "event_type", "all_fields",
        F.explode(F.array_distinct(F.transform("all_fields", lambda f: f["name"]))).alias("field_name"),
    )
    occ = names.select(
        "event_type", "field_name",
        F.filter("all_fields", lambda f: f["name"] == F.col("field_name")).alias("occ"),
    ).where(F.size("occ") > 1)
    per_event = occ.select(
        "event_type", "field_name",
        F.transform("occ", lambda f: f["type"]).alias("tags"),
        F.element_at("occ", -1)["type"].alias("last_tag"),
    )
    return per_event.groupBy("event_type", "field_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags"),
        F.array_sort(F.collect_set("last_tag")).alias("last_tags"),
    )


def wide_columns(flat: DataFrame, columns: list[tuple[str, str]]) -> list:
    """One text column per (field name, output name), NULL when absent from the row."""
    out = []
    for field_name, alias in columns:
        out.append(field_value(F.col("fields"), field_name).alias(alias))
    return out
