"""Data-quality reports over the raw log: copies, late rows, reconciliation, drift and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.functions import names as N
from blocktables.functions.time import date_of_seconds, day_of_log_file
from blocktables.functions.types import KNOWN_TAGS
from blocktables.operators.flatten import RAW_COLUMNS, merged_field_rows

ALL_RAW_COLUMNS = RAW_COLUMNS + ["log_file"]


def duplicate_event_rows(raw: DataFrame) -> DataFrame:
    """Per day file: rows, distinct rows, extra copies and the largest copy count.

    Rows are first counted per distinct row (a map-side reduced shuffle on the
    whole row), then per file; nothing is removed.
    """
    per_row = raw.groupBy(*ALL_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    g = per_row.groupBy("log_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.max("copies").alias("max_copies"))
    return g.select("log_file", F.col("n_rows").cast("bigint"), "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_extra"),
                    F.col("max_copies").cast("bigint"))


def late_events_report(raw: DataFrame) -> DataFrame:
    """Per day file: rows dated after or before the file's day, and late rows also in their own day's file."""
    rows = raw.withColumn("file_day", day_of_log_file(F.col("log_file"))).withColumn(
        "date", date_of_seconds(F.col("unix_time")))
    # Distinct rows present in the file of their own date.
    own = rows.where(F.col("date") == F.col("file_day")).select(*RAW_COLUMNS).distinct().withColumn(
        "_in_own", F.lit(True))
    late = rows.where(F.col("date") > F.col("file_day"))
    late_marked = late.join(own, [late[c].eqNullSafe(own[c]) for c in RAW_COLUMNS], "left").select(
        late["log_file"], F.coalesce(own["_in_own"], F.lit(False)).alias("_in_own"))
    late_counts = late_marked.groupBy("log_file").agg(F.count_if("_in_own").alias("n_late_elsewhere"))
    g = rows.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("date") > F.col("file_day")).alias("n_late"),
        F.count_if(F.col("date") < F.col("file_day")).alias("n_early"))
    return g.join(late_counts, "log_file", "left").select(
        "log_file", "n_rows", "n_late", "n_early",
        F.coalesce(F.col("n_late_elsewhere"), F.lit(0)).cast("bigint").alias("n_late_elsewhere"))


def raw_row_reconciliation(parsed: DataFrame) -> DataFrame:
    """Per (log_file, event_type): raw rows split into invalid, fieldless and flattened."""
    return parsed.groupBy("log_file", "event_type").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("valid") & (F.size("fields") == 0)).alias("n_fieldless"),
        F.count_if(F.col("valid") & (F.size("fields") > 0)).alias("n_flattened"))


def schema_drift_report(flat: DataFrame) -> DataFrame:
    """Per (event_type, field_name): first and last day seen, tags seen, rows carrying it and type rows."""
    per_type = flat.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_type_rows"))
    fields = merged_field_rows(flat, "date")
    g = fields.groupBy("event_type", "field_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.array_sort(F.collect_set("tag")).alias("tags"), F.count(F.lit(1)).alias("n_rows"))
    return g.join(per_type, "event_type")


def payload_value_profile(flat: DataFrame) -> DataFrame:
    """Per (event_type, field_name): presence, NULLs, distinct values and value lengths in code points."""
    fields = merged_field_rows(flat)
    return fields.groupBy("event_type", "field_name").agg(
        F.count(F.lit(1)).alias("n_present"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"),
        F.min(F.char_length("value")).cast("int").alias("min_chars"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"))


def unknown_type_tags(flat: DataFrame) -> DataFrame:
    """Field-rule tags outside the type map, per (event_type, field_name, tag)."""
    fields = merged_field_rows(flat).where(~F.col("tag").isin(*KNOWN_TAGS))
    return fields.groupBy("event_type", "field_name", "tag").agg(F.count(F.lit(1)).alias("n_rows"))


def transaction_envelope_conflicts(raw: DataFrame) -> DataFrame:
    """Transactions whose rows disagree on block, proposer, payer or authorizers (NULL = empty)."""
    # Grouping treats NULLs as equal, so empty strings become NULL to mean "none" too.
    variant = F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("block_id", "proposer", "payer", "authorizers")])
    per_variant = raw.groupBy("tx_id", variant.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    g = per_variant.groupBy("tx_id").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                          F.count(F.lit(1)).alias("n_variants"))
    return g.where(F.col("n_variants") > 1)


def envelope_payload_address_match(loaded: DataFrame) -> DataFrame:
    """Per event type: Address field values, and those equal to the row's own proposer, payer or authorizer."""
    rows = loaded.select(
        "event_type", "proposer", "payer",
        F.split(F.coalesce(F.col("authorizers"), F.lit("")), ",").alias("auth"),
        F.filter("fields", lambda f: (f["type"] == F.lit("Address")) & f["value"].isNotNull()).alias("addrs"))
    per_row = rows.select(
        "event_type", F.size("addrs").alias("n_addr"),
        F.size(F.filter("addrs", lambda f: _matches(F.lower(F.regexp_replace(f["value"], r"^0x", ""))))).alias("n_match"))
    g = per_row.groupBy("event_type").agg(F.sum("n_addr").cast("bigint").alias("n_address_values"),
                                          F.sum("n_match").cast("bigint").alias("n_match"))
    return g


def _matches(norm):
    return (norm == F.col("proposer")) | (norm == F.col("payer")) | F.array_contains(F.col("auth"), norm)


def event_search_by_address(loaded: DataFrame, address: str) -> DataFrame:
    """Every (loaded event, Address field) whose value normalises to the given address."""
    target = address.lower()
    if target.startswith("0x"):
        target = target[2:]
    rows = loaded.select("date", "unix_time", "tx_id", "event_type", F.explode("fields").alias("f"))
    return rows.where((F.col("f.type") == "Address") & (N.normalize_address(F.col("f.value")) == F.lit(target))).select(
        "date", "unix_time", "tx_id", "event_type", F.col("f.name").alias("field_name"))
