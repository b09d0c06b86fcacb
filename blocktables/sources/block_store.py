"""The block store: one stored object per block, named `<block id>.json`.

Objects can be listed from a table of (path, modified_at, size_bytes, content)
or read straight from storage as binary files. Names that are not exactly 64
lower-case hex digits plus `.json` (such as `.json.tmp` leftovers) are not
block objects. Decoding never fails the job: a bad object gets a
`decode_error` and its block is reported, not extracted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.functions.payload import parse_whole_json

BLOCK_OBJECT_NAME = r"^[0-9a-f]{64}\.json$"
EVENTS_TYPE = "array<struct<event_index:int,tx_id:string,type:string,payload:string>>"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def block_id_of(path: Column) -> Column:
    """Block id named by an object path, NULL for names that are not block objects."""
    name = file_name(path)
    return F.when(name.rlike(BLOCK_OBJECT_NAME), F.regexp_extract(name, r"^([0-9a-f]{64})\.json$", 1))


def read_block_store(spark: SparkSession, path: str) -> DataFrame:
    """Read stored objects as binary files, keeping only `*.json` names, in the table's shape."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "true").load(path))
    return files.select(
        "path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"), "content")


def list_block_objects(objects: DataFrame) -> DataFrame:
    """One row per block object: block_id, path, size_bytes, modified_at (leftovers dropped)."""
    return objects.select(
        block_id_of(F.col("path")).alias("block_id"), "path", "size_bytes", "modified_at"
    ).where(F.col("block_id").isNotNull())


def _is_text(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING")


def json_record(content: Column) -> Column:
    """Decode a JSON block record: struct(record_ts, events, decode_error).

    A record decodes when the bytes are UTF-8 JSON with a block_id, a parseable
    ISO-8601 timestamp and an events array whose items have text tx_id, type
    and payload. event_index is the 0-based array position.
    """
    text = F.try_validate_utf8(content.cast("string"))
    v = parse_whole_json(text)
    ts = F.try_variant_get(v, "$.timestamp", "string").try_cast("timestamp")
    items = F.try_variant_get(v, "$.events", "array<variant>")
    items_ok = F.forall(items, lambda e: _is_text(e, "$.tx_id") & _is_text(e, "$.type") & _is_text(e, "$.payload"))
    has_id = F.variant_get(v, "$.block_id", "variant").isNotNull() & ~F.is_variant_null(
        F.variant_get(v, "$.block_id", "variant"))
    error = (
        F.when(content.isNull() | (F.octet_length(content) == 0), F.lit("empty object"))
        .when(text.isNull(), F.lit("not UTF-8"))
        .when(v.isNull(), F.lit("not JSON"))
        .when(~F.coalesce(has_id, F.lit(False)), F.lit("no block_id"))
        .when(ts.isNull(), F.lit("no parseable timestamp"))
        .when(items.isNull(), F.lit("no events array"))
        .when(~items_ok, F.lit("malformed event"))
    )
    events = F.transform(items, lambda e, i: F.struct(
        i.cast("int").alias("event_index"),
        F.try_variant_get(e, "$.tx_id", "string").alias("tx_id"),
        F.try_variant_get(e, "$.type", "string").alias("type"),
        F.try_variant_get(e, "$.payload", "string").alias("payload"),
    ))
    return F.struct(
        F.when(error.isNull(), ts).alias("record_ts"),
        F.when(error.isNull(), events).alias("events"),
        error.alias("decode_error"),
    )


def decode_block_records(objects: DataFrame, decoder: Callable[[Column], Column] = json_record) -> DataFrame:
    """One row per block object: block_id, record_ts, events, decode_error.

    `decoder` maps the content column to struct(record_ts, events,
    decode_error); the default reads JSON records.
    """
    listed = objects.select(block_id_of(F.col("path")).alias("block_id"), "content").where(
        F.col("block_id").isNotNull())
    rec = listed.select("block_id", decoder(F.col("content")).alias("r"))
    return rec.select("block_id", "r.record_ts", F.col("r.events").cast(EVENTS_TYPE).alias("events"),
                      "r.decode_error")
