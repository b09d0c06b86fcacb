"""The lists and dictionaries inside events, which flattening leaves empty, as one row per value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktables.functions.payload import parse_payload, raw_fields
from blocktables.operators.common import checkpointed
from blocktables.operators.flatten import spread

EVENT = ["log_file", "tx_id", "event_type", "unix_time", "field_pos", "field_name"]
_INSIDE = "array<struct<step:array<string>,item:variant>>"


def _kind(item: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(item, path, "variant"))


def _text(item: Column, path: str) -> Column:
    """A JSON string as it is, and true or false; NULL for anything else."""
    return F.when(_kind(item, path).isin("STRING", "BOOLEAN"), F.try_variant_get(item, path, "string"))


def _inside(item: Column) -> Column:
    """What a tagged value holds, each with its step of the path; NULL for a value that holds no others.

    An `Optional` stands for what it holds, so it adds no step.
    """
    tag = F.try_variant_get(item, "$.type", "string")
    own = F.coalesce(F.try_variant_get(item, "$.value", "array<variant>"), F.array().cast("array<variant>"))
    listed = F.transform(own, lambda v, k: F.struct(F.array(k.cast("string")).alias("step"), v.alias("item")))
    keyed = F.transform(own, lambda v: F.struct(F.array(_text(v, "$.key.value")).alias("step"), F.variant_get(v, "$.value", "variant").alias("item")))
    held = F.array(F.struct(F.array().cast("array<string>").alias("step"), F.variant_get(item, "$.value", "variant").alias("item")))
    return F.when(tag == "Array", listed.cast(_INSIDE)).when(tag == "Dictionary", keyed.cast(_INSIDE)).when(
        (tag == "Optional") & _kind(item, "$.value").startswith("OBJECT"), held.cast(_INSIDE))


def unnest_composites(raw: DataFrame) -> DataFrame:
    """One row per value inside the `Array` and `Dictionary` fields of every event with a valid payload, at any depth.

    `path` leads to the value: positions from 0 in lists, and keys in dictionaries. `type` is the value's tag, "Optional" for an empty one.
    `value` is a text unchanged, true or false, or null for anything else. Empty lists and dictionaries give no row; repeated events,
    names and keys are all kept. Each round opens one level of all events at once, until no list is left.
    """
    fields = spread(raw).select(*EVENT[:4], F.posexplode(raw_fields(parse_payload(F.col("payload")))).alias("field_pos", "field"))
    level = fields.select(*EVENT[:5], F.try_variant_get("field", "$.name", "string").alias("field_name"), F.array().cast("array<string>").alias("path"),
                          F.variant_get("field", "$.value", "variant").alias("item"))
    values = []
    while True:
        level = checkpointed(level.withColumn("inside", _inside(F.col("item"))).where("inside is not null or size(path) > 0"))
        values.append(level.where("inside is null").select(*EVENT, "path", F.try_variant_get("item", "$.type", "string").alias("type"),
                                                           _text(F.col("item"), "$.value").alias("value")))
        lists = level.where("size(inside) > 0")
        if lists.isEmpty():
            return reduce(DataFrame.unionByName, values)
        level = lists.select(*EVENT, "path", F.explode("inside").alias("one")).select(*EVENT, F.concat("path", "one.step").alias("path"), "one.item")
