"""Column expressions that read self-describing event payloads.

A payload is JSON: `{"type": "Event", "value": {"id": ..., "fields": [{"name": n,
"value": {"type": tag, "value": v}}, ...]}}`. It is parsed once into a Variant,
which keeps JSON strings apart from numbers, booleans, arrays and objects, and
rejects objects with duplicate keys. Everything here runs in the JVM.

Field rule: a field's value is its `value.value` when that is a non-empty JSON
string, or for tag `Optional` the inner value's non-empty string; tabs and
newlines in it become spaces. Its type is that string's tag (the inner tag for
`Optional`), also when the string is empty. Anything else (booleans, arrays,
dictionaries, nil optionals, nested optionals, a missing `value`) gives NULL and
the type "None".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "array<struct<name:string,type:string,value:string>>"


def parse_payload(payload: Column) -> Column:
    """Variant of the payload text; NULL for non-JSON text or duplicate keys."""
    return parse_whole_json(payload)


def parse_whole_json(text: Column) -> Column:
    """Variant of a text that is one JSON value from end to end; NULL for any other text.

    The parser stops after the first value, so the text is read as the first item of a list that
    must have just one more, the number 7.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",7]"))), "$", "array<variant>")
    # A filter over one element tests the list and returns it, while the text is parsed once.
    whole = F.filter(F.array(items), lambda i: (F.size(i) == 2) & (F.try_variant_get(F.get(i, F.lit(1)), "$", "int") == 7))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def raw_fields(variant: Column) -> Column:
    """`value.fields` as an array of Variants; NULL unless it is a JSON array."""
    return F.try_variant_get(variant, "$.value.fields", "array<variant>")


def _rule_on(f: Column) -> Column:
    tag = F.try_variant_get(f, "$.value.type", "string")
    direct = F.schema_of_variant(F.variant_get(f, "$.value.value", "variant")) == F.lit("STRING")
    optional = (tag == F.lit("Optional")) & (
        F.schema_of_variant(F.variant_get(f, "$.value.value.value", "variant")) == F.lit("STRING")
    )
    text = F.when(direct, F.try_variant_get(f, "$.value.value", "string")).when(
        optional, F.try_variant_get(f, "$.value.value.value", "string")
    )
    text_tag = F.when(direct, tag).when(optional, F.try_variant_get(f, "$.value.value.type", "string"))
    value = F.nullif(clean_whitespace(text), F.lit(""))
    return F.struct(
        F.try_variant_get(f, "$.name", "string").alias("name"),
        F.coalesce(text_tag, F.lit("None")).alias("type"),
        value.alias("value"),
        tag.alias("raw_type"),
    )


def apply_field_rule(fields: Column) -> Column:
    """Array of (name, type, value, raw_type) per field, in payload order, repeats kept."""
    return F.transform(fields, _rule_on)


def merge_repeated(fields: Column) -> Column:
    """One (name, type, value) per distinct name at its first position, holding the last value and type."""
    names = F.array_distinct(F.transform(fields, lambda f: f["name"]))

    def last_of(n: Column) -> Column:
        return F.element_at(F.filter(fields, lambda f: f["name"].eqNullSafe(n)), -1)

    return F.transform(
        names,
        lambda n: F.struct(n.alias("name"), last_of(n)["type"].alias("type"), last_of(n)["value"].alias("value")),
    )


def packed_values(fields: Column) -> Column:
    """The fields' values joined by tabs, with "*" for a missing one; an `Optional` that holds an empty string is an empty cell.

    Takes fields with the tag as written (see `apply_field_rule`). Values hold no tabs, so cells stay apart.
    """
    held_empty = lambda f: (f["raw_type"] == F.lit("Optional")) & (f["type"] != F.lit("None"))
    return F.array_join(F.transform(fields, lambda f: F.coalesce(f["value"], F.when(held_empty(f), F.lit("")), F.lit("*"))), "\t")


def field_value(fields: Column, name: str) -> Column:
    """Text value of the named field of a merged field array; NULL when absent."""
    return F.try_element_at(F.filter(fields, lambda f: f["name"] == F.lit(name)), F.lit(1))["value"]


def clean_whitespace(text: Column) -> Column:
    """Each tab and newline becomes one space."""
    return F.translate(text, "\t\n", "  ")
