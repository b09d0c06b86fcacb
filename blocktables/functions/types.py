"""Payload type tags, their table types, and exact text-to-value conversion.

Every payload value arrives as JSON text with a type tag. A table column gets
its DDL type (for the published `create table` statements) and its Spark type
(for the Parquet tables) from that tag. Tags outside the map fall back to
unbounded text, so an unexpected tag never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type tag -> (DDL type, Spark type). These are the published column types for
# payload fields and must stay exactly as written.
TYPE_MAP: dict[str, tuple[str, str]] = {
    "Int8": ("INT2", "smallint"),
    "Int16": ("INT2", "smallint"),
    "Int32": ("INT4", "int"),
    "Int64": ("INT8", "bigint"),
    "Int128": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "Int256": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "Int": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "UInt8": ("INT2", "smallint"),
    "UInt16": ("INT4", "int"),
    "UInt32": ("INT8", "bigint"),
    "UInt64": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "UInt128": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "UInt256": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "UInt": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "Word8": ("INT2", "smallint"),
    "Word16": ("INT4", "int"),
    "Word32": ("INT8", "bigint"),
    "Word64": ("NUMERIC(38, 0)", "decimal(38,0)"),
    "Fix64": ("NUMERIC(19,8)", "decimal(19,8)"),
    "UFix64": ("NUMERIC(20,8)", "decimal(20,8)"),
    "Address": ("CHAR(18)", "string"),
    "String": ("VARCHAR(65535)", "string"),
    "Character": ("VARCHAR(65535)", "string"),
    "None": ("VARCHAR(65535)", "string"),
}

# Type used for any tag the map does not know.
FALLBACK_TYPES: tuple[str, str] = ("VARCHAR(65535)", "string")

# Tags the map knows; anything else is reported as unknown.
KNOWN_TAGS: tuple[str, ...] = tuple(TYPE_MAP)

# Longest allowed text per published column type.
MAX_BLOCK_ID_CHARS = 128
MAX_ACCOUNT_CHARS = 16
MAX_ADDRESS_CHARS = 18
MAX_TEXT_BYTES = 65535

# Envelope names a payload field may not reuse as a column name (compared
# lower-cased); such a field becomes "new" + its name.
RESERVED_COLUMN_NAMES: tuple[str, ...] = (
    "date", "timestamp", "blockid", "txid", "proposer", "payer", "authorizer",
)


def _map_column(index: int) -> Column:
    entries = []
    for tag, types in TYPE_MAP.items():
        entries += [F.lit(tag), F.lit(types[index])]
    return F.create_map(*entries)


def ddl_type(tag: Column) -> Column:
    """DDL column type of a type tag; unknown tags are unbounded text."""
    return F.coalesce(F.try_element_at(_map_column(0), tag), F.lit(FALLBACK_TYPES[0]))


def spark_type(tag: Column) -> Column:
    """Spark SQL type name of a type tag; unknown tags are strings."""
    return F.coalesce(F.try_element_at(_map_column(1), tag), F.lit(FALLBACK_TYPES[1]))


def safe_column_name(name: Column) -> Column:
    """Column name for a payload field: envelope names get a "new" prefix."""
    return F.when(F.lower(name).isin(*RESERVED_COLUMN_NAMES), F.concat(F.lit("new"), name)).otherwise(name)


_DECIMAL_SCALES = {"decimal(38,0)": 0, "decimal(19,8)": 8, "decimal(20,8)": 8}
_INTEGRAL = ("smallint", "int", "bigint")


def fits_sql(value: str, stype: str) -> str:
    """SQL predicate text: `value` converts exactly to the Spark type named by `stype`.

    Both arguments are SQL expressions. Integers must be whole numbers in
    range; decimals may not have more integer or fraction digits than the type.
    Strings always fit. Used inside higher-order lambdas, hence SQL text.
    """
    parts = [f"WHEN {stype} IN ('string') THEN true"]
    for t in _INTEGRAL:
        parts.append(
            f"WHEN {stype} = '{t}' THEN ({value} RLIKE '^[+-]?[0-9]+\\\\z' AND try_cast({value} AS {t}) IS NOT NULL)"
        )
    for t, scale in _DECIMAL_SCALES.items():
        frac = "" if scale == 0 else f"(\\\\.[0-9]{{1,{scale}}})?"
        parts.append(
            f"WHEN {stype} = '{t}' THEN ({value} RLIKE '^[+-]?[0-9]+{frac}\\\\z' AND try_cast({value} AS {t}) IS NOT NULL)"
        )
    return "(CASE " + " ".join(parts) + " ELSE true END)"


def convert_exact(value: Column, stype: str) -> Column:
    """Typed value of a text cell for a Spark type name; NULL when it does not fit exactly."""
    if stype == "string":
        return value
    return F.when(_fits(value, stype), value.try_cast(stype))


def _fits(value: Column, stype: str) -> Column:
    if stype == "string":
        return F.lit(True)
    if stype in _INTEGRAL:
        return value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast(stype).isNotNull()
    scale = _DECIMAL_SCALES.get(stype)
    if scale is None:
        return value.try_cast(stype).isNotNull()
    frac = "" if scale == 0 else r"(\.[0-9]{1,%d})?" % scale
    return value.rlike(r"^[+-]?[0-9]+" + frac + r"\z") & value.try_cast(stype).isNotNull()
