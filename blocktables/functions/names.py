"""Names derived from an event type: table, dataset and export names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_name(event_type: Column) -> Column:
    """Every "." becomes "_": `A.01.Market.Sold` -> `A_01_Market_Sold`."""
    return F.replace(event_type, F.lit("."), F.lit("_"))


def dataset_name(event_type: Column) -> Column:
    return F.lower(table_name(event_type))


def export_name(event_type: Column) -> Column:
    return F.concat(table_name(event_type), F.lit("_csv"))


def table_name_py(event_type: str) -> str:
    return event_type.replace(".", "_")


def contract_of(event_type: Column) -> Column:
    """Event type without its last "."-separated part (`A.<hex>.Vault`, `core`)."""
    return F.regexp_extract(event_type, r"^(.*)\.[^.]*$", 1)


def contract_address(event_type: Column) -> Column:
    """Account of a deployed contract for types `A.<address>.<Contract>.<Event>`, else NULL."""
    return F.nullif(F.regexp_extract(event_type, r"^A\.([^.]+)\.[^.]+\.[^.]+$", 1), F.lit(""))


def normalize_address(address: Column) -> Column:
    """Lower-cased address with a leading 0x removed."""
    return F.regexp_replace(F.lower(address), r"^0x", "")
