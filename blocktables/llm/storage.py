"""Intermediate tables in the cluster's shared folder, and lookups whose size decides how they are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktables.tables import scratch_dir

#: A lookup of at most this many narrow rows (some tens of MB) is sent to every executor; a larger one is joined by shuffle.
MAX_SENT_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there, so that no lost executor costs its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """(number, doc): every row with a number of its own, so that it can be told from rows with the same id.

    They are written once, because numbers given anew at each reading could differ.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")


def join_stored(large: DataFrame, lookup: DataFrame, on: str, how: str = "inner", entries: int | None = None) -> DataFrame:
    """Join a stored lookup to a large table, without moving the large one while the lookup's counted size allows it."""
    entries = lookup.count() if entries is None else entries
    return large.join(F.broadcast(lookup) if entries <= MAX_SENT_ROWS else lookup, on, how)
