"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it has at most this many rows;
# beyond that the join shuffles both sides (AQE splits skewed keys).
BROADCAST_MAX_ROWS = 200_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small derived table in the shared checkpoint folder, cutting its lineage."""
    from blocktables.tables import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup only under a checked row count.

    `small` should be materialised (see `checkpointed`) so counting it is cheap.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def sorted_distinct(col) -> F.Column:
    return F.array_sort(F.array_distinct(col))
