"""Global order over large tables without gathering them in one task.

A total order on an integer key (a 1-based sequence, or each row's
predecessor) is computed in fixed-width key buckets: each bucket is ordered on
its own, and buckets are stitched together through one small row per bucket.
Block heights are unique per block, so a bucket holds at most `width` blocks
whatever the table size; only the per-bucket rows share a single window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 65536


def _bucket(key: str, width: int):
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def with_sequence(df: DataFrame, key: str, tiebreak: list[str], name: str = "seq",
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds `name`, the 1-based rank of (key, *tiebreak) over all rows; the tuple must be unique."""
    b = df.withColumn("_bucket", _bucket(key, width))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_bucket", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_offset"))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *tiebreak)))
    return local.join(offsets, "_bucket").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_bucket", "_offset", "_local")


def with_previous(df: DataFrame, key: str, carry: list[str], prefix: str = "prev_",
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds the previous row's `key` and `carry` values in `key` order; NULL for the first row.

    `key` must be unique.
    """
    cols = [key] + carry
    b = df.withColumn("_bucket", _bucket(key, width))
    w = Window.partitionBy("_bucket").orderBy(key)
    local = b.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    last = b.groupBy("_bucket").agg(F.max_by(F.struct(*cols), F.col(key)).alias("_last"))
    before = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_before"))
    joined = local.join(before, "_bucket", "left")
    first_in_bucket = F.col(f"_lag_{key}").isNull()
    return joined.select(
        *df.columns,
        *[F.when(first_in_bucket, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in cols],
    )
