"""File outputs of a day: per-type exports, the DDL script and the raw-log archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions import names as N
from blocktables.sources.raw_log import RAW_FIELDS


def export_lines(flat: DataFrame, registry: DataFrame, strip_markers: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """(export_name, line) per flattened row: 7 envelope cells, then one cell per registry column in pos order.

    The registry's columns per type join the rows as one ordered array, so
    every line of a type has 7 + n cells. NULL or absent values give empty
    cells; carriage returns become spaces; no quoting. With `strip_markers`,
    every '"' and '*' is deleted.
    """
    cols = registry.groupBy("event_type").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "field_name"))), lambda c: c["field_name"]).alias("cols"))
    rows = flat.join(cols, "event_type", "left")
    values = F.transform(F.coalesce(F.col("cols"), F.array().cast("array<string>")), lambda n: F.coalesce(
        F.try_element_at(F.filter("fields", lambda f: f["name"] == n), F.lit(1))["value"], F.lit("")))
    env = [F.date_format("date", "yyyy-MM-dd"), F.col("unix_time").cast("string"), F.col("block_id"), F.col("tx_id"),
           F.col("proposer"), F.col("payer"), F.col("authorizers")]
    cells = F.concat(F.array(*[F.coalesce(c, F.lit("")) for c in env]), values)
    cells = F.transform(cells, lambda c: F.translate(c, "\r", " "))
    if strip_markers:
        cells = F.transform(cells, lambda c: F.translate(c, '"*', ""))
    return rows.select(*(keep or []), N.export_name(F.col("event_type")).alias("export_name"),
                       F.array_join(cells, "\t").alias("line"))


def write_ddl_script(ddl: DataFrame, path: str) -> None:
    """One statement per line, ordered by table name, as a single text file replacing the earlier one."""
    ddl.orderBy("table_name").select("ddl").coalesce(1).write.mode("overwrite").text(path)


def row_multiset(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each distinct raw row (NULL kept apart from empty) with its copy count, per `by` group."""
    by = by or []
    keyed = df.select(*by, *[F.struct(F.col(c).isNull().alias("n"), F.coalesce(F.col(c).cast("string"), F.lit(""))
                                      .alias("v")).alias(c) for c in RAW_FIELDS])
    return keyed.groupBy(*by, *RAW_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def archive_days(raw: DataFrame, path: str) -> DataFrame:
    """Copy raw rows to `path`/log_file=<D>.tsv/ as compressed Parquet and verify every copy.

    Each day file present replaces its earlier copy. Returns one row per day
    file: n_rows, n_archived and verified, true when the copy holds exactly the
    input's rows as a multiset (same count of every distinct row, NULL kept
    apart from empty). The input is never deleted.
    """
    spark = raw.sparkSession
    raw.select("log_file", *RAW_FIELDS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "compression", "zstd").partitionBy("log_file").parquet(path)
    days = [r["log_file"] for r in raw.select("log_file").distinct().collect()]
    copy = spark.read.option("basePath", path).parquet(*[f"{path}/log_file={d}" for d in days]) if days else None
    a = row_multiset(raw, ["log_file"]).withColumnRenamed("copies", "a")
    if copy is None:
        return a.select("log_file").limit(0).select(
            "log_file", F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_archived"),
            F.lit(True).alias("verified"))
    b = row_multiset(copy, ["log_file"]).withColumnRenamed("copies", "b")
    diff = a.join(b, ["log_file", *RAW_FIELDS], "full_outer").groupBy("log_file").agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum("b"), F.lit(0)).alias("n_archived"),
        F.count_if(~F.coalesce(F.col("a") == F.col("b"), F.lit(False))).alias("mismatched"))
    return diff.select("log_file", F.col("n_rows").cast("bigint"), F.col("n_archived").cast("bigint"),
                       (F.col("mismatched") == 0).alias("verified"))
