"""Rewriting the many small files of the typed event tables into few large ones.

A partition's rows are written to a new folder, compared with the old ones, and only then does the catalog
point to the new folder. That is one step for each partition, so a stop at any time leaves its old or its new rows in
full. Old files are left where they are, since running queries may still read them; the report names their folders.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.sinks.tables import _q, event_tables

#: A partition gets one file for each such piece of data.
FILE_BYTES = 128 << 20


def _partitions(rows: DataFrame) -> dict:
    """Per date: rows, an order-free checksum of them over all columns, and the data files with their size."""
    columns = [F.col(_q(c)) for c in rows.columns]
    # Hashes skip nulls, so they also get which columns are null.
    nulls = F.concat(*[c.isNull().cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    by_file = rows.select(*columns, file.alias("_file")).groupBy("Date", "_file").agg(F.count(F.lit(1)).alias("n"), sums[0].alias("a"), sums[1].alias("b"))
    found = by_file.groupBy("Date").agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("files"),
                                        F.sum("_file.size").alias("size"), F.min("_file.path").alias("path"))
    return {r["Date"]: r for r in found.collect()}


def _rewrite(spark: SparkSession, database: str, table: str, before: dict, path: str, file_bytes: int) -> dict:
    """Give the dates in `before` fewer files, if they can do with fewer; returns what the new partitions hold."""
    wanted = {date: -(-r["size"] // file_bytes) for date, r in before.items()}
    dates = [date for date, r in before.items() if r["files"] > wanted[date]]
    if not dates:
        return {}
    name = f"{_q(database)}.{_q(table)}"
    rows = spark.table(name).where(F.col("Date").isin(dates))
    pieces = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for date in dates for x in (date, wanted[date])]), F.col("Date")), F.lit(1))
    rows.repartition("Date", F.pmod(F.xxhash64("BlockID", "TxID"), pieces)).write.partitionBy("Date").parquet(path)
    new = _partitions(spark.read.schema(rows.schema).parquet(path).select(*[_q(c) for c in rows.columns]))
    for date in dates:
        if [new[date][c] for c in "nab"] != [before[date][c] for c in "nab"]:
            raise RuntimeError(f"the new files of {name} on {date} don't hold the same rows; the old ones stay in use")
    for date in dates:
        spark.sql(f"ALTER TABLE {name} PARTITION (`Date` = DATE'{date}') SET LOCATION '{path}/Date={date}'")
    spark.catalog.refreshTable(name)
    return new


def compact_event_tables(spark: SparkSession, database: str, path: str, file_bytes: int = FILE_BYTES, parallelism: int = 8) -> DataFrame:
    """Rewrite all partitions of a database's event tables that have more files than their data needs, into new folders under `path`.

    Returns (table_name, date, n_rows, files_before, files_after, unchanged, replaced): `replaced` is the folder that is no longer in
    use, NULL where nothing was rewritten. A second run finds nothing to do.
    """
    run = f"{path.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"

    def compact(table: str) -> list:
        first = now = _partitions(spark.table(f"{_q(database)}.{_q(table)}"))
        step = 0
        # New files can be smaller than the old ones together, and then need to be fewer still.
        while new := _rewrite(spark, database, table, now, f"{run}/{table}/{step}", file_bytes):
            now, step = now | new, step + 1
        return [(table, date, r["n"], r["files"], now[date]["files"], [now[date][c] for c in "nab"] == [r[c] for c in "nab"],
                 r["path"].rsplit("/", 1)[0] if now[date] is not r else None) for date, r in first.items()]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = reduce(list.__add__, pool.map(compact, event_tables(spark, database)), [])
    return spark.createDataFrame(rows, "table_name string, date date, n_rows long, files_before long, files_after long, unchanged boolean, replaced string")
