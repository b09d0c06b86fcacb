"""Jobs that write outputs: the daily batch and its stages, run on a tables folder.

Outputs go to a fresh folder under the session's shared checkpoint folder.
Stages that take a day run over every day file of the raw log unless a day is
given; each day's output is written to its own folder and the job returns
what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.functions.time import day_of_log_file
from blocktables.operators.flatten import FLAT_COLUMNS
from blocktables.plans.daily_batch import STAGES, DailyBatch, days_between
from blocktables.sinks import compaction
from blocktables.sinks.files import archive_days
from blocktables.tables import raw_event_log, scratch_dir


def data_days(spark: SparkSession, root: str) -> list[str]:
    """Every day named by a day file of the raw log, in order."""
    days = raw_event_log(spark, root).select(day_of_log_file(F.col("log_file")).alias("d")).where(
        F.col("d").isNotNull()).distinct().orderBy("d").collect()
    return [r["d"].isoformat() for r in days]


def _batch(spark: SparkSession, root: str, purpose: str, database: str = "test") -> DailyBatch:
    return DailyBatch(spark, root, scratch_dir(spark, purpose), database=f"{database}")


def extract_day_raw_log(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Extract and write the raw log of a day (every day with sealed blocks by default)."""
    b = _batch(spark, root, "extract")
    days = [day] if day else sorted({r["day"].isoformat() for r in _sealed_days(spark, root)})
    b.extract(days)
    return b.last_extracted


def _sealed_days(spark, root):
    from blocktables.operators.extract import sealed_blocks
    from blocktables.tables import block_headers
    return sealed_blocks(block_headers(spark, root)).select("day").distinct().collect()


def flatten_day_by_type(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Flatten day files into per-type folders; returns the rows read back from them."""
    b = _batch(spark, root, "flatten")
    days = [day] if day else data_days(spark, root)
    b.flatten(days)
    return b._flat(days).select(*FLAT_COLUMNS)


def export_type_files(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Write per-type export lines of day files; returns (export_name, line) read back."""
    b = _batch(spark, root, "export")
    days = [day] if day else data_days(spark, root)
    b.flatten(days)
    b.export(days, b._registry(max(data_days(spark, root))))
    return b._read_days(f"{b.out}/export", days, "value string, export_name string, log_file string", "text").select("export_name", F.col("value").alias("line"))


def load_typed_event_tables(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Load loaded events into typed tables partitioned by Date; returns rows and values per table and day."""
    b = _batch(spark, root, "load", database="typed_events")
    days = [day] if day else data_days(spark, root)
    b.load(days, b._registry(max(data_days(spark, root))))
    return b.last_load_report


def compact_event_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every day file into typed tables and rewrite their small files."""
    b = _batch(spark, root, "compact", database=f"compacted_{uuid.uuid4().hex[:12]}")
    days = data_days(spark, root)
    b.load(days, b._registry(days[-1]))
    # The catalog keeps names in lower case.
    names = b.last_load_report.select("table_name", F.lower("table_name").alias("name")).distinct()
    report = compaction.compact_event_tables(spark, b.database, b.out).withColumnRenamed("table_name", "name")
    return report.join(names, "name").select("table_name", "date", "n_rows", "files_before", "files_after", "unchanged")


def archive_raw_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Archive day files (every day file by default) and verify each copy; one row per day file."""
    raw = raw_event_log(spark, root)
    if day:
        raw = raw.where(F.col("log_file") == F.lit(f"{day}.tsv"))
    return archive_days(raw, scratch_dir(spark, "archive"))


def run_daily_batch(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Run one day end to end (the last day file by default); one row per stage."""
    d = day or data_days(spark, root)[-1]
    res = _batch(spark, root, "daily").run([d])
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return res.orderBy(order).select("stage", "n_rows", "done")


def backfill_days(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Run the batch for every day of a range (the raw log's whole span by default)."""
    days = data_days(spark, root)
    first = first or days[0]
    last = last or days[-1]
    span = days_between(first, last)
    b = _batch(spark, root, "backfill")
    b.run(span)
    return backfill_report(b, span)


def backfill_report(b: DailyBatch, days: list[str]) -> DataFrame:
    """Per day: raw rows, loaded, rejected, fieldless and late rows (they add up to the raw rows)."""
    spark = b.spark
    from blocktables.operators.checks import with_reasons
    from blocktables.functions.time import date_of_seconds

    registry = b._registry(max(days))
    checked = with_reasons(b.events_of(days), registry)
    flat = F.col("valid") & (F.size("fields") > 0)
    ok = F.size("reasons") == 0
    on_day = date_of_seconds(F.col("unix_time")) == day_of_log_file(F.col("log_file"))
    g = checked.groupBy(day_of_log_file(F.col("log_file")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(flat & ok & on_day).alias("n_loaded"),
        F.count_if(~ok).alias("n_rejected"),
        F.count_if(F.col("valid") & (F.size("fields") == 0) & ok).alias("n_fieldless"),
        F.count_if(flat & ok & ~F.coalesce(on_day, F.lit(False))).alias("late"))
    all_days = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("day"))
    return all_days.join(g, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                 for c in ("n_raw", "n_loaded", "n_rejected", "n_fieldless", "late")])
