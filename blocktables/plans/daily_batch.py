"""The daily batch: extract, flatten, check, load, export, DDL, manifest and archive.

`DailyBatch.run(days)` takes one day or a range. Each stage processes all
pending days together, writes its outputs under the output folder (each day's
output replaces that day's earlier output) and then records a completion
marker per (day, stage). A stopped run resumes at the first incomplete stage
of each day; a completed day is skipped. Layout under `out`:

    raw/log_file=<D>.tsv/            extracted raw log, headerless TSV
    lost_blocks/log_file=<D>.tsv/    sealed blocks without events in the raw log, and why
    unresolved/log_file=<D>.tsv/     transactions whose lookup failed, and the events lost by that
    flat/log_file=<D>.tsv/event_type=<T>/      flattened rows, Parquet
    rejects/log_file=<D>.tsv/        quarantine of rejected rows
    tables/                          typed tables of database `database`
    export/log_file=<D>.tsv/export_name=<E>/   per-type unquoted TSV lines
    ddl/<D>/                         create-table statements, one per line
    manifest/                        datasets to publish, one row per type
    archive/log_file=<D>.tsv/        compressed copy of the raw day file
    _stages/<D>/<stage>/             completion markers
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blocktables.functions.time import date_of_seconds, day_of_log_file, log_file_name, parse_day
from blocktables.operators.checks import with_reasons
from blocktables.operators.extract import extract_raw_log, extraction_losses
from blocktables.operators.flatten import FLAT_COLUMNS, FLAT_SCHEMA, flattened, parse_events
from blocktables.operators.registry import (
    build_create_table_ddl, daily_field_stats, dataset_manifest_by_file, merge_field_stats, merge_manifests, resolve_columns)
from blocktables.operators.common import checkpointed
from blocktables.sinks.files import archive_days, export_lines, write_ddl_script
from blocktables.sinks.tables import load_event_tables
from blocktables.sources.raw_log import raw_line
from blocktables.tables import block_headers, block_objects, block_transactions, raw_event_log, scratch_dir

STAGES = [
    "extract_day_raw_log", "flatten_day_by_type", "check_event_rows", "load_typed_event_tables",
    "export_type_files", "build_create_table_ddl", "publish_dataset_manifest", "archive_raw_day",
]


def days_between(first: str, last: str) -> list[str]:
    a, b = parse_day(first), parse_day(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


class DailyBatch:
    def __init__(self, spark: SparkSession, tables_root: str, out: str, database: str = "test",
                 strip_markers: bool = False):
        self.spark = spark
        self.tables_root = tables_root
        self.out = out.rstrip("/")
        self.database = database
        self.strip_markers = strip_markers
        self.last_load_report = None
        self.last_extracted = None
        self._known = None
        self._parsed = None

    # -- completion markers -------------------------------------------------
    def completed(self) -> dict[tuple[str, str], int]:
        """(day, stage) -> rows the stage returned, for every completed stage."""
        try:
            rows = self.spark.read.parquet(f"{self.out}/_stages").collect()
        except AnalysisException:
            return {}
        return {(str(r["day"]), r["stage"]): int(r["n_rows"]) for r in rows}

    def _mark(self, counts: dict[str, int], stage: str) -> None:
        rows = [(stage, d, int(n)) for d, n in counts.items()]
        self.spark.createDataFrame(rows, "stage string, day string, n_rows long").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("stage", "day").parquet(f"{self.out}/_stages")

    # -- inputs ---------------------------------------------------------------
    def _raw(self) -> DataFrame:
        return raw_event_log(self.spark, self.tables_root)

    def _raw_days(self, days: list[str]) -> DataFrame:
        return self._raw().where(F.col("log_file").isin([log_file_name(d) for d in days]))

    def _events(self, through: str) -> DataFrame:
        """The parsed rows of the day files up to and including `through`. They are stored, so that no later stage parses them again."""
        upto = day_of_log_file(F.col("log_file")) <= F.lit(through).cast("date")
        if self._parsed is None or self._parsed[0] < through:
            rows = parse_events(self._raw().where(upto)).drop("all_fields")
            path = scratch_dir(self.spark, "parsed")
            rows.write.option("compression", "zstd").parquet(path)
            self._parsed = through, self.spark.read.schema(rows.schema).parquet(path)
        return self._parsed[1].where(upto)

    def events_of(self, days: list[str]) -> DataFrame:
        """The parsed rows of the days' files."""
        return self._events(max(days)).where(F.col("log_file").isin([log_file_name(d) for d in days]))

    def _stats(self, through: str) -> DataFrame:
        """Field statistics of each day file up to and including `through`; they are computed once for all days asked for."""
        if self._known is None or self._known[0] < through:
            self._known = through, checkpointed(daily_field_stats(flattened(self._events(through))))
        return self._known[1].where(F.col("day") <= F.lit(through).cast("date"))

    def _registry(self, through: str) -> DataFrame:
        """Registry over all rows of day files up to and including `through`."""
        return checkpointed(resolve_columns(merge_field_stats(self._stats(through))))

    def _counts_by_file(self, df: DataFrame, days: list[str]) -> dict[str, int]:
        got = {r["log_file"]: r["n"] for r in df.groupBy("log_file").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {d: int(got.get(log_file_name(d), 0)) for d in days}

    def _write_days(self, df: DataFrame, path: str, days: list[str], fmt: str = "parquet",
                    by: list[str] | None = None) -> None:
        """Write each day's rows to its own folder, split by `by`, in place of all that the folder held.

        All folders are emptied first, so a type that vanished leaves nothing stale, and a day without rows keeps an
        empty folder. One pass over the rows then fills them, however many days there are.
        """
        nothing = df.drop("log_file").where(F.lit(False))

        def clear(day: str) -> None:
            w = nothing.write.mode("overwrite")
            getattr(w.partitionBy(*by) if by else w, fmt)(f"{path}/log_file={log_file_name(day)}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(clear, days))
        rows = df.where(F.col("log_file").isin([log_file_name(d) for d in days]))
        getattr(rows.write.mode("append").partitionBy("log_file", *(by or [])), fmt)(path)

    def _read_days(self, path: str, days: list[str], schema: str, fmt: str = "parquet") -> DataFrame:
        """What the days' folders hold. The schema is given, since an empty day's folder shows none."""
        return self.spark.read.schema(schema).option("basePath", path).format(fmt).load([f"{path}/log_file={log_file_name(d)}" for d in days])

    # -- stages ---------------------------------------------------------------
    def extract(self, days: list[str]) -> dict[str, int]:
        inputs = [read(self.spark, self.tables_root) for read in (block_headers, block_objects, block_transactions)]
        rows = extract_raw_log(*inputs, days=days)
        for name, losses in zip(("lost_blocks", "unresolved"), extraction_losses(*inputs, days)):
            self._write_days(checkpointed(losses.withColumn("log_file", F.concat(F.col("day").cast("string"), F.lit(".tsv"))).drop("day")),
                             f"{self.out}/{name}", days)
        # A name that can't be null lets the writer keep the order of the lines instead of sorting them by day again.
        rows = checkpointed(rows.withColumn("log_file", F.concat_ws("", F.col("day").cast("string"), F.lit(".tsv"))))
        # Lines in (height, event_index) order: range-partitioned and sorted before writing.
        ordered = rows.orderBy("log_file", "height", "event_index")
        lines = ordered.select("log_file", raw_line(ordered).alias("value"))
        self._write_days(lines, f"{self.out}/raw", days, fmt="text")
        self.last_extracted = rows.drop("day", "log_file")
        return self._counts_by_file(rows, days)

    def flatten(self, days: list[str]) -> dict[str, int]:
        flat = flattened(self.events_of(days)).select("log_file", *FLAT_COLUMNS)
        self._write_days(flat, f"{self.out}/flat", days, by=["event_type"])
        return self._counts_by_file(self._flat(days), days)

    def _flat(self, days: list[str]) -> DataFrame:
        return self._read_days(f"{self.out}/flat", days, FLAT_SCHEMA)

    def check(self, days: list[str], registry: DataFrame) -> dict[str, int]:
        checked = with_reasons(self.events_of(days), registry)
        rejects = checkpointed(checked.where(F.size("reasons") > 0).select(
            "log_file", "block_id", "tx_id", "event_type", "unix_time", "reasons"))
        self._write_days(rejects, f"{self.out}/rejects", days)
        return self._counts_by_file(rejects, days)

    def loaded(self, days: list[str], registry: DataFrame) -> DataFrame:
        """Loaded rows of the days: flattened, dated on their file's day, without reject reasons."""
        checked = with_reasons(self.events_of(days), registry)
        ok = checked.where((F.size("reasons") == 0)
                           & (date_of_seconds(F.col("unix_time")) == day_of_log_file(F.col("log_file"))))
        return flattened(ok)

    def load(self, days: list[str], registry: DataFrame) -> dict[str, int]:
        accepted = scratch_dir(self.spark, "accepted")
        rows = self.loaded(days, registry).drop("payload")
        rows.write.partitionBy("event_type").parquet(accepted)
        rows = self.spark.read.schema(rows.schema).parquet(accepted)
        report = checkpointed(load_event_tables(rows, registry, self.database, f"{self.out}/tables", days=days))
        got = {str(r["date"]): r["n"] for r in report.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.last_load_report = report
        return {d: int(got.get(d, 0)) for d in days}

    def export(self, days: list[str], registry: DataFrame) -> dict[str, int]:
        flat = self._flat(days)
        lines = export_lines_by_file(flat, registry, self.strip_markers)
        self._write_days(lines.select("log_file", "export_name", "value"), f"{self.out}/export", days, fmt="text",
                         by=["export_name"])
        return self._counts_by_file(lines, days)

    def ddl(self, days: list[str]) -> dict[str, int]:
        """Each day's statements have the columns known by that day, whichever days run together."""
        def write(day: str) -> int:
            ddl = checkpointed(build_create_table_ddl(self._registry(day), self.database))
            write_ddl_script(ddl, f"{self.out}/ddl/{day}")
            return ddl.count()

        self._stats(max(days))
        with ThreadPoolExecutor(max_workers=8) as pool:
            return dict(zip(days, pool.map(write, days)))

    def manifest(self, days: list[str]) -> dict[str, int]:
        """The manifest covers all days that have ever run, so that running an earlier one again loses nothing."""
        last = max([*days, *(day for day, stage in self.completed() if stage == "publish_dataset_manifest")])
        by_file = checkpointed(dataset_manifest_by_file(flattened(self._events(last)), self.database))
        # The manifest is keyed by event type and rewritten whole, so a rerun registers nothing twice.
        merge_manifests(by_file).write.mode("overwrite").parquet(f"{self.out}/manifest")
        first = [r["first"] for r in by_file.groupBy("event_type").agg(F.min("log_file").alias("first")).collect()]
        return {d: sum(f <= log_file_name(d) for f in first) for d in days}

    def archive(self, days: list[str]) -> dict[str, int]:
        report = archive_days(self._raw_days(days), f"{self.out}/archive").collect()
        bad = [r["log_file"] for r in report if not r["verified"]]
        if bad:
            raise RuntimeError(f"archive copies do not match their day files: {bad}")
        self.last_archive_report = report
        return {d: 1 for d in days}

    # -- driver ---------------------------------------------------------------
    def run(self, days: list[str]) -> DataFrame:
        """Run every incomplete stage for the days; returns (day, stage, n_rows, done) per day and stage."""
        days = sorted({parse_day(d).isoformat() for d in days})
        done = self.completed()
        registry = None
        for stage in STAGES:
            pending = [d for d in days if (d, stage) not in done]
            if not pending:
                continue
            if registry is None and stage in ("check_event_rows", "load_typed_event_tables", "export_type_files"):
                registry = self._registry(max(days))
            counts = {
                "extract_day_raw_log": lambda: self.extract(pending),
                "flatten_day_by_type": lambda: self.flatten(pending),
                "check_event_rows": lambda: self.check(pending, registry),
                "load_typed_event_tables": lambda: self.load(pending, registry),
                "export_type_files": lambda: self.export(pending, registry),
                "build_create_table_ddl": lambda: self.ddl(pending),
                "publish_dataset_manifest": lambda: self.manifest(pending),
                "archive_raw_day": lambda: self.archive(pending),
            }[stage]()
            self._mark(counts, stage)
            done.update({(d, stage): n for d, n in counts.items()})
        rows = [(d, s, done.get((d, s)), True) for d in days for s in STAGES]
        return self.spark.createDataFrame(rows, "day string, stage string, n_rows long, done boolean")


def export_lines_by_file(flat: DataFrame, registry: DataFrame, strip_markers: bool = False) -> DataFrame:
    """Export lines of flattened rows that carry their log_file, as (log_file, export_name, value)."""
    lines = export_lines(flat, registry, strip_markers, keep=["log_file"])
    return lines.withColumnRenamed("line", "value")
