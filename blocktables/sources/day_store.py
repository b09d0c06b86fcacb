"""A block store kept in one folder a day, as a table and as a stream.

The store holds `day=2026-03-01/<block id>.json` and so on, the day being that of the upload. Other files are ignored, such as
what an upload leaves behind when it is cut off. Spark's own file sources skip empty files, so a block whose upload failed would look
as if it had never been stored; this source reads them too.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from blocktables.sources.block_store import BLOCK_OBJECT_NAME

SCHEMA = "day date, block_id string, path string, modified_at timestamp, size_bytes bigint, content binary"
ARROW_SCHEMA = pa.schema([("day", pa.date32()), ("block_id", pa.string()), ("path", pa.string()), ("modified_at", pa.timestamp("us", "UTC")),
                          ("size_bytes", pa.int64()), ("content", pa.binary())])
#: A task reads at most this much, save where a single object has more, and hands over about as much as a batch holds at once.
TASK_BYTES, TASK_OBJECTS, BATCH_BYTES = 128 << 20, 10_000, 8 << 20


@dataclass
class Objects(InputPartition):
    """The objects that one task reads: day, path and time of change in nanoseconds."""

    files: list[tuple[date, str, int]]


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the folder in it, from an absolute path or an address such as s3://bucket/blocks."""
    return fs.FileSystem.from_uri(path)


def list_objects(path: str, days: set[str] | None = None) -> Iterator[tuple[date, fs.FileInfo]]:
    """The block objects of all days, or of some (as 2026-03-01), whose folders alone are then listed."""
    store, root = open_store(path)
    if days is None:
        found = [f.base_name for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]
        days = {name[4:] for name in found if re.fullmatch(r"day=\d{4}-\d\d-\d\d", name)}
    for day in sorted(days):
        for f in store.get_file_info(fs.FileSelector(f"{root}/day={day}", allow_not_found=True)):
            if f.type == fs.FileType.File and re.match(BLOCK_OBJECT_NAME, f.base_name):
                yield date.fromisoformat(day), f


def in_tasks(objects: Iterable[tuple[date, fs.FileInfo]]) -> list[Objects]:
    parts, size = [], 0
    for day, f in objects:
        if not parts or size + f.size > TASK_BYTES or len(parts[-1].files) == TASK_OBJECTS:
            parts.append(Objects([]))
            size = 0
        parts[-1].files.append((day, f.path, f.mtime_ns))
        size += f.size
    return parts


def read_objects(path: str, part: Objects) -> Iterator[pa.RecordBatch]:
    store, _ = open_store(path)
    rows, size = [], 0
    for day, name, changed in part.files:
        with store.open_input_file(name) as f:
            content = f.read()
        rows.append((day, name.rsplit("/", 1)[-1].removesuffix(".json"), name, changed // 1000, len(content), content))
        size += len(content)
        if size >= BATCH_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), ARROW_SCHEMA)], schema=ARROW_SCHEMA)


class DayStoreReader(DataSourceReader):
    def __init__(self, path: str, days: set[str] | None):
        self.path, self.days = path, days

    def partitions(self) -> list[Objects]:
        return in_tasks(list_objects(self.path, self.days)) or [Objects([])]

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return read_objects(self.path, partition)


class DayStoreStreamReader(DataSourceStreamReader):
    """Each batch has the objects that were stored after those of the batch before. Its offset is a time, whatever the store's size."""

    def __init__(self, path: str, settled: float):
        self.path, self.settled = path, settled

    def initialOffset(self) -> dict:
        return {"stored": 0}

    def latestOffset(self) -> dict:
        last = time.time_ns() - int(self.settled * 1e9)
        return {"stored": max((f.mtime_ns for _, f in list_objects(self.path) if f.mtime_ns <= last), default=0)}

    def partitions(self, start: dict, end: dict) -> list[Objects]:
        return in_tasks((day, f) for day, f in list_objects(self.path) if start["stored"] < f.mtime_ns <= end["stored"])

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return read_objects(self.path, partition)


class DayStore(DataSource):
    """Format `block_store`. Options: `path`; `days`, joined by commas, for a table; `settled`, in seconds, for a stream."""

    @classmethod
    def name(cls) -> str:
        return "block_store"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DayStoreReader:
        days = self.options.get("days")
        return DayStoreReader(self.options["path"], None if days is None else set(filter(None, days.split(","))))

    def streamReader(self, schema) -> DayStoreStreamReader:
        return DayStoreStreamReader(self.options["path"], float(self.options.get("settled", 60)))


def read_day_store(spark: SparkSession, path: str, days: Iterable[date] | None = None) -> DataFrame:
    """(day, block_id, path, modified_at, size_bytes, content) of the store's block objects.

    With `days`, only their folders are listed and opened, so the time doesn't grow with the store's age; days without a folder have no
    rows. A condition on the column `day` gives the same rows, but reads the whole store.
    """
    spark.dataSource.register(DayStore)
    source = spark.read.format(DayStore.name())
    return (source if days is None else source.option("days", ",".join(sorted({day.isoformat() for day in days})))).load(path)


def stream_day_store(spark: SparkSession, path: str, settled: float = 60) -> DataFrame:
    """The same rows as a stream: each object once, also after a restart and when objects are added to earlier days.

    Objects are taken in the order of the time at which they were stored, once they are `settled` seconds old. That has to cover the time
    an upload takes and how far the machines' clocks differ. Copying objects into the store must not keep their old times, and an
    object that is replaced comes again.
    """
    spark.dataSource.register(DayStore)
    return spark.readStream.format(DayStore.name()).option("settled", settled).load(path)


def object_hashes(objects: DataFrame) -> DataFrame:
    """(day, block_id, size_bytes, content_hash): what to compare when a store is copied or restored."""
    return objects.select("day", "block_id", "size_bytes", F.sha2("content", 256).alias("content_hash"))
