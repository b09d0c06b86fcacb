"""Exact deduplication by Grace hashing.

Texts are dealt to buckets by a hash of their content. A task puts its bucket in a hash table that
compares complete texts. What doesn't fit in the table is dealt anew, to more buckets and by another
hash, until every text has been in a table. Equal texts are first counted where they are read, so a
text that makes up a third of all rows reaches its bucket once from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.storage import join_stored, numbered, stored
from blocktables.llm.words import slices
from blocktables.tables import read_table

#: Bytes of text in one task's table.
TABLE_BYTES = 96 << 20
_COUNTED = "text binary, largest long, copies long"


def _rows(table: dict[bytes, list]) -> Iterator[pa.RecordBatch]:
    items = list(table.items())
    for k in range(0, len(items), 2000):
        texts, counts = zip(*items[k:k + 2000])
        largest, copies = zip(*counts)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary()).cast(pa.binary()), pa.array(largest, pa.int64()), pa.array(copies, pa.int64())],
                                         ["text", "largest", "copies"])


def _add(entry: list, largest: int | None, copies: int) -> None:
    entry[0] = max((x for x in (entry[0], largest) if x is not None), default=None)
    entry[1] += copies


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int | None, int]]:
    for batch in slices(batches):
        yield from zip(batch["text"].to_pylist(), batch["largest"].to_pylist(), batch["copies"].to_pylist())


def _count(table_bytes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for text, largest, copies in _read(batches):
            if text in table:
                _add(table[text], largest, copies)
                continue
            if held > table_bytes:
                yield from _rows(table)
                table, held = {}, 0
            table[text] = [largest, copies]
            held += len(text)
        if table:
            yield from _rows(table)
    return count


def _settle(table_bytes: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: Iterator[pa.RecordBatch], settled: bool):
            for batch in rows:
                texts = batch["text"]
                hashes = pa.array([hashlib.sha256(x).hexdigest() for x in texts.to_pylist()] if settled else [None] * len(texts), pa.string())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(texts), pa.binary()) if settled else texts, batch["largest"], batch["copies"], hashes],
                                                 ["text", "largest", "copies", "text_sha256"])

        table, held, rest, waiting = {}, 0, {}, 0
        for text, largest, copies in _read(batches):
            if text in table:
                _add(table[text], largest, copies)
            elif held < table_bytes:
                table[text] = [largest, copies]
                held += len(text)
            else:
                _add(rest.setdefault(text, [None, 0]), largest, copies)
                waiting += len(text)
                if waiting > table_bytes // 8:
                    yield from out(_rows(rest), False)
                    rest, waiting = {}, 0
        yield from out(_rows(table), True)
        yield from out(_rows(rest), False)
    return settle


def text_groups(texts: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(text_sha256, largest, copies) of every distinct text of `texts` (id, text)."""
    conf = texts.sparkSession.conf
    buckets = max(int(conf.get("spark.sql.shuffle.partitions")), 3 * texts.rdd.getNumPartitions())
    waiting = texts.select(F.col("text").cast("binary").alias("text"), F.col("id").alias("largest"), F.lit(1).cast("long").alias("copies")).mapInArrow(_count(table_bytes // 2), _COUNTED)
    levels = []
    while True:
        level = stored(waiting.repartition(buckets, F.xxhash64("text", F.lit(len(levels)))).mapInArrow(
            _settle(table_bytes), _COUNTED + ", text_sha256 string"), f"bucket-level-{len(levels)}")
        levels.append(level.where("text_sha256 is not null").select("text_sha256", "largest", "copies"))
        waiting = level.where("text_sha256 is null").drop("text_sha256")
        left = waiting.agg(F.sum(F.octet_length("text"))).first()[0]
        if left is None:
            return reduce(DataFrame.union, levels)
        buckets = max(2, 2 * -(-left // table_bytes))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of equal texts the row with the largest id stays; null counts as empty text. Rows that repeat both
    text and id can't be told apart and share one fate. A row without an id stays only if no equal text
    has an id, and then its `keep_id` is null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    repeated = stored(text_groups(texts, table_bytes).where("copies > 1"), "copies")
    rows = join_stored(texts.select("id", F.sha2("text", 256).alias("text_sha256")), repeated, "text_sha256", "left")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("largest"))
    return rows.select(F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                       F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every distinct text once, with all its columns: of rows with equal texts the last stays. Ids play no part."""
    rows = numbered(docs)
    copies = exact_duplicates(rows.select("number", F.col("doc")[text_column].alias("text")), "number").where("not kept").select("number")
    return join_stored(rows, stored(copies, "dropped"), "number", "left_anti").select("doc.*")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which rows of the `documents` table repeat a text, and which of them stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))
