"""Compaction of typed tables made of many small files, also when it stops midway."""

import tempfile
from collections import Counter

import pytest

from blocktables.sinks import compaction


def make_tables(spark, database):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/_db'")
    for name, days in (("many", (1, 2)), ("Few", (3,))):
        spark.sql(f"CREATE TABLE {database}.{name} (BlockID string, TxID string, `odd.name` decimal(20,8), Date date) USING parquet PARTITIONED BY (Date) LOCATION '{folder}/{name}'")
        for day in days:
            for part in range(4 if name == "many" else 1):
                spark.sql(f"INSERT INTO {database}.{name} PARTITION (Date = DATE'2026-03-0{day}') SELECT /*+ COALESCE(1) */ if(id = 2, null, 'b'), "
                          f"if(id = 3, null, 'b'), cast({part} as decimal(20,8)) FROM range({part}, 6)")
    return folder


def held(spark, table):
    return Counter(tuple(r) for r in spark.table(table).collect())


def test_small_files_become_few_and_rows_stay(spark):
    folder = make_tables(spark, "compact_a")
    before = held(spark, "compact_a.many")
    rows = sorted(tuple(r)[:6] for r in compaction.compact_event_tables(spark, "compact_a", folder).collect())
    assert [(n, str(d), *x) for n, d, *x in rows] == [("few", "2026-03-03", 6, 1, 1, True), ("many", "2026-03-01", 18, 4, 1, True), ("many", "2026-03-02", 18, 4, 1, True)]
    assert held(spark, "compact_a.many") == before
    again = compaction.compact_event_tables(spark, "compact_a", folder).collect()
    assert all(r["files_before"] == r["files_after"] == 1 and r["replaced"] is None and r["unchanged"] for r in again)
    # A later load still replaces the day.
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.sql("select 'new', 'x', 1.0BD, date'2026-03-01'").write.mode("overwrite").insertInto("compact_a.many")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert spark.table("compact_a.many").where("Date = '2026-03-01'").count() == 1 and spark.table("compact_a.many").count() == 19


def test_a_stop_or_a_difference_leaves_old_or_new_rows(spark, monkeypatch):
    folder = make_tables(spark, "compact_b")
    before = held(spark, "compact_b.many")
    sql = type(spark).sql
    swaps = []

    def stop_at_second(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            swaps.append(text)
            if len(swaps) == 2:
                raise KeyboardInterrupt
        return sql(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_event_tables(spark, "compact_b", folder, parallelism=1)
    monkeypatch.undo()
    spark.catalog.refreshTable("compact_b.many")
    assert held(spark, "compact_b.many") == before
    read = compaction._partitions
    monkeypatch.setattr(compaction, "_partitions", lambda rows: {d: {**r.asDict(), "a": r["a"] + len(calls)} for d, r in (calls.append(1), read(rows))[1].items()})
    calls = []
    with pytest.raises(RuntimeError, match="same rows"):
        compaction.compact_event_tables(spark, "compact_b", folder, parallelism=1)
    assert held(spark, "compact_b.many") == before
    monkeypatch.undo()
    assert max(r["files_after"] for r in compaction.compact_event_tables(spark, "compact_b", folder).collect()) == 1
    assert held(spark, "compact_b.many") == before
