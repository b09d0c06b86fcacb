"""A small block store with made-up objects, read as a table and as a stream."""

import hashlib
import os
from datetime import date

from blocktables.sources import day_store
from blocktables.sources.day_store import DayStoreReader, DayStoreStreamReader, object_hashes, read_day_store, stream_day_store


def put(store, day, number, content):
    folder = store / f"day=2026-03-{day:02}"
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{number:064x}"
    (folder / f"{name}.json").write_bytes(content)
    return date(2026, 3, day), name, len(content), hashlib.sha256(content).hexdigest()


def filled(store):
    rows = [put(store, d, 10 * d + k, content) for d in (1, 2, 3) for k, content in enumerate([b"", b"{}", b"\xff\x00 damaged", b"x" * 5000])]
    (store / "day=2026-03-02" / f"{7:064x}.json.tmp").write_bytes(b"an upload that was cut off")
    (store / "day=2026-03-02" / "notes.json").write_bytes(b"{}")
    (store / "other").mkdir()
    return rows


def rows_of(df):
    return sorted(tuple(r) for r in object_hashes(df).collect())


def test_the_table_has_every_object(spark, tmp_path):
    expected = filled(tmp_path)
    table = read_day_store(spark, str(tmp_path))
    assert rows_of(table) == sorted(expected)
    assert rows_of(table.where("day = '2026-03-01'").union(table.where("day = '2026-03-03'"))) == sorted(r for r in expected if r[0].day != 2)
    (tmp_path / "empty").mkdir()
    assert read_day_store(spark, str(tmp_path / "empty")).count() == 0


def test_days_touch_only_their_own_folders(spark, tmp_path, monkeypatch):
    expected = filled(tmp_path)
    monkeypatch.setattr(day_store, "TASK_OBJECTS", 3)
    for days in ([2], [1, 3, 3], [3, 9], [9], []):
        assert rows_of(read_day_store(spark, str(tmp_path), [date(2026, 3, d) for d in days])) == sorted(r for r in expected if r[0].day in days)
        # Listing a file in place of a folder fails, so the other days aren't listed.
        store = tmp_path / f"only-{len(days)}-{sum(days)}"
        store.mkdir()
        for d in range(1, 4):
            (store / f"day=2026-03-{d:02}").symlink_to(tmp_path / (f"day=2026-03-{d:02}" if d in days else "day=2026-03-02/notes.json"))
        parts = DayStoreReader(str(store), {f"2026-03-{d:02}" for d in days}).partitions()
        assert sorted(name[-69:-5] for p in parts for _, name, _ in p.files) == sorted(r[1] for r in expected if r[0].day in days)
        assert all(len(p.files) <= 3 for p in parts)


def test_the_stream_gives_each_object_once(spark, tmp_path):
    store = tmp_path / "store"
    expected = filled(store)

    def run():
        stream = object_hashes(stream_day_store(spark, str(store), settled=0)).writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(str(tmp_path / "out"))
        stream.awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    assert run() == sorted(expected)
    assert run() == sorted(expected)
    expected += [put(store, 1, 99, b"late"), put(store, 4, 100, b"new")]
    assert run() == sorted(expected) == rows_of(read_day_store(spark, str(store)))


def test_the_stream_waits_for_uploads_to_settle(tmp_path):
    filled(tmp_path)
    assert DayStoreStreamReader(str(tmp_path), 3600).latestOffset() == {"stored": 0}
    os.utime(tmp_path / "day=2026-03-01" / f"{10:064x}.json", (1_772_700_000,) * 2)
    reader = DayStoreStreamReader(str(tmp_path), 3600)
    end = reader.latestOffset()
    assert [len(p.files) for p in reader.partitions(reader.initialOffset(), end)] == [1] and reader.partitions(end, end) == []
