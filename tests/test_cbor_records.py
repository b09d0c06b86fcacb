"""CBOR items from the standard's own examples, and made-up block records, whole and damaged."""

import math
import random
from datetime import datetime

import pytest

from blocktables.sources.block_store import decode_block_records
from blocktables.sources.cbor_records import cbor_record, read_item, read_record


@pytest.mark.parametrize("data, value", [
    ("00", 0), ("17", 23), ("1818", 24), ("1903e8", 1000), ("1bffffffffffffffff", 2**64 - 1), ("20", -1), ("3903e7", -1000), ("f93c00", 1.0), ("fa47c35000", 100000.0),
    ("fb3ff199999999999a", 1.1), ("f4", False), ("f5", True), ("f6", None), ("c074323031332d30332d32315432303a30343a30305a", "2013-03-21T20:04:00Z"),
    ("4401020304", b"\1\2\3\4"), ("62c3bc", "ü"), ("83010203", [1, 2, 3]), ("8301820203820405", [1, [2, 3], [4, 5]]), ("a26161016162820203", {"a": 1, "b": [2, 3]}),
    ("5f42010243030405ff", b"\1\2\3\4\5"), ("7f657374726561646d696e67ff", "streaming"), ("9f018202039f0405ffff", [1, [2, 3], [4, 5]]), ("bf61610161629f0203ffff", {"a": 1, "b": [2, 3]}), ("a0", {})])
def test_examples_of_the_standard(data, value):
    assert read_item(bytes.fromhex(data)) == (value, len(data) // 2)


def test_numbers_without_a_value():
    assert math.isnan(read_item(bytes.fromhex("f97e00"))[0])


def text(value):
    return b"\x79" + len(value.encode()).to_bytes(2) + value.encode()


def record(*events, timestamp="2026-03-01T10:00:00Z"):
    own = [b"\xa3" + text("tx_id") + b"\x58" + bytes([len(i)]) + i + text("type") + text(t) + text("payload") + b"\x59" + len(p).to_bytes(2) + p for i, t, p in events]
    return b"\xa2" + text("timestamp") + text(timestamp) + text("events") + bytes([0x80 + len(own)]) + b"".join(own)


WHOLE = record((bytes(31) + b"\7", "A.x.Made", '{"ü": 1}'.encode()), (b"\xab" * 32, "", b""))


def test_records_are_decoded_and_damage_is_reported(spark):
    damaged = [None, b"", b"{}", WHOLE[:-1], WHOLE + b"\0", b"\x81" * 100_000, b"\xa0", record((b"short", "t", b"")), record((bytes(32), "t", b"\xff")), record(timestamp="soon")]
    rows = [(f"s/{k:064x}.json", c) for k, c in enumerate([WHOLE, record(), *damaged])] + [("s/other.json", WHOLE)]
    found = decode_block_records(spark.createDataFrame(rows, "path string, content binary").repartition(3), cbor_record)
    assert found.schema["events"].dataType.simpleString() == "array<struct<event_index:int,tx_id:string,type:string,payload:string>>"
    found = {int(r["block_id"], 16): r for r in found.selectExpr("*", "date_format(record_ts, 'yyyy-MM-dd') as day").collect()}
    assert len(found) == len(rows) - 1
    assert [tuple(e) for e in found[0]["events"]] == [(0, "0" * 63 + "7", "A.x.Made", '{"ü": 1}'), (1, "ab" * 32, "", "")]
    assert isinstance(found[0]["record_ts"], datetime) and found[0]["decode_error"] is None and found[1]["events"] == []
    for k in range(2, len(found)):
        assert found[k]["decode_error"] and found[k]["events"] is None and found[k]["record_ts"] is None


def test_no_damage_stops_the_reader():
    rng = random.Random(3)
    for _ in range(20_000):
        own = bytearray(WHOLE)
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(len(own))] = rng.randrange(256)
        assert read_record(bytes(own[:rng.randint(0, 2 * len(own))])).keys() in ({"error"}, {"timestamp", "events"})
