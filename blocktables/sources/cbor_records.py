"""Block records kept as CBOR (RFC 8949), with transaction ids as raw bytes.

A record is a map with a text `timestamp` and an array `events` of maps, each with `tx_id` (32 bytes), `type` (text) and
`payload` (the bytes of its UTF-8 text). Further keys are ignored. `cbor_record` is a decoder for `decode_block_records`.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktables.sources.block_store import EVENTS_TYPE

ID_BYTES, MAX_DEPTH = 32, 64
_FLOATS = {25: ">e", 26: ">f", 27: ">d"}
_END = object()
_EVENTS = pa.list_(pa.struct([("event_index", pa.int32()), ("tx_id", pa.string()), ("type", pa.string()), ("payload", pa.string())]))
_RECORD = pa.struct([("timestamp", pa.string()), ("events", _EVENTS), ("error", pa.string())])


def read_item(data: bytes, at: int = 0, depth: int = 0) -> tuple[object, int]:
    """The data item that starts at `at`, and where it ends. Tags are dropped, undefined and unassigned simple values are None."""
    if at >= len(data):
        raise ValueError("cut off")
    if depth > MAX_DEPTH:
        raise ValueError("nested too deeply")
    kind, info = data[at] >> 5, data[at] & 31
    at += 1
    number = info if info < 24 else None
    if 24 <= info < 28:
        size = 1 << (info - 24)
        head = data[at:at + size]
        if len(head) < size:
            raise ValueError("cut off")
        number, at = int.from_bytes(head), at + size
    elif 28 <= info < 31 or info == 31 and kind in (0, 1, 6):
        raise ValueError("not CBOR")
    if kind == 0:
        return number, at
    if kind == 1:
        return -1 - number, at
    if kind in (2, 3):
        return _string(data, at, number, kind)
    if kind == 6:
        return read_item(data, at, depth + 1)
    if kind == 7:
        if info == 31:
            return _END, at
        return struct.unpack(_FLOATS[info], head)[0] if info in _FLOATS else {20: False, 21: True}.get(number), at
    # An array or a map, whose number of items is given or ends with a mark.
    items, wanted = [], None if number is None else number * (kind - 3)
    while wanted is None or len(items) < wanted:
        item, at = read_item(data, at, depth + 1)
        if item is _END:
            if wanted is not None or kind == 5 and len(items) % 2:
                raise ValueError("ends too early")
            break
        items.append(item)
    return (items if kind == 4 else _map(items)), at


def _string(data: bytes, at: int, size: int | None, kind: int) -> tuple[bytes | str, int]:
    if size is not None:
        if at + size > len(data):
            raise ValueError("cut off")
        own = data[at:at + size]
        return (own.decode() if kind == 3 else own), at + size
    parts = []
    while data[at:at + 1] != b"\xff":
        if at < len(data) and (data[at] >> 5 != kind or data[at] & 31 == 31):
            raise ValueError("a string with other parts")
        part, at = read_item(data, at)
        parts.append(part)
    return ("" if kind == 3 else b"").join(parts), at + 1


def _map(items: list) -> dict:
    """The entries with text keys; a record has no others."""
    entries = [(k, v) for k, v in zip(items[::2], items[1::2]) if isinstance(k, str)]
    found = dict(entries)
    if len(found) < len(entries):
        raise ValueError("a key that repeats")
    return found


def read_record(content: bytes | None) -> dict:
    """`timestamp` and `events` of a record, or an `error` that says why it isn't one."""
    try:
        if not content:
            raise ValueError("empty object")
        record, end = read_item(content)
        if end != len(content):
            raise ValueError("more than one item")
        if not isinstance(record, dict) or not isinstance(record.get("timestamp"), str) or not isinstance(record.get("events"), list):
            raise ValueError("no block record")
        return {"timestamp": record["timestamp"], "events": [_event(k, e) for k, e in enumerate(record["events"])]}
    except ValueError as e:
        return {"error": str(e)}


def _event(index: int, event: object) -> dict:
    tx_id, kind, payload = (event.get(k) for k in ("tx_id", "type", "payload")) if isinstance(event, dict) else (None,) * 3
    if not (isinstance(tx_id, bytes) and len(tx_id) == ID_BYTES and isinstance(kind, str) and isinstance(payload, bytes)):
        raise ValueError("malformed event")
    return {"event_index": index, "tx_id": tx_id.hex(), "type": kind, "payload": payload.decode()}


def _read_records(contents: pa.Array) -> pa.Array:
    return pa.array([read_record(c.as_py()) for c in contents], _RECORD)


def cbor_record(content: Column) -> Column:
    """struct(record_ts, events, decode_error) of a CBOR block record, with ids as lower-case hex text."""
    def checked(r: Column) -> Column:
        ts = r["timestamp"].try_cast("timestamp")
        error = F.coalesce(r["error"], F.when(ts.isNull(), F.lit("no parseable timestamp")))
        return F.struct(ts.alias("record_ts"), F.when(error.isNull(), r["events"]).alias("events"), error.alias("decode_error"))

    read = F.arrow_udf(_read_records, f"timestamp string, events {EVENTS_TYPE}, error string")
    # Named once, so that each record is read once.
    return F.get(F.transform(F.array(read(content)), checked), F.lit(0))
