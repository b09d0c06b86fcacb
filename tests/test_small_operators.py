"""Block scans, losses, signatures, statements and exports, with results worked out by hand."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from blocktables.functions.time import day_bounds, epoch_seconds
from blocktables.functions.types import safe_column_name
from blocktables.operators import extract as X
from blocktables.operators.flatten import flattened, parse_events, payload_fields_long
from blocktables.operators.registry import build_create_table_ddl, distinct_signatures, infer_event_schemas
from blocktables.sinks.files import export_lines
from blocktables.sources.raw_log import read_raw_log, write_raw_log
from made_up_log import DAY, LOG, event


@pytest.fixture(scope="module")
def headers(spark):
    # (height, block, hour, collections, sealed, fetched at hour): 5 is sealed at its second fetch, 9 never is, 7 lies on midnight.
    rows = [(5, "b5", 22, 1, False, 30), (5, "b5", 22, 1, True, 31), (6, "b6", 23, 0, True, 30), (7, "b7", 24, 1, True, 30),
            (8, "b8", 25, 1, True, 30), (8, "b8", 25, 1, True, 30), (9, "b9", 26, 1, False, 30), (10, "ba", 12, 1, True, 30)]
    return spark.createDataFrame([(h, f"{b:0>64}", a, n, s, f) for h, b, a, n, s, f in rows], "height long, block_id string, a long, n_collections int, sealed boolean, f long").selectExpr(
        "height", "block_id", f"timestamp_seconds({DAY} + 3600 * a) ts", "n_collections", "sealed", f"timestamp_seconds({DAY} + 3600 * f) fetched_at")


@pytest.fixture(scope="module")
def objects(spark):
    def content(block, *txs):
        return json.dumps({"block_id": block, "height": 1, "timestamp": "2026-03-01T22:00:00Z", "events": [
            {"tx_id": t, "type": "E", "event_index": k, "payload": "{}"} for k, t in enumerate(txs)]})

    rows = {"b5": content("b5", "t1", "t1", "lost", "t1", "lost"), "b6": content("b6", "t1"), "b7": content("b7"), "b8": "{damaged", "b9": content("b9", "t1")}
    return spark.createDataFrame([(f"/s/{b:0>64}.json", c) for b, c in rows.items()], "path string, c string").selectExpr(
        "path", "timestamp'2026-03-02 00:00:00' modified_at", "length(c) size_bytes", "cast(c as binary) content")


@pytest.fixture(scope="module")
def transactions(spark):
    return spark.sql("select 't1' tx_id, 'p' proposer, 'q' payer, array('b', 'a') authorizers, 1L gas_limit from range(2)")


def test_scans_take_one_header_per_height(spark, headers):
    assert sorted((r["height"], r["sealed"]) for r in X.scan_block_range(headers, 5, 9).collect()) == [(5, True), (6, True), (7, True), (8, True), (9, False)]
    assert X.scan_block_range(headers, 11, 20).count() == 0
    assert [r["height"] for r in X.latest_sealed_block(headers).collect()] == [10] and X.latest_sealed_block(headers.where("not sealed")).count() == 0


def test_every_lost_block_and_transaction_is_reported(headers, objects, transactions):
    report = {str(r["day"]): tuple(r)[1:] for r in X.extraction_report(headers, objects, transactions).collect()}
    # n_blocks, missing, undecodable, no_collections, no_events, usable, events, kept, lost
    assert report == {"2026-03-01": (3, 1, 0, 1, 0, 1, 5, 2, 3), "2026-03-02": (2, 0, 1, 0, 1, 0, 0, 0, 0)}
    lost, unresolved = X.extraction_losses(headers, objects, transactions, ["2026-03-01"])
    assert sorted((r["height"], r["outcome"]) for r in lost.collect()) == [(6, "no_collections"), (10, "missing")]
    assert [tuple(r)[1:] for r in unresolved.collect()] == [(5, "lost", 2, 3)]
    assert [r["height"] for r in X.filter_usable_blocks(headers.where("height < 9"), objects).collect()] == [5]
    kept = X.extract_raw_log(headers, objects, transactions).collect()
    assert [(r["height"], r["event_index"], r["authorizers"]) for r in kept] == [(5, 0, "b,a"), (5, 1, "b,a")]


def test_fields_signatures_and_statements(spark):
    rows = [event("A.1.X.Sold", 1, k, "t", price=("UFix64", "1.5"), Date=("String", 'a "*"\r')) for k in (9, 4)] + [event("A.1.X.Sold", 1, 1, "t", price=("UFix64", "2.0"))]
    parsed = parse_events(spark.createDataFrame(rows, LOG))
    flat = flattened(parsed)
    assert sorted((r["pos"], r["name"]) for r in payload_fields_long(parsed).collect()) == [(0, "price")] * 3 + [(1, "Date")] * 2
    assert {tuple(r) for r in distinct_signatures(flat).collect()} == {("A.1.X.Sold", "price:UFix64,Date:String", DAY + 4, 2), ("A.1.X.Sold", "price:UFix64", DAY + 1, 1)}
    registry = infer_event_schemas(flat)
    ddl, = build_create_table_ddl(registry, "db").collect()
    assert ddl["ddl"].startswith("create table if not exists db.A_1_X_Sold (") and ddl["ddl"].endswith('"price"  NUMERIC(20,8),  "newDate"  VARCHAR(65535) );')
    head = lambda k: f"2026-03-01\t{DAY + k}\tb\tt\tp\tq\tr,p\t"
    assert sorted(r["line"] for r in export_lines(flat, registry).collect()) == [head(1) + "2.0\t", head(4) + '1.5\ta "*" ', head(9) + '1.5\ta "*" ']
    assert head(4) + "1.5\ta  " in {r["line"] for r in export_lines(flat, registry, strip_markers=True).collect()}


def test_raw_log_is_written_in_order_and_replaced(spark):
    path = f"{tempfile.mkdtemp()}/2026-03-01.tsv"
    for n in (5, 3):
        rows = spark.createDataFrame([event("E", 1, k, f"t{k}", a=("String", "x")) for k in reversed(range(n))], LOG)
        write_raw_log(rows, path, order=["unix_time"])
        assert [r["tx_id"] for r in sorted(read_raw_log(spark, path).collect(), key=lambda r: r["unix_time"])] == [f"t{k}" for k in range(n)]


def test_days_seconds_and_reserved_names(spark):
    assert day_bounds("2026-03-01") == (DAY, DAY + 86400)
    with pytest.raises(ValueError):
        day_bounds("2026-02-30")
    row = spark.sql("select timestamp'1969-12-31 23:59:59.5Z' a, timestamp'2026-03-01 00:00:00.999Z' b").select(epoch_seconds(F.col("a")), epoch_seconds(F.col("b"))).first()
    assert tuple(row) == (-1, DAY)
    names = spark.createDataFrame([(n,) for n in ("timestamp", "TxID", "time", "authorizers")], "n string").select(safe_column_name(F.col("n"))).collect()
    assert [r[0] for r in names] == ["newtimestamp", "newTxID", "time", "authorizers"]
