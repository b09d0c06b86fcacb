"""Reruns of the day batch and restarts of the streams, on made-up logs."""

import json
import tempfile

import pytest

from blocktables.functions.payload import parse_payload
from blocktables.functions.time import parse_day
from blocktables.functions.types import convert_exact
from blocktables.operators.flatten import flattened, parse_events
from blocktables.operators.graph import coin_transfer_edges
from blocktables.operators.market import exact_product
from blocktables.plans.daily_batch import DailyBatch
from blocktables.sinks.tables import load_event_tables
from pyspark.sql import functions as F

COLUMNS = ("block_id string, tx_id string, proposer string, payer string, authorizers string, "
           "unix_time bigint, event_type string, payload string, log_file string")
DAY = 1772323200  # 2026-03-01


def event(event_type, day, second=0, tx="t", **fields):
    payload = json.dumps({"type": "Event", "value": {"id": event_type, "fields": [
        {"name": n, "value": {"type": "UFix64" if "." in v else "String", "value": v}} for n, v in (fields or {"n": "x"}).items()]}})
    return ("b", tx, "p", "q", "", DAY + (day - 1) * 86400 + second, event_type, payload, f"2026-03-{day:02}.tsv")


def batch_over(spark, rows, out, database):
    root = tempfile.mkdtemp(prefix="log-")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/raw_event_log.parquet")
    return DailyBatch(spark, root, out, database=database)


def test_a_rerun_over_days_replaces_them_whole(spark):
    out, days = tempfile.mkdtemp(prefix="batch-"), ["2026-03-01", "2026-03-02", "2026-03-03"]
    first = [event("A.1.X.Kept", 1), event("A.1.X.Gone", 1), event("A.1.X.Gone", 3), event("A.1.X.Kept", 3)]
    # The second day has no rows; on the rerun, one type has left the first day.
    for rows in (first, [first[0], *first[2:]]):
        batch = batch_over(spark, rows, out, "rerun_test")
        registry = batch._registry(days[-1])
        expected = {day: sum(r[8] == f"{day}.tsv" for r in rows) for day in days}
        assert batch.flatten(days) == expected and batch.export(days, registry) == expected
        assert batch.check(days, registry) == dict.fromkeys(days, 0)
        batch.load(days, registry)
        for name in ("Kept", "Gone"):
            assert sorted(str(r["Date"]) for r in spark.table(f"rerun_test.A_1_X_{name}").collect()) == sorted(
                r[8][:10] for r in rows if r[6].endswith(name))


def with_blocks(spark, root, days):
    """Adds made-up blocks: each day one whose second event has an unknown transaction, and one without a stored object."""
    headers, objects = [], []
    for day in days:
        name, at = f"{day:064x}", f"2026-03-{day:02}T10:00:00Z"
        headers += [(10 * day, name, at), (10 * day + 1, f"{day:063x}f", at)]
        events = [{"tx_id": tx, "type": "E", "event_index": k, "payload": "{}"} for k, tx in enumerate(["known", "lost", "known"])]
        objects.append((f"/store/{name}.json", at, json.dumps({"block_id": name, "height": 10 * day, "timestamp": at, "events": events})))
    spark.createDataFrame(headers, "height long, block_id string, ts string").selectExpr(
        "height", "block_id", "cast(ts as timestamp) ts", "1 as n_collections", "true as sealed", "cast(ts as timestamp) fetched_at").write.parquet(f"{root}/block_headers.parquet")
    spark.createDataFrame(objects, "path string, at string, content string").selectExpr(
        "path", "cast(at as timestamp) modified_at", "length(content) size_bytes", "cast(content as binary) content").write.parquet(f"{root}/block_objects.parquet")
    spark.sql("select 'known' tx_id, 'p' proposer, 'q' payer, array('a', 'b') authorizers, 1L gas_limit").write.parquet(f"{root}/block_transactions.parquet")


def outputs(spark, out, database):
    """What the batch left: manifest, statements of each day, tables and losses."""
    manifest = sorted(map(str, spark.read.parquet(f"{out}/manifest").collect()))
    ddl = {day: [r["value"].replace(database, "db") for r in spark.read.text(f"{out}/ddl/2026-03-0{day}").collect()] for day in (1, 2)}
    tables = {t.name: sorted(map(str, spark.table(f"{database}.{t.name}").collect())) for t in spark.catalog.listTables(database) if not t.isTemporary}
    losses = [sorted(map(str, spark.read.parquet(f"{out}/{name}").collect())) for name in ("lost_blocks", "unresolved")]
    return [x.replace(database, "db") for x in manifest], ddl, tables, losses


def test_days_leave_the_same_in_any_order(spark):
    rows = [event("A.1.X.Both", 1), event("A.1.X.Both", 2, more="1.5"), event("A.1.X.Late", 2), event("A.1.X.Early", 1)]
    left = []
    for k, runs in enumerate(([[1, 2]], [[2], [1]])):
        out, database = tempfile.mkdtemp(prefix="batch-"), f"order_{k}"
        for days in runs:
            batch = batch_over(spark, rows, out, database)
            with_blocks(spark, batch.tables_root, (1, 2))
            done = batch.run([f"2026-03-0{d}" for d in days]).collect()
            assert all(r["done"] for r in done)
        left.append(outputs(spark, out, database))
    assert left[0] == left[1]
    manifest, ddl, _, losses = left[0]
    assert len(manifest) == 3 and len(ddl[1]) == 2 and len(ddl[2]) == 3 and not any("more" in x for x in ddl[1])
    assert [len(x) for x in losses] == [2, 2] and all("missing" in x for x in losses[0]) and all("lost_after=2" in x for x in losses[1])


def test_a_type_that_left_the_log_leaves_no_rows(spark):
    out = tempfile.mkdtemp(prefix="batch-")
    for rows in ([event("A.1.X.Stays", 1), event("A.1.X.Leaves", 1)], [event("A.1.X.Stays", 1)]):
        batch = batch_over(spark, rows, out, "left_test")
        batch.load(["2026-03-01"], batch._registry("2026-03-01"))
    assert spark.table("left_test.A_1_X_Stays").count() == 1 and spark.table("left_test.A_1_X_Leaves").count() == 0


def test_types_that_would_share_a_table_stop_the_load(spark):
    parsed = parse_events(spark.createDataFrame([event("A.1.X.Same", 1), event("A.1.X.SAME", 1)], COLUMNS))
    from blocktables.operators.registry import infer_event_schemas

    with pytest.raises(ValueError, match="share a table"):
        load_event_tables(flattened(parsed), infer_event_schemas(flattened(parsed)), "shared_test", tempfile.mkdtemp(), days=["2026-03-01"])
    assert not spark.catalog.tableExists("shared_test.A_1_X_Same")


def test_transfer_totals_are_exact(spark):
    from blocktables.operators.analytics import COIN_DEPOSITED, COIN_WITHDRAWN

    rows = [event(kind, 1, tx=f"t{k}", amount="0.12345679", **{end: who}) for k in range(3) for kind, end, who in (
        (COIN_WITHDRAWN, "from", "0xa"), (COIN_DEPOSITED, "to", "0xb"))]
    found = coin_transfer_edges(flattened(parse_events(spark.createDataFrame(rows, COLUMNS)))).collect()
    assert [(r["src"], r["dst"], r["n_transfers"], str(r["total"])) for r in found] == [("0xa", "0xb", 3, "0.37037037")]


def test_only_whole_values_are_accepted(spark):
    texts = ['{"a":1}', ' [1]\n', '{"a":1} xyz', "1,2", "1,7", "", '{"a":1', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_payload(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 6
    numbers = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("1.5",)], "t string").select(convert_exact(F.col("t"), "int")).collect()
    assert [r[0] for r in numbers] == [12, None, None, None]
    for day in ("2026-W10-4", "20260301", "2026-3-001"):
        with pytest.raises(ValueError):
            parse_day(day)
    price = spark.sql("select 12345678901.12345678BD as price, 1.00000003BD as rate").select(exact_product(F.col("price").cast("decimal(20,8)"), F.col("rate"))).first()[0]
    assert str(price) == "12345679271.49382381"
