"""Reports over made-up logs, with results worked out by hand."""

import math
import os
import tempfile
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from blocktables.jobs.event_reports import market_floor_price_daily
from blocktables.operators import analytics as A
from blocktables.operators.extract import extract_raw_log, find_days_to_rerun
from blocktables.operators.flatten import flattened, packed_events, parse_events
from blocktables.operators.registry import publish_datasets
from made_up_log import LOG, event


def events(spark, log):
    return flattened(parse_events(spark.createDataFrame(log, LOG)))


def rows_of(df):
    return sorted((tuple(str(v) if type(v).__name__ == "Decimal" else v for v in r) for r in df.collect()), key=str)


def test_retention_counts_silent_weeks(spark):
    by = lambda row, who: (*row[:2], who, who, "", *row[5:])
    # 1 March 2026 is a Sunday, so the second day starts a new week.
    log = [by(event("T", 1, 0, "t"), "p"), by(event("T", 1, 1, "t"), "q"), by(event("T", 16, 0, "t"), "p"), by(event("T", 16, 0, "t"), "r")]
    log = [(*row[:7], '{"value":{"fields":[{"name":"a"}]}}', row[8]) for row in log]
    first, last = date(2026, 2, 23), date(2026, 3, 16)
    assert rows_of(A.account_retention_weekly(events(spark, log))) == [
        (first, 0, 2, 2), (first, 1, 2, 0), (first, 2, 2, 0), (first, 3, 2, 1), (last, 0, 1, 1)]


def test_fees_count_for_each_contract_of_a_transaction(spark):
    fee = lambda tx, v: event(A.FEES_CHARGED, 1, 0, tx, amount=("UFix64", v))
    use = lambda tx, t: event(t, 1, 0, tx, a=("Int", "1"))
    log = [fee("t1", "0.10000001"), fee("t1", "0.10000001"), use("t1", "A.1.M.X"), use("t1", "A.1.M.Y"), use("t1", "core.Z"), use("t2", "core.Z"), fee("t3", "5.00000000")]
    assert rows_of(A.contract_fee_costs(events(spark, log))) == [("A.1.M", 1, 1, "0.20000002", "0.20000002"), ("core", 2, 1, "0.20000002", "0.20000002")]


def test_packed_values_mark_what_is_missing(spark):
    log = [event("T", 1, 0, "t", a=("String", ""), b=("Optional", {"type": "String", "value": ""}), c=("Optional", None), d=("String", "*\t\r "), e=("Bool", True)), event("T", 1, 0, "t")]
    assert [r["events"] for r in packed_events(parse_events(spark.createDataFrame(log, LOG))).collect()] == ["*\t\t*\t* \r \t*"]


def test_floor_price_covers_days_without_listings(spark):
    root = tempfile.mkdtemp(prefix="log-")
    offer = lambda day, n, price: event(A.MARKET_LISTING_CREATED, day, 1, "t", listingId=("UInt64", n), seller=("Address", "0xa"), price=("UFix64", price))
    log = [offer(1, "1", "2.50000000"), offer(2, "2", "1.00000000"), offer(2, "3", "0.50000000"),
           event(A.MARKET_PURCHASED, 2, 9, "t", id=("UInt64", "3"), price=("UFix64", "0.50000000")), event(A.MARKET_LISTING_REMOVED, 3, 0, "t", listingId=("UInt64", "2")),
           event(A.MARKET_LISTING_REMOVED, 4, 0, "t", listingId=("UInt64", "1")), event("Other", 5, 0, "t", a=("Int", "1"))]
    spark.createDataFrame(log, LOG).write.parquet(f"{root}/raw_event_log.parquet")
    day = lambda d: date(2026, 3, d)
    assert rows_of(market_floor_price_daily(spark, root)) == [
        (day(1), 1, "2.50000000", "2.50000000"), (day(2), 2, "1.00000000", "3.50000000"), (day(3), 1, "2.50000000", "2.50000000"),
        (day(4), 0, None, "0E-8"), (day(5), 0, None, "0E-8")]


def test_a_shared_dataset_name_stops_publishing(spark):
    log = [event(t, 1, 0, "t", a=("Int", "1")) for t in ("core.A", "core.a", "core.B", "core.A")]
    path = tempfile.mkdtemp(prefix="manifest-")
    assert rows_of(publish_datasets(events(spark, log), path)) == [("core_a", ["core.A", "core.a"], 3)] and not os.listdir(path)
    assert rows_of(publish_datasets(events(spark, log[1:3]), path)) == [] and spark.read.parquet(path).count() == 2


def test_days_to_rerun_equal_both_extractions(spark, data_dir):
    headers, objects, transactions = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("block_headers", "block_objects", "block_transactions"))
    found = {r["day"]: r for r in find_days_to_rerun(headers, objects, transactions).collect()}
    assert any(r["rerun"] for r in found.values())
    late = sorted(found, key=lambda d: -found[d]["n_missed"])[:2]
    for day in late:
        start = F.timestamp_seconds((F.unix_date(F.lit(day)) + 1) * 86400 + 3600)
        now, then = (Counter(map(tuple, extract_raw_log(h, o, transactions, days=[day]).collect())) for h, o in (
            (headers, objects), (headers.where(F.col("fetched_at") <= start), objects.where(F.col("modified_at") <= start))))
        r = found[day]
        assert (then.total(), now.total(), (now - then).total(), (then - now).total()) == (r["n_then"], r["n_now"], r["n_missed"], r["n_stale"])
