"""Tables kept up to date as days, files and block objects arrive, on made-up logs."""

import json
import random
import tempfile

from pyspark.sql import functions as F

from blocktables.jobs.event_reports import daily_purchase_volume, loaded
from blocktables.operators import analytics as A
from blocktables.operators.extract import extract_raw_log
from blocktables.operators.flatten import parse_events
from blocktables.operators.registry import infer_event_schemas
from made_up_log import LOG, event

def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_events_of_one_type_are_as_among_all(spark):
    root = tempfile.mkdtemp(prefix="log-")
    price = lambda v: ("UFix64", v)
    log = [event(A.MARKET_PURCHASED, 1, 1, "t1", price=price("2.50000000")), event(A.MARKET_PURCHASED, 1, 2, "t2", price=price("much")),
           event("Other", 1, 1, "t3", price=price("1.00000000"))]
    spark.createDataFrame(log, LOG).write.parquet(f"{root}/raw_event_log.parquet")
    found, everything = loaded(spark, root, A.MARKET_PURCHASED), loaded(spark, root)
    assert rows_of(found) == rows_of(everything.where(F.col("event_type") == A.MARKET_PURCHASED)) and found.count() == 1
    assert everything.count() == 2
    assert [(r["n_purchases"], str(r["total_price"])) for r in daily_purchase_volume(spark, root).collect()] == [(1, "2.50000000")]
