"""Block-side operators against SQL over the same tables, and the ordering helpers against brute force."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from blocktables.jobs import block_reports as B
from blocktables.operators.extract import DAY_HEIGHT_RANGE_SQL, MISSING_BLOCKS_SQL
from blocktables.operators.sequence import with_previous, with_sequence


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("block_headers", "block_objects", "block_transactions", "raw_event_log"):
        con.execute(f"create view {t} as select * from '{os.path.join(data_dir, t)}.parquet'")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_day_height_range_matches_sql(spark, root):
    got = sorted((r["day"].isoformat(), r["first_height"], r["last_height"], r["n_blocks"])
                 for r in B.day_height_range(spark, root).collect())
    want = sorted((w[0].isoformat(), w[1], w[2], w[3]) for w in duck(root, DAY_HEIGHT_RANGE_SQL))
    assert got == [tuple(w) for w in want]


def test_missing_blocks_match_sql(spark, root):
    got = sorted(r["height"] for r in B.find_missing_blocks(spark, root).collect())
    want = sorted(duck(root, MISSING_BLOCKS_SQL))
    assert got == [w[0] for w in want]


def test_truncation_keeps_prefix_before_first_failure(spark, root):
    enriched = B.enrich_with_transactions(spark, root).collect()
    kept = {(r["height"], r["event_index"]) for r in B.truncate_at_failed_lookup(spark, root).collect()}
    by_block = {}
    for r in enriched:
        by_block.setdefault(r["height"], []).append(r)
    want = set()
    for h, rows in by_block.items():
        for r in sorted(rows, key=lambda r: r["event_index"]):
            if not r["tx_found"]:
                break
            want.add((h, r["event_index"]))
    assert kept == want
    dropped = {(r["height"], r["event_index"]) for r in B.drop_failed_transactions(spark, root).collect()}
    assert kept <= dropped


def test_sequence_and_previous_match_brute_force(spark):
    # Made-up sparse heights spanning several buckets.
    rnd = random.Random(3)
    heights = sorted(rnd.sample(range(0, 500), 120))
    df = spark.createDataFrame([(h, h * 10) for h in heights], "height long, v long")
    seq = {r["height"]: r["seq"] for r in with_sequence(df, "height", [], width=16).collect()}
    assert seq == {h: i + 1 for i, h in enumerate(heights)}
    prev = {r["height"]: (r["prev_height"], r["prev_v"]) for r in with_previous(df, "height", ["v"], width=16).collect()}
    assert prev[heights[0]] == (None, None)
    for a, b in zip(heights, heights[1:]):
        assert prev[b] == (a, a * 10)
