"""Round trips of the raw-log files, the archive and the typed tables."""

import tempfile

from pyspark.sql import functions as F

from blocktables.operators.checks import registry_of
from blocktables.operators.flatten import flattened, parse_events
from blocktables.sinks.files import archive_days
from blocktables.sinks.tables import load_event_tables
from blocktables.sources.raw_log import raw_line, read_raw_log

COLS = "block_id string, tx_id string, proposer string, payer string, authorizers string, " \
       "unix_time bigint, event_type string, payload string, log_file string"
P = '{"type":"Event","value":{"id":"E","fields":[{"name":"n","value":{"type":"UInt8","value":"7"}}]}}'


def test_raw_log_round_trip_with_odd_cells(spark):
    # Made-up rows: a payload with a tab and a trailing newline, empty and NULL cells, a repeated row.
    rows = [("b1", "t1", "p", "q", "", 100, "E", P + "\n", "2026-03-01.tsv"),
            ("b1", "t1", "p", "q", "", 100, "E", P + "\n", "2026-03-01.tsv"),
            ("b2", "t2", "p", "q", "a,b", 200, "E", '{"x":"a\tb"}', "2026-03-02.tsv"),
            ("b3", None, "p", "q", None, 300, "E", None, "2026-03-02.tsv")]
    df = spark.createDataFrame(rows, COLS)
    out = tempfile.mkdtemp(prefix="rawlog-")
    df.select("log_file", raw_line(df).alias("value")).write.mode("overwrite").partitionBy("log_file").text(out)
    back = sorted(read_raw_log(spark, out).collect(), key=lambda r: (r["block_id"], r["log_file"]))
    assert len(back) == 4 and all(r["corrupt_line"] is None for r in back)
    assert back[0]["payload"] == P and back[0]["authorizers"] is None
    assert back[2]["payload"] == '{"x":"a b"}'
    assert back[3]["tx_id"] is None and back[3]["log_file"] == "2026-03-02.tsv"


def test_archive_verifies_multiset(spark):
    rows = [("b1", "t1", "p", "q", "", 100, "E", P, "2026-03-01.tsv")] * 3 + \
           [("b2", "t2", "p", "q", None, 100, "E", P, "2026-03-01.tsv")]
    report = archive_days(spark.createDataFrame(rows, COLS), tempfile.mkdtemp(prefix="archive-")).collect()
    assert [(r["n_rows"], r["n_archived"], r["verified"]) for r in report] == [(4, 4, True)]


def test_typed_tables_replace_a_day(spark):
    rows = [("b1", "t1", "p", "q", "", 1772324004, "A.01.T.E", P, "2026-03-01.tsv"),
            ("b2", "t2", "p", "q", "x", 1772410404, "A.01.T.E", P, "2026-03-02.tsv")]
    parsed = parse_events(spark.createDataFrame(rows, COLS))
    reg = registry_of(parsed)
    flat = flattened(parsed)
    loc = tempfile.mkdtemp(prefix="tables-")
    load_event_tables(flat, reg, "bt_test", loc, days=["2026-03-01", "2026-03-02"]).collect()
    load_event_tables(flat, reg, "bt_test", loc, days=["2026-03-01"]).collect()
    t = spark.table("bt_test.A_01_T_E")
    assert t.count() == 2
    assert dict(t.dtypes)["n"] == "smallint"
    assert sorted(r["Date"].isoformat() for r in t.collect()) == ["2026-03-01", "2026-03-02"]
