"""Field rule, merge and row checks on small rows built here, odd ones included."""

import json
import tempfile

from pyspark.sql import functions as F

from blocktables.operators.checks import check_event_rows, registry_of
from blocktables.operators.flatten import flattened, parse_events


def payload(fields):
    return json.dumps({"type": "Event", "value": {"id": "A.01.T.E", "fields": fields}})


def f(name, tag, value):
    return {"name": name, "value": {"type": tag, "value": value}}


RAW_COLS = "block_id string, tx_id string, proposer string, payer string, authorizers string, " \
           "unix_time bigint, event_type string, payload string, log_file string"


def raw(spark, payloads, t=1772324004):
    rows = [("b", "t", "p", "q", "", t, "A.01.T.E", p, "2026-03-01.tsv") for p in payloads]
    return spark.createDataFrame(rows, RAW_COLS)


def test_field_rule_golden_cases(spark):
    p = payload([
        f("a", "UInt64", "18446744073709551615"),
        f("b", "Bool", True),
        f("c", "Optional", {"type": "Address", "value": "0x01"}),
        f("d", "Optional", None),
        f("e", "String", ""),
        {"name": "g"},
        f("h", "String", "a\tb\nc"),
        f("i", "Optional", {"type": "String", "value": ""}),
        f("j", "Optional", {"type": "Optional", "value": {"type": "String", "value": "x"}}),
        f("k", "Array", []),
        f("l", "String", "true"),
        f("m", "Word128", "1"),
    ])
    row = flattened(parse_events(raw(spark, [p]))).first()
    got = {x["name"]: (x["type"], x["value"]) for x in row["fields"]}
    assert got["a"] == ("UInt64", "18446744073709551615")
    assert got["b"] == ("None", None)
    assert got["c"] == ("Address", "0x01")
    assert got["d"] == ("None", None)
    assert got["e"] == ("String", None)
    assert got["g"] == ("None", None)
    assert got["h"] == ("String", "a b c")
    assert got["i"] == ("String", None)
    assert got["j"] == ("None", None)
    assert got["k"] == ("None", None)
    assert got["l"] == ("String", "true")
    assert got["m"] == ("Word128", "1")
    assert [x["name"] for x in row["fields"]] == list("abcdeghijklm")


def test_repeated_name_keeps_first_position_and_last_value(spark):
    p = payload([f("a", "Int8", "1"), f("b", "String", "x"), f("a", "Int64", "2")])
    row = flattened(parse_events(raw(spark, [p]))).first()
    assert [(x["name"], x["type"], x["value"]) for x in row["fields"]] == [("a", "Int64", "2"), ("b", "String", "x")]


def test_invalid_payloads_are_rejected_and_fieldless_are_not(spark):
    # Made-up broken payloads: duplicate keys, truncated text, missing fields.
    payloads = ['{"a":1,"a":2}', '{bad', '{"value":{}}', None, payload([]), payload([f("x", "String", "y")])]
    parsed = parse_events(raw(spark, payloads))
    assert [r["valid"] for r in parsed.collect()] == [False, False, False, False, True, True]
    rejects = check_event_rows(parsed, registry_of(parsed)).collect()
    assert len(rejects) == 4
    assert all(r["reasons"] == ["bad_payload"] for r in rejects)


def test_bad_value_against_registry_type(spark):
    big = "1" * 39
    payloads = [payload([f("n", "UInt256", "5")]), payload([f("n", "UInt256", big)]),
                payload([f("n", "UInt256", "1.5")])]
    parsed = parse_events(raw(spark, payloads))
    reg = registry_of(parsed)
    assert reg.first()["spark_type"] == "decimal(38,0)"
    reasons = sorted(tuple(r["reasons"]) for r in check_event_rows(parsed, reg).collect())
    assert reasons == [("bad_value",), ("bad_value",)]


def test_registry_earliest_known_tag_and_positions(spark):
    rows = [
        ("b", "t", "p", "q", "", 200, "A.01.T.E", payload([f("x", "Int32", "1"), f("y", "String", "s")]), "f"),
        ("b", "t", "p", "q", "", 100, "A.01.T.E", payload([f("y", "Optional", None), f("z", "Int64", "2")]), "f"),
        ("b", "t", "p", "q", "", 300, "A.01.T.E", payload([f("x", "Int64", "3")]), "f"),
    ]
    df = spark.createDataFrame(rows, RAW_COLS)
    reg = {r["field_name"]: r for r in registry_of(parse_events(df)).collect()}
    assert reg["x"]["type_tag"] == "Int32" and reg["x"]["spark_type"] == "int"
    assert reg["y"]["type_tag"] == "String"
    assert reg["z"]["ddl_type"] == "INT8"
    # Lowest index: x and y at 0, z at 1; ties by name.
    assert (reg["x"]["pos"], reg["y"]["pos"], reg["z"]["pos"]) == (1, 2, 3)


def test_parse_runs_once_in_the_plan(spark):
    p = payload([f("x", "String", "y")])
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    spark.conf.set("spark.sql.maxPlanStringLength", "100000000")
    path = tempfile.mkdtemp(prefix="plan-") + "/raw"
    raw(spark, [p]).write.parquet(path)
    df = flattened(parse_events(spark.read.parquet(path)).where(F.col("valid")))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
