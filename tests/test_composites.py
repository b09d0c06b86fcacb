"""Lists and dictionaries in made-up payloads, opened by hand."""

import json

from made_up_log import LOG, event

from blocktables.jobs.event_reports import unnest_composite_values
from blocktables.operators.composites import unnest_composites
from blocktables.tables import raw_event_log


def text(v):
    return {"type": "String", "value": v}


def optional(v):
    return {"type": "Optional", "value": v}


def test_values_at_any_depth(spark):
    inner = {"type": "Array", "value": [text("deep\ttext"), {"type": "Bool", "value": True}, optional(None), optional(optional(text("")))]}
    pairs = [{"key": text("k"), "value": inner}, {"key": text("k"), "value": {"type": "UInt8", "value": "7"}}, {"key": {"type": "Bool", "value": False}, "value": {"type": "Odd", "value": 5}}]
    rows = [event("a", 1, 1, "t1", plain=("String", "x"), list=("Array", [text("y"), {"type": "Dictionary", "value": pairs}]), none=("Array", []), held=("Optional", {"type": "Array", "value": [text("z")]}), empty=("Optional", None), set=("Optional", text("s"))),
            event("b", 1, 2, "t2", plain=("String", "x"))]
    rows += [rows[0], (*rows[1][:7], "{broken", rows[1][8]), (*rows[1][:7], None, rows[1][8])]
    found = unnest_composites(spark.createDataFrame(rows, LOG)).collect()
    once = [(1, "list", ["0"], "String", "y"), (1, "list", ["1", "k", "0"], "String", "deep\ttext"), (1, "list", ["1", "k", "1"], "Bool", "true"), (1, "list", ["1", "k", "2"], "Optional", None),
            (1, "list", ["1", "k", "3"], "String", ""), (1, "list", ["1", "k"], "UInt8", "7"), (1, "list", ["1", "false"], "Odd", None), (3, "held", ["0"], "String", "z")]
    assert {r["tx_id"] for r in found} == {"t1"}
    assert sorted((tuple(r)[4:] for r in found), key=str) == sorted(once * 2, key=str)
    assert unnest_composites(spark.createDataFrame([], LOG)).count() == 0


def opened(tagged, path=()):
    while tagged["type"] == "Optional" and tagged.get("value"):
        tagged = tagged["value"]
    if tagged["type"] == "Array":
        return [x for k, v in enumerate(tagged["value"]) for x in opened(v, (*path, str(k)))]
    if tagged["type"] == "Dictionary":
        return [x for p in tagged["value"] for x in opened(p["value"], (*path, p["key"]["value"]))]
    own = tagged.get("value")
    return [(path, tagged["type"], own if isinstance(own, str) else str(own).lower() if isinstance(own, bool) else None)] if path else []


def test_a_whole_log_equals_a_plain_walk(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = unnest_composite_values(spark, folder).collect()
    expected = []
    for r in raw_event_log(spark, folder).collect():
        try:
            fields = json.loads(r["payload"])["value"]["fields"]
        except (ValueError, TypeError, KeyError):
            continue
        expected += [(r["log_file"], r["tx_id"], r["event_type"], r["unix_time"], k, f["name"], *x) for k, f in enumerate(fields) if f.get("value") for x in opened(f["value"])]
    assert sorted(((*r[:6], tuple(r["path"]), *r[7:]) for r in found), key=str) == sorted(expected, key=str) and len(expected) > 50
