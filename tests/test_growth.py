"""Work that has to stay bounded as logs grow, on made-up logs."""

import os
import tempfile

from blocktables.operators import graph
from blocktables.plans import daily_batch
from tests.test_reruns import batch_over, event


def test_ranks_send_no_table_through_the_driver(spark, monkeypatch):
    stored = []

    def keep(df):
        stored.append(df)
        return df.checkpoint(eager=True)

    monkeypatch.setattr(graph, "checkpointed", keep)
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ranks-"))
    edges = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "a", 1)], "src string, dst string, n_transfers long")
    ranks = {r["address"]: r["rank"] for r in graph.pagerank(edges).collect()}
    # c has no out-edges, so its rank is dealt to all.
    alike = 0.15 / 4 + 0.85 * ranks["c"] / 4
    for address, sent in {"a": ranks["b"] + ranks["d"], "b": 0.75 * ranks["a"], "c": 0.25 * ranks["a"], "d": 0}.items():
        assert abs(ranks[address] - alike - 0.85 * sent) < 1e-8
    assert abs(sum(ranks.values()) - 1) < 1e-9
    rounds = [p for p in (df._jdf.queryExecution().executedPlan().toString() for df in stored) if "address" in p and "Join" in p]
    assert rounds and not any("BroadcastHashJoin" in p for p in rounds)


def test_a_range_of_days_is_parsed_once(spark, monkeypatch):
    parsed = []
    parse = daily_batch.parse_events
    monkeypatch.setattr(daily_batch, "parse_events", lambda raw: parsed.append(1) or parse(raw))
    days = ["2026-03-01", "2026-03-02"]
    batch = batch_over(spark, [event("A.1.X.T", 1), event("A.1.X.T", 2), event("A.1.X.U", 2)], tempfile.mkdtemp(prefix="once-"), "once_test")
    registry = batch._registry(days[-1])
    assert batch.flatten(days) == batch.export(days, registry) == {days[0]: 1, days[1]: 2}
    batch.check(days, registry)
    batch.load(days, registry)
    batch.manifest(days)
    assert len(parsed) == 1
