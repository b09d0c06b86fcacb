"""Coin that comes back, on made-up transfers, against a search through all chains."""

import random

from blocktables.operators import analytics as A
from blocktables.operators.round_trips import coin_transfers, round_trips

TRANSFERS = "src string, dst string, unix_time long, note string"


def plain_round_trips(transfers, span):
    """Follows every chain of distinct (account, time) from every start, hop by hop."""
    own = {(a, b, t) for a, b, t, _ in transfers if None not in (a, b, t) and a != b}
    found = {}
    for a, s in {(a, t) for a, _, t in own}:
        ends, seen = [], set()
        front, hops = {(b, t) for x, b, t in own if (x, t) == (a, s)}, 1
        while front:
            ends += [(t, hops) for b, t in front if b == a]
            seen |= front
            front = {(y, u) for b, t in front for x, y, u in own if x == b and t < u <= s + span} - seen
            hops += 1
        if ends:
            found[a, s] = min(ends)
    return found


def found(spark, transfers, **options):
    rows = round_trips(spark.createDataFrame(transfers, TRANSFERS), **options).collect()
    result = {(r["address"], r["start_time"]): (r["return_time"], r["hops"]) for r in rows}
    assert len(result) == len(rows)
    return result


def test_round_trips_equal_a_plain_search(spark):
    rng = random.Random(4)
    sparse = [(f"1x{rng.randrange(30)}", f"1x{rng.randrange(30)}", rng.randrange(1200), None) for _ in range(240)]
    busy = [("hub", f"0x{k % 9}", rng.randrange(900), None) if k % 2 else (f"0x{k % 9}", "hub", rng.randrange(900), None) for k in range(60)]
    odd = [(None, "hub", 1, None), ("hub", None, 1, None), ("hub", "0x1", None, None), ("self", "self", 5, None), *busy[:9]]
    expected = plain_round_trips(sparse + busy + odd, 300)
    assert len(expected) > 30 and len({hops for _, hops in expected.values()}) > 2
    assert found(spark, sparse + busy + odd, span_seconds=300) == expected


def test_limits_ties_and_long_chains(spark):
    day = 86_400
    just = [("a", "b", 100, None), ("b", "a", 100 + day, None)]
    late = [("c", "d", 100, None), ("d", "c", 101 + day, None)]
    same_time = [("e", "f", 7, None), ("f", "e", 7, None)]
    # Two ways end at the same time, and the longer one is ahead until the last transfer.
    tie = [("g", "h", 10, None), ("h", "i", 20, None), ("i", "j", 30, None), ("h", "j", 40, None), ("j", "g", 50, None)]
    chain = [(f"n{k}", f"n{(k + 1) % 12}", 1000 + k, None) for k in range(12)]
    assert found(spark, just + late + same_time + tie + chain) == {("a", 100): (100 + day, 2), ("g", 10): (50, 3), ("n0", 1000): (1011, 12)}
    assert found(spark, []) == {}


def test_transfers_pair_equal_amounts_of_a_transaction(spark):
    def fields(**values):
        return [(name, "", value) for name, value in values.items()]

    rows = [("t1", A.COIN_WITHDRAWN, 5, fields(**{"from": "a"}, amount="1.0")), ("t1", A.COIN_DEPOSITED, 6, fields(to="b", amount="1.00000000")),
            ("t1", A.COIN_DEPOSITED, 6, fields(to="b", amount="1.0")), ("t1", A.COIN_DEPOSITED, 6, fields(to="c", amount="2.0")),
            ("t1", A.COIN_DEPOSITED, 6, fields(to="a", amount="1.0")), ("t2", A.COIN_DEPOSITED, 7, fields(to="d", amount="1.0")),
            ("t1", A.COIN_DEPOSITED, 8, fields(amount="1.0"))]
    loaded = spark.createDataFrame(rows, "tx_id string, event_type string, unix_time long, fields array<struct<name:string,type:string,value:string>>")
    assert [tuple(r) for r in coin_transfers(loaded).collect()] == [("t1", "a", "b", 6)]
