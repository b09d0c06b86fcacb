"""Gains and samples on made-up events, against plain loops."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from blocktables.operators import analytics as A
from blocktables.operators.approx import sample_events_per_type
from blocktables.operators.gains import coin_gains_fifo

LOADED = "date date, event_type string, unix_time long, fields array<struct<name:string,type:string,value:string>>"
UNIT = Decimal("0.00000001")


def fields(**values):
    return [(name, "", value) for name, value in values.items()]


def plain_gains(moves, quotes):
    """First in, first out, one coin lot at a time."""
    def price(t):
        return max(((q, r, p) for q, r, p in quotes if q <= t), default=(0, 0, None))[2]

    rows = {}
    for who, own in moves.items():
        lots, matched, unmatched, gain = [], Decimal(0), Decimal(0), Decimal(0)
        for t, sent, left in sorted(own):
            if not sent:
                lots.append([t, left])
                continue
            while left and lots:
                part = min(left, lots[0][1])
                if price(t) is not None and price(lots[0][0]) is not None:
                    gain += part * (price(t) - price(lots[0][0]))
                matched, left = matched + part, left - part
                lots[0][1] -= part
                if not lots[0][1]:
                    lots.pop(0)
            unmatched += left
        rows[who] = (matched, unmatched, sum((x for _, x in lots), Decimal(0)), gain.quantize(UNIT, ROUND_HALF_UP))
    return rows


def test_gains_equal_a_plain_loop(spark):
    rng = random.Random(9)
    moves = defaultdict(list)
    for k in range(900):
        who = "0xbusy" if k % 3 else f"0x{rng.randrange(12)}"
        moves[who].append((rng.randrange(40_000), rng.random() < 0.5, Decimal(rng.choice([0, 1, 7, rng.randrange(10**12)])) * UNIT))
    moves["0xsender"] = [(5, True, Decimal(3))]
    quotes = [(rng.randrange(9000, 40_000), r, Decimal(rng.randrange(10**10)) * UNIT) for r in range(60)]
    rows = [(None, A.COIN_WITHDRAWN if sent else A.COIN_DEPOSITED, t, fields(**{"from" if sent else "to": who}, amount=f"{x:.8f}")) for who, own in moves.items() for t, sent, x in own]
    rows += [(None, A.ORACLE_PRICE_UPDATED, t, fields(pair="COIN/USD", round=str(r), price=f"{p:.8f}")) for t, r, p in quotes]
    rows += [(None, A.ORACLE_PRICE_UPDATED, 0, fields(pair="OTHER/USD", round="1", price="5.0")), (None, A.COIN_DEPOSITED, 1, fields(amount="1.0")), (None, A.COIN_DEPOSITED, 1, fields(to="0x1"))]
    loaded = spark.createDataFrame(rows, LOADED)
    for span in (3600, 50):
        assert {r["address"]: tuple(r)[1:] for r in coin_gains_fifo(loaded, span_seconds=span).collect()} == plain_gains(moves, quotes)
    assert coin_gains_fifo(loaded.limit(0)).count() == 0


def test_samples_draw_identical_events_apart(spark):
    rows = [("a", "same", 5, None), *[("a", f"own{k}", k, "p") for k in range(45)], *[("a", "same", 5, None)] * 4, ("b", None, None, None), ("b", None, None, None)]
    events = spark.createDataFrame([(t, "block", x, n, p) for t, x, n, p in rows], "event_type string, block_id string, tx_id string, unix_time long, payload string")
    held, same = Counter((t, "block", x, n, p) for t, x, n, p in rows), 0
    for seed in range(12):
        found = [tuple(r) for r in sample_events_per_type(events, seed=seed).collect()]
        assert Counter(r[0] for r in found) == {"a": 5, "b": 2} and not Counter(found) - held
        assert sorted(found, key=str) == sorted((tuple(r) for r in sample_events_per_type(events.repartition(3), seed=seed).collect()), key=str)
        same += sum(r[2] == "same" for r in found)
    # 60 draws of "a", a tenth of whose events are copies.
    assert 0 < same < 20
