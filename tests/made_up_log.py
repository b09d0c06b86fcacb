"""Rows of an event log that is made up for the tests."""

import json

LOG = ("block_id string, tx_id string, proposer string, payer string, authorizers string, "
       "unix_time bigint, event_type string, payload string, log_file string")
DAY = 1772323200  # 2026-03-01


def event(event_type, day, second, tx, **fields):
    payload = json.dumps({"type": "Event", "value": {"id": event_type, "fields": [
        {"name": n, "value": {"type": tag, "value": v}} for n, (tag, v) in fields.items()]}})
    return ("b", tx, "p", "q", "r,p", DAY + (day - 1) * 86400 + second, event_type, payload, f"2026-03-{day:02}.tsv")
