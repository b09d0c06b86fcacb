"""Time and day arithmetic, always in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def date_of_seconds(seconds: Column) -> Column:
    """UTC calendar day of whole Unix seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def date_of_timestamp(ts: Column) -> Column:
    """UTC calendar day of a timestamp; a block at 00:00:00 belongs to the day it starts."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding whole Unix seconds, as a timestamp."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def day_of_log_file(log_file: Column) -> Column:
    """Day named by a raw day file `yyyy-MM-dd.tsv`; NULL for other names."""
    return F.try_to_date(F.regexp_extract(log_file, r"^(\d{4}-\d{2}-\d{2})\.tsv$", 1), "yyyy-MM-dd")


def parse_day(day: str | dt.date) -> dt.date:
    """A `yyyy-MM-dd` date; anything else raises ValueError."""
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}")
    return dt.date.fromisoformat(day)


def day_bounds(day: str | dt.date) -> tuple[int, int]:
    """Unix seconds of the day's UTC midnight and of the next midnight."""
    d = parse_day(day)
    start = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
    return start, start + SECONDS_PER_DAY


def log_file_name(day: str | dt.date) -> str:
    return f"{parse_day(day).isoformat()}.tsv"
