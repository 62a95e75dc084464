"""Date and time column functions, all built-in Spark expressions on wall-clock times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.schema import DURATION_TYPE

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd, such as 20240105."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """Inverse of date_key."""
    return F.to_date(_col(key).cast("string"), "yyyyMMdd")


def day_of_week(d: Column | str) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English weekday name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end, on the wall clock.

    Subtracting two wall-clock timestamps gives a day-time interval without any time
    zone, so daylight saving never shifts a duration; its parts are summed exactly.
    """
    gap = _col(end) - _col(start)
    days = F.extract(F.lit("DAY"), gap).cast("long")
    hours = F.extract(F.lit("HOUR"), gap).cast("long")
    minutes = F.extract(F.lit("MINUTE"), gap).cast("long")
    seconds = F.extract(F.lit("SECOND"), gap)
    whole = ((days * 24 + hours) * 60 + minutes) * 60_000_000
    return whole + (seconds * 1_000_000).cast("long")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes rounded to two places, halves away from zero (7.5 s gives 0.13)."""
    minutes = elapsed_micros(start, end).cast("decimal(20,0)") / F.lit(MICROS_PER_MINUTE).cast(
        "decimal(20,0)"
    )
    return F.round(minutes, 2).cast(DURATION_TYPE)


def in_window(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """ts lies in [start, end); NULL when ts is NULL."""
    ts = _col(ts)
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))
