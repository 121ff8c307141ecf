"""Time expressions: lag, hour floor, month and day keys, calendar-year shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_ts(value: str | dt.datetime | Column | None) -> Column:
    """A timestamp column from a literal ``'yyyy-MM-dd HH:mm:ss'`` string or a datetime.

    ``None`` means the wall clock (``current_timestamp()``).
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def utc_datetime(micros: int | None) -> dt.datetime | None:
    """A naive UTC datetime from epoch microseconds; marks and bounds on the driver have this form.

    A collected timestamp would arrive in the time zone of the driver's machine.
    """
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def lag_ms(start: str | Column, end: str | Column) -> Column:
    """Signed milliseconds from ``start`` to ``end``, each truncated to the millisecond.

    Subtracting epoch milliseconds counts millisecond boundaries crossed, so
    .000900 to .001100 gives 1 (a plain timestamp difference would give 0).
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_millis(e) - F.unix_millis(s)).cast("bigint")


def hour_start(ts: str | Column) -> Column:
    """Floor a timestamp to the start of its hour."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def month_key(ts: str | Column) -> Column:
    """Month key such as 202402 (year * 100 + month)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def day_key(ts: str | Column) -> Column:
    """UTC date of a timestamp; used as the second partition level of derived tables."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def plus_one_calendar_year(ts: str | Column) -> Column:
    """Timestamp plus one calendar year; February 29 becomes February 28, same time of day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.expr("INTERVAL 1 YEAR")
