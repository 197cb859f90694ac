"""Time arithmetic shared by freshness, latency and SLA reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The open end of a type 2 version.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
#: Start of time for watermarks and placeholder members.
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A timestamp literal read in the session zone (UTC) from a datetime, date or text.

    Naive Python datetimes are never handed to Spark directly, since their
    conversion would depend on the zone of the Python process.
    """
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp(F.lit(value))


def boundary_diff(unit: str, start, end) -> Column:
    """Whole units between two times, each first truncated to the unit.

    10:59 to 11:01 is one hour: the count of unit boundaries crossed.
    """
    a = F.date_trunc(unit, _col(start))
    b = F.date_trunc(unit, _col(end))
    return F.timestamp_diff(unit.upper(), a, b)


def seconds_between(start, end) -> Column:
    """Fractional seconds from start to end."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from start to end (truncated towards zero)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def date_key(c) -> Column:
    """yyyyMMdd integer key of a timestamp's UTC date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def date_of_key(c) -> Column:
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")
