"""Calendar parts of a naive timestamp, read as written (no zone shift)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column | str) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return (F.dayofweek(ts) - 1).cast("int")


def month_of(ts: Column | str) -> Column:
    return F.month(ts).cast("int")


def in_hours(hour: Column, hours: list[int]) -> Column:
    """1 when ``hour`` is in ``hours``, else 0 (also 0 for a null hour)."""
    return F.coalesce(hour.isin(hours), F.lit(False)).cast("int")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def naive(at: datetime) -> Column:
    """A literal naive timestamp, whatever the zones of the session and the machine."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a naive timestamp, as written."""
    since = (F.col(ts) if isinstance(ts, str) else ts) - F.expr(_EPOCH)
    return F.floor(since.cast("interval second").cast("decimal(20, 6)")).cast("long")


def ntz_from_seconds(seconds: Column) -> Column:
    """Inverse of ``ntz_seconds``."""
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds)
