"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_bucket(c, width: int = 10) -> Column:
    """``floor(c / width) * width`` as a bigint: 1994 -> 1990, -5 -> -10; null stays null."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("bigint")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def lagged_datenum(ts, days: int = 1) -> Column:
    """The UTC date ``days`` before a timestamp (or date), as ``yyyyMMdd`` text."""
    return F.date_format(F.date_sub(utc_date(ts), days), "yyyyMMdd")


def lagged_day(d: str, days: int = 1) -> Column:
    """A literal ``yyyy-MM-dd`` day minus ``days``, as ``yyyyMMdd`` text."""
    return F.date_format(F.date_sub(F.to_date(F.lit(d)), days), "yyyyMMdd")


def week_start(d) -> Column:
    """The Monday starting the week of a date."""
    return F.trunc(_col(d), "week")


def date_spine(anchor: str, days: int) -> Column:
    """The ``days`` dates before ``anchor``, excluding it, as an array to explode."""
    a = F.to_date(F.lit(anchor))
    return F.sequence(F.date_sub(a, days), F.date_sub(a, 1))
