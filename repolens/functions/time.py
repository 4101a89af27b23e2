"""Epoch-second helpers. Bounds are integers, so Parquet pushes them down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 2022 ingest range: 2022-01-01 00:00 to 2022-12-01 00:00 UTC.
RANGE_2022 = (1640995200, 1669852800)
# The backfill range: 2005-01-01 00:00 to 2016-12-31 00:00 UTC.
RANGE_BACKFILL = (1104537600, 1483142400)
# Default "now" of the questions: 2022-12-01 00:00 UTC.
DEFAULT_AS_OF = 1669852800


def epoch_seconds(day: str | dt.date | dt.datetime) -> int:
    """Midnight UTC of a calendar date (or the instant itself) in seconds."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        if day.tzinfo is None:
            day = day.replace(tzinfo=dt.timezone.utc)
        return int(day.timestamp())
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def filter_time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep rows whose epoch seconds lie in [start, end], both ends included.

    ``start``/``end`` may be epoch seconds or calendar dates (UTC midnight).
    """
    lo = start if isinstance(start, int) else epoch_seconds(start)
    hi = end if isinstance(end, int) else epoch_seconds(end)
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def last_hours(col: str, hours: int, as_of: int) -> Column:
    """Predicate of the period [as_of - 3600 * hours, as_of]."""
    return F.col(col).between(F.lit(int(as_of) - 3600 * int(hours)), F.lit(int(as_of)))


def utc_time(seconds) -> Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(c)


def utc_day(seconds) -> Column:
    return F.to_date(utc_time(seconds))


def epoch_to_time(df: DataFrame, col: str, time_col: str = "author_date",
                  day_col: str = "author_day") -> DataFrame:
    """Derive a UTC timestamp and its UTC day from epoch seconds."""
    return df.withColumn(time_col, utc_time(col)).withColumn(day_col, F.to_date(F.col(time_col)))


def unix_day(seconds) -> Column:
    """Whole UTC days since 1970-01-01 (floor), independent of the session zone.

    A value too far out for a date gives null rather than failing the job.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(c / F.lit(86400)).try_cast("int")


def utc_date(seconds) -> Column:
    """UTC calendar date of epoch seconds, computed without a time zone."""
    return F.date_from_unix_date(unix_day(seconds))


def utc_hour(seconds) -> Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(F.pmod(c, F.lit(86400)) / F.lit(3600)).cast("int")


def iso_weekday(seconds) -> Column:
    """1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(seconds) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_month_start(seconds) -> Column:
    return F.trunc(utc_date(seconds), "month")
