"""Calendar values in UTC. None of them depends on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    month,
    regexp_replace,
    substring,
    timestamp_add,
    weekday,
    weekofyear,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Day is the day of the month, Monday is weekday 0, and weeks follow ISO 8601.
CALENDAR_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "weekday": weekday,
    "weekofyear": weekofyear,
}
CYCLICAL_PARTS = ("month", "day", "weekday", "weekofyear")


def to_epoch_seconds(day: dt.date) -> int:
    """POSIX seconds at the start of ``day`` in UTC."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def _is_valid_timestamp(seconds: Column) -> Column:
    return seconds.between(
        to_epoch_seconds(dt.date.min),
        to_epoch_seconds(dt.date.max) + SECONDS_PER_DAY - 1,
    )


def utc_time(seconds: Column) -> Column:
    """POSIX seconds as a timestamp without zone; null outside the years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return when(_is_valid_timestamp(seconds), timestamp_add("SECOND", seconds, epoch))


def utc_date(seconds: Column) -> Column:
    """The day on which POSIX seconds fall; null outside the years 1 to 9999."""
    return when(
        _is_valid_timestamp(seconds),
        date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def utc_month(seconds: Column) -> Column:
    """The month in which POSIX seconds fall, as ``yyyy-MM``."""
    return substring(utc_date(seconds).cast("string"), 1, 7)


def compact_date(number: Column) -> Column:
    """The day that an eight-digit ``yyyyMMdd`` integer spells, or null."""
    dashed = regexp_replace(number.cast("string"), r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")
    return when(number.between(10_000_000, 99_999_999), dashed.try_cast("date"))


def to_date_key(day: dt.date) -> int:
    """``day`` as a ``yyyyMMdd`` integer."""
    return day.year * 10_000 + day.month * 100 + day.day
