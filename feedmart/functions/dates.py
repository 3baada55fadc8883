"""Date, calendar and timestamp helpers. All results are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware values to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, as watermarks require."""
    return F.timestamp_seconds(
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
    )


def from_instant(instant: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``; the inverse of ``to_instant``."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    return timestamp_literal(_EPOCH) + since_epoch


def date_from_parts_sql(
    year: str = "year", month: str = "month", day: str = "day"
) -> str:
    """Return the SQL expression for ``date_from_parts``, for use in persistent view definitions."""
    midnight = f"try_make_timestamp_ntz(`{year}`, `{month}`, `{day}`, 0, 0, 0)"
    return f"CASE WHEN `{year}` BETWEEN 1 AND 9999 THEN CAST({midnight} AS DATE) END"


def date_from_parts(
    year: str = "year", month: str = "month", day: str = "day"
) -> Column:
    """Build a date from three integer columns; null if invalid or outside years 1 to 9999."""
    return F.expr(date_from_parts_sql(year, month, day))


def date_parts(day: Column) -> tuple[Column, Column, Column]:
    """Return the year, month and day of month."""
    return F.year(day), F.month(day), F.dayofmonth(day)


def date_key(day: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` string."""
    year, month, day_of_month = date_parts(day)
    return F.lpad(
        (year.cast("bigint") * 10000 + month * 100 + day_of_month).cast("string"),
        8,
        "0",
    )


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def quarter_label(day: Column) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def day_of_year(day: Column) -> Column:
    """Return the day of the year, from 1 to 366."""
    return F.dayofyear(day)


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday; false for a null date."""
    return F.coalesce(day_of_week(day).isin(0, 6), F.lit(False))
