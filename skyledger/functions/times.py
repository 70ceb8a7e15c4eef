"""Arithmetic on ``TIMESTAMP_NTZ`` values in UTC.

``date_trunc``, ``unix_micros`` and similar functions convert through the session time zone and are
affected by daylight saving gaps. This module uses interval arithmetic instead.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, treating a date as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def day_of(time: Column) -> Column:
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(time.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(time: Column) -> Column:
    return ((time - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(EPOCH) + micros * F.lit(timedelta(microseconds=1))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant, such as a file's modification time, to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counting from year 1."""
    return F.floor(
        (time - timestamp_literal(datetime.min)).cast("long") / _whole_seconds(width)
    )


def floor_time(time: Column, width: timedelta) -> Column:
    """Round ``time`` down to the start of its bucket, such as the minute or hour."""
    return timestamp_literal(datetime.min) + time_bucket(time, width) * F.lit(width)


def _whole_seconds(width: timedelta) -> int:
    if width < timedelta(seconds=1) or width.microseconds:
        raise ValueError(
            f"a time slot must be a positive number of whole seconds, not {width}"
        )
    return int(width.total_seconds())
