"""Strict casts from raw strings. Invalid values return null instead of raising an error.

Each cast validates the format first, because Spark's built-in casts also accept values such as
``NaN``, ``1d`` or a bare year, which are invalid in a feed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.times import EPOCH, from_epoch_micros

_DECIMAL = r" *[+-]?(?:\d++\.?\d*+|\.\d++) *"
# Spark uses scientific notation when it reads a very large or very small JSON number as a string.
_SCIENTIFIC = r"-?\d\.\d+E-?\d{1,3}"

PLAIN_NUMBER = rf"^{_DECIMAL}\z"
JSON_NUMBER = rf"^(?:{_DECIMAL}|{_SCIENTIFIC})\z"

# Separators are optional. Capture groups: year, month, day, hour, minute, second, fraction, zone.
_ISO_TIME = (
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_decimal(
    text: Column, target_type: DecimalType, spelling: str = JSON_NUMBER
) -> Column:
    """Cast to ``target_type``, rounding half away from zero. Return null on overflow."""
    return F.when(text.rlike(spelling), text.try_cast(target_type))


def to_whole_number(text: Column, spelling: str = JSON_NUMBER) -> Column:
    """Cast to long, rounding half away from zero: ``0421`` gives 421 and ``-104.5`` gives -105."""
    return to_decimal(text, DecimalType(19, 0), spelling).try_cast("long")


def to_double(text: Column) -> Column:
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def has_fraction(number_text: Column) -> Column:
    """Return whether a numeric string has a non-zero fractional part."""
    return F.when(
        number_text.contains("E"), number_text.try_cast("double") % 1 != 0
    ).otherwise(number_text.rlike(r"\.0*+[1-9]"))


def to_date(text: Column, separator: str = "-?") -> Column:
    """Parse a valid year-month-day date whose parts are delimited by the regex ``separator``."""
    pattern = rf"^(?!0000)(\d{{4}})({separator})(\d\d)\2(\d\d)\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$1-$3-$4").try_cast("date"),
    )


def to_utc_time(text: Column) -> Column:
    """Parse epoch seconds or ISO 8601 as a microsecond-precision UTC timestamp in years 1-9999."""
    micros = F.when(
        text.rlike(JSON_NUMBER),
        (text.try_cast("decimal(18,6)") * 1_000_000).cast("long"),
    ).when(text.rlike(_ISO_TIME), F.unix_micros(_parse_iso_timestamp(text)))
    min_micros, max_micros = (
        (bound - EPOCH) // timedelta.resolution
        for bound in (datetime.min, datetime.max)
    )
    # Fast path for nearly all rows: epoch seconds of up to 11 digits are always in range.
    fast_path = F.when(text.rlike(r"^\d{1,11}\z"), text.cast("long") * 1_000_000)
    return from_epoch_micros(
        fast_path.when(micros.between(min_micros, max_micros), micros)
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to zero seconds and UTC.

    Spark only accepts an offset after the seconds, and uses the session time zone if there is none.
    """
    normalized = F.regexp_replace(text, _ISO_TIME, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    return F.regexp_replace(with_seconds, r"\.\d+$", "$0Z").try_cast("timestamp_ltz")
