"""Strict ISO 8601 parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept bare years, padding and named time zones, so validate the format first.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def lenient_instant(text: Column) -> Column:
    """Parse a date (`YYYY-MM-DD`, `YYYYMMDD`) or timestamp, assuming UTC if it has no offset."""
    naive_pattern = rf"^{ISO_DATE_PATTERN}[T ]{_TIME_PATTERN}"
    midnight_utc = F.regexp_replace(
        text, r"(\d{4})-?(\d\d)-?(\d\d)", "$1-$2-$3T00:00:00Z"
    )
    return (
        F.when(text.rlike(rf"{naive_pattern}(?:Z|[+-]\d\d:?\d\d)\z"), text)
        .when(text.rlike(rf"{naive_pattern}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^(?:{ISO_DATE_PATTERN}|(?!0000)\d{{8}})\z"), midnight_utc)
        .try_cast("timestamp")
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse a full timestamp that ends in `Z` or a `+hh:mm` offset; return null otherwise."""
    is_well_formed = text.rlike(
        rf"^{ISO_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"
    )
    return F.when(is_well_formed, text).try_cast("timestamp")


def period_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counting from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, 24 * 3600).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from `start` to `end`, assuming `end >= start`."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))
